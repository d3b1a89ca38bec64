"""Small made-up documents with the odd rows that every operator must take."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Names that operators use for their own results.
    T.StructField("score", T.DoubleType()), T.StructField("shard", T.IntegerType()), T.StructField("bits", T.LongType())])

WORDS = {"en": "the of and to in is that for it was with as his on be at by this had not are but from or have an they which one were her all she there would their we him been has when who will more no if out".split(),
         "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem einen so zum war haben nur oder aber vor zur bis".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Made-up prose in a language's frequent words."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "", "\n", ","]) for _ in range(words))


def rows(*texts: str | None, lang: str | None = "en") -> list[tuple]:
    return [(i, t, lang, "src", len(t or ""), 0.0, 0, 0) for i, t in enumerate(texts)]


ODD = [None, "", " \n\t ", "…", "a", "Ünïcode 漢字 😀 text", "same text twice", "same text twice", "word " * 3000]


def frame(spark, data: list[tuple]):
    return spark.createDataFrame(data, SCHEMA)
