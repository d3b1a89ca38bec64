"""From raw documents to token ids for language-model training.

Each stage takes the documents that the one before it kept, as a table read from
Parquet, and returns them with its decisions applied.  All stages but the last
return the columns that they were given; a column may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import benchmarks, byte_pairs, languages, private_data, simhash
from tillhouse.session import new_run_dir

DOCUMENT = "document"


def _packed(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one, so that computed columns can't clash with them."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias(DOCUMENT), "text")


def _unpacked(found: DataFrame, columns: list[str], changed: dict[str, Column] | None = None) -> DataFrame:
    changed = {"text": F.col("text")} | (changed or {})
    return found.select(*[changed.get(c, F.col(DOCUMENT)[c]).alias(c) for c in columns])


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents written in one of the languages that the corpus labels.

    Texts that are null, have no letters or fit no language go.  Without a
    labelled text there is nothing to compare with, and only the first two go.
    """
    if docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    model = languages.fit(docs)
    found = languages.identify(_packed(docs), model, [DOCUMENT, "text"])
    least = F.create_map(*[F.lit(x) for pair in zip(model.languages, model.least_letters) for x in pair])
    known = (F.col("lang_pred") != languages.UNKNOWN) & (F.col("phrase_letters") >= least[F.col("lang_pred")])
    return _unpacked(found.where(known), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near copies.

    Fingerprints are taken over three-word shingles and link at two or fewer
    differing bits.  Rows that share an id, or have none, are told apart by their texts.
    """
    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
                   F.xxhash64("text").alias("text_hash"))
    rows = docs.select(key.alias("row_key"), F.struct("*").alias(DOCUMENT), "text")
    groups = simhash.group_near_copies(rows, "row_key", "text", shingle_words=3)
    first = groups.where("row_key = component_id").select("row_key")
    return (rows.drop("text").join(first, "row_key", "left_semi").dropDuplicates(["row_key"])
            .select(f"{DOCUMENT}.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = benchmarks.find_passages(_packed(docs), benchmark, [DOCUMENT, "text"])
    return _unpacked(found.where(F.size("spans") == 0), docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; ``n_chars`` follows the new text."""
    found = private_data.replace_in_documents(_packed(docs), private_data.surrogate_key(spark), [DOCUMENT])
    return _unpacked(found, docs.columns, {
        "text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("long")})


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its exact text.

    ``token_ids`` holds little-endian 32-bit integers; a null text has none.
    """
    vocabulary = byte_pairs.Vocabulary.read(byte_pairs.tokenizer_file())
    kept = ["doc_id", "lang", "source"]
    encoded = byte_pairs.encode_checked(docs.select(*kept, "text"), vocabulary, kept)
    return encoded.select(*kept, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "decodes")


STAGES = [
    ("language_id", identify_languages),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", drop_contaminated),
    ("private_data", replace_private_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
