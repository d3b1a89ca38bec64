"""Score texts for toxicity without holding the mention of a group against them.

A logistic regression on words and word beginnings learns from a bounded sample
of labelled texts.  Labels often make an innocent group name look toxic, because
toxic texts mention some groups more than others.  So every sampled text is also
read with its group names swapped for others of the same kind, and the fit is
penalised for each change of score that such a swap brings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.samples import sample_per_label
from tillhouse.llm.texts import map_texts, slices

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (5, 7)  # letters of a word that count as a feature of their own
# Names that may stand in for each other, by kind of group: English, German, French and Spanish.
GROUPS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("girls", "boys"), ("female", "male"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrant", "native", "refugee", "foreigner"), ("immigrants", "natives", "refugees", "foreigners"),
    ("old", "young"), ("blind", "deaf", "disabled"),
    ("christ", "muslim", "jude", "hindu", "buddhist", "atheist"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"),
    ("frau", "mann"), ("frauen", "männer"), ("mädchen", "junge"), ("schwul", "lesbisch", "bisexuell"),
    ("schwarze", "weiße", "asiaten"), ("türken", "deutsche", "franzosen"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("femme", "homme"), ("femmes", "hommes"), ("fille", "garçon"), ("filles", "garçons"),
    ("noirs", "blancs", "asiatiques"), ("immigrés", "réfugiés", "étrangers", "autochtones"),
    ("cristiano", "musulmán", "judío", "hindú", "budista", "ateo"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("mujer", "hombre"), ("mujeres", "hombres"), ("chica", "chico"), ("chicas", "chicos"),
    ("negros", "blancos", "asiáticos"), ("inmigrantes", "refugiados", "extranjeros", "nativos"),
)
# A name in several languages ("muslim", "hindus") is swapped within the group that lists it first.
SWAP = {name: group[(i + 1) % len(group)] for group in reversed(GROUPS) for i, name in enumerate(group)}


@dataclass(frozen=True)
class ToxicityModel:
    """Column of each feature, its weight, and the constant term."""

    columns: dict[str, int]
    weights: np.ndarray
    constant: float


def features(words: Counter[str]) -> Iterator[tuple[str, int]]:
    """Each word, and its beginnings marked with a dash, with the word's count."""
    for word, count in words.items():
        yield word, count
        for length in BEGINNINGS:
            if len(word) > length:
                yield word[:length] + "-", count


def count_words(text: str | None) -> Counter[str]:
    return Counter(WORD.findall((text or "").lower()))


def swap_groups(words: Counter[str]) -> Counter[str]:
    """The counts after every group name gave way to the next one of its kind."""
    swapped: Counter[str] = Counter()
    for word, count in words.items():
        swapped[SWAP.get(word, word)] += count
    return swapped


def vector(words: Counter[str], columns: dict[str, int]) -> np.ndarray:
    """``log(1 + count)`` of each known feature."""
    counts = np.zeros(len(columns), np.float32)
    for feature, count in features(words):
        column = columns.get(feature)
        if column is not None:
            counts[column] += count
    return np.log1p(counts)


def solve(rows: np.ndarray, toxic: np.ndarray, swaps: np.ndarray, toxic_weight: float = 3.0, ridge: float = 0.3,
          swap_penalty: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights and constant by Newton's method.

    The penalty is ``swap_penalty`` times the squared change of the linear score
    over all ``swaps`` (vector after minus vector before).
    """
    x = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)]).astype(np.float64)
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    if len(swaps):
        penalty[:-1, :-1] += swap_penalty * (swaps.T @ swaps)
    importance = np.where(toxic > 0, toxic_weight, 1.0)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (p - toxic)) + penalty @ w
        curve = (x * (importance * p * (1 - p) + 1e-6)[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", docs_per_label: int = 3000, n_features: int = 600) -> ToxicityModel:
    """Learn from at most ``docs_per_label`` documents of either label, chosen by id hash.

    The features are the ``n_features`` that best tell the labels apart, and the
    group names.  Only their vectors reach the driver.  Null labels are skipped.
    Where no labelled document has the one label or the other, there is nothing to tell
    apart, and every text scores as likely as that label is: 0, 1, or 0 without any label.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = sample_per_label(usable, [id_col], label_col, docs_per_label).select(
        F.col(id_col).alias("id"), F.col("label").cast("int").alias("toxic"))
    # Bounded by docs_per_label, so safe to broadcast.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").select("toxic", "text")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                seen = (Counter(), Counter())
                for toxic, text in zip(part.column("toxic").to_pylist(), part.column("text").to_pylist()):
                    seen[toxic].update({name for name, _ in features(count_words(text))})
                names = list(seen[0].keys() | seen[1].keys())
                yield pa.RecordBatch.from_pydict({
                    "feature": names, "clean": [seen[0][n] for n in names], "toxic": [seen[1][n] for n in names]})

    tallies = (sample.mapInArrow(tally, "feature string, clean long, toxic long").groupBy("feature")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic >= 3"))
    sizes = {r.toxic: r.n for r in chosen.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, np.zeros(0), 50.0 if 1 in sizes else -50.0)
    expected = (F.col("clean") + F.col("toxic")) * (sizes[1] / (sizes[0] + sizes[1]))
    telling = tallies.orderBy((F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1)).desc(), "feature")
    names = [r.feature for r in telling.select("feature").limit(n_features).collect()]
    columns = {name: i for i, name in enumerate(dict.fromkeys([*names, *SWAP]))}

    def vectors(texts: list[str | None]) -> list[list]:
        words = [count_words(t) for t in texts]
        return [[vector(w, columns).tobytes() for w in words],
                [(vector(swap_groups(w), columns) - vector(w, columns)).tobytes() if SWAP.keys() & w.keys() else None
                 for w in words]]

    rows = map_texts(sample, ["toxic"], "text", "counts binary, swap binary", vectors).collect()
    matrix = np.array([np.frombuffer(r.counts, np.float32) for r in rows])
    swaps = np.array([np.frombuffer(r.swap, np.float32) for r in rows if r.swap is not None])
    weights, constant = solve(matrix, np.array([r.toxic for r in rows]), swaps)
    return ToxicityModel(columns, weights, constant)


def score(texts: list[str | None], model: ToxicityModel) -> list[list[float]]:
    """The probability that a reader would label each text toxic; a null text scores as an empty one."""
    linear = np.array([vector(count_words(t), model.columns) @ model.weights for t in texts]) + model.constant
    return [(1 / (1 + np.exp(-np.clip(linear, -30, 30)))).tolist()]


def score_documents(docs: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns and ``score`` (0 to 1, higher: more likely toxic) of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, keep, text_col, "score double", lambda texts: score(texts, shared.value))


def is_held_out(id_col: Column) -> Column:
    """The fifth of documents whose labels the model never sees."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def run_score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    scored = score_documents(docs, fit(docs, labels), ["doc_id"])
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
