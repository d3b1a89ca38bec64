"""Find benchmark passages in training texts, word for word.

Each slice of documents becomes a suffix array: the places where a match can
start, sorted by the words that follow.  A word that no benchmark item uses
ends every match, so only places inside longer runs of benchmark words enter.
Every suffix of every benchmark item, cut to the window length, is then looked
up by binary search, which gives all its verbatim occurrences at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.texts import map_texts

# Letters and digits in lower case, all bytes beyond ASCII as they are, the rest a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
BLOCK_BYTES = 32 * 2**20  # benchmark text per search pass
FOUND = "n_words long, spans array<struct<first:int,last:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class BenchmarkIndex:
    """Distinct windows as sortable keys, and the items that each one occurs in."""

    window_words: int
    shortest: int
    ranks: dict[bytes, int]
    keys: np.ndarray
    key_ends: np.ndarray
    lengths: np.ndarray
    owners: list[list[str | None]]

    @classmethod
    def build(cls, names: list[str | None], texts: list[str | None], window_words: int) -> BenchmarkIndex:
        """From items' names and texts.  An item of fewer words, but not none, is one window."""
        items = [words_of(t) for t in texts]
        ranks = {w: i + 1 for i, w in enumerate(sorted({w for item in items for w in item}))}
        owners: dict[tuple[int, ...], set[int]] = {}
        for i, item in enumerate(items):
            coded = [ranks[w] for w in item]
            for start in range(max(1, len(coded) - window_words + 1) if coded else 0):
                owners.setdefault(tuple(coded[start:start + window_words]), set()).add(i)
        windows = sorted(owners)
        keys, ends = (np.array([w + (fill,) * (window_words - len(w)) for w in windows], ">u4")
                      .reshape(-1, window_words) for fill in (0, 2**32 - 1))
        lengths = np.array([len(w) for w in windows], np.int64)
        return cls(window_words, int(lengths.min(initial=window_words)), ranks, _as_keys(keys), _as_keys(ends),
                   lengths, [[names[i] for i in owners[w]] for w in windows])

    def search(self, texts: list[str | None]) -> list[list]:
        """Word count, hit word ranges and matching items of each text."""
        docs = [words_of(t) for t in texts]
        sizes = np.array([len(d) for d in docs], np.int64)
        total = int(sizes.sum())
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])  # one gap after each text
        coded = np.fromiter(map(self.ranks.get, chain.from_iterable(chain(d, (b"",)) for d in docs), repeat(0)),
                            np.uint32, total + len(docs))
        spans: list[list] = [[] for _ in docs]
        items: list[set[str | None]] = [set() for _ in docs]
        gaps = np.flatnonzero(coded == 0)
        # Places followed by enough benchmark words to hold the shortest window.
        runs = np.diff(gaps, prepend=-1) - 1
        long = runs >= self.shortest
        places = np.concatenate([np.arange(g - r, g - self.shortest + 1) for g, r in zip(gaps[long], runs[long])]
                                or [np.zeros(0, np.int64)])
        if len(places):
            padded = np.append(coded, np.zeros(self.window_words, np.uint32)).astype(">u4")
            suffixes = _as_keys(np.lib.stride_tricks.sliding_window_view(padded, self.window_words)[places])
            order = np.argsort(suffixes, kind="stable")
            suffixes, places = suffixes[order], places[order]
            low = np.searchsorted(suffixes, self.keys, "left")
            high = np.searchsorted(suffixes, self.key_ends, "right")
            hit = np.zeros(len(coded) + 1, np.int64)
            for w in np.flatnonzero(high > low):
                found = places[low[w]:high[w]]
                np.add.at(hit, found, 1)
                np.add.at(hit, found + self.lengths[w], -1)
                for d in np.unique(np.searchsorted(starts, found, "right") - 1).tolist():
                    items[d].update(self.owners[w])
            edges = np.flatnonzero(np.diff((np.cumsum(hit) > 0).astype(np.int8), prepend=0, append=0))
            for first, end in edges.reshape(-1, 2).tolist():
                d = int(np.searchsorted(starts, first, "right")) - 1
                spans[d].append({"first": first - int(starts[d]), "last": end - 1 - int(starts[d])})
        return [sizes.tolist(), spans, [list(i) for i in items]]


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian integers as byte strings, which sort in the same order."""
    return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}").ravel()


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window_words: int = 10) -> DataFrame:
    """``keep`` columns and what each document shares with the benchmark.

    ``n_words``; ``spans``, the word ranges covered by any occurring window of
    ``window_words`` consecutive item words; ``items``, the ids (as strings) of
    the items with such windows.  Null texts have no words and match nothing.

    The benchmark is searched in blocks of at most about ``BLOCK_BYTES``, one
    pass over the texts for each, so its size sets the time and not the memory
    of a pass.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = docs.select(*keep, docs[text_col].alias("__body"))
    spans: list[str] = []
    items: list[str] = []
    for b in range(blocks):
        rows = (benchmark.where(F.pmod(F.xxhash64(item_text_col), F.lit(blocks)) == b)
                .select(F.col(item_col).cast("string"), item_text_col).collect())
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex.build([r[0] for r in rows], [r[1] for r in rows], window_words))
        more = ["__body"] if b < blocks - 1 else []
        found = map_texts(found.drop("n_words"), [*keep, *more, *spans, *items], "__body", FOUND,
                          lambda texts, index=index: index.value.search(texts))
        found = found.withColumnsRenamed({"spans": f"__spans_{b}", "items": f"__items_{b}"})
        spans.append(f"__spans_{b}")
        items.append(f"__items_{b}")
    return found.select(*keep, "n_words", F.flatten(F.array(*spans)).alias("spans"),
                        F.array_distinct(F.flatten(F.array(*items))).alias("items"))


def hit_words(spans: Column) -> Column:
    """How many words the ranges cover; ranges of several passes may overlap."""
    return F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))))


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Hit words and items of every document; the items as a digest of their sorted ids."""
    found = find_passages(docs, benchmark, [id_col])
    n_hit = hit_words(F.col("spans")).cast("long")
    return found.select(
        id_col, "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def run_contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents against the benchmark table."""
    return contamination_report(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
