"""Find and remove passages that occur more than once in a corpus.

Every byte goes that is covered by a string of ``LENGTH`` bytes which also
starts anywhere else.  The work is cut so that no task sees the whole corpus:

1. Marks.  Each string of that length contains a *core*: its k-gram of lowest
   hash.  Equal strings have equal cores at equal places, so only documents with
   a common core can share a string.
2. Surroundings.  All strings with a given core lie within a fixed distance of
   it.  Where the whole surroundings recur, all of them are repeated.
3. Suffix array.  For the other places around a common core, the text on both
   sides becomes a sequence of short blocks.  A suffix array over the sequences
   shows which places share enough blocks to hold a common string, and those are
   compared byte by byte for where it starts and ends.
4. Spans.  A core with very many places would be too much for one suffix array.
   There the strings are taken in spans of neighbouring starts, and hashes that
   Spark counts show which spans recur as a whole.  The strings of the others
   are counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.suffixes import common_prefixes, suffix_array
from tillhouse.llm.texts import map_texts
from tillhouse.session import work_root

LENGTH = 400  # bytes of a repeated string
CORE = 128
REACH = LENGTH - CORE  # furthest that a string extends from its core, on either side
SIDE = REACH // 2
BLOCK = 17  # bytes of a symbol; eight of them make a side
BLOCKS = SIDE // BLOCK
MOST_PLACES = 1000  # of one core, for a suffix array
SPAN = 21  # string starts in a span; a whole number of spans lies around a core

BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
BASE = np.uint64(0x9E37_79B9_7F4A_7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one-to-one."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58_476D_1CE4_E5B9)
    return x ^ (x >> np.uint64(29))


class RangeHashes:
    """Hashes of any byte range of a text, equal for equal bytes."""

    def __init__(self, data: bytes) -> None:
        n = len(data)
        down = np.cumprod(np.full(n, UNBASE))
        self.up = np.cumprod(np.full(n + 1, BASE))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_CODES[np.frombuffer(data, np.uint8)] * down, out=self.sums[1:])

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self.sums[last] - self.sums[first]) * self.up[first] + (last - first).astype(np.uint64))


def core_places(hashes: RangeHashes, size: int) -> np.ndarray:
    """Where the cores of all strings of a text start: for each string its lowest k-gram, the leftmost on a tie."""
    width = REACH + 1
    places = np.arange(size - CORE + 1)
    ranked = (hashes.of(places, places + CORE) >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    padded = np.append(ranked, np.full(-len(ranked) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    to_right = np.minimum.accumulate(padded, axis=1).ravel()
    to_left = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    strings = len(ranked) - width + 1
    lowest = np.minimum(to_left[:strings], to_right[width - 1:width - 1 + strings]) & np.uint64(2**32 - 1)
    return lowest[np.append(True, lowest[1:] != lowest[:-1])].astype(np.int64)


def find_marks(texts: list[str | None]) -> list[pa.Array]:
    """For each text a list of its cores: place, hash, and hash of the surroundings."""
    offsets, columns = [0], ([], [], [])
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if len(data) >= LENGTH:
            hashes = RangeHashes(data)
            at = core_places(hashes, len(data))
            first, last = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, len(data))
            around = mix(hashes.of(first, last) + (at - first).astype(np.uint64))
            for column, values in zip(columns, (at, hashes.of(at, at + CORE), around)):
                column.append(values)
            offsets.append(offsets[-1] + len(at))
        else:
            offsets.append(offsets[-1])
    at, core, around = (np.concatenate(c) if c else np.zeros(0, np.uint64) for c in columns)
    marks = pa.StructArray.from_arrays(
        [pa.array(at.astype(np.int32)), pa.array(core.view(np.int64)), pa.array(around.view(np.int64))],
        names=["at", "core", "around"])
    return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), marks)]


def cut_sides(texts: list[str | None], places: list[list[int]], cores: list[list[int]]) -> list[list]:
    """The text around each wanted core, in two parts.

    A string reaches at least ``SIDE`` bytes to the right of its core or to the
    left.  Each part joins the core and one such side under one key, which splits
    very common cores, and keeps ``SIDE`` bytes before and after that.
    """
    out = []
    for text, ats, names in zip(texts, places, cores):
        data = (text or "").encode("utf-8", "surrogatepass")
        parts = []
        for at, core in zip(ats, names):
            for start in (at, at - SIDE):
                end = start + CORE + SIDE
                if start < 0 or end > len(data):
                    continue
                key = hashlib.blake2b(data[start:end], digest_size=8, key=b"R" if start == at else b"L").digest()
                parts.append({"key": int.from_bytes(key, "little", signed=True) ^ core, "start": start,
                              "before": data[max(0, start - SIDE):start], "after": data[end:end + SIDE]})
        out.append(parts)
    return [out]


def sharing_rows(keys: np.ndarray, before: list[bytes], after: list[bytes]) -> np.ndarray:
    """Rows that may share a string: their suffixes agree in as many blocks as a string must hold.

    Each row is the sequence of blocks before the key (nearest last), the key and
    the blocks after it.  A common string covers the key and seven whole blocks.
    """
    names: dict[object, int] = {}
    symbols: list[int] = []
    for key, left, right in zip(keys.tolist(), before, after):
        blocks = [left[max(0, len(left) - BLOCK * (k + 1)):len(left) - BLOCK * k] for k in range(BLOCKS - 1, -1, -1)
                  if len(left) > BLOCK * k]
        blocks = [b""] * (BLOCKS - len(blocks)) + blocks
        for block in (*blocks, key, *(right[k:k + BLOCK] for k in range(0, SIDE, BLOCK))):
            symbols.append(names.setdefault(block, len(names)))
        symbols.append(-1)
    width = 2 * BLOCKS + 2
    for row in range(len(before)):  # an end of its own for each row
        symbols[row * width + width - 1] = len(names) + row
    order = suffix_array(symbols)
    shared = np.array(common_prefixes(symbols, order))
    starts = np.array(order)
    close = (shared >= BLOCKS) & (starts % width <= BLOCKS)
    hit = np.zeros(len(before), bool)
    hit[starts[close] // width] = True
    hit[starts[np.flatnonzero(close) - 1] // width] = True
    return np.flatnonzero(hit)


def common_strings(keys: np.ndarray, before: list[bytes], after: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The least and most bytes before the key at which a repeated string starts; -1 where none does."""
    n = len(keys)

    def running(parts: list[bytes], backwards: bool) -> np.ndarray:
        rows = np.frombuffer(b"".join((p[::-1] if backwards else p).ljust(SIDE, b"\0") for p in parts), np.uint8)
        sums = np.zeros((n, SIDE + 1), np.uint64)
        np.cumsum(BYTE_CODES[rows.reshape(n, SIDE)] * np.cumprod(np.full(SIDE, BASE)), axis=1, out=sums[:, 1:])
        return sums

    taken = np.arange(SIDE + 1)
    strings = mix(mix(running(before, True) + keys.view(np.uint64)[:, None]) + running(after, False)[:, ::-1]
                  + taken.astype(np.uint64) * UNBASE)
    whole = ((taken <= np.array([len(b) for b in before])[:, None])
             & (SIDE - taken <= np.array([len(a) for a in after])[:, None]))
    _, which, counts = np.unique(strings[whole], return_inverse=True, return_counts=True)
    repeated = np.zeros((n, SIDE + 1), bool)
    repeated[whole] = counts[which] > 1
    any_row = repeated.any(axis=1)
    return (np.where(any_row, repeated.argmax(axis=1), -1),
            np.where(any_row, SIDE - repeated[:, ::-1].argmax(axis=1), -1))


def match_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges from parts sorted by key; parts of one key are looked at together."""
    held: pa.Table | None = None

    def matched(rows: pa.Table) -> pa.RecordBatch:
        keys = rows.column("key").to_numpy()
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        rows = rows.take(np.flatnonzero(counts[which] > 1))
        if rows.num_rows:
            before, after = rows.column("before").to_pylist(), rows.column("after").to_pylist()
            some = sharing_rows(rows.column("key").to_numpy(), before, after)
            rows = rows.take(some)
            before, after = [before[i] for i in some], [after[i] for i in some]
        start = rows.column("start").to_numpy().astype(np.int64)
        if rows.num_rows:
            least, most = common_strings(rows.column("key").to_numpy(), before, after)
        else:
            least = most = np.zeros(0, np.int64)
        found = pa.table({"id": rows.column("id"), "text_hash": rows.column("text_hash"),
                          "first": (start - most).astype(np.int32), "last": (start - least + LENGTH).astype(np.int32)})
        return found.filter(pa.array(most >= 0)).combine_chunks()

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        keys = rows.column("key").to_numpy()
        open_from = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
        held = rows.slice(open_from)
        if open_from:
            yield from matched(rows.slice(0, open_from)).to_batches()
    if held is not None:
        yield from matched(held).to_batches()


def cut_surroundings(texts: list[str | None], places: list[list[int]], cores: list[list[int]]) -> list[list]:
    """All bytes that a string with the core can have, for each wanted core; ``lead`` of them come before it."""
    out = []
    for text, ats, names in zip(texts, places, cores):
        data = (text or "").encode("utf-8", "surrogatepass")
        out.append([{"at": at, "core": core, "lead": min(at, REACH), "near_text": data[max(0, at - REACH):at + LENGTH]}
                    for at, core in zip(ats, names)])
    return [out]


def hash_spans(starts: int, width: int, texts: list[bytes], leads: list[int], cores: list[list[int]],
               nears: list[list[int]]) -> list[list]:
    """Cut runs of ``starts`` string starts into spans of ``width``, and hash them.

    A run ends ``near`` bytes before its core.  The new ``core`` of a span is the
    hash of what all its strings have in common, and ``around`` that of all their
    bytes.  Both depend on the old core, so no string counts twice at one place.
    """
    out = []
    steps = np.arange(0, starts, width)
    for data, lead, core, near in zip(texts, leads, cores, nears):
        hashes = RangeHashes(data)
        core = np.repeat(np.array(core, np.int64), len(steps))
        near = (np.array(near, np.int64)[:, None] + steps).ravel()
        first, last = lead - near - width + 1, lead - near  # where the strings of a span start
        inside = (last >= 0) & (first + LENGTH <= len(data))
        core, near, first, last = (x[inside] for x in (core, near, first, last))
        label = mix(core.view(np.uint64) + near.astype(np.uint64) * UNBASE)
        common = mix(hashes.of(last, first + LENGTH) + label)
        begin, end = np.maximum(first, 0), np.minimum(last + LENGTH, len(data))
        around = mix(hashes.of(begin, end) + (begin - first).astype(np.uint64))
        out.append([{"near": n, "core": c, "around": r} for n, c, r in zip(
            near.tolist(), common.view(np.int64).tolist(), around.view(np.int64).tolist())])
    return [out]


def count_kinds(found: DataFrame) -> DataFrame:
    """Add to each place the ``copies`` of its surroundings, and the ``kinds`` and ``places`` of its core.

    ``pick`` is the ``row_hash`` of the place that stands for all with the same surroundings.
    Counts are written before they are joined: Spark can then split the join of a
    core that very many places have.
    """
    around = found.groupBy("core", "around").agg(
        F.count(F.lit(1)).alias("copies"), F.min("row_hash").alias("pick")).checkpoint()
    kinds = around.groupBy("core").agg(
        F.count(F.lit(1)).alias("kinds"), F.sum("copies").alias("places")).checkpoint()
    return found.join(around, ["core", "around"]).join(kinds, "core")


def shared_cores(texts: DataFrame) -> DataFrame:
    """The places of all cores that occur more than once, with their counts."""
    marks = map_texts(texts, ["id", "text_hash"], "text",
                      "marks array<struct<at:int,core:long,around:long>>", find_marks)
    marks = marks.select("id", "text_hash", F.inline("marks"))
    cores = marks.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core").checkpoint()
    return count_kinds(marks.join(cores, "core", "left_semi").withColumn(
        "row_hash", F.xxhash64("id", "text_hash", "at")).checkpoint())


def _cut_at(texts: DataFrame, wanted: DataFrame, fields: str, cut: Callable[..., list]) -> DataFrame:
    """What ``cut`` makes of each text with wanted places, one row for each struct of ``fields``."""
    lists = wanted.groupBy("id", "text_hash").agg(F.collect_set(F.struct("at", "core")).alias("wanted"))
    placed = _with_texts(texts, lists, "inner").select(
        "*", F.col("wanted.at").alias("at"), F.col("wanted.core").alias("core"))
    found = map_texts(placed, ["id", "text_hash"], "text", f"parts array<struct<{fields}>>", cut, also=("at", "core"))
    return found.select("id", "text_hash", F.inline("parts"))


def cut_parts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The text around the cores that a suffix array can take: at most ``MOST_PLACES`` rows have one key."""
    wanted = known.where(f"kinds > 1 AND row_hash = pick AND places <= {MOST_PLACES}")
    return _cut_at(texts, wanted, "key:long,start:int,before:binary,after:binary", cut_sides)


def common_core_ranges(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Repeated ranges around cores of any number of places, found by counting hashes."""
    nearby = _cut_at(texts, wanted, "at:int,core:long,lead:int,near_text:binary", cut_surroundings).withColumn(
        "place", F.xxhash64("id", "text_hash", "at")).checkpoint()
    runs = nearby.withColumn("cores", F.array("core")).withColumn("nears", F.array(F.lit(0)))
    ranges = []
    for starts, width in ((REACH + 1, SPAN), (SPAN, 1)):
        hashed = map_texts(runs, ["id", "text_hash", "at", "place"], "near_text",
                           "spans array<struct<near:int,core:long,around:long>>",
                           partial(hash_spans, starts, width), also=("lead", "cores", "nears"))
        known = count_kinds(hashed.select("id", "text_hash", "at", "place", F.inline("spans")).withColumn(
            "row_hash", F.xxhash64("place", "near")).checkpoint())
        last = F.col("at") - F.col("near")
        ranges.append(known.where("copies > 1").select(
            "id", "text_hash", (last - (width - 1)).alias("first"), (last + LENGTH).alias("last")))
        open_runs = known.where("kinds > 1 AND row_hash = pick").groupBy("place").agg(
            F.collect_set(F.struct("core", "near")).alias("open"))
        runs = nearby.join(open_runs, "place").select(
            nearby["*"], F.col("open.core").alias("cores"), F.col("open.near").alias("nears"))
    return ranges[0].union(ranges[1])


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Byte ranges ``first`` to ``last`` (exclusive) of repeated strings; they may overlap.

    ``texts`` has columns ``id``, ``text_hash`` (together they tell texts apart) and ``text``.
    """
    known = shared_cores(texts)
    whole = known.where("copies > 1").select(
        "id", "text_hash", (F.col("at") - REACH).alias("first"), (F.col("at") + LENGTH).alias("last"))
    id_type = texts.schema["id"].dataType.simpleString()
    matched = cut_parts(texts, known).repartition("key").sortWithinPartitions("key").mapInArrow(
        match_parts, f"id {id_type}, text_hash long, first int, last int")
    common = known.where(f"kinds > 1 AND row_hash = pick AND places > {MOST_PLACES}")
    if common.isEmpty():
        return whole.union(matched)
    return whole.union(matched).union(common_core_ranges(texts, common))


def _with_texts(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"id": "__id", "text_hash": "__hash"})
    return texts.join(found, texts["id"].eqNullSafe(found["__id"]) & (texts["text_hash"] == found["__hash"]), how)


def cut_out(texts: list[str | None], firsts: list[list[int] | None], lasts: list[list[int] | None]) -> list[list]:
    """The bytes left of each text, how many went, and in how many runs."""
    kept, removed, runs = [], [], []
    for text, first, last in zip(texts, firsts, lasts):
        data = (text or "").encode("utf-8", "surrogatepass")
        pieces, at, n_runs, end = [], 0, 0, -1
        for start, stop in sorted(zip(first or (), last or ())):
            start, stop = max(0, start), min(stop, len(data))
            if start > end:
                pieces.append(data[at:start])
                n_runs += 1
            end = at = max(end, stop)
        pieces.append(data[at:])
        kept.append(b"".join(pieces))
        removed.append(len(data) - len(kept[-1]))
        runs.append(n_runs)
    return [kept, removed, runs]


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``kept`` (remaining UTF-8 bytes), ``n_removed`` and ``n_spans`` of every row.

    A null text counts as empty.  Rows that repeat, with the same id or another,
    lose everything once they are long enough.  Other columns are ignored.
    """
    work_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    ranges = repeated_ranges(texts).groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges"))
    joined = _with_texts(texts, ranges, "left").select(
        F.col("id").alias(id_col), "text", F.col("ranges.first").alias("first"), F.col("ranges.last").alias("last"))
    return map_texts(joined, [id_col], "text", "kept binary, n_removed long, n_spans long", cut_out, ("first", "last"))


def run_remove_repeated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages leave of all documents."""
    left = remove_repeated(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
