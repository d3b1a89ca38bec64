"""Group near copies: texts whose sets of word pairs are alike by a Jaccard similarity of 0.8 or more.

1. *Sets.*  Texts with equal sets count as one from here on.  A set's signature
   holds the lowest of its values under many hash functions.
2. *Forest.*  The signature is cut into slices, one for each tree, and each tree
   sorts all sets by their slice.  Sets with a long common prefix stand together
   and are candidates.  How long it must be depends on the region: where a prefix
   has too many sets, a longer one is asked for.
3. *Families.*  Candidates whose whole signatures agree well enough are joined
   (a short sketch of them shows it), nearest neighbours first; two that are already joined aren't compared.  Should
   a region be crowded even at the longest prefix, all its sets are joined.  A
   family holds all links of its members, and pairs that are no link as well.
4. *Links.*  Within a family, full sets decide.  Families that are too large for
   one task are cut into blocks, and all pairs of blocks are compared.

Only enough links to connect each group are written down, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tillhouse.llm.components import connected_components
from tillhouse.llm.texts import map_texts
from tillhouse.session import work_root

SIMILAR_PERCENT = 80
# 0.8 ** 4 of the slices of a just similar pair share the shortest prefix: one pair in 20 million meets in no tree.
TREES = 32
PREFIXES = (4, 5, 6)  # values that must agree, from open regions to crowded ones
REGION_SETS = 1000
# Sketches keep two bits of each value.  A just similar pair agrees in 163 of 192 values; this is five
# standard deviations less.
SKETCH_AGREES = 138
BLOCK_SETS, BLOCK_SHINGLES = 2000, 2**20

VALUES = TREES * PREFIXES[-1]
VALUE_BYTES = 2
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_RANDOM = np.random.default_rng(11)
FACTORS = _RANDOM.integers(0, 2**31, VALUES, np.uint32) * np.uint32(2) + np.uint32(1)
MASKS = _RANDOM.integers(0, 2**32, VALUES, np.uint32)
EQUAL_PAIRS = np.array([sum(not x >> shift & 3 for shift in (0, 2, 4, 6)) for x in range(256)], np.uint8)
FIRST_WORD, LONE_WORD = np.uint64(0x9E37_79B9_7F4A_7C15), np.uint64(0xC2B2_AE3D_27D4_EB4F)


class WordHashes(dict):
    """64-bit hashes of words, kept while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct pairs of neighbouring words; a lone word is its own shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    known = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(known) > 1:
        known = known[:-1] * FIRST_WORD + known[1:]
    else:
        known = known * LONE_WORD
    known = (known ^ (known >> np.uint64(32))) * FIRST_WORD
    return np.unique(known ^ (known >> np.uint64(29)))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``VALUES`` lowest hashes for each set; sets must not be empty."""
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), VALUES), np.uint16)
    for k in range(VALUES):
        lowest = np.minimum.reduceat((shingles ^ MASKS[k]) * FACTORS[k], starts)
        # The lowest value is small in a large set: spread it before it is cut short.
        out[:, k] = (lowest * np.uint32(0x85EB_CA6B)) >> np.uint32(16)
    return out


def summarise(texts: list[str | None]) -> list[list]:
    """Size of each text's set, a digest of it, its signature and a sketch of that: two bits of each value."""
    hashes = WordHashes()
    sets = [shingle_set(t, hashes) for t in texts]
    full = [s for s in sets if len(s)]
    values = signatures(full) if full else np.zeros((0, VALUES), np.uint16)
    low = (values & np.uint16(3)).astype(np.uint8)
    short = low[:, ::4] | low[:, 1::4] << 2 | low[:, 2::4] << 4 | low[:, 3::4] << 6
    columns: list[list] = [[len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]]
    for rows in (iter(values), iter(short)):
        columns.append([next(rows).tobytes() if len(s) else None for s in sets])
    return columns


def full_sets(texts: list[str | None]) -> list[bytes]:
    hashes = WordHashes()
    return [shingle_set(t, hashes).tobytes() for t in texts]


def map_groups(rows: DataFrame, key: str, order: list[str], fields: str,
               compare: Callable[[pa.Table], Iterator[tuple[int, int]] | list]) -> DataFrame:
    """Edges that ``compare`` finds among rows of one ``key``; whole keys arrive together, in order."""
    names = _parse_datatype_string(fields).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(table: pa.Table) -> pa.RecordBatch:
            found = np.array(compare(table), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=names)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if cut or (held and held[-1].column(key)[0].as_py() != keys[0]):
                done = [*held, batch.slice(0, cut)]
                yield edges(pa.Table.from_batches(done))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield edges(pa.Table.from_batches(held))

    return rows.repartition(key).sortWithinPartitions(key, *order).mapInArrow(run, fields)


class Joined:
    """Which rows are connected so far."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        """Connect pairs of rows; returns those that were needed."""
        used = []
        parent = self.root
        for a, b in zip(left.tolist(), right.tolist()):
            x, y = a, b
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            if x != y:
                parent[max(x, y)] = min(x, y)
                used.append((a, b))
        while used and (parent[parent] != parent).any():
            parent[:] = parent[parent]
        return used


def like_sketches(table: pa.Table) -> list[tuple[int, int]]:
    """Sets of one region to join, found among ever farther neighbours in sorted order."""
    region, node = table.column("region").to_numpy(), table.column("node").to_numpy()
    bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, VALUES // 4)
    joined, edges = Joined(len(node)), []
    left = np.arange(len(node))
    for distance in range(1, len(node)):
        left = left[left + distance < len(node)]
        left = left[region[left] == region[left + distance]]
        if not len(left):
            break
        apart = left[joined.root[left] != joined.root[left + distance]]
        for some in np.array_split(apart, 1 + len(apart) // 10_000):
            agree = EQUAL_PAIRS[bits[some] ^ bits[some + distance]].sum(axis=1) >= SKETCH_AGREES
            edges += joined.join(some[agree], some[agree] + distance)
    return [(node[a], node[b]) for a, b in edges]


def like_sets(table: pa.Table) -> list[tuple[int, int]]:
    """Links within each family or pair of its blocks, by the full sets."""
    block, node = table.column("block").to_numpy(), table.column("node").to_numpy()
    stored = table.column("shingles").to_pylist()
    edges = []
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])).tolist()
    for start, stop in zip(starts, [*starts[1:], len(block)]):
        if stop - start < 2:
            continue
        sets = [np.frombuffer(s, np.uint64) for s in stored[start:stop]]
        sizes = np.array([len(s) for s in sets])
        number = np.unique(np.concatenate(sets), return_inverse=True)[1]
        owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(number, kind="stable")]
        count = np.bincount(number)
        first = np.cumsum(count) - count
        joined, begin = Joined(len(sets)), 0
        for row, size in enumerate(sizes.tolist()):
            mine = number[begin:begin + size]
            begin += size
            # All sets that hold each of this set's shingles, one after the other.
            lengths = count[mine]
            places = np.arange(lengths.sum()) + np.repeat(first[mine] - np.cumsum(lengths) + lengths, lengths)
            common = np.bincount(owner[places], minlength=len(sets))[:row]
            linked = np.flatnonzero(100 * common >= SIMILAR_PERCENT * (size + sizes[:row] - common))
            linked = linked[joined.root[linked] != joined.root[row]]
            edges += [(node[start + a], node[start + b]) for a, b in joined.join(linked, np.full(len(linked), row))]
    return edges


def prefix_key(tree: Column, slice_: Column, values: int) -> Column:
    return F.xxhash64(tree, F.substring(slice_, 1, VALUE_BYTES * values))


def find_families(sets: DataFrame) -> DataFrame:
    """``node, root`` for every set that may have a link; linked sets have the same root.

    ``sets`` has a number (``node``), a ``signature`` and its ``sketch`` for each distinct set.
    """
    width = VALUE_BYTES * PREFIXES[-1]
    places = sets.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    slice_ = F.substring("signature", F.col("tree") * width + 1, F.lit(width))
    open_rows = places.select("node", F.array(*(prefix_key(F.col("tree"), slice_, p) for p in PREFIXES)).alias("keys"))
    edges = []
    for depth in range(len(PREFIXES)):
        keyed = open_rows.withColumn("region", F.col("keys")[depth])
        counts = keyed.groupBy("region").agg(
            F.count(F.lit(1)).alias("n"), F.min("node").alias("lowest")).where("n > 1").checkpoint()
        near = keyed.select("node", "region").join(counts.where(f"n <= {REGION_SETS}").select("region"), "region")
        edges.append(map_groups(near.join(sets.select("node", "sketch"), "node"), "region", ["sketch"],
                                "a long, b long", like_sketches))
        crowded = counts.where(f"n > {REGION_SETS}")
        if crowded.isEmpty():
            break
        open_rows = keyed.join(crowded.select("region"), "region", "left_semi").select("node", "keys")
        if depth == len(PREFIXES) - 1:
            edges.append(keyed.join(crowded, "region").select(F.col("lowest").alias("a"), F.col("node").alias("b")))
    found = edges[0]
    for more in edges[1:]:
        found = found.union(more)
    return connected_components(found)


def cut_families(families: DataFrame) -> DataFrame:
    """Add to each set the ``block`` of every comparison that it takes part in, one row for each.

    ``families`` has ``root``, ``node`` and ``n_shingles``.  A family that fits one
    task has a single block.  Otherwise each set is in one of several parts, and
    every two parts are compared.
    """
    sizes = families.groupBy("root").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("total"))
    parts = F.least("members", F.ceil(F.greatest(F.col("members") / BLOCK_SETS, F.col("total") / BLOCK_SHINGLES)))
    cut = families.join(sizes.select("root", parts.alias("parts")), "root").withColumn(
        "mine", F.pmod(F.xxhash64("node"), F.col("parts")))
    all_parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    others = F.filter(all_parts, lambda part: (F.col("parts") == 1) | (part != F.col("mine")))
    return cut.withColumn("other", F.explode(others)).select("node", F.xxhash64(
        "root", F.least("mine", "other"), F.greatest("mine", "other")).alias("block"))


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Links carry on from text to text; ``component_id`` is the lowest id of the
    group, and ``kept`` marks the row that has it.  A text without words has an
    empty set and stays alone.  Rows without an id can link but give a group no
    id, and are never kept.  Repeated rows give repeated results.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"),
                        F.col(text_col).alias("text"))
    found = map_texts(texts, ["id", "text_hash"], "text",
                      "n_shingles long, digest binary, signature binary, sketch binary", summarise).checkpoint()
    sets = (found.where("n_shingles > 0").groupBy("digest", "n_shingles", "signature", "sketch")
            .agg(F.min("id").alias("first"), F.min(F.struct("id", "text_hash")).alias("sample"))
            .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    families = find_families(sets).join(sets, "node").select(
        "root", "node", "n_shingles", F.col("sample.id").alias("sample_id"),
        F.col("sample.text_hash").alias("sample_hash")).checkpoint()
    full = texts.join(families, texts["id"].eqNullSafe(families["sample_id"])
                      & (texts["text_hash"] == families["sample_hash"])).select("node", "text").dropDuplicates(["node"])
    shingles = map_texts(full, ["node"], "text", "shingles binary", lambda some: [full_sets(some)]).checkpoint()
    links = map_groups(shingles.join(cut_families(families), "node"), "block", ["node"], "a long, b long", like_sets)

    groups = sets.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(lowest, "root").select("digest", "component_id")
    component = F.coalesce("component_id", "id")
    return found.select("id", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def run_group_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of all documents, by word pairs."""
    return group_similar(spark.read.parquet(f"{tables_dir}/documents.parquet"))
