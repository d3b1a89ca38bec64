import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ODD, frame, prose, rows
from tillhouse.llm import passages
from tillhouse.llm.passages import LENGTH, remove_repeated
from tillhouse.llm.suffixes import common_prefixes, suffix_array


def test_suffix_array_equals_sorting():
    draw = random.Random(1)
    for _ in range(1500):
        s = [draw.randint(0, draw.choice([1, 2, 6])) for _ in range(draw.randint(0, 16))]
        order = suffix_array(s)
        assert order == sorted(range(len(s)), key=lambda i: s[i:])
        for k, length in enumerate(common_prefixes(s, order)[1:], 1):
            a, b = s[order[k - 1]:], s[order[k]:]
            assert a[:length] == b[:length] and a[length:length + 1] != b[length:length + 1]


def left_by_hand(texts: list[str | None]) -> dict[int, tuple]:
    """Every string of the length counted in one table."""
    data = [(t or "").encode() for t in texts]
    starts: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - LENGTH + 1):
            starts[d[i:i + LENGTH]] = starts.get(d[i:i + LENGTH], 0) + 1
    out = {}
    for n, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if starts[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[n] = (hashlib.sha256(kept).hexdigest(), sum(gone), spans)
    return out


@pytest.mark.parametrize("most_places", [passages.MOST_PLACES, 3])
def test_removes_exactly_the_repeated_strings(spark, monkeypatch, most_places):
    monkeypatch.setattr(passages, "MOST_PLACES", most_places)
    draw = random.Random(5)
    shared = [prose(s, draw.randint(60, 200)) for s in range(12)]
    texts: list[str | None] = [*ODD, "ä" * 300, "x" * 900, shared[0] * 3]
    for i in range(60):  # passages cut, joined and edited at random places
        parts = []
        for _ in range(draw.randint(1, 3)):
            part = draw.choice(shared)
            cut = draw.randint(0, len(part) // 3)
            parts += [prose(1000 + i, draw.randint(0, 40)), part[cut:len(part) - draw.randint(0, 80)]]
        text = list("".join(parts))
        for _ in range(draw.randint(0, 3)):
            text[draw.randrange(len(text))] = "é"
        texts.append("".join(text))
    texts += texts[-3:]
    got = remove_repeated(frame(spark, rows(*texts)).repartition(5))
    assert {r.doc_id: (hashlib.sha256(r.kept).hexdigest(), r.n_removed, r.n_spans) for r in got.collect()} == left_by_hand(texts)


def test_repeated_ids_and_empty_tables(spark):
    long = prose(1, 200)
    one, two = rows(long, prose(2, 200))
    got = remove_repeated(frame(spark, [one, one, (0, *two[1:]), (None, *two[1:])]))
    assert all(r.n_removed and not r.kept for r in got.collect())
    assert remove_repeated(frame(spark, [])).count() == 0


def test_a_very_common_passage_is_no_single_group(spark, monkeypatch):
    monkeypatch.setattr(passages, "MOST_PLACES", 20)
    common = prose(1, 130)
    texts = [f"{prose(100 + i, 60)}{common}{prose(900 + i, 60)}" for i in range(100)]
    docs = frame(spark, rows(*texts)).select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    sizes = passages.cut_parts(docs, passages.shared_cores(docs)).groupBy("key").count()
    assert all(r["count"] <= 20 for r in sizes.collect())
    got = remove_repeated(frame(spark, rows(*texts)))
    assert {r.doc_id: (hashlib.sha256(r.kept).hexdigest(), r.n_removed, r.n_spans) for r in got.collect()} == left_by_hand(texts)
