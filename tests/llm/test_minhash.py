"""Groups of similar texts against a comparison of all pairs."""

import random

import pytest

from tillhouse.llm import minhash


def shingles(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}


def groups(rows):
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [shingles(r[1]) for r in rows]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    lowest = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            lowest[find(i)] = min(lowest.get(find(i), r[0]), r[0])
    out = []
    for i, r in enumerate(rows):
        component = lowest.get(find(i)) if sets[i] else r[0]
        out.append((r[0], len(sets[i]), component, r[0] is not None and r[0] == component))
    return sorted(out, key=str)


def result(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, digest string")
    return sorted((tuple(r) for r in minhash.group_similar(docs).collect()), key=str)


def near_copies(rng, families, size):
    """Texts made for this test: each family varies one text in more and more places."""
    texts = []
    for _ in range(families):
        words = [rng.choice("abcdefghijklmnop") + str(rng.randint(0, 60)) for _ in range(rng.choice([5, 12, 60, 200]))]
        for _ in range(size):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 12)):
                copy[rng.randrange(len(copy))] = str(rng.randint(0, 10**6))
            texts.append(" ".join(copy))
    return texts


ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "ONE"), (905, "one two"), (906, "two one"), (None, "one"),
       (None, "no id"), (907, "É x"), (908, "é x"), (905, "one two"), (903, "a different text of id 903")]


def test_equals_all_pairs(spark):
    rows = list(enumerate(near_copies(random.Random(1), 25, 8))) + ODD
    assert result(spark, rows) == groups(rows)


@pytest.mark.parametrize("limits", [{"REGION_SETS": 3}, {"BLOCK_SETS": 4}, {"BLOCK_SHINGLES": 200}])
def test_crowded_regions_and_large_families(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(minhash, name, value)
    rows = list(enumerate(near_copies(random.Random(2), 3, 40)))
    assert result(spark, rows) == groups(rows)


def test_many_equal_texts(spark):
    rows = [(i, "the same text again and again") for i in range(500)] + [(500 + i, f"text {i} of many") for i in range(50)]
    assert result(spark, rows) == groups(rows)


def test_empty_table(spark):
    assert result(spark, []) == []
