"""Runs against a search over all starts and periods."""

import random
from fractions import Fraction

from tillhouse.llm.periodic_runs import collapse_runs, find_runs, run_digests


def slow_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_equals_slow_search():
    rng = random.Random(3)
    documents = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 300, list("abababab"), list("abcabcabcab")]
    for _ in range(400):
        words = []
        while len(words) < rng.randint(0, 60):
            phrase = [rng.choice("abc") for _ in range(rng.randint(1, 5))]
            words += phrase * rng.choice([1, 1, 2, 4, 5]) + phrase[:rng.randint(0, len(phrase))]
        documents.append(words)
    expected = [slow_runs(d) for d in documents]
    assert sum(map(len, expected)) > 200
    assert find_runs(documents) == expected
    # Alone or among others, a document has the same runs.
    assert [find_runs([d])[0] for d in documents[:60]] == expected[:60]


def test_long_document_with_long_period():
    rng = random.Random(4)
    phrase = [str(rng.random()) for _ in range(3000)]
    words = ["x"] + phrase * 5 + phrase[:70] + ["y"] + ["z"] * 20_000
    assert find_runs([words]) == [[(1, 15_070, 3000), (15_072, 20_000, 1)]]


def test_texts_and_odd_rows(spark):
    rows = [(1, "go on  on on\ton on on stop", 5), (2, None, 5), (3, "", 5), (4, " \n", 5), (None, "no run here", 5),
            (1, "go on  on on\ton on on stop", 5), (5, "a b a b a b a b c c c c c c", 5), (6, "é x " * 7, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [r.asDict(recursive=True) for r in collapse_runs(docs, ["doc_id", "runs"]).collect()]
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    assert [r["collapsed"] for r in found] == ["go on stop", "", "", "", "no run here", "go on stop", "a b c", "é x"]
    assert found[0]["strongest"] == {"start": 1, "length": 6, "period": 1}
    assert found[1]["runs"] == [] and found[1]["strongest"] is None
    # Six single words beat four pairs by their number of periods.
    assert found[6]["strongest"] == {"start": 8, "length": 6, "period": 1}
    digests = run_digests(collapse_runs(docs, ["doc_id"]), ["doc_id"]).collect()
    assert [r.n_runs for r in digests] == [1, 0, 0, 0, 0, 1, 2, 1]
    assert digests[0].exponent_milli == Fraction(6000, 1) and digests[1].exponent_milli is None
    assert all(r.runs_sha256 and r.collapsed_sha256 for r in digests)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).collect() == []
