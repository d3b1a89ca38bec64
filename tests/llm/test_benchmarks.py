import hashlib
import random
import re

from tests.llm.corpus import ODD, frame, rows
from tillhouse.llm import benchmarks


def report_by_hand(texts, items):
    """Every window of every item compared with every place of every text."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    out = {}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for name, item in items:
            item = words(item)
            for s in range(max(1, len(item) - 9) if item else 0):
                window = item[s:s + 10]
                for p in range(len(w) - len(window) + 1):
                    if w[p:p + len(window)] == window:
                        hit.update(range(p, p + len(window)))
                        found.add(str(name))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[i] = (len(w), len(hit), len(found), digest, bool(hit))
    return out


def check(spark, texts, items):
    got = benchmarks.contamination_report(
        frame(spark, rows(*texts)).repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == report_by_hand(texts, items)


def test_equals_a_search_of_all_places(spark, monkeypatch):
    draw = random.Random(3)
    def text(n):
        return " ".join(draw.choice("ab Ab é7 c-d x y".split()) for _ in range(n))
    items = [(i, text(draw.randint(8, 25))) for i in range(30)] + [(10, "a b"), (11, ""), (12, None), (2, "é7, X!")]
    texts = [*ODD, *(text(60) for _ in range(40)), *(t for _, t in items)]
    check(spark, texts, items)
    monkeypatch.setattr(benchmarks, "BLOCK_BYTES", 300)  # several passes
    check(spark, texts, items)


def test_empty_tables(spark):
    check(spark, ["some text"], [])
    check(spark, [], [(1, "some text")])
