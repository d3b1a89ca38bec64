"""The filter report against a plain count over every document and order."""

import random
from itertools import permutations

from tillhouse.llm.filter_audit import FILTERS, failure_counts, order_report

DOCS = "doc_id long, text string, source string, part string, fails int"
LABELS = "doc_id long, quality int, toxic int"


def failed_filters(row, rows):
    text = row[1] or ""
    words = text.replace("\t", " ").replace("\n", " ").split()
    copies = [r for r in rows if (r[1] or "") == text and None not in (r[0], row[0]) and r[0] < row[0]]
    found = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words),
             "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
             "D": any(c in "#$%&*|" for c in text), "E": bool(copies)}
    return {name for name, failed in found.items() if failed}


def expected(rows, labels):
    good, toxic = {r[0] for r in labels if r[1] == 1}, {r[0] for r in labels if r[2] == 1}
    fails = [(r, failed_filters(r, rows)) for r in rows]
    out, removed_by = {}, {}
    for part in {r[2] or "" for r in rows}:
        mine = [(r, f) for r, f in fails if (r[2] or "") == part]
        for order in permutations(FILTERS):
            for step, name in enumerate(order):
                earlier = set(order[:step])
                here = [r for r, f in mine if name in f and not f & earlier]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(here)
                out[part, "".join(order), step + 1] = [
                    sum(not f & {*earlier, name} for _, f in mine), len(here),
                    sum(name in f and bool(f & earlier) for _, f in mine), sum(f == {name} for _, f in mine),
                    sum(r[0] in good for r in here), sum(r[0] in toxic for r in here)]
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def result(spark, rows, labels):
    # "part" and "fails" are columns of the input that clash with computed ones.
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], DOCS)
    got = order_report(failure_counts(docs, spark.createDataFrame(labels, LABELS))).collect()
    found = {tuple(r[:3]): tuple(r[3:]) for r in got}
    assert len(found) == len(got)
    return found


def test_equals_a_count_of_every_document(spark):
    random.seed(5)
    long_text = " ".join(f"word{i}" for i in range(230))
    texts = [None, "", " \t\n", "short", "SHORT TEXT", "a|b", long_text, long_text + " $", "same " * 240,
             long_text.replace("word1", "WORD1"), "same  " * 210, "é" * 3000]
    rows = [(i, random.choice(texts), random.choice(["s1", "s2", None, ""])) for i in range(90)]
    rows += [(None, long_text, "s1"), (None, long_text, "s1"), (3, "another text of id 3", "s2"), rows[5], rows[5]]
    labels = [(i, random.choice([0, 1, None]), random.choice([0, 1])) for i in range(0, 90, 2)]
    assert result(spark, rows, labels) == expected(rows, labels)


def test_one_text_on_most_rows(spark):
    rows = [(i, "copy", "s") for i in range(300)] + [(i, f"text {i}", "s") for i in range(300, 400)]
    assert result(spark, rows, []) == expected(rows, [])


def test_empty_table(spark):
    assert result(spark, [], []) == {}
