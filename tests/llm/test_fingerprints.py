import hashlib

from pyspark.sql import functions as F

from tests.llm.corpus import ODD, frame, prose, rows
from tillhouse.llm.fingerprints import add, compare_edits, fingerprint, likeness, remove, to_hex


def test_order_does_not_matter_and_paragraphs_can_be_added_and_removed(spark):
    row = spark.createDataFrame([("a\nb\nc", "c\na\nb", "a\nc", "b")], "abc string, cab string, ac string, b string")
    prints = row.select(*[fingerprint(F.col(c)).alias(c) for c in row.columns])
    got = prints.select(
        to_hex(F.col("abc")) == to_hex(F.col("cab")), add(F.col("ac"), F.col("b")) == F.col("abc"),
        remove(F.col("abc"), F.col("b")) == F.col("ac"), F.col("ac") == F.col("b"),
        likeness(F.col("abc"), F.col("cab"))).first()
    assert tuple(got) == (True, True, True, False, 1.0)


def test_likeness_follows_the_share_of_common_paragraphs(spark):
    lines = [prose(i, 5).replace("\n", " ") + str(i) for i in range(60)]
    row = spark.createDataFrame([("\n".join(lines[:40]), "\n".join(lines[10:50]), "\n".join(lines[40:]))], "a string, b string, c string")
    near, far = row.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))),
                           likeness(fingerprint(F.col("a")), fingerprint(F.col("c")))).first()
    assert 0.5 < near < 0.95 and far < 0.4


def test_edits_take_from_the_next_document(spark):
    texts = [*ODD, *(prose(i, 40) for i in range(60))]
    got = {r.doc_id: r for r in compare_edits(frame(spark, rows(*texts)).repartition(4)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[6].fingerprint == got[7].fingerprint and got[7].near_next == 1.0
    assert compare_edits(frame(spark, [])).count() == 0
    alone = compare_edits(frame(spark, rows("abcd"))).first()
    assert alone.edited_sha256 == hashlib.sha256(b"abab").hexdigest()


def test_the_halves_hash_the_text_separately(spark):
    # The second half must not follow from the hash that the first half starts from.
    lanes = spark.createDataFrame([("a paragraph",)], "p string").select(fingerprint(F.col("p")).alias("f"), *[
        F.xxhash64(F.lit(seed), "p").bitwiseAND(F.lit(0x0001_0001_0001_0001)).alias(f"h{seed}") for seed in (1, 2)]).first()
    assert (lanes.f[1], lanes.f[17]) == (lanes.h1, lanes.h2)
