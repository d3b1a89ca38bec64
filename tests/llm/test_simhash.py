import random

import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import ODD, frame, prose, rows
from tillhouse.llm.components import connected_components
from tillhouse.llm.simhash import group_near_copies, link_fingerprints, simhash


def test_bits_are_majorities_of_shingle_hashes():
    for text in [*ODD, prose(1, 700), "One TWO three\x0bfour"]:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        words = (text or "").encode().lower().split() if (text or "").isascii() else [w.encode() for w in words]
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash(text) % 2**64 == expected


def roots_by_hand(bits: list[int]) -> dict[int, int]:
    """Every pair compared, groups merged one by one."""
    root = {b: b for b in bits}
    for a in bits:
        for b in bits:
            if a != b and ((a ^ b) % 2**64).bit_count() <= 2 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


def test_links_connect_exactly_the_close_fingerprints(spark):
    draw = random.Random(4)
    bits = set()
    for _ in range(25):  # chains whose steps differ by one to four bits
        b = draw.getrandbits(64)
        for _ in range(8):
            bits.add(b - 2**64 if b >= 2**63 else b)
            for _ in range(draw.choice([1, 2, 2, 3, 4])):
                b ^= 1 << draw.randrange(64)
    expected = roots_by_hand(sorted(bits))
    links = link_fingerprints(spark.createDataFrame([(b,) for b in bits], "bits long"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert {b: got.get(b, b) for b in bits} == expected


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 301), (301, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 300: 300, 301: 300}


def test_groups_of_documents(spark):
    long = prose(9, 900)
    got = {r.doc_id: r for r in group_near_copies(frame(spark, rows(*ODD, long, long + " end", prose(10, 900)))).collect()}
    assert got[0].fingerprint == "0" * 16
    assert [got[i].component_id for i in (0, 1, 2)] == [0, 0, 0]
    assert got[7].component_id == 6
    assert got[10].component_id == 9 and got[11].component_id == 11
    assert group_near_copies(frame(spark, [])).count() == 0
    assert group_near_copies(frame(spark, rows("a b c") * 2)).agg(F.count("*"), F.max("component_id")).first() == (2, 0)
