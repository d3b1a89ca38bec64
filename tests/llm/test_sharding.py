from tests.llm.corpus import ODD, frame, rows
from tillhouse.llm.sharding import shard_documents


def test_slots_have_no_gaps_and_growth_moves_rows_only_to_the_new_shard(spark):
    docs = frame(spark, [(i, f"text {i}", None, None, 0, 0.0, 0, 0) for i in range(2000)]).repartition(5)
    placed = shard_documents(docs, 7).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 7)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(200 < len(s) < 380 for s in slots.values())
    assert 150 < sum(r.grown_shard == 7 for r in placed) < 350


def test_odd_rows_and_empty_tables(spark):
    placed = {r.doc_id: r for r in shard_documents(frame(spark, rows(*ODD)), 3).collect()}
    assert len(placed) == len(ODD)
    assert placed[0].size == placed[1].size == 1 and placed[0].text_crc32 == 0
    assert placed[5].size == len(ODD[5].encode()) + 1
    again = rows("x")[0]
    twice = shard_documents(frame(spark, [again, again, (None, *again[1:])]), 1).collect()
    assert sorted(r.slot for r in twice) == [0, 1, 2]
    assert shard_documents(frame(spark, []), 3).count() == 0
