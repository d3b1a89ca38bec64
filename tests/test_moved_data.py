"""Loads, copies and corrections leave rows where they lie as far as they can."""

import uuid

from pyspark.sql import functions as F

from tests.feeds import write_feeds
from tillhouse.operators import dimensions
from tillhouse.operators.enrich import first_values, load_order
from tillhouse.plans import jobs
from tillhouse.plans.erasure import erase_customers
from tillhouse.session import SQL_SETTINGS, configure, new_run_dir


def test_lines_are_ordered_by_load_then_arrival_without_sorting(spark):
    far = 2**63 - 1
    places = [(-2**31 + 1, far), (1, None), (1, -far), (1, far), (2, -far), (2**31 - 1, 0)]
    rows = [("all", load, seq, n) for n, (load, seq) in enumerate(places)]
    lines = spark.createDataFrame(rows, "k string, load_id int, ingest_seq bigint, n int")
    ordered = lines.orderBy(load_order(F.col("load_id")))
    assert [r.n for r in ordered.where("ingest_seq IS NOT NULL").collect()] == [0, 2, 3, 4, 5]
    first = first_values(lines, ["k"], ["n"], load_order(-F.col("load_id")))
    assert first.first().n == 5
    assert "SortAggregate" not in first._jdf.queryExecution().executedPlan().toString()


def test_copied_and_erased_facts_are_not_dealt_out_anew(spark, small_dir, monkeypatch):
    wh = jobs.warehouse_for(spark, small_dir)
    dealt, frame = [], type(spark.range(1))
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda self, name, *rest: dealt.append(name) or hint(self, name, *rest))
    copy = wh.copy(new_run_dir(spark, f"copy-{uuid.uuid4().hex[:6]}"))
    erase_customers(copy, spark.createDataFrame([(1_000_007,)], "customer_id bigint"), new_run_dir(spark, "erased"))
    assert not dealt
    assert copy.fact().exceptAll(wh.fact()).isEmpty() and copy.fact().count() == wh.fact().count()


def test_masters_of_medium_size_are_sent_to_the_lines_unless_set_otherwise(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    session = spark.newSession()
    assert configure(session).conf.get(name) == SQL_SETTINGS[name]
    session.conf.set(name, "-1")
    assert configure(session).conf.get(name) == "-1"


def test_a_first_load_compares_no_keys_and_keeps_time_texts_of_rejects_only(spark, monkeypatch):
    compared, kept, frame = [], [], type(spark.range(1))
    insert, persist = dimensions.insert_if_absent, frame.persist
    monkeypatch.setattr(dimensions, "insert_if_absent", lambda *a: compared.append(a[2]) or insert(*a))

    def keep(self, *level):
        if "reason" in self.columns:
            kept.extend(self.where("transaction_date IS NOT NULL").select("status").distinct().collect())
        return persist(self, *level)

    monkeypatch.setattr(frame, "persist", keep)
    folder = write_feeds(spark)
    wh, _ = jobs.build(spark, folder)
    assert not compared and [r.status for r in kept] == ["rejected"]
    assert {r.transaction_date for r in wh.read("quarantine").collect()} >= {"2/30/2019 9:05", "6/30/2019 12:00"}


def test_lines_kept_between_steps_are_not_compressed_unless_set_otherwise(spark):
    name = "spark.sql.inMemoryColumnarStorage.compressed"
    session = spark.newSession()
    assert configure(session).conf.get(name) == "false"
    session.conf.set(name, "true")
    assert configure(session).conf.get(name) == "true"
