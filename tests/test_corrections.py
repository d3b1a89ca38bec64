"""Taking a load out of the warehouse, and bringing rejected lines in."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillhouse.functions import parse_any_sale_time
from tillhouse.operators.reports import store_quarterly_sales
from tillhouse.plans import jobs
from tillhouse.plans.corrections import recover_rejected_sales, withdraw_load
from tillhouse.plans.incremental import incremental_load, pending_loads
from tillhouse.plans.revenue import revenue_changes
from tillhouse.plans.warehouse import Warehouse, load_lines
from tillhouse.session import new_run_dir

from .feeds import LINES, write_feeds
from .test_restarts import Stopped, content, stop_before_write

# Made-up lines of three weekly loads: load 2 brings an order alone, another one first (in a month
# that then has no other sale), changes a key of load 1 and is changed by load 3.
WEEKS = [
    (1, (100, "1/5/2019 9:05", 1, 1, 1)), (1, (100, "1/5/2019 9:05", 2, 1, 1)), (1, (107, "2/30/2019 9:05", 1, 1, 1)),
    (2, (100, "1/6/2019 9:05", 1, 7, 1)), (2, (100, "1/6/2019 9:05", 4, 2, 1)), (2, (200, "8/1/2019 10:00", 1, 1, 2)),
    (2, (201, "9/1/2019 10:00", 1, 1, 2)), (2, (201, "9/1/2019 10:00", 2, 1, 2)), (2, (202, "not a time", 1, 1, 2)),
    (3, (201, "10/2/2019 11:00", 1, 5, 2)), (3, (201, "10/2/2019 11:00", 3, 5, 2)), (3, (100, "1/5/2019 9:05", 4, 3, 1)),
]


def weekly(spark, f, m, without=None, track_revenue=False):
    wh = Warehouse.create(spark, new_run_dir(spark, "weekly-test"))
    lines = f.txn_lines if without is None else f.txn_lines.where(F.col("load_id") != without)
    incremental_load(wh, lines, m.products, m.customers, track_revenue=track_revenue)
    return wh


@pytest.fixture(scope="module")
def loaded(spark):
    tables = write_feeds(spark, [line for _, line in WEEKS], loads=[load for load, _ in WEEKS])
    f, m = jobs.feeds(spark, tables), jobs.masters_for(spark, tables)
    return f, m, weekly(spark, f, m, track_revenue=True)


def totals(wh):
    """Quarterly revenue as the fact gives it, as the changes add up, and as stored."""
    summed = revenue_changes(wh).groupBy("store_name", "year", "quarter").agg(
        F.sum("new_sales").alias("n"), F.sum("revenue_change").alias("r")).where("n > 0").drop("n")
    stored = wh.read("quarterly_revenue").drop("sales")
    return [sorted(map(tuple, rows.collect())) for rows in (store_quarterly_sales(wh), summed, stored)]


@pytest.mark.parametrize("load", [1, 2, 3])
def test_withdrawn_load_leaves_no_trace(spark, loaded, load):
    f, m, wh = loaded
    copy = wh.copy(new_run_dir(spark, "withdraw-test"))
    assert content(copy) == content(wh)
    withdraw_load(copy, load, f.txn_lines, m.products, m.customers)
    after = content(copy)
    assert after == content(weekly(spark, f, m, without=load))
    assert pending_loads(copy, f.txn_lines) == []
    fact, summed, stored = totals(copy)
    assert fact == summed == stored
    if load == 2:
        withdraw_load(copy, load, f.txn_lines, m.products, m.customers)
        withdraw_load(copy, 99, f.txn_lines, m.products, m.customers)
        assert content(copy) == after


@pytest.mark.parametrize("number", [1, 2])
def test_withdrawal_goes_on_after_a_stop(spark, loaded, number):
    f, m, wh = loaded
    copy = wh.copy(new_run_dir(spark, "withdraw-stop"))
    with pytest.MonkeyPatch.context() as patch:
        stop_before_write(patch, number)
        with pytest.raises(Stopped):
            withdraw_load(copy, 2, f.txn_lines, m.products, m.customers)
    again = Warehouse(spark, copy.root)
    withdraw_load(again, 2, f.txn_lines, m.products, m.customers)
    assert content(again) == content(weekly(spark, f, m, without=2))


def test_changes_of_each_load(loaded):
    _, _, wh = loaded
    got = sorted(tuple(r) for r in revenue_changes(wh).collect())
    assert got == [
        (1, "North", 2019, 1, 2, 0, D("110.50")),
        (2, "North", 2019, 1, 1, 1, D("143.00")),  # 6 more lamps, and two shelves
        (2, "North", 2019, 3, 3, 0, D("121.00")),
        (3, "North", 2019, 1, 0, 1, D("40.00")),
        (3, "North", 2019, 3, 0, 1, D("42.00")),
        (3, "South", 2019, 3, 1, 0, D("25.00"))]
    fact, summed, stored = totals(wh)
    assert fact == summed == stored


def test_stopped_load_counts_its_changes_once(spark, loaded):
    f, m, wh = loaded
    root = new_run_dir(spark, "revenue-stop")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "replace", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            incremental_load(Warehouse.create(spark, root), f.txn_lines, m.products, m.customers, 3, track_revenue=True)
    again = Warehouse(spark, root)
    incremental_load(again, f.txn_lines, m.products, m.customers, 3, track_revenue=True)
    assert sorted(revenue_changes(again).collect()) == sorted(revenue_changes(wh).collect())
    assert totals(again) == totals(wh)


def test_recovered_sales(spark):
    tables = write_feeds(spark, [*LINES, (100, "1/5/19 9:05", 1, 5, 1), (107, " 4/8/2019 10:00 ", 4, 1, 1),
                                 (109, "2019-5-05 10:00", 1, 1, 1), (110, "5/5/19 10:00:59", 2, 1000000, 1),
                                 (111, "5/5/19 10:00:59", 99, 1, 1)])
    m = jobs.masters_for(spark, tables)
    wh = Warehouse.create(spark, new_run_dir(spark, "recover-test"))
    load_lines(wh, jobs.feeds(spark, tables).txn_lines, m.products, m.customers)
    before = {r.time_id: r for r in wh.read("dim_time").collect()}
    fact = set(wh.fact().collect())
    with pytest.MonkeyPatch.context() as patch:
        stop_before_write(patch, 2)  # recorded, but not in the fact yet
        with pytest.raises(Stopped):
            recover_rejected_sales(wh, m.products, m.customers)
    added = recover_rejected_sales(Warehouse(spark, wh.root), m.products, m.customers).collect()
    # Of the five readable lines with order 107 and product 1, the first arrived counts.
    assert sorted((r.order_id, r.product_id, r.quantity, r.total_sale, r.sale_ts) for r in added) == [
        (107, 1, 1, D("10.50"), dt.datetime(2019, 4, 7, 9, 5)), (107, 4, 1, D("40.00"), dt.datetime(2019, 4, 8, 10, 0))]
    assert set(wh.fact().collect()) == fact | {tuple(r)[:8] for r in added}
    times = {r.time_id: r for r in wh.read("dim_time").collect()}
    assert times.pop(107).time_of_day == "09:05:00" and times == before
    left = {(r.order_id, r.transaction_date, r.reason) for r in wh.read("quarantine").where("order_id >= 107").collect()}
    assert left == {(107, "2/30/2019 9:05", "bad_date"), (107, "4/7/2019", "bad_date"), (108, "5/5/2019 10:00", "amount_overflow"),
                    (109, "2019-5-05 10:00", "bad_date"), (110, "5/5/19 10:00:59", "amount_overflow")}
    assert recover_rejected_sales(wh, m.products, m.customers).count() == 0
    assert set(wh.fact().collect()) == fact | {tuple(r)[:8] for r in added}


def test_other_forms_of_sale_time(spark):
    cases = {"4/7/2019 9:05": (2019, 4, 7, 9, 5), "4/7/19 9:05": (2019, 4, 7, 9, 5), " 04/07/2019 09:05:11 ": (2019, 4, 7, 9, 5, 11),
             "2019-04-07 09:05": (2019, 4, 7, 9, 5), "2019-04-07 9:05": None, "2019-04-31 09:05": None, "2/30/19 9:05": None,
             "4/7/019 9:05": None, "4/7/2019": None, "2019-04-07 09:05:11": None, "4/7/2019 9:05:60": None, "": None, None: None,
             "13/7/2019 9:05": None, "4-7-2019 9:05": None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_any_sale_time(F.col("t"))).collect()
    assert {r[0]: r[1] for r in rows} == {t: v and dt.datetime(*v) for t, v in cases.items()}
