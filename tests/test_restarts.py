"""A load that stops anywhere goes on in a new session object and loses nothing."""

import csv
import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from tillhouse import schemas
from tillhouse.plans import jobs
from tillhouse.plans.incremental import incremental_load
from tillhouse.plans.warehouse import Warehouse, load_lines
from tillhouse.session import new_run_dir
from tillhouse.sources.staging import FeedRefused

from .feeds import CUSTOMERS, LINES, PRODUCTS, write_feeds

LOADS = [1] * 3 + [2] * 7 + [3] * (len(LINES) - 10)


class Stopped(Exception):
    pass


def stop_before_write(monkeypatch, number: int):
    """Make the warehouse fail before its n-th write."""
    left = [number]

    def counted(write):
        def run(self, *args, **kwargs):
            left[0] -= 1
            if left[0] < 0:
                raise Stopped
            return write(self, *args, **kwargs)
        return run

    monkeypatch.setattr(Warehouse, "append", counted(Warehouse.append))
    monkeypatch.setattr(Warehouse, "write_fact", counted(Warehouse.write_fact))


def content(wh) -> dict:
    tables = ("fact_sales", "dim_product", "dim_customer", "dim_supplier", "dim_store", "dim_time", "quarantine")
    return {t: sorted(map(repr, wh.read(t).collect())) for t in tables}


@pytest.fixture(scope="module")
def loads(spark):
    tables = write_feeds(spark, loads=LOADS)
    f, m = jobs.feeds(spark, tables), jobs.masters_for(spark, tables)
    wh = Warehouse.create(spark, new_run_dir(spark, "unbroken"))
    incremental_load(wh, f.txn_lines, m.products, m.customers)
    return f.txn_lines, m, content(wh)


@pytest.mark.parametrize("number", [0, 5, 6, 7, 8])
def test_incremental_load_goes_on_after_a_stop(spark, loads, number):
    lines, m, unbroken = loads
    root = new_run_dir(spark, f"stopped-{number}")
    with pytest.MonkeyPatch.context() as patch:
        stop_before_write(patch, number)
        with pytest.raises(Stopped):
            incremental_load(Warehouse.create(spark, root), lines, m.products, m.customers)
    incremental_load(Warehouse(spark, root), lines, m.products, m.customers)
    assert content(Warehouse(spark, root)) == unbroken


def test_readers_keep_the_fact_they_opened(spark, loads):
    lines, m, _ = loads
    wh = Warehouse.create(spark, new_run_dir(spark, "readers"))
    load_lines(wh, lines.where("load_id < 3"), m.products, m.customers)
    opened = wh.fact()
    before = sorted(map(repr, opened.collect()))
    load_lines(wh, lines, m.products, m.customers)
    assert sorted(map(repr, opened.collect())) == before


def test_creating_keeps_rows_until_a_reset(spark, loads):
    lines, m, _ = loads
    wh = Warehouse.create(spark, new_run_dir(spark, "again"))
    load_lines(wh, lines, m.products, m.customers)
    assert content(Warehouse.create(spark, wh.root)) == content(wh)
    assert not any(content(Warehouse.create(spark, wh.root, reset=True)).values())


def test_reports_run_on_an_empty_warehouse(spark):
    wh = Warehouse.create(spark, new_run_dir(spark, "empty"))
    for report in jobs.REPORTS.values():
        report(wh).collect()


def test_views_follow_later_loads(spark, loads):
    lines, m, _ = loads
    wh = Warehouse.create(spark, new_run_dir(spark, "views"))
    wh.register_views()
    for until in (1, 3):
        load_lines(wh, lines.where(f"load_id <= {until}"), m.products, m.customers)
        total = spark.sql("SELECT sum(total_quarterly_sales) FROM store_quarterly_sales").first()[0]
        assert total == wh.fact().agg({"total_sale": "sum"}).first()[0]


def test_new_lines_in_a_feed_folder_are_seen(spark):
    tables = write_feeds(spark)
    assert jobs.run_fact_sales(spark, tables).count() == 8
    late = (99, 300, "1/1/2019 1:00", 1, 1, 1, 1, dt.datetime(2019, 1, 1))
    spark.createDataFrame([late], schemas.TXN_LINES).write.mode("append").parquet(f"{tables}/txn_lines.parquet")
    assert jobs.run_fact_sales(spark, tables).count() == 9


def write_csv(folder: str, header: list[str], files: list[list[tuple]]) -> str:
    os.makedirs(folder)
    for n, rows in enumerate(files, 1):
        with open(f"{folder}/part-{n}.csv", "w", newline="", encoding="utf-8") as out:
            csv.writer(out).writerows([header, *rows])
    return folder


def test_csv_files_load_like_the_feeds(spark):
    root = tempfile.mkdtemp(prefix="tillhouse-csv-")
    write_csv(f"{root}/products", list("abcdefg"), [PRODUCTS])
    # Later files are larger, which Spark would read first; order must not follow.
    write_csv(f"{root}/customers", ["id", "name", "gender"], [[c[1:] for c in CUSTOMERS[:1]], [c[1:] for c in CUSTOMERS[1:]]])
    write_csv(f"{root}/transactions", ["o", "t", "p", "q", "c"], [[line] for line in LINES[:11]] + [LINES[11:]])
    got = jobs.run_load_csv(spark, root)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, jobs.run_fact_sales(spark, write_feeds(spark)).collect()))
    write_csv(f"{root}/bad", ["o", "t", "p", "q", "c"], [[(1, "1/1/2019 1:00", "x", 1, 1)]])
    with pytest.raises(FeedRefused):
        jobs.load_from_csv(spark, f"{root}/products", f"{root}/customers", f"{root}/bad", f"{root}/refused")
    assert not os.path.exists(f"{root}/refused")


def test_product_versions_by_hand(spark):
    refresh = [
        (1, 1, "Lamp", "10.5", 10, "Acme", 1, "North"),    # the same amount: no new version
        (1, 2, "Lamp", "12.00$", 10, "Acme", 1, "North"),
        (1, 3, "Lamp", "free", 10, "Acme", 1, "North"),    # rejected: ends nothing
        (50, 2, "Stool", "9.00$", 20, "Birch", 1, "North"),
    ]
    tables = write_feeds(spark, refresh=refresh)
    got = {(r.product_id, r.valid_from): (r.price, r.valid_to) for r in jobs.run_product_history(spark, tables).collect()}
    assert got == {(1, 0): (D("10.50"), 2), (1, 2): (D("12.00"), None), (50, 2): (D("9.00"), None),
                   (2, 0): (D("100.00"), None), (3, 0): (D("5.00"), None), (4, 0): (D("40.00"), None),
                   (5, 0): (D("25.00"), None)}


def test_retention_by_hand(spark):
    tables = write_feeds(spark)
    got = {(r.cohort_month.isoformat(), r.months_later): (r.cohort_size, r.customers, r.retention)
           for r in jobs.run_customer_retention(spark, tables).collect()}
    # Customer 1 buys in January and July 2019 and January 2020; customer 2 in March and December 2019.
    assert got == {("2019-01-01", 0): (1, 1, 1.0), ("2019-01-01", 6): (1, 1, 1.0), ("2019-01-01", 12): (1, 1, 1.0),
                   ("2019-03-01", 0): (1, 1, 1.0), ("2019-03-01", 9): (1, 1, 1.0)}


def test_rows_of_every_table_at_each_stage(spark):
    got = {r[0]: tuple(r[1:]) for r in jobs.run_create_tables(spark, write_feeds(spark)).collect()}
    assert got == {name: (0, n, n, 0) for name, n in {
        "transactions": 19, "products": 5, "customers": 2, "dim_product": 5, "dim_customer": 2, "dim_supplier": 4,
        "dim_store": 3, "dim_time": 5, "fact_sales": 8}.items()}
