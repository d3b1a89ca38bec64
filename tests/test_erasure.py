"""Erased customers are in no stored table any more, and nothing else changes."""

import pytest
from pyspark.sql import functions as F

from tillhouse.operators.reports import store_quarterly_sales, supplier_contribution
from tillhouse.plans import jobs
from tillhouse.plans.erasure import PERSONAL, erase_customers, sales_with_erasure, stored_customer_ids
from tillhouse.plans.warehouse import Warehouse, load_lines
from tillhouse.session import list_folder, new_run_dir, work_root

from .feeds import write_feeds
from .test_restarts import content

ERASED = {1, 99}  # a customer with sales, a repeated master row and rejected lines, and one without a master row


@pytest.fixture(scope="module")
def warehouses(spark):
    tables = write_feeds(spark)
    f, m = jobs.feeds(spark, tables), jobs.masters_for(spark, tables)
    wh = Warehouse.create(spark, new_run_dir(spark, "erasure-test"))
    for name, rows in (("transactions", f.txn_lines), ("products", m.products), ("customers", m.customers),
                       ("customer_rejects", spark.read.parquet(f"{m.root}/customer_rejects"))):
        wh.append(name, rows)
    load_lines(wh, f.txn_lines, m.products, m.customers)
    persons = spark.createDataFrame([(1,), (99,), (1,), (12345,), (None,)], "customer_id bigint")
    return wh, erase_customers(wh, persons, new_run_dir(spark, "erasure-test"))


def test_no_table_holds_an_erased_customer(warehouses):
    old, new = warehouses
    before, after = ({r[0] for r in stored_customer_ids(wh).collect()} for wh in warehouses)
    assert ERASED <= before and not ERASED & after
    assert len(before) == len(after) and min(after - before) > max(before)
    for name in PERSONAL:
        rows = new.read(name)
        assert rows.count() == old.read(name).count(), name
        if "gender" in rows.columns:
            fresh = rows.where(F.col("customer_id").isin(list(after - before)))
            assert {(r.customer_name, r.gender) for r in fresh.collect()} <= {("erased", "erased")}, name


def test_sales_and_reports_stay(warehouses):
    old, new = warehouses
    rows = sales_with_erasure(new).collect()
    assert sorted((r[0], r[1], *r[3:8]) for r in rows) == sorted((r[0], r[1], *r[3:]) for r in old.fact().collect())
    kept = {tuple(r) for r in old.fact().where("customer_id <> 1").collect()}
    assert {tuple(r)[:8] for r in rows if not r.erased} == kept
    assert len({r.customer_id for r in rows if r.erased}) == 1
    for report in (store_quarterly_sales, supplier_contribution):
        assert report(new).collect() == report(old).collect()


def test_loading_again_changes_nothing(spark, warehouses):
    _, new = warehouses
    before = content(new)
    load_lines(new, *(new.read(name) for name in ("transactions", "products", "customers")))
    assert content(new) == before
    assert not [name for name in list_folder(spark, work_root(spark)) if name.startswith("new-ids")]
