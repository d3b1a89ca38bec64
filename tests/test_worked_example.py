"""A tiny warehouse whose every expected value was worked out by hand."""

from decimal import Decimal as D

import pytest

from tillhouse.plans import jobs

from .feeds import write_feeds


@pytest.fixture(scope="module")
def tables(spark):
    return write_feeds(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_master_outcomes(spark, tables):
    got = {(r.table_name, r.outcome): r.row_count
           for r in jobs.run_load_master_data(spark, tables).collect()}
    assert got == {("products", "loaded"): 5, ("products", "rejected"): 5,
                   ("customers", "loaded"): 2, ("customers", "rejected"): 3,
                   ("customers", "duplicate"): 1}
    reasons = {r.product_id: r.reason for r in jobs.run_product_rejects(spark, tables).collect()}
    assert reasons == {6: "bad_price", 7: "missing_field", 8: "missing_field", 9: "bad_price",
                       11: "too_long"}
    shelf = [r for r in jobs.run_ingest_products(spark, tables).collect() if r.product_id == 4]
    assert shelf[0].price == D("40.00")
    customers = {r.customer_id: r.customer_name
                 for r in jobs.run_ingest_customers(spark, tables).collect()}
    assert customers == {1: "Customer A", 2: "Customer B"}
    reasons = {r.ingest_seq: r.reason for r in jobs.run_customer_rejects(spark, tables).collect()}
    assert reasons == {4: "missing_field", 5: "missing_field", 6: "too_long"}


def test_line_outcomes(spark, tables):
    audit = dict(rows(jobs.run_load_audit(spark, tables)))
    assert audit == {"staged": 19, "rejected": 8, "unmatched": 2, "duplicate": 1, "inserted": 8,
                     "updated": 0, "products_loaded": 5, "customers_loaded": 2}
    reasons = sorted(r.reason for r in jobs.run_transaction_rejects(spark, tables).collect())
    assert reasons == ["amount_overflow"] + ["bad_date"] * 6 + ["missing_order"]
    unmatched = {(r.order_id, r.missing_product, r.missing_customer)
                 for r in jobs.run_unmatched_transactions(spark, tables).collect()}
    assert unmatched == {(105, True, False), (106, False, True)}
    fact = jobs.run_fact_sales(spark, tables)
    assert fact.count() == 8
    assert fact.agg({"total_sale": "sum"}).first()[0] == D("486.00")
    kept = {(r.order_id, r.product_id): r.quantity for r in fact.collect()}
    assert kept[(100, 1)] == 1


def test_dimensions(spark, tables):
    assert rows(jobs.run_dim_supplier(spark, tables).orderBy("supplier_id")) == [
        (10, "Acme"), (20, "Birch"), (30, "Birch"), (40, "Cedar")]
    assert jobs.run_dim_store(spark, tables).count() == 3
    times = {r.time_id: r for r in jobs.run_dim_time(spark, tables).collect()}
    assert sorted(times) == [100, 101, 102, 103, 104]
    assert [t for t, r in times.items() if r.weekend == 1] == [100]
    assert str(times[101].transaction_date) == "2019-03-04"
    assert times[101].time_of_day == "14:30:00"
    assert (times[104].half_of_year, times[104].quarter, times[104].year) == (1, 1, 2020)


def test_reports(spark, tables):
    assert rows(jobs.run_top_products(spark, tables)) == [
        ("Desk", 3, 0, D("200.00")), ("Lamp", 7, 0, D("105.00")), ("Desk", 1, 1, D("100.00")),
        ("Shelf", 3, 0, D("40.00")), ("Lamp", 1, 1, D("10.50"))]
    assert rows(jobs.run_store_quarterly_revenue(spark, tables)) == [
        (2019, 1, "North", D("361.00")), (2019, 3, "North", D("105.00")),
        (2019, 4, "South", D("0.00"))]
    assert rows(jobs.run_supplier_contribution(spark, tables)) == [
        ("North", "Acme", "Lamp", D("126.00")), ("North", "Birch", "Desk", D("300.00")),
        ("North", "Birch", "Shelf", D("40.00")), ("South", "Acme", "Cable", D("20.00"))]
    assert rows(jobs.run_product_affinity(spark, tables)) == [
        ("Lamp", "Desk", 2), ("Desk", "Shelf", 1), ("Lamp", "Shelf", 1)]
    assert rows(jobs.run_sales_spikes(spark, tables).select(
        "product_name", "total_sale", "daily_average_sales")) == [("Lamp", D("105.00"), 42.0)]
    vol = {(r.store_name, r.supplier_name, r.year, r.month): r.revenue_volatility_percentage
           for r in jobs.run_revenue_volatility(spark, tables).collect()}
    assert vol[("North", "Acme", 2019, 1)] is None
    assert vol[("North", "Acme", 2019, 3)] == 0.0
    assert vol[("North", "Acme", 2019, 7)] == 900.0
    assert vol[("North", "Birch", 2019, 3)] == 140.0
    assert vol[("South", "Acme", 2020, 1)] is None
    rollup = rows(jobs.run_revenue_rollup(spark, tables))
    assert len(rollup) == 15
    assert rollup[0] == (None, None, None, None, D("486.00"))
    halves = rows(jobs.run_half_year_product_sales(spark, tables))
    assert halves[0] == (2019, "Cable", "H2", D("0.00"), 0)
    assert (2020, "Cable", "H1", D("20.00"), 4) in halves


def test_rerun_changes_nothing(spark, tables):
    audit = dict(rows(jobs.run_reload_warehouse(spark, tables)))
    assert audit["inserted"] == 0 and audit["updated"] == 8
    assert audit["products_loaded"] == 0 and audit["customers_loaded"] == 0


def test_quality_checks_are_clean(spark, tables):
    assert jobs.run_foreign_key_violations(spark, tables).count() == 0
    conflicts = rows(jobs.run_supplier_name_conflicts(spark, tables).orderBy("supplier_name"))
    assert conflicts == [(10, "Acme", 1, True), (10, "Acme Ltd", 1, False)]
