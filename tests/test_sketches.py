"""The sketch queries stay within their stated error bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from tillhouse.plans import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def sales(spark, tables):
    wh = jobs.warehouse_for(spark, tables)
    return (wh.fact().join(wh.read("dim_time"), "time_id").join(wh.read("dim_store"), "store_id"))


def test_distinct_customers_within_five_percent(spark, tables, sales):
    exact = sales.groupBy("store_name", "year", "month").agg(
        F.count_distinct("customer_id").alias("exact"))
    got = jobs.run_approx_distinct_customers(spark, tables)
    both = exact.join(got, ["store_name", "year", "month"], "full_outer").collect()
    assert len(both) == exact.count()
    for r in both:
        assert r.approx_customers is not None and r.exact is not None
        if r.exact < 10:
            assert r.approx_customers == r.exact
        else:
            assert abs(r.approx_customers - r.exact) <= 0.05 * r.exact


def test_sale_quantiles_within_rank_error(spark, tables, sales):
    got = {r.store_name: r for r in jobs.run_approx_sale_quantiles(spark, tables).collect()}
    amounts = {}
    for r in sales.select("store_name", "total_sale").collect():
        amounts.setdefault(r.store_name, []).append(r.total_sale)
    assert set(got) == set(amounts)
    for store, values in amounts.items():
        n = len(values)
        row = got[store]
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= math.ceil((q + 0.01) * n)
            assert at_most >= math.floor((q - 0.01) * n)


def test_top_products_within_count_error(spark, tables):
    fact = jobs.warehouse_for(spark, tables).fact()
    n = fact.count()
    exact = {r.product_id: r["count"] for r in fact.groupBy("product_id").count().collect()}
    c20 = sorted(exact.values(), reverse=True)[19]
    got = {r.product_id: r.est_rows for r in jobs.run_approx_top_products(spark, tables).collect()}
    assert len(got) == 20
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n
        assert exact[p] >= c20 - 0.002 * n
    for p, c in exact.items():
        if c > c20 + 0.002 * n:
            assert p in got
