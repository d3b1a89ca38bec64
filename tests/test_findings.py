"""Comparing warehouses, finding faulty loads, forecasting orders and joining up suppliers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.operators.companies import company_revenue, supplier_companies
from tillhouse.operators.comparison import compare_warehouses, table_differences
from tillhouse.operators.faulty_loads import suspect_loads
from tillhouse.operators.forecast import store_demand_forecast
from tillhouse.plans import jobs

STARTED = dt.datetime(2019, 3, 1, 18, tzinfo=dt.timezone.utc)


def test_differences_of_a_table(spark):
    # Made-up stores: one renamed in case only, one gone, one new, one without a name in both.
    old = spark.createDataFrame([(1, "North", "a"), (2, "South", None), (3, None, None), (4, "East", "x")],
                                "store_id bigint, store_name string, note string")
    new = spark.createDataFrame([(1, "north", None), (3, None, None), (4, "East", "x"), (5, "West", None)], old.schema)
    got = {r.row_key[0]: (r.difference, r.changed_columns) for r in table_differences(old, new, ["store_id"]).collect()}
    assert got == {1: ("changed", ["store_name", "note"]), 2: ("removed", []), 5: ("added", [])}
    back = {r.row_key[0]: (r.difference, r.changed_columns) for r in table_differences(new, old, ["store_id"]).collect()}
    assert back == {1: ("changed", ["store_name", "note"]), 2: ("added", []), 5: ("removed", [])}


def test_a_warehouse_equals_itself(spark, small_dir):
    wh = jobs.warehouse_for(spark, small_dir)
    assert compare_warehouses(wh, wh).isEmpty()


def weekly_lines(faulty=None, load=None):
    """Made-up lines of twelve weekly loads, sixty a load; ``faulty`` changes those of one load."""
    rows = []
    for week in range(1, 13):
        staged = STARTED + dt.timedelta(days=7 * week)
        for i in range(60):
            row = (week * 1000 + i, week * 100 + i // 3, f"{staged.month}/{staged.day}/{staged.year} 9:05", 1 + i % 3, 1 + i % 4, 1,
                   week, staged)
            rows += faulty(row) if week == load else [row]
    return rows


FAULTS = {
    "none": lambda r: [r],
    "copies": lambda r: [r, (r[0] + 500, *r[1:])],
    "no dates": lambda r: [(*r[:2], "13/40/2019", *r[3:])],
    "old dates": lambda r: [(*r[:2], "1/2/2018 9:05", *r[3:])],
    "quantity": lambda r: [(*r[:4], r[4] * 100, *r[5:])],
    "exchanged": lambda r: [(*r[:3], 77, *r[4:])],
}


@pytest.mark.parametrize("fault", FAULTS)
def test_suspect_loads(spark, fault):
    products = spark.createDataFrame([(i, "Lamp", None, 1, "Acme", 1, "North") for i in (1, 2, 3)], schemas.PRODUCTS)
    customers = spark.createDataFrame([(1, "Customer A", "Female")], schemas.CUSTOMERS)
    for load in (3, 9):
        lines = spark.createDataFrame(weekly_lines(FAULTS[fault], load), schemas.TXN_LINES)
        found = {r.load_id: r.line_count for r in suspect_loads(lines, products, customers).where("suspect").collect()}
        assert found == ({} if fault == "none" else {load: 120 if fault == "copies" else 60})
    assert suspect_loads(lines.limit(0), products, customers).isEmpty()


class Sales:
    """A warehouse of one product sold in two stores of one name: on Saturdays, and more so in December."""

    def __init__(self, spark, last_day):
        self.spark = spark
        days = spark.sql(f"SELECT explode(sequence(DATE'2019-01-01', DATE'{last_day}')) AS transaction_date")
        orders = F.when(F.month("transaction_date") == 12, 6).otherwise(2) * F.when(F.weekday("transaction_date") == 5, 3).otherwise(1)
        self.times = days.withColumn("n", F.explode(F.sequence(F.lit(1), orders))).select(
            (F.date_diff("transaction_date", F.lit(dt.date(2019, 1, 1))) * 100 + F.col("n")).alias("time_id"), "transaction_date")

    def read(self, name):
        if name == "dim_time":
            return self.times
        if name == "dim_store":
            return self.spark.createDataFrame([(1, "North"), (2, "North")], schemas.DIM_STORE)
        # Each order has two lines, one in each of the two store ids.
        return self.times.select("time_id", F.col("time_id").alias("order_id"), F.explode(F.array(F.lit(1), F.lit(2))).alias("store_id"))


def test_forecast(spark):
    first = dt.date(2021, 11, 1)
    got = {r.forecast_date: r.expected_orders for r in store_demand_forecast(Sales(spark, "2021-10-31"), first, 70).collect()}
    assert sorted(got) == [first + dt.timedelta(days=i) for i in range(70)]
    assert 1.6 < got[dt.date(2021, 11, 9)] < 2.4 and 4.8 < got[dt.date(2021, 11, 13)] < 7.2
    assert 4.8 < got[dt.date(2021, 12, 15)] < 7.2 and 14.4 < got[dt.date(2021, 12, 18)] < 21.6
    later = {r.forecast_date: r.expected_orders for r in store_demand_forecast(Sales(spark, "2022-03-31"), first, 70).collect()}
    assert later == pytest.approx(got)
    # Without an earlier year all seasons are alike.
    short = store_demand_forecast(Sales(spark, "2019-10-31"), dt.date(2019, 11, 1), 7).collect()
    assert len(short) == 7 and all(r.expected_orders > 1.5 for r in short)
    with pytest.raises(ValueError):
        store_demand_forecast(None, first, 364)


def test_suppliers_joined_through_a_long_chain(spark):
    # Supplier i shares a name with i + 1, in mixed order; 500 and 501 are companies of their own.
    order = [(i * 37) % 101 for i in range(101)]
    chain = [(a, f"name {i}") for i, pair in enumerate(zip(order, order[1:])) for a in pair]
    rows = [(i, "Lamp", None, supplier, name, 1, "North") for i, (supplier, name) in enumerate([*chain, (500, "Acme"), (501, "acme")])]
    products = spark.createDataFrame(rows, schemas.PRODUCTS)
    companies = supplier_companies(products)
    assert {r.supplier_id: r.company_id for r in companies.collect()} == {**{i: 0 for i in range(101)}, 500: 500, 501: 501}
    fact = spark.createDataFrame([(5, 2), (99, 3), (501, 4)], "supplier_id bigint, total_sale int").select(
        "supplier_id", F.col("total_sale").cast("decimal(10,2)").alias("total_sale"))
    got = {r.company_id: (len(r.supplier_ids), len(r.supplier_names), r.total_revenue)
           for r in company_revenue(products, companies, fact).collect()}
    assert got == {0: (101, 100, 5), 500: (1, 1, 0), 501: (1, 1, 4)}
