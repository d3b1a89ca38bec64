"""Revenue at the close of a quarter, by hand, and rules of a damaged warehouse."""

import datetime as dt
from decimal import Decimal as D

from tillhouse import schemas
from tillhouse.operators import dimensions
from tillhouse.operators.restatement import quarter_restatement
from tillhouse.operators.validation import broken_rows, rule_summary
from tillhouse.plans import jobs
from tillhouse.plans.warehouse import TABLES

from .feeds import write_feeds


def test_late_and_corrected_sales(spark):
    m = jobs.masters_for(spark, write_feeds(spark))
    # Made-up lines: (order, sale time, product, quantity, load, staged at).  A lamp costs 10.50, a desk 100.00.
    lines = [(1, "3/30/2019 9:00", 1, 1, 1, (2019, 3, 31, 23, 59)), (1, "3/30/2019 9:00", 2, 1, 2, (2019, 4, 1, 0, 0)),
             (1, "3/30/2019 9:00", 1, 3, 2, (2019, 4, 1, 0, 0)), (2, "3/1/2019 9:00", 2, 1, 3, (2019, 7, 1, 0, 0)),
             (3, "5/1/2019 9:00", 1, 2, 3, (2019, 5, 2, 0, 0)), (3, "5/1/2019 9:00", 1, 2, 4, (2019, 8, 2, 0, 0)),
             # Staged in the second quarter with a time in it, but a lower load brings an earlier time later.
             (4, "6/1/2019 9:00", 1, 1, 6, (2019, 6, 2, 0, 0)), (4, "2/1/2019 9:00", 1, 1, 5, (2019, 9, 2, 0, 0))]
    utc = dt.timezone.utc
    rows = [(i, order, time, product, n, 1, load, dt.datetime(*at, tzinfo=utc)) for i, (order, time, product, n, load, at) in enumerate(lines)]
    got = quarter_restatement(spark.createDataFrame(rows, schemas.TXN_LINES), m.products, m.customers,
                              dimensions.dim_store(m.products)).collect()
    assert sorted(map(tuple, got)) == [
        ("North", 2019, 1, D("10.50"), D("242.00"), 3, 1),
        ("North", 2019, 2, D("31.50"), D("21.00"), 0, 0)]


def test_each_broken_rule_is_found(spark):
    wh = jobs.warehouse_for(spark, write_feeds(spark))
    tables = {name: wh.read(name) for name in TABLES}
    assert broken_rows(tables).count() == 0

    product, sale = tables["dim_product"].first(), tables["fact_sales"].first()
    tables["dim_product"] = tables["dim_product"].unionByName(
        spark.createDataFrame([product, (None, "x" * 151, None)], schemas.DIM_PRODUCT))
    tables["dim_time"] = tables["dim_time"].where(f"time_id <> {sale.time_id}")
    tables["fact_sales"] = tables["fact_sales"].unionByName(
        spark.createDataFrame([(*sale[:3], 77, None, *sale[5:])], schemas.FACT_SALES))
    orders = tables["fact_sales"].where(f"time_id = {sale.time_id}").count()
    broken = broken_rows(tables)
    assert sorted(map(tuple, rule_summary(broken).collect())) == [
        ("dim_product", "price", "not_null", 1), ("dim_product", "product_id", "not_null", 1),
        ("dim_product", "product_id", "unique_key", 2), ("dim_product", "product_name", "max_length", 1),
        ("fact_sales", "order_id, product_id, customer_id", "unique_key", 2), ("fact_sales", "supplier_id", "foreign_key", 1),
        ("fact_sales", "time_id", "foreign_key", orders), ("fact_sales", "time_id", "not_null", 1)]
    assert '"supplier_id":77' in broken.where("column_name = 'supplier_id'").first()["row"]
