"""Laws the load keeps on any input."""

from pyspark.sql import functions as F

from tillhouse.plans import jobs
from tillhouse.plans.warehouse import load_lines, Warehouse
from tillhouse.session import new_run_dir

FACT_KEY = ["order_id", "product_id", "customer_id"]


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partition_count_does_not_change_the_fact(spark, odd_dir):
    f = jobs.feeds(spark, odd_dir)
    m = jobs.masters_for(spark, odd_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            wh = Warehouse.create(spark, new_run_dir(spark, f"wh-{n}"))
            load_lines(wh, f.txn_lines.repartition(int(n)), m.products, m.customers)
            results.append((_sorted_rows(wh.fact()), _sorted_rows(wh.read("dim_time"))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_every_staged_line_is_accounted_for(spark, odd_dir):
    audit = dict((r.metric, r.value) for r in jobs.run_load_audit(spark, odd_dir).collect())
    assert audit["staged"] == (audit["rejected"] + audit["unmatched"] + audit["duplicate"]
                               + audit["inserted"] + audit["updated"])
    again = dict((r.metric, r.value) for r in jobs.run_reload_warehouse(spark, odd_dir).collect())
    assert again["staged"] == (again["rejected"] + again["unmatched"] + again["duplicate"]
                               + again["inserted"] + again["updated"])


def test_reconciliation_adds_up_to_the_incremental_fact(spark, odd_dir):
    rec = jobs.run_load_reconciliation(spark, odd_dir)
    broken = rec.filter(F.col("staged") != F.col("rejected") + F.col("unmatched")
                        + F.col("duplicate") + F.col("inserted") + F.col("updated"))
    assert broken.count() == 0
    inserted = rec.agg(F.sum("inserted")).first()[0]
    incremental = jobs.run_incremental_load(spark, odd_dir)
    assert incremental.count() == inserted
    batch = jobs.run_fact_sales(spark, odd_dir)
    fixed = ["order_id", "product_id", "customer_id", "supplier_id", "time_id", "store_id"]
    assert _sorted_rows(incremental.select(*fixed)) == _sorted_rows(batch.select(*fixed))


def test_rollup_grand_total_equals_fact_sum(spark, odd_dir):
    rollup = jobs.run_revenue_rollup(spark, odd_dir).first()
    total = jobs.run_fact_sales(spark, odd_dir).agg(F.sum("total_sale")).first()[0]
    assert rollup.year is None and rollup.total_revenue == total


def test_reopened_warehouse_takes_a_rerun_unchanged(spark, small_dir):
    wh, _ = jobs.build(spark, small_dir)
    before = {t: _sorted_rows(wh.read(t)) for t in ("fact_sales", "dim_time", "quarantine")}
    reopened = Warehouse(spark, wh.root)
    f = jobs.feeds(spark, small_dir)
    m = jobs.masters_for(spark, small_dir)
    counts = load_lines(reopened, f.txn_lines, m.products, m.customers)
    assert counts.inserted == 0 and counts.updated == len(before["fact_sales"])
    for t, rows in before.items():
        assert _sorted_rows(reopened.read(t)) == rows, t
