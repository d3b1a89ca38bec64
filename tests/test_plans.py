"""Physical plans: no Python in the hot path, no product joins, filters and pruning at the scan."""

import pytest

from tillhouse.operators.validation import broken_rows
from tillhouse.plans import jobs, warehouse

JOBS = sorted(n for n in dir(jobs) if n.startswith("run_")
              and n not in ("run_load_csv", "run_validate_warehouse"))  # they read other folders
# Jobs whose result is produced by writes inside the job; their returned frame reads a table.
BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
          "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_product_joins(spark, small_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir))
    for word in BANNED:
        assert word not in plan, f"{name}: {word}"


def test_one_year_reads_only_its_files(spark, small_dir):
    files = jobs.run_sales_in_year(spark, small_dir).inputFiles()
    assert files and all("sale_month=2019" in f for f in files)


@pytest.mark.parametrize("name", [
    "sales_in_year", "store_quarterly_revenue", "seasonal_product_sales", "revenue_volatility", "revenue_rollup",
    "half_year_product_sales", "store_quarterly_sales_view", "approx_distinct_customers"])
def test_periods_come_from_the_fact_alone(spark, small_dir, name):
    assert "dim_time" not in physical_plan(getattr(jobs, f"run_{name}")(spark, small_dir))


def test_reports_read_only_needed_columns(spark, small_dir):
    plan = physical_plan(jobs.run_top_products(spark, small_dir))
    fact_scans = [line for line in plan.splitlines()
                  if "FileScan" in line and "total_sale" in line]
    assert fact_scans
    for line in fact_scans:
        columns = line.split("FileScan parquet [")[1].split("]")[0]
        assert "quantity" not in columns and "customer_id" not in columns


def test_only_rows_that_break_a_rule_become_text(spark, small_dir):
    products = jobs.warehouse_for(spark, small_dir).read("dim_product")
    above, below = physical_plan(broken_rows({"dim_product": products})).lower().split("join", 1)
    assert "json" in above and "json" not in below


def test_lines_move_before_the_product_names_join_them(spark, small_dir):
    plan = physical_plan(jobs.run_enriched_transactions(spark, small_dir))
    assert 0 < plan.index("Join [product_id") < plan.index("Join [customer_id")


def test_order_times_are_worked_out_once(spark, small_dir, monkeypatch):
    kept = []
    months = warehouse.batch_months
    monkeypatch.setattr(warehouse, "batch_months", lambda times: kept.append(times.storageLevel.useMemory) or months(times))
    jobs.build(spark, small_dir)
    assert kept == [True]


def test_wide_sales_join_the_longest_dimensions_first(spark, small_dir):
    plan = physical_plan(jobs.run_wide_sales(spark, small_dir))
    joins = [plan.index(f"Join [{key}") for key in ("store_id", "supplier_id", "product_id", "customer_id", "time_id")]
    assert joins == sorted(joins)


def test_the_first_load_compares_no_keys(spark, small_dir, monkeypatch):
    compared = []
    monkeypatch.setattr(warehouse, "new_sales", lambda stored, incoming: compared.append(1) or incoming)
    jobs.build(spark, small_dir)
    assert not compared
