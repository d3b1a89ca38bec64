"""Runnable jobs over a folder of feed tables.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the feeds
as Parquet (``txn_lines``, ``product_master``, ``product_refresh``,
``customer_master``) and returns a DataFrame.  Jobs that write (master tables,
warehouse, quarantine, report folders) write into a fresh folder under the
session's checkpoint dir and return what they read back.  Reports run on a
warehouse built once per session and tables folder (:func:`warehouse_for`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import parse_price, parse_sale_time
from tillhouse.operators import (
    baskets, companies, comparison, dimensions, enrich, faulty_loads, forecast, ingest, quality, reports, restatement,
    sketches, validation,
)
from tillhouse.operators.fact import fact_rows, order_months
from tillhouse.plans.corrections import recover_rejected_sales, withdraw_load
from tillhouse.plans.incremental import incremental_load, load_reconciliation
from tillhouse.plans.revenue import revenue_changes
from tillhouse.plans.warehouse import (
    INPUT_TABLES, PARTITION_COLUMN, SCHEMAS, TABLES, LoadCounts, Warehouse, load_lines, merge_into_fact,
)
from tillhouse.session import configure, folder_exists, new_run_dir, storage_state
from tillhouse.sources import (
    read_customer_feed, read_product_feed, read_product_refresh_feed, read_txn_lines,
    stage_transactions,
)
from tillhouse.sources.csv_feeds import ingest_customers_csv, ingest_products_csv, stage_transactions_csv

REPORT_YEAR = 2019
UPSERT_SPLIT_LOAD = 150
LOADS_PER_STEP = 52
WITHDRAWN_LOAD = 150
FORECAST_FROM = dt.date(2023, 10, 9)
STORED = {**SCHEMAS, "fact_sales": schemas.FACT_SALES}


@dataclass
class Feeds:
    txn_lines: DataFrame
    product_master: DataFrame
    product_refresh: DataFrame
    customer_master: DataFrame


def feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    configure(spark)
    d = tables_dir.rstrip("/")
    return Feeds(read_txn_lines(spark, f"{d}/txn_lines.parquet"),
                 read_product_feed(spark, f"{d}/product_master.parquet"),
                 read_product_refresh_feed(spark, f"{d}/product_refresh.parquet"),
                 read_customer_feed(spark, f"{d}/customer_master.parquet"))


@dataclass
class Masters:
    products: DataFrame
    customers: DataFrame
    root: str


def load_masters(spark: SparkSession, f: Feeds, root: str) -> Masters:
    """Check and write the accepted master tables and their rejects; read them back."""
    ingest.require_unique(f.product_master, "product_id", "product master feed")
    ingest.accepted_products(f.product_master).write.mode("overwrite").parquet(f"{root}/products")
    ingest.product_rejects(f.product_master).write.mode("overwrite").parquet(
        f"{root}/product_rejects")
    ingest.accepted_customers(f.customer_master).write.mode("overwrite").parquet(
        f"{root}/customers")
    ingest.customer_rejects(f.customer_master).write.mode("overwrite").parquet(
        f"{root}/customer_rejects")
    return Masters(spark.read.schema(schemas.PRODUCTS).parquet(f"{root}/products"),
                   spark.read.schema(schemas.CUSTOMERS).parquet(f"{root}/customers"), root)


_BUILT: dict[tuple, object] = {}


def feed_state(spark: SparkSession, tables_dir: str) -> tuple:
    """What the feed files look like now; changes when a load arrives or a feed is replaced."""
    paths = [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in Feeds.__annotations__]
    return tuple(storage_state(spark, path) for path in paths)


def _built_once(kind: str, spark: SparkSession, tables_dir: str, make):
    """What ``make`` returned for this folder, made anew when its feeds have changed."""
    key = (kind, spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    state = feed_state(spark, tables_dir)
    if key not in _BUILT or _BUILT[key][0] != state or not folder_exists(spark, _BUILT[key][1].root):
        _BUILT[key] = (state, make())
    return _BUILT[key][1]


def masters_for(spark: SparkSession, tables_dir: str) -> Masters:
    """Accepted master tables of a tables folder, as its feeds now are."""
    return _built_once("masters", spark, tables_dir, lambda: load_masters(
        spark, feeds(spark, tables_dir), new_run_dir(spark, "master")))


def build(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, LoadCounts]:
    """Run the whole load into a new, empty warehouse."""
    f = feeds(spark, tables_dir)
    m = masters_for(spark, tables_dir)
    wh = Warehouse.create(spark, new_run_dir(spark, "warehouse"))
    return wh, load_lines(wh, f.txn_lines, m.products, m.customers)


def warehouse_for(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse of a tables folder, as its feeds now are."""
    return _built_once("warehouse", spark, tables_dir, lambda: build(spark, tables_dir)[0])


def _metrics(spark: SparkSession, counts) -> DataFrame:
    return spark.createDataFrame(counts.rows(), "metric string, value bigint")


# ------------------------------------------------------------------ master data

def run_ingest_products(spark, tables_dir):
    return masters_for(spark, tables_dir).products


def run_product_rejects(spark, tables_dir):
    m = masters_for(spark, tables_dir)
    return spark.read.parquet(f"{m.root}/product_rejects")


def run_clean_prices(spark, tables_dir):
    feed = feeds(spark, tables_dir).product_master
    return feed.select("product_id", F.col("price").alias("price_text"),
                       parse_price(F.col("price")).alias("price"))


def run_ingest_customers(spark, tables_dir):
    return masters_for(spark, tables_dir).customers


def run_customer_rejects(spark, tables_dir):
    m = masters_for(spark, tables_dir)
    return spark.read.parquet(f"{m.root}/customer_rejects")


def run_load_master_data(spark, tables_dir):
    """Load both master feeds and count what happened to every feed row."""
    f = feeds(spark, tables_dir)
    m = load_masters(spark, f, new_run_dir(spark, "master"))
    products_loaded = m.products.groupBy().count().select(
        F.lit("products").alias("table_name"), F.lit("loaded").alias("outcome"),
        F.col("count").alias("row_count"))
    products_rejected = spark.read.parquet(f"{m.root}/product_rejects").groupBy().count().select(
        F.lit("products").alias("table_name"), F.lit("rejected").alias("outcome"),
        F.col("count").alias("row_count"))
    c = ingest.customer_outcomes(f.customer_master)
    customers = c.select(F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).cast("bigint").alias("row_count"))
        for o in ("loaded", "rejected", "duplicate")])).alias("o")).select(
        F.lit("customers").alias("table_name"), "o.outcome", "o.row_count")
    return products_loaded.unionByName(products_rejected).unionByName(customers)


def run_repeated_customer_ids(spark, tables_dir):
    return quality.repeated_customer_ids(feeds(spark, tables_dir).customer_master)


def run_column_violations(spark, tables_dir):
    f = feeds(spark, tables_dir)
    return quality.column_violations(f.product_master, f.customer_master)


def run_supplier_name_conflicts(spark, tables_dir):
    return dimensions.name_conflicts(masters_for(spark, tables_dir).products,
                                     "supplier_id", "supplier_name")


def run_store_name_conflicts(spark, tables_dir):
    return dimensions.name_conflicts(masters_for(spark, tables_dir).products,
                                     "store_id", "store_name")


# ------------------------------------------------------------------ refreshes

def refreshed_products(spark, tables_dir) -> DataFrame:
    return ingest.refresh_products(masters_for(spark, tables_dir).products,
                                   feeds(spark, tables_dir).product_refresh)


def run_refresh_product_master(spark, tables_dir):
    """Apply the refreshes and write the refreshed master and the rejected refresh rows."""
    root = new_run_dir(spark, "refreshed-master")
    refreshed_products(spark, tables_dir).write.parquet(f"{root}/products")
    ingest.refresh_rejects(feeds(spark, tables_dir).product_refresh).write.parquet(
        f"{root}/product_refresh_rejects")
    return spark.read.schema(schemas.PRODUCTS).parquet(f"{root}/products")


def run_product_history(spark, tables_dir):
    """Write and read back every version of every product across the refreshes."""
    root = new_run_dir(spark, "product-history")
    ingest.product_history(masters_for(spark, tables_dir).products,
                           feeds(spark, tables_dir).product_refresh).write.parquet(root)
    return spark.read.parquet(root)


def run_product_key_repeats(spark, tables_dir):
    """Product ids that make a delivery's load fail, for every product file as delivered."""
    return ingest.delivery_key_repeats(
        spark.read.parquet(f"{tables_dir.rstrip('/')}/product_delivery.parquet"))


def run_price_changes(spark, tables_dir):
    return ingest.price_changes(masters_for(spark, tables_dir).products,
                                refreshed_products(spark, tables_dir))


def run_insert_new_products(spark, tables_dir):
    """Append products first seen in refreshes to a copy of the product dimension."""
    wh = warehouse_for(spark, tables_dir)
    root = new_run_dir(spark, "dim-product")
    wh.read("dim_product").write.parquet(root)
    existing = spark.read.schema(schemas.DIM_PRODUCT).parquet(root)
    incoming = dimensions.dim_product(
        ingest.first_refresh_rows(feeds(spark, tables_dir).product_refresh))
    dimensions.insert_if_absent(existing, incoming, "product_id").write.mode("append").parquet(root)
    return spark.read.schema(schemas.DIM_PRODUCT).parquet(root)


def run_reload_with_master_refresh(spark, tables_dir):
    """Build, then rerun the whole load with the refreshed product master."""
    f = feeds(spark, tables_dir)
    wh, _ = build(spark, tables_dir)
    root = new_run_dir(spark, "refreshed-master")
    refreshed_products(spark, tables_dir).write.parquet(root)
    products = spark.read.schema(schemas.PRODUCTS).parquet(root)
    load_lines(wh, f.txn_lines, products, masters_for(spark, tables_dir).customers)
    return wh.fact()


# ------------------------------------------------------------------ staged lines

def run_stage_transactions(spark, tables_dir):
    """Stage the feed; the number of staged rows goes to ``staging_counts`` beside the table."""
    root = new_run_dir(spark, "staging")
    staged, rows = stage_transactions(spark, feeds(spark, tables_dir).txn_lines, f"{root}/txn_lines")
    spark.createDataFrame([("txn_lines", rows)], "table_name string, row_count bigint").write.parquet(
        f"{root}/staging_counts")
    return staged


def run_parse_transaction_times(spark, tables_dir):
    lines = feeds(spark, tables_dir).txn_lines
    return lines.select("ingest_seq", "transaction_date",
                        parse_sale_time(F.col("transaction_date")).alias("sale_ts"))


def _classified(spark, tables_dir):
    m = masters_for(spark, tables_dir)
    return enrich.classify_lines(feeds(spark, tables_dir).txn_lines, m.products, m.customers)


def run_transaction_rejects(spark, tables_dir):
    return warehouse_for(spark, tables_dir).read("quarantine")


def run_unmatched_transactions(spark, tables_dir):
    return enrich.unmatched_lines(_classified(spark, tables_dir))


def run_enriched_transactions(spark, tables_dir):
    return enrich.enriched_lines(_classified(spark, tables_dir))


def run_dedup_transactions(spark, tables_dir):
    return enrich.dedup_sales(enrich.enriched_lines(_classified(spark, tables_dir)))


def run_latest_transactions(spark, tables_dir):
    return quality.latest_lines(feeds(spark, tables_dir).txn_lines, 50)


def run_repeated_sale_keys(spark, tables_dir):
    return enrich.repeated_sale_keys(feeds(spark, tables_dir).txn_lines)


def run_sale_key_conflicts(spark, tables_dir):
    return enrich.sale_key_conflicts(enrich.enriched_lines(_classified(spark, tables_dir)))


def run_mixed_date_orders(spark, tables_dir):
    kept = enrich.dedup_sales(enrich.enriched_lines(_classified(spark, tables_dir)))
    return enrich.mixed_date_orders(kept)


# ------------------------------------------------------------------ warehouse

def run_build_warehouse(spark, tables_dir):
    wh, _ = build(spark, tables_dir)
    return wh.table_counts()


def run_create_tables(spark, tables_dir):
    """Rows of all nine tables when created, loaded, created again, and reset."""
    f = feeds(spark, tables_dir)
    m = masters_for(spark, tables_dir)
    root = new_run_dir(spark, "tables")
    tables = (*INPUT_TABLES, *TABLES)

    def counts(wh: Warehouse, stage: str) -> list[tuple]:
        return [(r.table_name, stage, r.row_count) for r in wh.table_counts(tables).collect()]

    wh = Warehouse.create(spark, root)
    rows = counts(wh, "rows_created")
    for name, table in zip(INPUT_TABLES, (f.txn_lines, m.products, m.customers)):
        wh.append(name, table)
    load_lines(wh, *(wh.read(name) for name in INPUT_TABLES))
    rows += counts(wh, "rows_loaded")
    rows += counts(Warehouse.create(spark, root), "rows_kept")
    rows += counts(Warehouse.create(spark, root, reset=True), "rows_reset")
    stages = ["rows_created", "rows_loaded", "rows_kept", "rows_reset"]
    return (spark.createDataFrame(rows, "table_name string, stage string, n bigint")
            .groupBy("table_name").pivot("stage", stages).agg(F.first("n")))


def load_from_csv(spark: SparkSession, products: str, customers: str, transactions: str, root: str,
                  load_id: int = 1) -> tuple[Warehouse, LoadCounts]:
    """Load a warehouse under ``root`` from CSV files; each path may name a folder of files.

    Transactions are checked first: files with an unreadable number, and a
    repeated product id, end the load before it writes anything of theirs.  The
    rows set aside stay beside the tables, with their reasons.
    """
    configure(spark)
    accepted, rejects = ingest_products_csv(spark, products)
    buyers, buyer_rejects = ingest_customers_csv(spark, customers)
    run = f"{root.rstrip('/')}/load-{load_id}"
    staged, _ = stage_transactions_csv(spark, transactions, f"{run}/transactions", load_id)
    for name, rows in (("products", accepted), ("product_rejects", rejects), ("customers", buyers),
                       ("customer_rejects", buyer_rejects)):
        rows.write.mode("overwrite").parquet(f"{run}/{name}")
    wh = Warehouse.create(spark, f"{root.rstrip('/')}/warehouse")
    return wh, load_lines(wh, staged, spark.read.schema(schemas.PRODUCTS).parquet(f"{run}/products"),
                          spark.read.schema(schemas.CUSTOMERS).parquet(f"{run}/customers"))


def run_load_csv(spark, tables_dir):
    """Load a folder that holds ``products``, ``customers`` and ``transactions`` as CSV files."""
    d = tables_dir.rstrip("/")
    wh, _ = load_from_csv(spark, f"{d}/products", f"{d}/customers", f"{d}/transactions",
                          new_run_dir(spark, "csv-load"))
    return wh.fact()


def run_load_audit(spark, tables_dir):
    _, counts = build(spark, tables_dir)
    return _metrics(spark, counts)


def run_reload_warehouse(spark, tables_dir):
    """Load the same inputs twice; report the second run's counts."""
    f = feeds(spark, tables_dir)
    m = masters_for(spark, tables_dir)
    wh, _ = build(spark, tables_dir)
    second = load_lines(wh, f.txn_lines, m.products, m.customers)
    return _metrics(spark, second)


def _table(name):
    def run(spark, tables_dir):
        return warehouse_for(spark, tables_dir).read(name)
    run.__name__ = f"run_{name}"
    run.__doc__ = f"The {name} table of the warehouse built from the tables folder."
    return run


run_dim_product = _table("dim_product")
run_dim_customer = _table("dim_customer")
run_dim_supplier = _table("dim_supplier")
run_dim_store = _table("dim_store")
run_dim_time = _table("dim_time")
run_fact_sales = _table("fact_sales")


def run_foreign_key_violations(spark, tables_dir):
    return quality.foreign_key_violations(warehouse_for(spark, tables_dir))


def run_incremental_load(spark, tables_dir):
    f = feeds(spark, tables_dir)
    m = masters_for(spark, tables_dir)
    wh = Warehouse.create(spark, new_run_dir(spark, "incremental"))
    incremental_load(wh, f.txn_lines, m.products, m.customers, loads_per_step=LOADS_PER_STEP)
    return wh.fact()


def weekly_warehouse_for(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse that the weekly loads of a tables folder build, with the revenue changes of each."""
    def make() -> Warehouse:
        f, m = feeds(spark, tables_dir), masters_for(spark, tables_dir)
        wh = Warehouse.create(spark, new_run_dir(spark, "weekly"))
        incremental_load(wh, f.txn_lines, m.products, m.customers, loads_per_step=LOADS_PER_STEP, track_revenue=True)
        return wh
    return _built_once("weekly", spark, tables_dir, make)


def run_quarterly_revenue_changes(spark, tables_dir):
    """What each weekly load changed in the quarterly revenue of each store."""
    return revenue_changes(weekly_warehouse_for(spark, tables_dir))


def run_withdraw_load(spark, tables_dir, load_id: int = WITHDRAWN_LOAD):
    """The fact after one weekly load was taken out of a copy of the warehouse."""
    m = masters_for(spark, tables_dir)
    wh = weekly_warehouse_for(spark, tables_dir).copy(new_run_dir(spark, "withdrawn"))
    withdraw_load(wh, load_id, feeds(spark, tables_dir).txn_lines, m.products, m.customers)
    return wh.fact()


def run_recover_rejected_sales(spark, tables_dir):
    """Sales added to a copy of the warehouse from quarantined lines with readable times."""
    m = masters_for(spark, tables_dir)
    wh = warehouse_for(spark, tables_dir).copy(new_run_dir(spark, "recovered"))
    return recover_rejected_sales(wh, m.products, m.customers)


def run_quarter_restatement(spark, tables_dir):
    """Quarterly revenue at the close of each quarter and now."""
    m = masters_for(spark, tables_dir)
    return restatement.quarter_restatement(
        feeds(spark, tables_dir).txn_lines, m.products, m.customers, dimensions.dim_store(m.products))


def run_validate_warehouse(spark, tables_dir):
    """Rules that a stored warehouse breaks; ``tables_dir`` holds its six tables by name.

    The rows that break them are written first, with the rule, under the work folder.
    """
    configure(spark)
    d = tables_dir.rstrip("/")
    tables = {name: spark.read.schema(STORED[name]).parquet(f"{d}/{name}") for name in TABLES}
    folder = new_run_dir(spark, "broken-rows")
    broken = validation.broken_rows(tables)
    broken.write.parquet(folder)
    return validation.rule_summary(spark.read.schema(broken.schema).parquet(folder))


def run_compare_warehouses(spark, tables_dir):
    """What the product refreshes change in a warehouse built anew: every row that differs."""
    wh, f = warehouse_for(spark, tables_dir), feeds(spark, tables_dir)
    root = new_run_dir(spark, "refreshed-build")
    refreshed_products(spark, tables_dir).write.parquet(f"{root}/products")
    new = Warehouse.create(spark, f"{root}/warehouse")
    load_lines(new, f.txn_lines, spark.read.schema(schemas.PRODUCTS).parquet(f"{root}/products"),
               masters_for(spark, tables_dir).customers)
    return comparison.compare_warehouses(wh, new)


def run_suspect_loads(spark, tables_dir):
    """Weekly loads of a tables folder that look faulty beside the others."""
    m = masters_for(spark, tables_dir)
    return faulty_loads.suspect_loads(feeds(spark, tables_dir).txn_lines, m.products, m.customers)


def run_load_reconciliation(spark, tables_dir):
    m = masters_for(spark, tables_dir)
    return load_reconciliation(feeds(spark, tables_dir).txn_lines, m.products, m.customers)


def run_upsert_sales(spark, tables_dir, split_load: int = UPSERT_SPLIT_LOAD):
    """Fact of loads up to ``split_load``, merged with the later loads' first lines."""
    f = feeds(spark, tables_dir)
    m = masters_for(spark, tables_dir)
    wh = Warehouse.create(spark, new_run_dir(spark, "upsert"))
    early = f.txn_lines.filter(F.col("load_id") <= split_load)
    load_lines(wh, early, m.products, m.customers)
    late = enrich.enrich(f.txn_lines.filter(F.col("load_id") > split_load),
                         m.products, m.customers)
    months = order_months(dimensions.order_times(late), wh.read("dim_time"))
    incoming = fact_rows(enrich.dedup_sales(late)).join(months, "time_id")
    merge_into_fact(wh, incoming, insert_only=False, months=months)
    return wh.fact()


# ------------------------------------------------------------------ reports

def _report(fn, **kwargs):
    def run(spark, tables_dir):
        return fn(warehouse_for(spark, tables_dir), **kwargs)
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_sales_in_year = _report(reports.sales_in_year, year=REPORT_YEAR)
run_wide_sales = _report(reports.wide_sales)
run_top_products = _report(reports.top_products, year=REPORT_YEAR, k=5)
run_store_quarterly_revenue = _report(reports.store_quarterly_revenue, year=REPORT_YEAR)
run_supplier_contribution = _report(reports.supplier_contribution)
run_seasonal_product_sales = _report(reports.seasonal_product_sales)
run_revenue_volatility = _report(reports.revenue_volatility)
run_revenue_rollup = _report(reports.revenue_rollup)
run_half_year_product_sales = _report(reports.half_year_product_sales)
run_sales_spikes = _report(reports.sales_spikes, factor=2)
run_daily_sales_spikes = _report(reports.daily_sales_spikes, factor=2)
run_customer_retention = _report(reports.customer_retention)
run_store_daily_revenue = _report(reports.store_daily_revenue)
run_customer_purchase_summary = _report(reports.customer_purchase_summary)


def run_store_demand_forecast(spark, tables_dir, first_day: dt.date = FORECAST_FROM, days: int = 84):
    """Orders to expect per store and day, for twelve weeks."""
    return forecast.store_demand_forecast(warehouse_for(spark, tables_dir), first_day, days)


def run_consolidate_suppliers(spark, tables_dir):
    """Revenue per company; the company of each supplier id is written under the work folder first."""
    products, folder = masters_for(spark, tables_dir).products, new_run_dir(spark, "supplier-companies")
    companies.supplier_companies(products).write.parquet(folder)
    return companies.company_revenue(products, spark.read.schema("supplier_id bigint, company_id bigint").parquet(folder),
                                     warehouse_for(spark, tables_dir).fact())


def run_store_quarterly_sales_view(spark, tables_dir):
    """Register the store_quarterly_sales view and read it through SQL."""
    warehouse_for(spark, tables_dir).register_views()
    return spark.sql(f"SELECT * FROM {reports.VIEW_NAME} ORDER BY store_name, year, quarter")


def run_product_affinity(spark, tables_dir):
    wh = warehouse_for(spark, tables_dir)
    return baskets.product_affinity(wh.fact(), wh.read("dim_product"), k=5)


def run_basket_pairs(spark, tables_dir):
    return baskets.basket_pairs(warehouse_for(spark, tables_dir).fact())


def run_product_affinity_by_id(spark, tables_dir):
    return baskets.product_pair_counts(warehouse_for(spark, tables_dir).fact())


def run_frequent_product_sets(spark, tables_dir):
    sets, _, _ = baskets.frequent_sets(warehouse_for(spark, tables_dir).fact())
    return sets


def run_association_rules(spark, tables_dir):
    sets, singles, n = baskets.frequent_sets(warehouse_for(spark, tables_dir).fact())
    return baskets.association_rules(sets, singles, n)


def run_approx_distinct_customers(spark, tables_dir):
    wh = warehouse_for(spark, tables_dir)
    return sketches.approx_distinct_customers(wh.fact_stored(), wh.read("dim_store"))


def run_approx_sale_quantiles(spark, tables_dir):
    wh = warehouse_for(spark, tables_dir)
    return sketches.approx_sale_quantiles(wh.fact(), wh.read("dim_store"))


def run_approx_top_products(spark, tables_dir):
    return sketches.approx_top_products(warehouse_for(spark, tables_dir).fact(), 20)


REPORTS = {
    "top_products": lambda wh: reports.top_products(wh, REPORT_YEAR, 5),
    "store_quarterly_revenue": lambda wh: reports.store_quarterly_revenue(wh, REPORT_YEAR),
    "supplier_contribution": reports.supplier_contribution,
    "seasonal_product_sales": reports.seasonal_product_sales,
    "revenue_volatility": reports.revenue_volatility,
    "product_affinity": lambda wh: baskets.product_affinity(wh.fact(), wh.read("dim_product"), 5),
    "revenue_rollup": reports.revenue_rollup,
    "half_year_product_sales": reports.half_year_product_sales,
    "sales_spikes": reports.sales_spikes,
    "store_quarterly_sales_view": reports.store_quarterly_sales,
}


def write_report_pack(wh: Warehouse, out_root: str) -> DataFrame:
    """Write each of the ten reports to its own folder; list folders and row counts."""
    spark = wh.spark
    rows = []
    for name, fn in REPORTS.items():
        path = f"{out_root.rstrip('/')}/{name}"
        fn(wh).write.mode("overwrite").parquet(path)
        rows.append((name, path))
    listing = spark.createDataFrame(rows, "report string, path string")
    counts = None
    for name, path in rows:
        c = spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias("report"), F.col("count").alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "report").orderBy("report")


def run_report_pack(spark, tables_dir):
    wh = warehouse_for(spark, tables_dir)
    return write_report_pack(wh, new_run_dir(spark, "reports"))


__all__ = [n for n in dir() if n.startswith("run_")] + [
    "feeds", "masters_for", "warehouse_for", "build", "write_report_pack",
    "PARTITION_COLUMN", "schemas",
]
