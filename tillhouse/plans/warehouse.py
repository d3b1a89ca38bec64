"""The warehouse store and the load step every load mode shares.

A :class:`Warehouse` is a folder of Parquet tables: five dimensions, the
sales fact, the staged lines, master data and customer rejects if they are kept there, the
quarantine of rejected lines, logs of applied and withdrawn loads and the counts of every load.  :func:`load_lines` applies one batch of staged lines:
it classifies them against master data, appends the rejects to the quarantine,
adds new dimension keys (dimensions before the fact), then merges the batch
into the fact.  Every step is idempotent, so replaying a batch that failed half
way changes nothing that was already right.

The fact is stored by month, in versions.  A merge writes new files for the
months it touches, once, and then appends one file to the table ``fact_log``
that names them.  Only that last write makes them part of the fact: a stop
before it leaves the fact as it was, and readers keep the files they opened.  A correction that takes rows
out of another table writes it anew beside the old one (:meth:`Warehouse.replace`).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
    TimestampType,
)

from tillhouse import schemas
from tillhouse.operators import dimensions as dims
from tillhouse.operators.enrich import classify_lines, first_values, load_order, rejected_lines
from tillhouse.operators.fact import (
    FACT_COLUMNS, PARTITION_COLUMN, batch_months, fact_rows, merge_sales, new_sales,
    order_months,
)
from tillhouse.plans import revenue
from tillhouse.schemas import PAYLOAD, SALE_KEY
from tillhouse.session import folder_exists, list_folder, remove_folder
from tillhouse.sources.feeds import spread

QUARANTINE = StructType(list(schemas.TXN_LINES.fields[:6])
                        + [StructField("reason", schemas.StringType(), True)])
CUSTOMER_REJECTS = StructType([*schemas.CUSTOMER_FEED.fields, StructField("reason", StringType(), True)])
LOAD_LOG = StructType([StructField("load_id", IntegerType(), True),
                       StructField("applied_at", TimestampType(), True)])
WITHDRAWN_LOADS = StructType([StructField("load_id", IntegerType(), True),
                              StructField("withdrawn_at", TimestampType(), True)])
# Fact rows that came from quarantined lines, with the time that their line gives.
RECOVERED_SALES = StructType([*schemas.FACT_SALES.fields, StructField("sale_ts", TimestampNTZType(), True)])
LOAD_COUNTS = StructType([StructField("loaded_at", TimestampType(), True),
                          StructField("metric", StringType(), True),
                          StructField("value", LongType(), True)])
# What each load changed in the quarterly revenue of each store, and the revenue
# that results.  A row without a store marks a load whose changes are recorded.
REVENUE_CHANGES = StructType([
    StructField("load_id", IntegerType(), True), StructField("store_name", StringType(), True),
    StructField("year", IntegerType(), True), StructField("quarter", IntegerType(), True),
    StructField("new_sales", LongType(), True), StructField("corrected_sales", LongType(), True),
    StructField("revenue_change", schemas.MONEY_SUM, True)])
QUARTERLY_REVENUE = StructType([*REVENUE_CHANGES.fields[1:4], StructField("sales", LongType(), True),
                                StructField("revenue", schemas.MONEY_SUM, True)])
# One row for each month that a merge wrote: where its files are, and whether
# they replace the month's earlier files or add to them.  A null version has no files.
FACT_LOG = StructType([StructField("merge_id", LongType(), True),
                       StructField("sale_month", IntegerType(), True),
                       StructField("version", StringType(), True),
                       StructField("replaces", BooleanType(), True)])

# A month in more folders than this is written anew as one.
MOST_FOLDERS = 16

DIMENSIONS = ("dim_product", "dim_customer", "dim_supplier", "dim_store", "dim_time")
TABLES = DIMENSIONS + ("fact_sales",)
INPUT_TABLES = ("transactions", "products", "customers")
DIM_KEYS = {"dim_product": "product_id", "dim_customer": "customer_id",
            "dim_supplier": "supplier_id", "dim_store": "store_id", "dim_time": "time_id"}
SCHEMAS = {
    "dim_product": schemas.DIM_PRODUCT, "dim_customer": schemas.DIM_CUSTOMER,
    "dim_supplier": schemas.DIM_SUPPLIER, "dim_store": schemas.DIM_STORE,
    "dim_time": schemas.DIM_TIME, "quarantine": QUARANTINE, "load_log": LOAD_LOG,
    "load_counts": LOAD_COUNTS, "fact_log": FACT_LOG, "withdrawn_loads": WITHDRAWN_LOADS,
    "recovered_sales": RECOVERED_SALES, "revenue_changes": REVENUE_CHANGES, "quarterly_revenue": QUARTERLY_REVENUE,
    "transactions": schemas.TXN_LINES, "products": schemas.PRODUCTS, "customers": schemas.CUSTOMERS,
    "customer_rejects": CUSTOMER_REJECTS,
}
FACT_STORED = StructType(list(schemas.FACT_SALES.fields)
                         + [StructField(PARTITION_COLUMN, IntegerType(), True)])


class Warehouse:
    """A star schema stored as Parquet tables under ``root``.

    Open an existing one with ``Warehouse(spark, root)``, from any session and
    after any stop.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.published = False
        self._written: set[str] = set()  # fact versions written through this object
        self._replacements: dict[str, list[str]] = {}  # folders written by replace()
        self._replaced: list[str] = []  # folders that the last merge replaced

    @classmethod
    def create(cls, spark: SparkSession, root: str, reset: bool = False) -> "Warehouse":
        """Create all tables, empty and typed; existing tables keep their rows.

        ``reset=True`` empties existing tables as well.
        """
        wh = cls(spark, root)
        mode = "overwrite" if reset else "ignore"

        def write_empty(name: str) -> None:
            spark.createDataFrame([], SCHEMAS[name]).coalesce(1).write.mode(mode).parquet(wh.path(name))

        with ThreadPoolExecutor(len(SCHEMAS)) as pool:  # many tiny jobs, side by side
            list(pool.map(write_empty, SCHEMAS))
        return wh

    def path(self, name: str) -> str:
        """The folder of a table: one of its name, or the last complete one that replaced it."""
        if folder_exists(self.spark, self.root):
            later = [int(n.rpartition(".")[2]) for n in list_folder(self.spark, self.root)
                     if n.startswith(f"{name}.")]
            for number in sorted(later, reverse=True):
                if folder_exists(self.spark, f"{self.root}/{name}.{number}/_SUCCESS"):
                    return f"{self.root}/{name}.{number}"
        return f"{self.root}/{name}"

    def replace(self, name: str, rows: DataFrame) -> None:
        """Put ``rows`` in the place of a table, from which they may be read.

        They count once all are written.  Readers that opened the old files can go on: only
        those before them are removed, if this object wrote them.
        """
        number = 1 + max((int(n.rpartition(".")[2]) for n in list_folder(self.spark, self.root)
                          if n.startswith(f"{name}.")), default=0)
        rows.write.parquet(f"{self.root}/{name}.{number}")
        made = self._replacements.setdefault(name, [])
        made.append(f"{self.root}/{name}.{number}")
        if len(made) > 2:
            remove_folder(self.spark, made.pop(0))

    def copy(self, root: str) -> "Warehouse":
        """The same tables under another root, to try changes on."""
        other = Warehouse.create(self.spark, root)
        with ThreadPoolExecutor(len(SCHEMAS)) as pool:
            list(pool.map(lambda name: other.append(name, self.read(name)), [n for n in SCHEMAS if n != "fact_log"]))
        other.write_fact(self.fact_stored(), replaces=False, by_month=True)
        return other

    def read(self, name: str) -> DataFrame:
        if name == "fact_sales":
            return self.fact()
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path(name))

    def _fact_folders(self) -> tuple[int, dict[int, list[str]]]:
        """The last merge's id, and the folders of each month's current files."""
        folders: dict[int, list[str]] = {}
        last, fact = 0, self.path("fact_sales")
        for r in sorted(self.read("fact_log").collect()):
            last = r.merge_id
            folder = f"{fact}/version={r.version}/{PARTITION_COLUMN}={r.sale_month}"
            folders[r.sale_month] = [*([] if r.replaces else folders.get(r.sale_month, [])),
                                     *([folder] if r.version else [])]
        return last, folders

    def fact_stored(self, months: list[int] | None = None) -> DataFrame:
        """The fact with its storage month; only the files of ``months`` when given."""
        _, folders = self._fact_folders()
        paths = [f for month, some in folders.items() if months is None or month in months for f in some]
        if not paths:
            return self.spark.createDataFrame([], FACT_STORED)
        return (self.spark.read.schema(FACT_STORED).option("basePath", self.path("fact_sales"))
                .parquet(*paths).select(*FACT_COLUMNS, PARTITION_COLUMN))

    def write_fact(self, rows: DataFrame, replaces: bool, emptied: list[int] | None = None,
                   by_month: bool = False) -> None:
        """Write months of the fact as a new version, then make it current.

        Months in ``emptied`` that have no rows any more lose their files.
        ``by_month`` is for rows read from a fact, which lie by month already and need not move.
        Files that the merge before this one replaced are removed, if this
        object wrote them: readers opened since then never use them.
        """
        version = uuid.uuid4().hex[:12]
        folder = f"{self.path('fact_sales')}/version={version}"
        placed = rows if by_month else rows.hint("rebalance", PARTITION_COLUMN)
        placed.write.partitionBy(PARTITION_COLUMN).parquet(folder)
        self._written.add(version)
        months = [int(name.partition("=")[2]) for name in list_folder(self.spark, folder)
                  if name.startswith(f"{PARTITION_COLUMN}=")]
        gone = sorted(set(emptied or ()) - set(months))
        if not months and not gone:
            return
        last, before = self._fact_folders()
        log = self.spark.createDataFrame([(last + 1, m, version, replaces) for m in months]
                                         + [(last + 1, m, None, True) for m in gone], FACT_LOG)
        self.append("fact_log", log.coalesce(1))
        for old in self._replaced:
            remove_folder(self.spark, old)
        unused = [f for m in [*months, *gone] for f in before.get(m, [])] if replaces else []
        self._replaced = [f for f in unused if f.split("version=")[1].split("/")[0] in self._written]

    def merge_folders(self) -> None:
        """Write the months anew to which many small loads have added folders."""
        crowded = [m for m, folders in self._fact_folders()[1].items() if len(folders) > MOST_FOLDERS]
        if crowded:
            self.write_fact(self.fact_stored(crowded), replaces=True)

    def fact(self) -> DataFrame:
        return self.fact_stored().select(*FACT_COLUMNS)

    def table_counts(self, tables: tuple[str, ...] = TABLES) -> DataFrame:
        """Rows of each table, one row per table."""
        parts = [self.read(t).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def applied_loads(self) -> DataFrame:
        return self.read("load_log")

    def register_views(self) -> None:
        """Expose every table and the quarterly store view to SQL, now and after each later load."""
        from tillhouse.operators.reports import register_store_quarterly_view
        self.published = True
        for t in TABLES:
            self.read(t).createOrReplaceTempView(t)
        register_store_quarterly_view(self)


@dataclass
class LoadCounts:
    """What one load step did with its staged lines and master rows."""

    staged: int = 0
    rejected: int = 0
    unmatched: int = 0
    duplicate: int = 0
    inserted: int = 0
    updated: int = 0
    products_loaded: int = 0
    customers_loaded: int = 0

    def rows(self) -> list[tuple[str, int]]:
        names = ("staged", "rejected", "unmatched", "duplicate", "inserted", "updated",
                 "products_loaded", "customers_loaded")
        return [(n, int(getattr(self, n))) for n in names]


def _metrics(observation: Observation, written: DataFrame, names: tuple[str, ...]) -> dict:
    """Observed counts of a write; zeros when the written rows were empty.

    Spark collects no observed metrics when an empty input is optimised
    away; only then (checked) are the counts taken as zero.
    """
    try:
        row = observation.get
        return {n: row[n] for n in names}
    except Exception:
        if written.isEmpty():
            return {n: 0 for n in names}
        raise


def _append_new(wh: Warehouse, name: str, incoming: DataFrame) -> int:
    """Append rows whose key the table lacks; returns how many were added."""
    key, stored = DIM_KEYS.get(name, "ingest_seq"), wh.read(name)
    # Comparing keys with an empty table would still move every row.
    fresh = incoming if stored.isEmpty() else dims.insert_if_absent(stored, incoming, key)
    observed = Observation(f"{name}_added")
    wh.append(name, fresh.observe(observed, F.count(F.lit(1)).alias("n")))
    return _metrics(observed, fresh, ("n",))["n"]


def merge_into_fact(wh: Warehouse, incoming: DataFrame, insert_only: bool,
                    months: DataFrame | None = None) -> tuple[int, int]:
    """Merge fact rows (with ``sale_month``) into the stored fact.

    Returns (inserted, updated).  ``months`` (time_id, sale_month) of the
    batch's orders, when given, names the touched months without recomputing
    the incoming rows.  Only those months are read.  New keys alone are added
    as further files; an update rewrites the months it touches.
    """
    # One value per calendar month comes back to the driver.
    source = incoming if months is None else months
    touched = [r[0] for r in source.select(PARTITION_COLUMN).distinct().collect()]
    if not touched:
        return 0, 0
    existing = wh.fact_stored(touched)
    none_stored = existing.isEmpty()
    if insert_only or none_stored:
        observed = Observation("fact_inserted")
        # Comparing keys with an empty table would still move every row.
        fresh = incoming if none_stored else new_sales(existing, incoming)
        wh.write_fact(fresh.observe(observed, F.count(F.lit(1)).alias("n")), replaces=False)
        inserted = _metrics(observed, fresh, ("n",))["n"]
        wh.merge_folders()
        return inserted, 0
    merged = merge_sales(existing, incoming)
    observed = Observation("fact_merged")
    wh.write_fact(merged.observe(observed, F.count_if(F.col("action") == "insert").alias("ins"),
                                 F.count_if(F.col("action") == "update").alias("upd"))
                  .drop("action"), replaces=True)
    counts = _metrics(observed, merged, ("ins", "upd"))
    return counts["ins"], counts["upd"]


def load_lines(wh: Warehouse, lines: DataFrame, products: DataFrame, customers: DataFrame,
               *, per_load: bool = False, insert_only: bool = False,
               master_dims: bool = True, track_revenue: bool = False) -> LoadCounts:
    """Apply one batch of staged lines to the warehouse.

    ``per_load=False`` treats the batch as one load: a sale key keeps its
    first arrived line.  ``per_load=True`` applies the batch's loads in
    ``load_id`` order: a new key is inserted from its first load, and its
    quantity and amount come from the first line of the latest load holding
    it; an order's time comes from the first load that brings it.
    ``insert_only=True`` never changes stored fact rows (streaming loads).
    ``master_dims=False`` skips adding product, customer, supplier and store
    keys, for later steps of a run whose master data was already applied.
    ``track_revenue=True`` (with ``per_load``) records what each load changes in the
    stores' quarterly revenue.

    The counts also go to the table ``load_counts``, and views registered over
    this warehouse follow the load.
    """
    counts = LoadCounts()
    times = months = None
    # Only what the tables store is kept between the steps: no names, and the text of a time only for the quarantine.
    carried = [*PAYLOAD, "status", "reason", "sale_ts", "supplier_id", "store_id", "total_sale",
               *(["load_id"] if per_load else [])]
    rejected_text = F.when(F.col("status") == "rejected", F.col("transaction_date"))
    classified = (classify_lines(spread(lines), products, customers).withColumn("transaction_date", rejected_text)
                  .select(*carried).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        _append_new(wh, "quarantine", rejected_lines(classified))
        # One pass over the persisted lines for the status counts.
        totals = classified.agg(
            F.count(F.lit(1)).alias("staged"),
            F.count_if(F.col("status") == "rejected").alias("rejected"),
            F.count_if(F.col("status") == "unmatched").alias("unmatched"),
            F.count_if(F.col("status") == "loadable").alias("loadable")).first()
        counts.staged, counts.rejected, counts.unmatched = (
            totals["staged"], totals["rejected"], totals["unmatched"])

        loadable = classified.filter(F.col("status") == "loadable")
        stored = ["supplier_id", "store_id", "quantity", "total_sale"]
        if per_load:
            kept = first_values(loadable, SALE_KEY, stored, load_order(-F.col("load_id")))
            times = first_values(loadable, ["order_id"], ["sale_ts"], load_order(F.col("load_id")))
        else:
            kept = first_values(loadable, SALE_KEY, stored, F.col("ingest_seq"))
            times = dims.order_times(loadable)
        # The time dimension and the months both come from the orders' times.
        times.persist()

        if master_dims:
            counts.products_loaded = _append_new(wh, "dim_product", dims.dim_product(products))
            counts.customers_loaded = _append_new(wh, "dim_customer",
                                                  dims.dim_customer(customers))
            _append_new(wh, "dim_supplier", dims.dim_supplier(products))
            _append_new(wh, "dim_store", dims.dim_store(products))
        first_times = wh.read("dim_time").isEmpty()
        _append_new(wh, "dim_time", dims.dim_time(times))

        # Every batch order now has its stored time row, which fixes its
        # partition; into a new warehouse those rows are this batch's times.
        months = (batch_months(times) if first_times
                  else order_months(times, wh.read("dim_time"))).persist()
        if track_revenue:
            revenue.record_changes(wh, loadable, months)
        incoming = fact_rows(kept).join(months, "time_id")
        counts.inserted, counts.updated = merge_into_fact(wh, incoming, insert_only, months)
        kept_rows = counts.inserted + counts.updated if not insert_only else kept.count()
        counts.duplicate = totals["loadable"] - kept_rows
        wh.append("load_counts", wh.spark.createDataFrame(counts.rows(), "metric string, value bigint")
                  .select(F.current_timestamp().alias("loaded_at"), "metric", "value").coalesce(1))
        if track_revenue:
            revenue.refresh_totals(wh)
        if wh.published:
            wh.register_views()
    finally:
        classified.unpersist()
        for derived in (times, months):
            if derived is not None:
                derived.unpersist()
    return counts
