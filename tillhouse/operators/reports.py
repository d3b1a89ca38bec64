"""The analysis reports over the star schema.

Each report joins the sales fact to the dimensions it needs; years, quarters and
months come from the fact's own storage month.  Reports that
group by names first aggregate the fact by the underlying ids (a partial
aggregation that shrinks the data to one row per id combination), then join
the small per-id result to the name dimensions and aggregate again by name,
because several ids may share a name and then merge.  Sorting and limits are
applied last.

``wh`` is a :class:`~tillhouse.plans.warehouse.Warehouse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import season
from tillhouse.operators.fact import PARTITION_COLUMN

FACT_ONLY = ("order_id", "product_id", "customer_id", "supplier_id", "time_id", "store_id",
             "quantity", "total_sale")
VIEW_NAME = "store_quarterly_sales"


def _fact(wh) -> DataFrame:
    return wh.read("fact_sales")


def _months(year: int) -> list[int]:
    return [year * 100 + month for month in range(1, 13)]


def _dated_fact(wh, year: int | None = None) -> DataFrame:
    """The fact with the year, quarter and month of each order, of one year if given.

    They come from the fact's storage month, which is that of the order's row
    in the time dimension, so no join is needed; one year reads only its files.
    """
    stored = wh.fact_stored(None if year is None else _months(year))
    month = F.col(PARTITION_COLUMN) % 100
    return (stored.withColumn("year", F.floor(F.col(PARTITION_COLUMN) / 100).cast("int"))
            .withColumn("month", month.cast("int"))
            .withColumn("quarter", F.ceil(month / 3).cast("int")))


def _times(wh, *cols) -> DataFrame:
    return wh.read("dim_time").select("time_id", *cols)


def _money_sum(col: str, alias: str) -> F.Column:
    return F.sum(col).cast("decimal(20,2)").alias(alias)


def sales_in_year(wh, year: int = 2019) -> DataFrame:
    """Fact rows whose order falls in ``year`` (by the time dimension)."""
    return wh.fact_stored(_months(year)).select(*FACT_ONLY)


def wide_sales(wh) -> DataFrame:
    """Every fact row with the attributes of all five dimensions."""
    f = _fact(wh)
    # The longest dimensions first, while the rows that move are still short.
    return (f.join(_times(wh, "transaction_date", "year", "quarter", "month", "weekend"),
                   "time_id")
             .join(wh.read("dim_customer"), "customer_id")
             .join(wh.read("dim_product"), "product_id")
             .join(wh.read("dim_supplier"), "supplier_id")
             .join(wh.read("dim_store"), "store_id")
             .select("order_id", "product_id", "customer_id", "quantity", "total_sale",
                     "product_name", "price", "customer_name", "gender", "supplier_name",
                     "store_name", "transaction_date", "year", "quarter", "month", "weekend"))


def top_products(wh, year: int = 2019, k: int = 5) -> DataFrame:
    """The k largest revenue groups of (product id, month, weekend) in one year.

    Ties are broken by product id, month and weekend.  Names come from the
    product dimension after the top k is chosen, so ids sharing a name stay
    separate groups.
    """
    groups = (_dated_fact(wh, year).select("time_id", "product_id", "month", "total_sale")
              .join(_times(wh, "weekend"), "time_id")
              .groupBy("product_id", "month", "weekend")
              .agg(_money_sum("total_sale", "revenue")))
    order = [F.col("revenue").desc(), F.col("product_id"), F.col("month"), F.col("weekend")]
    top = groups.orderBy(*order).limit(k)
    names = wh.read("dim_product").select("product_id", "product_name")
    return (top.join(names, "product_id", "left").orderBy(*order)
               .select("product_name", "month", "weekend", "revenue"))


def _by_store_quarter(wh, year: int | None = None) -> DataFrame:
    per_id = (_dated_fact(wh, year).groupBy("store_id", "year", "quarter")
              .agg(F.sum("total_sale").alias("_rev")))
    return per_id.join(wh.read("dim_store"), "store_id")


def store_quarterly_revenue(wh, year: int = 2019) -> DataFrame:
    """Revenue per quarter and store name in one year."""
    rows = _by_store_quarter(wh, year)
    return (rows.groupBy("year", "quarter", "store_name")
                .agg(_money_sum("_rev", "total_revenue"))
                .orderBy("year", "quarter", "store_name"))


def store_quarterly_sales(wh) -> DataFrame:
    """Revenue per store name, year and quarter over all years."""
    rows = _by_store_quarter(wh)
    return (rows.groupBy("store_name", "year", "quarter")
                .agg(_money_sum("_rev", "total_quarterly_sales"))
                .orderBy("store_name", "year", "quarter"))


def register_store_quarterly_view(wh, name: str = VIEW_NAME) -> DataFrame:
    """(Re)register the quarterly store revenue view over the warehouse as it is now."""
    df = store_quarterly_sales(wh)
    df.createOrReplaceTempView(name)
    return df


def supplier_contribution(wh) -> DataFrame:
    """Revenue by store, supplier and product names over all time."""
    per_id = (_fact(wh).groupBy("store_id", "supplier_id", "product_id")
              .agg(F.sum("total_sale").alias("_rev")))
    named = (per_id.join(wh.read("dim_store"), "store_id")
                   .join(wh.read("dim_supplier"), "supplier_id")
                   .join(wh.read("dim_product").select("product_id", "product_name"),
                         "product_id"))
    return (named.groupBy("store_name", "supplier_name", "product_name")
                 .agg(_money_sum("_rev", "total_sales_contribution"))
                 .orderBy("store_name", "supplier_name", "product_name"))


def seasonal_product_sales(wh) -> DataFrame:
    """Revenue per season and product name, years pooled."""
    per_id = (_dated_fact(wh).groupBy(season(F.col("month")).alias("season"), "product_id")
              .agg(F.sum("total_sale").alias("_rev")))
    named = per_id.join(wh.read("dim_product").select("product_id", "product_name"),
                        "product_id")
    return (named.groupBy("season", "product_name")
                 .agg(_money_sum("_rev", "total_seasonal_sales"))
                 .orderBy("season", "product_name"))


def monthly_store_supplier_sales(wh) -> DataFrame:
    per_id = (_dated_fact(wh).groupBy("store_id", "supplier_id", "year", "month")
              .agg(F.sum("total_sale").alias("_rev")))
    named = (per_id.join(wh.read("dim_store"), "store_id")
                   .join(wh.read("dim_supplier"), "supplier_id"))
    return (named.groupBy("store_name", "supplier_name", "year", "month")
                 .agg(_money_sum("_rev", "total_monthly_sales")))


def revenue_volatility(wh) -> DataFrame:
    """Month-over-month revenue change (percent) per store and supplier name pair.

    The previous month is the preceding month with sales for the pair, across
    gaps and year ends; the change is null for the first month and when the
    previous revenue is zero.  Computed in double.
    """
    monthly = monthly_store_supplier_sales(wh)
    w = Window.partitionBy("store_name", "supplier_name").orderBy("year", "month")
    prev = F.lag("total_monthly_sales").over(w)
    # The difference is taken exactly in decimal, then divided in double.
    change = (F.col("total_monthly_sales") - F.col("_prev")).cast("double")
    prev_d = F.col("_prev").cast("double")
    pct = F.when(prev_d != 0, change / prev_d * F.lit(100.0))
    return (monthly.withColumn("_prev", prev)
                   .withColumn("revenue_volatility_percentage", pct)
                   .drop("_prev")
                   .orderBy("store_name", "supplier_name", "year", "month"))


def revenue_rollup(wh) -> DataFrame:
    """Revenue at five levels: product, supplier, store, year and grand total.

    The fact is aggregated to the leaf (year, store, supplier, product names)
    first; the rollup then expands only those leaf rows.
    """
    per_id = (_dated_fact(wh).groupBy("year", "store_id", "supplier_id", "product_id")
              .agg(F.sum("total_sale").alias("_rev")))
    named = (per_id.join(wh.read("dim_store"), "store_id")
                   .join(wh.read("dim_supplier"), "supplier_id")
                   .join(wh.read("dim_product").select("product_id", "product_name"),
                         "product_id"))
    keys = ["year", "store_name", "supplier_name", "product_name"]
    leaf = named.groupBy(*keys).agg(F.sum("_rev").alias("_rev"))
    return (leaf.rollup(*keys).agg(_money_sum("_rev", "total_revenue"))
                .orderBy(*[F.col(c).asc_nulls_first() for c in keys]))


def half_year_product_sales(wh) -> DataFrame:
    """Revenue and units per year, product name and half (H1, H2)."""
    half = F.when(F.col("month") <= 6, F.lit("H1")).otherwise(F.lit("H2"))
    per_id = (_dated_fact(wh).groupBy("year", half.alias("half_year"), "product_id")
              .agg(F.sum("total_sale").alias("_rev"), F.sum("quantity").alias("_qty")))
    named = per_id.join(wh.read("dim_product").select("product_id", "product_name"),
                        "product_id")
    return (named.groupBy("year", "product_name", "half_year")
                 .agg(_money_sum("_rev", "total_revenue"),
                      F.sum("_qty").cast("bigint").alias("total_quantity_sold"))
                 .orderBy("year", "product_name", "half_year"))


def _spike_report(wh, spikes: DataFrame, total_type: str) -> DataFrame:
    avg = F.col("_sum").cast("double") / F.col("_n").cast("double")
    names = wh.read("dim_product").select("product_id", "product_name")
    return (spikes.join(names, "product_id")
                  .select("transaction_date", "product_name",
                          F.col("total_sale").cast(total_type).alias("total_sale"),
                          avg.alias("daily_average_sales"),
                          (F.col("total_sale").cast("double") - avg).alias("sales_deviation"))
                  .orderBy("product_name", "transaction_date"))


def _above_factor(rows: DataFrame, factor: int) -> DataFrame:
    """Rows whose total exceeds ``factor`` times the product average, compared exactly.

    The per-product sum and count are a small grouped result joined back on
    product id, instead of a window over each product's rows, so the
    best-selling product is never gathered into one task.
    """
    stats = rows.groupBy("product_id").agg(F.sum("total_sale").alias("_sum"),
                                           F.count(F.lit(1)).alias("_n"))
    return (rows.join(stats, "product_id")
                .filter(F.col("total_sale") * F.col("_n") > F.lit(factor) * F.col("_sum")))


def sales_spikes(wh, factor: int = 2) -> DataFrame:
    """Sale lines worth more than ``factor`` times their product's average line.

    The average covers all the product's fact rows over all time, the spike
    included.
    """
    lines = _fact(wh).select("product_id", "time_id", "total_sale")
    spikes = _above_factor(lines, factor).join(_times(wh, "transaction_date"), "time_id")
    return _spike_report(wh, spikes, "decimal(10,2)")


def daily_sales_spikes(wh, factor: int = 2) -> DataFrame:
    """Product-days with revenue above ``factor`` times the product's average day."""
    days = (_fact(wh).select("product_id", "time_id", "total_sale")
            .join(_times(wh, "transaction_date"), "time_id")
            .groupBy("product_id", "transaction_date")
            .agg(F.sum("total_sale").alias("total_sale")))
    return _spike_report(wh, _above_factor(days, factor), "decimal(20,2)")


def store_daily_revenue(wh) -> DataFrame:
    """Revenue, orders and sale lines per store name and sale date.

    The date is the order's recorded date.  Orders are counted distinctly per
    name and day, so an order whose lines sit under two store ids sharing a
    name counts once.
    """
    per_id = (_fact(wh).select("time_id", "store_id", "order_id", "total_sale")
              .join(_times(wh, "transaction_date"), "time_id")
              .join(wh.read("dim_store"), "store_id"))
    return (per_id.groupBy("store_name", "transaction_date")
            .agg(_money_sum("total_sale", "revenue"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("sale_lines"))
            .orderBy("store_name", "transaction_date"))


def customer_purchase_summary(wh) -> DataFrame:
    """Per customer: orders, sale lines, revenue, and first and last sale date."""
    per_line = (_fact(wh).select("time_id", "customer_id", "order_id", "total_sale")
                .join(_times(wh, "transaction_date"), "time_id"))
    summary = (per_line.groupBy("customer_id")
               .agg(F.count_distinct("order_id").alias("orders"),
                    F.count(F.lit(1)).alias("sale_lines"),
                    _money_sum("total_sale", "revenue"),
                    F.min("transaction_date").alias("first_sale_date"),
                    F.max("transaction_date").alias("last_sale_date")))
    return (summary.join(wh.read("dim_customer").select("customer_id", "customer_name"),
                         "customer_id")
            .select("customer_id", "customer_name", "orders", "sale_lines", "revenue",
                    "first_sale_date", "last_sale_date"))


def customer_retention(wh) -> DataFrame:
    """How many customers of each first-purchase month buy again in each later month."""
    month = F.make_date(F.floor(F.col(PARTITION_COLUMN) / 100).cast("int"),
                        (F.col(PARTITION_COLUMN) % 100).cast("int"), F.lit(1))
    active = wh.fact_stored().select("customer_id", month.alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(cohorts, "customer_id")
            .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_later", "cohort_size", "customers",
                    (F.col("customers") / F.col("cohort_size")).alias("retention")))
