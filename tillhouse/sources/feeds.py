"""Feed readers with declared schemas.

Parquet feeds are read with their schema declared, so a changed upstream
column type fails loudly instead of being inferred.  Text (CSV) feeds are read
as all-string columns, bound by position, and typed with ``try_cast`` so that
a bad number becomes a reject instead of a failed job.  JDBC feeds are read in
parallel slices of a numeric key column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse import schemas

# Inputs with fewer partitions than this are spread before per-line work.
NARROW_INPUT = 8


def _text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def read_feed(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
              with_file: bool = False, **options) -> DataFrame:
    """Read one feed with a declared schema.

    ``fmt='csv'`` reads text with a header line, binds fields by position and
    adds ``<column>_text`` for every non-string column so callers can report
    rows whose numbers do not parse; the typed column is null for them.
    ``with_file`` adds the path of each row's text file as ``_file``.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        raw = (spark.read.schema(_text_schema(schema))
               .option("header", "true").option("mode", "PERMISSIVE")
               .options(**options).csv(path))
        cols = [F.col("_metadata.file_path").alias("_file")] if with_file else []
        for f in schema.fields:
            if isinstance(f.dataType, StringType):
                cols.append(F.col(f.name))
            else:
                trimmed = F.trim(F.col(f.name))
                cols.append(trimmed.try_cast(f.dataType).alias(f.name))
                cols.append(F.col(f.name).alias(f"{f.name}_text"))
        return raw.select(*cols)
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").options(**options)
        return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    raise ValueError(f"unknown feed format {fmt!r}")


def read_txn_lines(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return read_feed(spark, path, schemas.TXN_LINES, fmt, **options)


def read_product_feed(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return read_feed(spark, path, schemas.PRODUCT_FEED, fmt, **options)


def read_product_refresh_feed(spark: SparkSession, path: str, fmt: str = "parquet",
                              **options) -> DataFrame:
    return read_feed(spark, path, schemas.PRODUCT_REFRESH_FEED, fmt, **options)


def read_customer_feed(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return read_feed(spark, path, schemas.CUSTOMER_FEED, fmt, **options)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow input over the cluster before heavy per-row work.

    A feed delivered as one or a few large Parquet row groups is read by as
    many tasks.  When the input has fewer than ``NARROW_INPUT`` partitions it
    is repartitioned round-robin to the cluster's parallelism, capped by the
    configured shuffle partitions.  Wider inputs (many files, or a streaming
    micro-batch of many files) are returned unchanged, without a shuffle.
    """
    n = df.rdd.getNumPartitions()
    spark = df.sparkSession
    target = min_partitions or min(spark.sparkContext.defaultParallelism,
                                   int(spark.conf.get("spark.sql.shuffle.partitions")))
    if n < min(target, NARROW_INPUT):
        return df.repartition(target)
    return df
