"""Declared schemas of the feeds and of the warehouse tables.

Every read names its schema; nothing is inferred.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Staged transaction lines, one per line of a transaction file.
TXN_LINES = _schema(
    ("ingest_seq", LongType()),
    ("order_id", LongType()),
    ("transaction_date", StringType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("customer_id", LongType()),
    ("load_id", IntegerType()),
    ("staged_at", TimestampType()),
)

# Product master feed: price still text.
PRODUCT_FEED = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("price", StringType()),
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("store_id", LongType()),
    ("store_name", StringType()),
)

# Later refreshes of the product master; a higher refresh_id is later.
PRODUCT_REFRESH_FEED = _schema(
    ("product_id", LongType()),
    ("refresh_id", IntegerType()),
    ("product_name", StringType()),
    ("price", StringType()),
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("store_id", LongType()),
    ("store_name", StringType()),
)

CUSTOMER_FEED = _schema(
    ("ingest_seq", LongType()),
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("gender", StringType()),
)

# Accepted master tables.
PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("price", MONEY),
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("store_id", LongType()),
    ("store_name", StringType()),
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("gender", StringType()),
)

# Warehouse tables.
DIM_PRODUCT = _schema(("product_id", LongType()), ("product_name", StringType()), ("price", MONEY))
DIM_CUSTOMER = CUSTOMERS
DIM_SUPPLIER = _schema(("supplier_id", LongType()), ("supplier_name", StringType()))
DIM_STORE = _schema(("store_id", LongType()), ("store_name", StringType()))
DIM_TIME = _schema(
    ("time_id", LongType()),
    ("transaction_date", DateType()),
    ("weekend", IntegerType()),
    ("time_of_day", StringType()),
    ("half_of_year", IntegerType()),
    ("month", IntegerType()),
    ("quarter", IntegerType()),
    ("year", IntegerType()),
)
FACT_SALES = _schema(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("customer_id", LongType()),
    ("supplier_id", LongType()),
    ("time_id", LongType()),
    ("store_id", LongType()),
    ("quantity", IntegerType()),
    ("total_sale", MONEY),
)

# Enriched, priced sale line (gender is not carried).
ENRICHED = _schema(
    ("ingest_seq", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("customer_id", LongType()),
    ("quantity", IntegerType()),
    ("sale_ts", TimestampNTZType()),
    ("product_name", StringType()),
    ("price", MONEY),
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("customer_name", StringType()),
    ("total_sale", MONEY),
)

SALE_KEY = ["order_id", "product_id", "customer_id"]
PAYLOAD = ["ingest_seq", "order_id", "transaction_date", "product_id", "quantity", "customer_id"]

__all__ = [
    "ArrayType", "BooleanType", "DoubleType", "MONEY", "MONEY_SUM", "TXN_LINES", "PRODUCT_FEED",
    "PRODUCT_REFRESH_FEED", "CUSTOMER_FEED", "PRODUCTS", "CUSTOMERS", "DIM_PRODUCT",
    "DIM_CUSTOMER", "DIM_SUPPLIER", "DIM_STORE", "DIM_TIME", "FACT_SALES", "ENRICHED",
    "SALE_KEY", "PAYLOAD",
]
