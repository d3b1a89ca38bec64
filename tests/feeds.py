"""Small made-up feed tables written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tillhouse import schemas

# Made-up product master rows: (id, name, price text, supplier id, supplier name, store id, store name)
PRODUCTS = [
    (3, "Cable", "5.00$", 10, "Acme Ltd", 2, "South"),
    (1, "Lamp", "10.50$", 10, "Acme", 1, "North"),
    (2, "Desk", "$100.00", 20, "Birch", 1, "North"),
    (4, "Shelf", " 40.00$ ", 30, "Birch", 1, "North"),
    (5, "Rug", "25.00", 40, "Cedar", 3, "West"),
    (6, "Vase", "free", 10, "Acme", 1, "North"),
    (7, "Broken", "1.00$", None, "Acme", 1, "North"),
    (8, "   ", "2.00$", 10, "Acme", 1, "North"),
    (9, "Clock", "1,299.99$", 10, "Acme", 1, "North"),
    (11, "Mat" * 60, "3.00$", 10, "Acme", 1, "North"),
]

# Made-up customer master rows: (ingest_seq, id, name, gender)
CUSTOMERS = [
    (1, 1, "Customer A", "Female"),
    (2, 2, "Customer B", "Male"),
    (3, 1, "Customer A2", "Female"),
    (4, None, "Customer C", "Male"),
    (5, 3, "", "Male"),
    (6, 4, "Customer D", "Prefer not to say"),
]

# Made-up staged lines: (order, date text, product, quantity, customer)
LINES = [
    (100, "1/5/2019 9:05", 1, 1, 1),
    (100, "1/5/2019 9:05", 2, 1, 1),
    (100, "1/5/2019 9:05", 1, 9, 1),
    (101, "3/4/2019 14:30", 1, 1, 2),
    (101, "3/4/2019 14:30", 2, 2, 2),
    (101, "4/6/2019 8:00", 4, 1, 2),
    (102, "7/1/2019 0:00", 1, 10, 1),
    (103, "12/31/2019 23:59", 3, 0, 2),
    (104, "1/1/2020 10:00", 3, 4, 1),
    (105, "6/30/2019 12:00", 99, 1, 1),
    (106, "6/30/2019 12:00", 1, 1, 99),
    (None, "6/30/2019 12:00", 1, 1, 1),
    (107, "2/30/2019 9:05", 1, 1, 1),
    (107, "4/7/19 9:05", 1, 1, 1),
    (107, "4/7/2019", 1, 1, 1),
    (107, "4/7/2019 9:05:11", 1, 1, 1),
    (107, "2019-04-07 09:05", 1, 1, 1),
    (107, " 4/7/2019 9:05", 1, 1, 1),
    (108, "5/5/2019 10:00", 2, 1000000, 1),
]


def write_feeds(spark, lines=LINES, products=PRODUCTS, customers=CUSTOMERS,
                refresh=(), loads=None) -> str:
    """Write the four feed tables to a new folder and return its path."""
    root = tempfile.mkdtemp(prefix="tillhouse-feeds-")
    base = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    txn = []
    for i, (order, date, product, qty, customer) in enumerate(lines):
        load = loads[i] if loads else 1
        txn.append((i + 1, order, date, product, qty, customer, load,
                    base + dt.timedelta(hours=i)))
    spark.createDataFrame(txn, schemas.TXN_LINES).write.parquet(
        os.path.join(root, "txn_lines.parquet"))
    spark.createDataFrame(list(products), schemas.PRODUCT_FEED).write.parquet(
        os.path.join(root, "product_master.parquet"))
    spark.createDataFrame(list(refresh), schemas.PRODUCT_REFRESH_FEED).write.parquet(
        os.path.join(root, "product_refresh.parquet"))
    spark.createDataFrame(list(customers), schemas.CUSTOMER_FEED).write.parquet(
        os.path.join(root, "customer_master.parquet"))
    return root
