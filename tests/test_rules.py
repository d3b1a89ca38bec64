"""Column rules, refusals and text feeds."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import parse_price, parse_sale_time
from tillhouse.operators.ingest import DuplicateKeyError, require_unique
from tillhouse.sources import read_feed, stage_transactions
from tillhouse.sources.staging import FeedRefused

SALE_TIMES = {
    "1/5/2019 9:05": dt.datetime(2019, 1, 5, 9, 5),
    "01/05/2019 09:05": dt.datetime(2019, 1, 5, 9, 5),
    "12/31/2019 23:59": dt.datetime(2019, 12, 31, 23, 59),
    "2/29/2020 0:00": dt.datetime(2020, 2, 29, 0, 0),
    "2/29/2019 0:00": None,
    "2/30/2021 9:05": None,
    "4/31/2018 14:48": None,
    "13/1/2019 9:05": None,
    "0/1/2019 9:05": None,
    "1/0/2019 9:05": None,
    "4/7/19 9:05": None,
    "4/7/2019": None,
    "4/7/2019 9:05:11": None,
    "2019-04-07 09:05": None,
    " 4/7/2019 9:05": None,
    "4/7/2019 9:05 ": None,
    "4/7/2019 24:00": None,
    "4/7/2019 9:5": None,
    "4/7/2019  9:05": None,
    "4/7/2019 9:05\n": None,
    "4/7/2019 9:05\u0085": None,
    "4/7/2019 9:05\u2028": None,
    "\n4/7/2019 9:05": None,
    "": None,
    None: None,
}

PRICES = {
    "129.99$": D("129.99"), "$129.99": D("129.99"), "129.99": D("129.99"),
    " 129.99$ ": D("129.99"), "12345678.9": D("12345678.90"), "7$": D("7.00"),
    "$$5.5": D("5.50"), "1,299.99$": None, "free": None, "N/A": None, "TBD$": None,
    "12..50$": None, "-": None, "": None, None: None, "123456789": None, "1.999": None,
    ".50": None, "-5.00": None, "12.50\n": D("12.50"), "12.50\u0085": None, "12.50\u2028": None,
    "12.50\n3": None,
}


def test_sale_time_rule(spark):
    df = spark.createDataFrame([(k,) for k in SALE_TIMES], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_sale_time(F.col("t")).alias("ts")).collect()}
    assert got == SALE_TIMES


def test_price_rule(spark):
    df = spark.createDataFrame([(k,) for k in PRICES], "p string")
    got = {r.p: r.v for r in df.select("p", parse_price(F.col("p")).alias("v")).collect()}
    assert got == PRICES


def test_repeated_product_id_fails(spark):
    feed = spark.createDataFrame([(1, "A", "1$", 1, "S", 1, "T"), (1, "B", "2$", 1, "S", 1, "T")],
                                 schemas.PRODUCT_FEED)
    with pytest.raises(DuplicateKeyError):
        require_unique(feed, "product_id", "product feed")


def test_staging_refuses_feed_with_missing_field(spark):
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 10, "1/1/2020 1:00", 5, 1, 7, 1, now), (2, 10, None, 5, 1, 7, 1, now)]
    feed = spark.createDataFrame(rows, schemas.TXN_LINES)
    target = os.path.join(tempfile.mkdtemp(prefix="tillhouse-stage-"), "staging")
    with pytest.raises(FeedRefused):
        stage_transactions(spark, feed, target)
    assert not os.path.exists(target)
    staged, n = stage_transactions(spark, feed.limit(1), target)
    assert n == 1 and staged.count() == 1


def test_csv_feed_binds_by_position_and_types_leniently(spark):
    folder = tempfile.mkdtemp(prefix="tillhouse-csv-")
    path = os.path.join(folder, "products.csv")
    with open(path, "w", newline="") as f:
        f.write("productID,productName,productPrice,supplierID,supplierName,storeID,storeName\r\n")
        f.write('3,"Cable, long",5.00$,10,Acme,2,South\r\n')
        f.write("x,Broken,1.00$,10,Acme,1,North\r\n")
        f.write(" 4 ,Shelf,40.00$,30,Birch,1,North,extra\r\n")
    df = read_feed(spark, path, schemas.PRODUCT_FEED, fmt="csv")
    got = {r.product_id_text: (r.product_id, r.product_name, r.store_name) for r in df.collect()}
    assert got["3"] == (3, "Cable, long", "South")
    assert got["x"][0] is None
    assert got[" 4 "] == (4, "Shelf", "North")


def _write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)


def test_csv_loaders(spark):
    from tillhouse.sources.csv_feeds import (
        ingest_customers_csv, ingest_products_csv, stage_transactions_csv,
    )
    folder = tempfile.mkdtemp(prefix="tillhouse-csv-")
    # Made-up feed files for the test.
    _write(f"{folder}/p.csv", "id,name,price,sid,sname,stid,stname\r\n"
                              "1,Lamp,10.50$,10,Acme,1,North\r\n"
                              "x,Broken,1.00$,10,Acme,1,North\r\n"
                              "6,Vase,free,10,Acme,1,North\r\n")
    products, rejects = ingest_products_csv(spark, f"{folder}/p.csv")
    assert [r.product_id for r in products.collect()] == [1]
    assert sorted(r.reason for r in rejects.collect()) == ["bad_number", "bad_price"]
    _write(f"{folder}/c.csv", "id,name,gender\n1,Customer A,Female\n2,Customer B,Male\n"
                              "1,Customer A2,Female\ny,Customer C,Male\n")
    customers, crejects = ingest_customers_csv(spark, f"{folder}/c.csv")
    assert sorted((r.customer_id, r.customer_name) for r in customers.collect()) == [
        (1, "Customer A"), (2, "Customer B")]
    assert [r.reason for r in crejects.collect()] == ["bad_number"]
    _write(f"{folder}/t.csv", "o,d,p,q,c\n100,1/5/2019 9:05,1,1,1\n100,1/5/2019 9:05,2,two,1\n")
    target = f"{folder}/staging"
    with pytest.raises(FeedRefused):
        stage_transactions_csv(spark, f"{folder}/t.csv", target, load_id=1)
    assert not os.path.exists(target)
    _write(f"{folder}/t2.csv", "o,d,p,q,c\n100,1/5/2019 9:05,1,1,1\n,1/5/2019 9:05,2,3,1\n")
    staged, n = stage_transactions_csv(spark, f"{folder}/t2.csv", target, load_id=1)
    assert n == 2 and staged.filter("order_id IS NULL").count() == 1
