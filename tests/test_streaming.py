"""The streaming load survives a stop and a replay and ends equal to the batch load."""

import os
import tempfile

from pyspark.sql import functions as F

from tillhouse import schemas, streaming
from tillhouse.plans import jobs, warehouse
from tillhouse.plans.warehouse import Warehouse, load_lines

from .feeds import LINES, write_feeds

LOADS = [1] * 2 + [2] + [1] * 7 + [2] * (len(LINES) - 10)


def _fact_rows(df):
    return sorted(tuple(r) for r in df.select(*[f.name for f in schemas.FACT_SALES.fields]).collect())


def test_many_small_loads_leave_few_folders(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_FOLDERS", 2)
    tables = write_feeds(spark, [(i, "1/5/2019 9:05", 1, i, 1) for i in range(5)])
    m = jobs.masters_for(spark, tables)
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="tillhouse-folders-"))
    lines = spark.read.parquet(f"{tables}/txn_lines.parquet")
    for i in range(5):
        load_lines(wh, lines.where(F.col("order_id") == i), m.products, m.customers, insert_only=True)
        assert all(len(folders) <= 2 for folders in wh._fact_folders()[1].values())
    assert sorted(r.quantity for r in wh.fact().collect()) == list(range(5))
