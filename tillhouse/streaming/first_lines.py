"""Exact deduplication of a stream with bounded state: each sale key's first arrived line, once.

Lines may reach the stream in another order than they were staged in.  A line is
therefore held until the watermark over ``staged_at`` has passed it: ``ingest_seq``
rises with ``staged_at``, so no earlier line can still come.  It is emitted if none
came.  Keys are remembered, without the rest of their lines, for as long as resent
lines are expected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import SALE_KEY
from tillhouse.streaming.load import write_stream_to_table

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_line_stream(enriched: DataFrame, delay: str = "1 day", remember_days: int = 120) -> DataFrame:
    """Each sale key of an enriched stream once, as its first arrived line.

    ``enriched`` needs ``staged_at``.  ``delay`` is how far the stream's order may
    differ from the order of staging; lines that come later than that are left out,
    and :func:`tillhouse.streaming.dropped_lines` counts them.  A line resent more
    than ``remember_days`` after the key's last line counts as a new sale.  Up to
    those two bounds the result is that of the batch load, whatever the triggers
    hold.  The newest lines, up to ``delay`` old, come out once later lines arrive.
    Start the stream with :func:`start_first_lines`.
    """
    lines = enriched.withWatermark("staged_at", delay)
    earlier = lines.select(*[F.col(c).alias(f"earlier_{c}") for c in (*SALE_KEY, "ingest_seq", "staged_at")])
    same_key = [F.col(c) == F.col(f"earlier_{c}") for c in SALE_KEY]
    # Both bounds on staged_at let Spark forget lines; the order itself is that of ingest_seq.
    remembered = F.col("earlier_staged_at").between(
        F.col("staged_at") - F.make_dt_interval(F.lit(remember_days)), F.col("staged_at"))
    came_before = F.least("earlier_ingest_seq", "ingest_seq") != F.col("ingest_seq")
    return (lines.join(earlier, [*same_key, remembered, came_before], "left_outer")
            .where("earlier_ingest_seq IS NULL").select(*enriched.columns))


def start_first_lines(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append :func:`first_line_stream` to a Parquet table, with a state store that need not fit in memory."""
    conf = lines.sparkSession.conf
    before = conf.get(STATE_STORE_SETTING)
    conf.set(STATE_STORE_SETTING, STATE_STORE)
    try:
        return write_stream_to_table(lines, path, checkpoint)
    finally:
        conf.set(STATE_STORE_SETTING, before)
