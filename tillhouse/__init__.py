"""tillhouse: a retail sales warehouse on Apache Spark.

Master-data and transaction feeds are typed and checked, staged lines are
enriched with product and customer master data, deduplicated per sale key and
loaded into a star schema (five dimensions and a sales fact), in batch or with
Structured Streaming.  Reports, data-quality checks and sketches run on the
warehouse with Spark's built-in DataFrame operators.
"""

__version__ = "0.1.0"
