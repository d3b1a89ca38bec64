"""Reading feeds and writing staging and master tables."""

from tillhouse.sources.feeds import (
    read_customer_feed, read_feed, read_product_feed, read_product_refresh_feed,
    read_table, read_txn_lines, spread,
)
from tillhouse.sources.staging import stage_transactions

__all__ = [
    "read_customer_feed", "read_feed", "read_product_feed", "read_product_refresh_feed",
    "read_table", "read_txn_lines", "spread", "stage_transactions",
]
