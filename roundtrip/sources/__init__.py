"""Typed readers for the landed feeds and the stored tables."""

from roundtrip.sources.files import load_table
from roundtrip.sources.orders import (
    order_feed_rejects, order_message_rejects, order_stream,
    parse_order_messages, quarantine_orders, read_order_feed,
    rejected_orders, repair_orders)
from roundtrip.sources.accounts import read_account_feed

__all__ = [
    "load_table", "order_feed_rejects", "order_message_rejects",
    "order_stream", "parse_order_messages", "quarantine_orders",
    "read_account_feed", "read_order_feed", "rejected_orders", "repair_orders",
]
