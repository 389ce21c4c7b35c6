"""Schemas of the landed feeds, the typed order stream and the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, LongType,
    StringType, StructField, StructType, TimestampType)

from roundtrip.functions.numbers import QTY_TYPE

# Order fields shared by top-level orders and their legs, as landed (text
# numbers) and as typed by the readers.
ORDER_TEXT_FIELDS = [
    "id", "client_order_id", "created_at", "filled_at", "symbol", "side",
    "position_intent", "status", "order_type", "type", "qty", "filled_qty",
    "filled_avg_price", "stop_price",
]
TIME_FIELDS = ("created_at", "filled_at")
QTY_FIELDS = ("qty", "filled_qty")
PRICE_FIELDS = ("filled_avg_price", "stop_price")
NUMBER_FIELDS = QTY_FIELDS + PRICE_FIELDS


def _order_fields(typed: bool) -> list[StructField]:
    fields = []
    for name in ORDER_TEXT_FIELDS:
        if name in TIME_FIELDS:
            dtype = TimestampType()
        elif typed and name in QTY_FIELDS:
            dtype = QTY_TYPE
        elif typed and name in PRICE_FIELDS:
            dtype = DoubleType()
        else:
            dtype = StringType()
        fields.append(StructField(name, dtype))
    return fields


LEG_RAW = StructType(_order_fields(typed=False))
LEG_TYPED = StructType(_order_fields(typed=True))

ORDER_FEED_RAW = StructType(
    [StructField("account_number", StringType())]
    + _order_fields(typed=False)
    + [StructField("legs", ArrayType(LEG_RAW)),
       StructField("polled_at", TimestampType())])

ORDER_MESSAGES_RAW = StructType([
    StructField("msg_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("topic", StringType()),
    StructField("body", StringType()),
])

# The typed order stream: accepted order-feed rows and parsed messages.
ORDER_STREAM = StructType(
    [StructField("account_number", StringType()),
     StructField("msg_id", LongType())]
    + _order_fields(typed=True)
    + [StructField("legs", ArrayType(LEG_TYPED)),
       StructField("polled_at", TimestampType())])

ACCOUNT_FEED_RAW = StructType([
    StructField("account_number", StringType()),
    StructField("currency", StringType()),
    StructField("type", StringType()),
    StructField("equity", StringType()),
    StructField("observed_at", TimestampType()),
])

ACCOUNTS = StructType([
    StructField("account_number", StringType()),
    StructField("currency", StringType()),
    StructField("type", StringType()),
])

ACCOUNT_SNAPSHOTS = StructType([
    StructField("account_number", StringType()),
    StructField("equity", DoubleType()),
    StructField("date", DateType()),
])

EXECUTIONS = StructType([
    StructField("execution_id", StringType()),
    StructField("order_id", StringType()),
    StructField("parent_order_id", StringType()),
    StructField("created_at", TimestampType()),
    StructField("filled_at", TimestampType()),
    StructField("filled_avg_price", DoubleType()),
    StructField("filled_qty", QTY_TYPE),
    StructField("status", StringType()),
    StructField("symbol", StringType()),
    StructField("side", StringType()),
    StructField("position_intent", StringType()),
    StructField("account_number", StringType()),
    StructField("trade_id", LongType()),
])

STOP_ORDERS = StructType([
    StructField("id", StringType()),
    StructField("created_at", TimestampType()),
    StructField("stop_price", DoubleType()),
    StructField("qty", QTY_TYPE),
    StructField("symbol", StringType()),
    StructField("side", StringType()),
    StructField("type", StringType()),
    StructField("account_number", StringType()),
    StructField("trade_id", LongType()),
])

QUARANTINE = StructType([
    StructField("source", StringType()),
    StructField("msg_id", LongType()),
    StructField("order_id", StringType()),
    StructField("reason", StringType()),
])

# The same rows with what landed, in the column of its source.
REJECTED_ORDERS = StructType([
    *QUARANTINE.fields,
    StructField("order_feed", ORDER_FEED_RAW),
    StructField("order_messages", ORDER_MESSAGES_RAW),
])

BUILD_REPORT = StructType([
    StructField("model", StringType()),
    StructField("rows", LongType()),
    StructField("tests_passed", BooleanType()),
])

LOAD_REPORT = StructType([
    StructField("table_name", StringType()),
    StructField("new_rows", LongType()),
    StructField("total_rows", LongType()),
])

BACKFILL_REPORT = StructType([
    StructField("load", LongType()),
    StructField("load_time", TimestampType()),
    *LOAD_REPORT.fields,
])

__all__ = [
    "BACKFILL_REPORT",
    "ACCOUNTS", "ACCOUNT_FEED_RAW", "ACCOUNT_SNAPSHOTS", "BUILD_REPORT",
    "EXECUTIONS", "LEG_RAW", "LEG_TYPED", "LOAD_REPORT",
    "ORDER_FEED_RAW", "ORDER_MESSAGES_RAW", "ORDER_STREAM", "QUARANTINE",
    "REJECTED_ORDERS",    "STOP_ORDERS",
]

# What was seen of an order at one instant, and how long each state held. Stored
# tables keep their own ``version``, so an order's states have a ``number``.
ORDER_STATES = StructType([
    StructField("account_number", StringType()),
    StructField("order_id", StringType()),
    StructField("polled_at", TimestampType()),
    StructField("status", StringType()),
    StructField("filled_qty", QTY_TYPE),
])
ORDER_HISTORY = StructType([
    StructField("account_number", StringType()),
    StructField("order_id", StringType()),
    StructField("number", LongType()),
    StructField("status", StringType()),
    StructField("filled_qty", QTY_TYPE),
    StructField("valid_from", TimestampType()),
    StructField("valid_to", TimestampType()),
])
