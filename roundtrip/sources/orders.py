"""Order sources: the polled order feed and the JSON order messages.

Both become one typed *order stream* (schema ``ORDER_STREAM``): quantities as
``decimal(28,9)``, prices as double, times as UTC timestamps, legs one level
deep. Rows that cannot be read are not dropped silently; they are returned by
the ``*_rejects`` functions with a reason, and the accepted rows plus the
rejects always equal the input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundtrip.functions.numbers import any_bad_number, repaired_number, to_double, to_qty
from roundtrip.schemas import (
    NUMBER_FIELDS, ORDER_FEED_RAW, ORDER_MESSAGES_RAW, ORDER_STREAM, ORDER_TEXT_FIELDS, PRICE_FIELDS,
    QTY_FIELDS, QUARANTINE, REJECTED_ORDERS, TIME_FIELDS)


def _typed_field(value: Column, name: str) -> Column:
    """Type one field of a row whose numbers were already validated."""
    if name in QTY_FIELDS:
        return to_qty(value, checked=True)
    if name in PRICE_FIELDS:
        return to_double(value, checked=True)
    return value


def _typed_legs(legs: Column) -> Column:
    return F.transform(
        legs,
        lambda leg: F.struct(*[_typed_field(leg[n], n).alias(n)
                               for n in ORDER_TEXT_FIELDS]))


def _number_texts(fields: dict[str, Column], legs: Column) -> Column:
    """All number texts of an order and its legs as one array."""
    leg_numbers = F.flatten(F.transform(
        legs, lambda leg: F.array(*[leg[n] for n in NUMBER_FIELDS])))
    return F.concat(F.array(*[fields[n] for n in NUMBER_FIELDS]),
                    F.coalesce(leg_numbers, F.array().cast("array<string>")))


def _stream_columns(fields: dict[str, Column], account: Column, msg_id: Column,
                    legs: Column, polled_at: Column) -> list[Column]:
    cols = [account.alias("account_number"), msg_id.cast("long").alias("msg_id")]
    cols += [_typed_field(fields[n], n).alias(n) for n in ORDER_TEXT_FIELDS]
    cols += [_typed_legs(legs).alias("legs"), polled_at.alias("polled_at")]
    return cols


# ---------------------------------------------------------------- order feed

def _feed_bad(feed: DataFrame) -> Column:
    return any_bad_number(_number_texts({n: F.col(n) for n in NUMBER_FIELDS},
                                        F.col("legs")))


def read_order_feed(feed: DataFrame) -> DataFrame:
    """Accepted order-feed rows, typed, exact copies kept.

    A row is rejected (see :func:`order_feed_rejects`) when any number text
    of the order or of one of its legs is present but unreadable.
    """
    fields = {n: F.col(n) for n in ORDER_TEXT_FIELDS}
    return (feed.where(~_feed_bad(feed))
            .select(*_stream_columns(fields, F.col("account_number"),
                                     F.lit(None), F.col("legs"),
                                     F.col("polled_at"))))


def order_feed_rejects(feed: DataFrame) -> DataFrame:
    """Order-feed rows that :func:`read_order_feed` rejects, with the reason."""
    return feed.where(_feed_bad(feed)).select(
        F.lit("order_feed").alias("source"),
        F.lit(None).cast("long").alias("msg_id"),
        F.col("id").alias("order_id"),
        F.lit("bad_number").alias("reason"),
        F.struct(*ORDER_FEED_RAW.fieldNames()).alias("order_feed"))


# ------------------------------------------------------------ order messages

def _message_fields(messages: DataFrame, *keep: str) -> DataFrame:
    """Parse each body once into text fields plus a rejection reason; ``keep`` columns stay."""
    # Conditions on exploded columns aren't pushed below them. Else Spark would copy the
    # parsing into the filter on the reason, once for every field that it looks at.
    parsed = messages.select(
        *keep, "msg_id", "received_at", F.struct(*ORDER_MESSAGES_RAW.fieldNames()).alias("_raw"),
        F.explode(F.array(F.expr("try_parse_json(body)"))).alias("_v"))
    is_object = F.coalesce(
        F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))

    def text(path: str) -> Column:
        return F.expr(f"try_variant_get(_v, '$.{path}', 'string')")

    fields = {n: text(n) for n in ORDER_TEXT_FIELDS}
    legs_type = "array<struct<" + ",".join(
        f"`{n}`:string" for n in ORDER_TEXT_FIELDS) + ">>"
    parsed = parsed.select(
        *keep, "msg_id", "received_at", "_raw",
        is_object.alias("_is_object"),
        text("account_number").alias("account_number"),
        *[fields[n].alias(n) for n in ORDER_TEXT_FIELDS],
        F.expr(f"try_variant_get(_v, '$.legs', '{legs_type}')")
        .alias("legs_text"),
        # Legs that are there, and not null, but no array of objects.
        F.coalesce(F.expr("schema_of_variant(try_variant_get(_v, '$.legs', 'variant')) != 'VOID'"),
                   F.lit(False)).alias("_has_legs"),
    )

    def missing(c: str) -> Column:
        return F.coalesce(F.length(F.col(c)), F.lit(0)) == 0

    leg_times = F.flatten(F.transform(
        "legs_text", lambda leg: F.array(*[leg[n] for n in TIME_FIELDS])))
    times = F.concat(F.array(*[F.col(n) for n in TIME_FIELDS]),
                     F.coalesce(leg_times, F.array().cast("array<string>")))
    time_bad = F.coalesce(F.exists(
        times, lambda c: c.isNotNull() & F.try_to_timestamp(c).isNull()), F.lit(False))
    number_bad = any_bad_number(_number_texts(
        {n: F.col(n) for n in NUMBER_FIELDS}, F.col("legs_text")))
    reason = (F.when(~F.col("_is_object"), "not_json")
              .when(missing("id") | missing("account_number") | missing("status"),
                    "missing_field")
              .when(F.col("_has_legs") & F.col("legs_text").isNull(), "bad_legs")
              .when(time_bad, "bad_timestamp")
              .when(number_bad, "bad_number"))
    return parsed.withColumn("_reason", F.explode(F.array(reason)))


def _timed(c: Column) -> Column:
    return F.try_to_timestamp(c)


def parse_order_messages(messages: DataFrame) -> DataFrame:
    """Accepted order messages as typed order-stream rows.

    ``polled_at`` is the message's ``received_at``; ``msg_id`` is kept so a
    redelivered body can be told apart from its first delivery.
    """
    return _typed_messages(_message_fields(messages).where(F.col("_reason").isNull()))


def _typed_messages(parsed: DataFrame) -> DataFrame:
    fields = {n: (_timed(F.col(n)) if n in TIME_FIELDS else F.col(n))
              for n in ORDER_TEXT_FIELDS}
    legs = F.transform(
        "legs_text",
        lambda leg: F.struct(*[(_timed(leg[n]) if n in TIME_FIELDS else leg[n]).alias(n)
                               for n in ORDER_TEXT_FIELDS]))
    return parsed.select(*_stream_columns(fields, F.col("account_number"),
                                          F.col("msg_id"), legs,
                                          F.col("received_at")))


def order_message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that :func:`parse_order_messages` rejects, with the reason."""
    return (_message_fields(messages).where(F.col("_reason").isNotNull())
            .select(F.lit("order_messages").alias("source"),
                    F.col("msg_id"),
                    F.when(F.col("_is_object"), F.nullif(F.col("id"), F.lit("")))
                    .alias("order_id"),
                    F.col("_reason").alias("reason"), F.col("_raw").alias("order_messages")))


# ------------------------------------------------------------------ together

def order_stream(feed: DataFrame | None, messages: DataFrame | None) -> DataFrame:
    """Typed rows of both order sources (either may be absent)."""
    parts = []
    if feed is not None:
        parts.append(read_order_feed(feed))
    if messages is not None:
        parts.append(parse_order_messages(messages))
    if not parts:
        raise ValueError("order_stream needs at least one source")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return _as_stream(out)


def _as_stream(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_STREAM.fields])


def rejected_orders(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every rejected order-feed row and order message: its reason, and the row as it landed."""
    both = order_feed_rejects(feed).unionByName(order_message_rejects(messages), allowMissingColumns=True)
    return both.select(*[F.col(f.name).cast(f.dataType) for f in REJECTED_ORDERS.fields])


def quarantine_orders(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every rejected order-feed row and order message, with its reason."""
    return rejected_orders(feed, messages).select(*QUARANTINE.fieldNames())


def _with_repaired_numbers(rows: DataFrame, legs: str) -> DataFrame:
    def leg_fields(leg: Column) -> Column:
        return F.struct(*[(repaired_number(leg[n]) if n in NUMBER_FIELDS else leg[n]).alias(n)
                          for n in ORDER_TEXT_FIELDS])

    return rows.withColumns({**{n: repaired_number(F.col(n)) for n in NUMBER_FIELDS},
                             legs: F.transform(legs, leg_fields)})


def repair_orders(rejected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rejected orders whose numbers can be mended, as an order stream, and all others.

    ``rejected`` has the columns of ``rejected_orders``.
    """
    bad = rejected.where(F.col("reason") == "bad_number")
    feed = bad.where(F.col("order_feed").isNotNull())
    feed = _with_repaired_numbers(feed.select(F.struct("*").alias("_row"), "order_feed.*"), "legs")
    messages = bad.where(F.col("order_messages").isNotNull())
    messages = messages.select(F.struct("*").alias("_row"), "order_messages.*")
    parsed = _with_repaired_numbers(_message_fields(messages, "_row"), "legs_text")
    unread = any_bad_number(_number_texts({n: F.col(n) for n in NUMBER_FIELDS}, F.col("legs_text")))
    repaired = order_stream(feed, None).unionByName(_as_stream(_typed_messages(parsed.where(~unread))))
    rest = rejected.where(F.col("reason") != "bad_number").unionByName(
        feed.where(_feed_bad(feed)).select("_row.*")).unionByName(parsed.where(unread).select("_row.*"))
    return repaired, rest
