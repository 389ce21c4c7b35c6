"""From polled order versions to matching candidates.

``flatten_orders`` turns every order and each of its legs into a row.
``select_candidates`` picks one version per order for the fills and one for
the stops (the earliest polled one that qualifies). All steps are narrow
projections or partially aggregated group-bys, so duplicate versions are
collapsed map-side before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundtrip.functions.calendar import utc_date
from roundtrip.schemas import ORDER_TEXT_FIELDS

OPEN_INTENTS = ("buy_to_open", "sell_to_open")
CLOSE_INTENTS = ("buy_to_close", "sell_to_close")

# Final-status preference among versions polled at the same instant, most
# decisive first; anything else ranks after these, then by text.
STATUS_PRECEDENCE = ("filled", "canceled", "expired", "replaced", "rejected",
                     "partially_filled", "accepted", "pending_new", "new")

FLAT_COLUMNS = [
    "account_number", "msg_id", "order_id", "parent_order_id", "leg_pos",
    "client_order_id", "created_at", "filled_at", "symbol", "side",
    "position_intent", "status", "order_type", "type", "qty", "filled_qty",
    "filled_avg_price", "stop_price", "polled_at",
]

FILL_COLUMNS = [
    "account_number", "execution_id", "order_id", "parent_order_id",
    "top_order_id", "leg_pos", "created_at", "filled_at", "filled_avg_price",
    "filled_qty", "status", "symbol", "side", "position_intent",
]

STOP_COLUMNS = ["account_number", "id", "created_at", "stop_price", "qty",
                "symbol", "side", "type", "status"]


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def flatten_orders(stream: DataFrame) -> DataFrame:
    """One row per order and per leg, legs pointing at their top-level order.

    The top-level order has ``leg_pos`` 0 and no parent; legs follow in list
    order with ``leg_pos`` 1, 2, ... Only one level is flattened, and legs
    inherit the account, ``polled_at`` and ``msg_id`` of their row.
    """
    top = F.struct(*[F.col(n) for n in ORDER_TEXT_FIELDS])
    orders = F.concat(F.array(top), F.coalesce(F.col("legs"), F.array()))
    exploded = stream.select(
        "account_number", "msg_id", "polled_at", F.col("id").alias("_top_id"),
        F.posexplode(orders).alias("leg_pos", "o"))
    return exploded.select(
        "account_number", "msg_id",
        F.col("o.id").alias("order_id"),
        F.when(F.col("leg_pos") > 0, F.col("_top_id")).alias("parent_order_id"),
        F.col("leg_pos").cast("int").alias("leg_pos"),
        *[F.col(f"o.{n}").alias(n) for n in ORDER_TEXT_FIELDS if n != "id"],
        "polled_at",
    ).select(*FLAT_COLUMNS)


def _since(created_at: Column, from_date: str | dt.date) -> Column:
    return utc_date(created_at) >= F.lit(as_date(from_date))


_FILL_KEEP = ["client_order_id", "parent_order_id", "leg_pos", "created_at", "filled_at",
              "filled_avg_price", "filled_qty", "status", "symbol", "side",
              "position_intent", "order_type"]
_STOP_KEEP = ["created_at", "stop_price", "qty", "symbol", "side", "type", "status"]


def select_candidates(flat: DataFrame, from_date: str | dt.date) -> DataFrame:
    """Fill and stop candidates of every order in one pass.

    One shuffle on (account, order id) serves both selections: the earliest
    polled filled version (``fill``) and the earliest polled stop version
    (``stop``) are two conditional minima of the same group, combined
    map-side. Either struct is null when the order has no such version.
    """
    base = (F.col("symbol").isNotNull() & F.col("created_at").isNotNull()
            & _since(F.col("created_at"), from_date))
    is_fill = base & (F.col("status") == "filled")
    is_stop = base & (F.col("order_type") == "stop")

    def version(cond: Column, keep: list[str]) -> Column:
        return F.min(F.when(cond, F.struct(F.col("polled_at"), F.col("msg_id"),
                                           *[F.col(c) for c in keep])))

    return (flat.where(is_fill | is_stop)
            .groupBy("account_number", "order_id")
            .agg(version(is_fill, _FILL_KEEP).alias("fill"),
                 version(is_stop, _STOP_KEEP).alias("stop")))


def merge_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates selected from parts of the order stream, as if from the whole."""
    return candidates.groupBy("account_number", "order_id").agg(
        F.min("fill").alias("fill"), F.min("stop").alias("stop"))


def fills_of(candidates: DataFrame) -> DataFrame:
    """Completely filled orders and legs, one row per order. Partial fills never count."""
    def f(c: str) -> Column:
        return F.col(f"fill.{c}")

    return candidates.where(F.col("fill").isNotNull()).select(
        "account_number", F.col("order_id").alias("execution_id"),
        f("client_order_id").alias("order_id"), f("parent_order_id").alias("parent_order_id"),
        F.coalesce(f("parent_order_id"), F.col("order_id")).alias("top_order_id"),
        *[f(c).alias(c) for c in ["leg_pos", "created_at", "filled_at", "filled_avg_price",
                                  "filled_qty", "status", "symbol", "side",
                                  "position_intent", "order_type", "polled_at"]])


def stops_of(candidates: DataFrame) -> DataFrame:
    """Stop orders (order type exactly ``stop``) of any status, one row per order."""
    return candidates.where(F.col("stop").isNotNull()).select(
        "account_number", F.col("order_id").alias("id"),
        *[F.col(f"stop.{c}").alias(c) for c in STOP_COLUMNS[2:]])


def intent_class(position_intent: Column) -> Column:
    return (F.when(position_intent.isin(*OPEN_INTENTS), F.lit("open"))
            .when(position_intent.isin(*CLOSE_INTENTS), F.lit("close")))


def classify_intent(fills: DataFrame) -> DataFrame:
    """Fills with an exact opening or closing intent, tagged ``open``/``close``.

    Other spellings and null intents take no part in matching.
    """
    return (fills.withColumn("intent_class", intent_class(F.col("position_intent")))
            .where(F.col("intent_class").isNotNull()))


def status_rank() -> Column:
    """Place of ``status`` among versions polled at the same instant; the smallest is taken."""
    rank = F.lit(len(STATUS_PRECEDENCE))
    for i, status in reversed(list(enumerate(STATUS_PRECEDENCE))):
        rank = F.when(F.col("status") == status, F.lit(i)).otherwise(rank)
    return rank


def order_lifecycle(flat: DataFrame) -> DataFrame:
    """Per account and order id: versions seen, first and last sighting, the
    final status and the first fill time."""
    # Latest sighting first, then the most decisive status, then the text.
    last = F.min(F.struct(-F.unix_micros("polled_at"), status_rank(),
                          F.col("status"))).alias("_last")
    return (flat.groupBy("account_number", "order_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("polled_at").alias("first_polled_at"),
                 F.max("polled_at").alias("last_polled_at"),
                 last,
                 F.min("filled_at").alias("filled_at"))
            .select("account_number", "order_id", "versions",
                    "first_polled_at", "last_polled_at",
                    F.col("_last.status").alias("final_status"), "filled_at"))
