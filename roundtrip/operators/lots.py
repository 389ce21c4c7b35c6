"""Realised profit lot by lot: closes matched to the earliest quantity still open.

All quantity that an account opened in a symbol lies end to end on one axis, in
matching order. The closes lie on the same axis, as each uses up the earliest
quantity left. Where the range of an open overlaps that of a close, they share
a lot. The ends of all ranges, sorted, give the lots in one pass without
comparing opens with closes; a busy symbol's axis is cut into stretches that
are sorted apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundtrip.functions.calendar import utc_date
from roundtrip.functions.numbers import QTY_TYPE, SUM_QTY_TYPE
from roundtrip.operators.matching import ACCT, positions

KEYS = [ACCT, "symbol", "direction"]
# Ranges per stretch of an axis, on average.
STRETCH = 100_000


def contract_size(symbol: str = "symbol") -> Column:
    """Shares behind one unit: 100 for option contracts, whose symbols are long."""
    return F.when(F.length(symbol) > 8, F.lit(100.0)).otherwise(F.lit(1.0))


def _running_total(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """``rows`` of ``positions`` with the total of ``value`` up to each, summed by day first."""
    rows = rows.withColumn("value", value.cast(SUM_QTY_TYPE))
    earlier = Window.partitionBy(*KEYS).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*KEYS, "chunk").agg(F.sum("value").cast(SUM_QTY_TYPE).alias("day_total")).select(
        *KEYS, "chunk", F.coalesce(F.sum("day_total").over(earlier), F.lit(0)).cast(SUM_QTY_TYPE).alias("before"))
    inside = Window.partitionBy(*KEYS, "chunk").orderBy("mkey").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("inside", F.sum("value").over(inside).cast(SUM_QTY_TYPE)).join(days, [*KEYS, "chunk"]).withColumn(
        name, (F.col("before") + F.col("inside")).cast(SUM_QTY_TYPE)).drop("value", "inside", "before")


def quantity_ranges(classified: DataFrame) -> DataFrame:
    """Where each fill lies on its symbol's axis of opened quantity: ``since`` to ``till``.

    Long and short fills are kept apart in ``direction``. A close's range is as
    long as the quantity that it found open, which may be none.
    """
    short = F.col("position_intent").isin("sell_to_open", "buy_to_close")
    fills = classified.where(F.col("filled_qty") > 0).withColumn("direction", F.when(short, "short").otherwise("long"))
    is_open = F.col("intent_class") == "open"
    placed = _running_total(positions(fills, by=("symbol", "direction")), F.when(is_open, F.col("qty0")).otherwise(0), "opened")
    since = F.when(is_open, F.col("opened") - F.col("qty0")).otherwise(F.col("opened") - F.col("pos_before"))
    till = F.when(is_open, F.col("opened")).otherwise(F.col("opened") - F.col("position_after"))
    return placed.select(
        *KEYS, is_open.alias("is_open"), F.col("filled_qty").alias("fill_qty"),
        F.struct(F.col("mkey").alias("place"), F.col("execution_id").alias("id"), F.col("filled_at").alias("at"),
                 F.col("filled_avg_price").alias("price")).alias("fill"),
        since.cast(SUM_QTY_TYPE).alias("since"), till.cast(SUM_QTY_TYPE).alias("till"))


def shared_quantity(ranges: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``open``, ``close`` and ``qty`` for every open and the close that used it; null if none did."""
    ranges = ranges.where(F.col("since") < F.col("till"))
    sizes = ranges.groupBy(*KEYS).agg(F.ceil(F.count("*") / stretch).alias("stretches"), F.max("till").alias("whole"))
    width = F.col("whole").cast("double") / F.col("stretches")

    def edge(number: Column) -> Column:
        return (number * F.col("width")).cast(SUM_QTY_TYPE)

    # A neighbour more on either side, as the division isn't exact; ranges that miss a stretch go again.
    first = F.greatest(F.floor(F.col("since").cast("double") / F.col("width")) - 1, F.lit(0))
    last = F.least(F.floor(F.col("till").cast("double") / F.col("width")) + 1, F.col("stretches") - 1)
    number = F.col("number")
    cut = ranges.join(sizes, KEYS).withColumn("width", width).withColumn(
        "number", F.explode(F.sequence(F.least(first, last), last))).withColumns({
            "since": F.greatest("since", edge(number)),
            "till": F.when(number == F.col("stretches") - 1, F.col("till")).otherwise(F.least("till", edge(number + 1)))})
    order = Window.partitionBy(*KEYS, "number").orderBy("till", "is_open")
    following = order.rowsBetween(0, Window.unboundedFollowing)

    def user(is_open: bool) -> Column:
        return F.first(F.when(F.col("is_open") == is_open, F.col("fill")), ignorenulls=True).over(following)

    pieces = cut.where(F.col("since") < F.col("till")).select(
        *KEYS, user(True).alias("open"), user(False).alias("close"),
        (F.col("till") - F.coalesce(F.lag("till").over(order), F.col("since"))).alias("piece"))
    return pieces.where(F.col("piece") > 0).groupBy(*KEYS, "open", "close").agg(
        F.sum("piece").cast(QTY_TYPE).alias("qty"))


def matched_lots(classified: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Every close with the opens it used up (``open`` null: it found none), and opens left over.

    Columns: account, symbol, direction, ``open`` and ``close`` (structs of
    ``place`` in matching order, ``id``, ``at`` and ``price``) and ``qty``.
    """
    ranges = quantity_ranges(classified)
    missing = ranges.where(~F.col("is_open")).withColumn(
        "qty", (F.col("fill_qty") - (F.col("till") - F.col("since"))).cast(QTY_TYPE)).where(F.col("qty") > 0)
    return shared_quantity(ranges, stretch).unionByName(
        missing.select(*KEYS, F.col("fill").alias("close"), "qty"), allowMissingColumns=True)


def realised_lots(lots: DataFrame) -> DataFrame:
    """Closed lots of ``matched_lots`` with the days they were held and their profit."""
    sign = F.when(F.col("direction") == "short", -1.0).otherwise(1.0)
    gain = (F.col("close.price") - F.col("open.price")) * F.col("qty").cast("double") * contract_size() * sign
    return lots.where(F.col("close").isNotNull()).select(
        ACCT, F.col("open.id").alias("open_execution_id"), F.col("close.id").alias("close_execution_id"),
        "symbol", "direction", "qty", F.col("open.at").alias("opened_at"), F.col("close.at").alias("closed_at"),
        F.datediff(utc_date(F.col("close.at")), utc_date(F.col("open.at"))).cast("long").alias("held_days"),
        gain.alias("profit"))


WORKING = ("new", "accepted", "pending_new", "partially_filled")


def open_risk(lots: DataFrame, stops: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Open quantity per account, symbol and direction, what working stops protect of it, and at what loss.

    ``lots`` come from ``matched_lots``, ``lifecycle`` says which ``stops``
    still work. The stop that is reached first protects first: the highest for
    longs, the lowest for shorts, each with its whole quantity.
    """
    price, qty = F.col("open.price"), F.col("qty")
    mean = F.sum(price * qty.cast("double")) / F.sum(qty.cast("double"))
    held = lots.where(F.col("close").isNull()).groupBy(*KEYS).agg(
        F.sum("qty").cast(QTY_TYPE).alias("open_qty"), F.when(F.count_if(price.isNull()) == 0, mean).alias("entry_price"))
    working = lifecycle.where(F.col("final_status").isin(*WORKING)).select(ACCT, F.col("order_id").alias("id"))
    direction = F.when(F.col("side") == "sell", "long").when(F.col("side") == "buy", "short")
    placed = (stops.where(F.col("stop_price").isNotNull() & (F.col("qty") > 0)).join(working, [ACCT, "id"], "left_semi")
              .select(ACCT, "symbol", direction.alias("direction"), "id", "stop_price", F.col("qty").alias("stop_qty")))
    first = F.when(F.col("direction") == "long", -F.col("stop_price")).otherwise(F.col("stop_price"))
    before = Window.partitionBy(*KEYS).orderBy(first, "id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("open_qty") - F.coalesce(F.sum("stop_qty").over(before).cast(QTY_TYPE), F.lit(0).cast(QTY_TYPE))
    used = F.greatest(F.least(left, F.col("stop_qty")), F.lit(0)).cast(QTY_TYPE)
    sign = F.when(F.col("direction") == "short", -1.0).otherwise(1.0)
    loss = (F.col("entry_price") - F.col("stop_price")) * F.col("used").cast("double") * contract_size() * sign
    covered = placed.join(held, KEYS).withColumn("used", used).where(F.col("used") > 0).groupBy(*KEYS).agg(
        F.sum("used").cast(QTY_TYPE).alias("protected_qty"), F.sum(loss).alias("stop_loss"))
    protected = F.coalesce("protected_qty", F.lit(0)).cast(QTY_TYPE)
    return held.join(covered, KEYS, "left").select(
        *KEYS, "open_qty", "entry_price", protected.alias("protected_qty"),
        (F.col("open_qty") - protected).cast(QTY_TYPE).alias("unprotected_qty"),
        F.when(F.col("protected_qty").isNull(), 0.0).otherwise(F.col("stop_loss")).alias("stop_loss"))
