"""The states of every order over time, each with the period it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundtrip.operators.flatten import status_rank

ORDER = ["account_number", "order_id"]


def order_states(seen: DataFrame) -> DataFrame:
    """One state per order and ``polled_at``: the most decisive status, then the greatest quantity.

    States of parts of the order stream, put together and passed through again,
    are those of the whole.
    """
    qty = F.col("filled_qty")
    chosen = F.min(F.struct(status_rank(), "status", qty.isNull(), -qty, "filled_qty"))
    return seen.groupBy(*ORDER, "polled_at").agg(chosen.alias("state")).select(
        *ORDER, "polled_at", "state.status", "state.filled_qty")


def state_periods(states: DataFrame) -> DataFrame:
    """Runs of equal states, numbered from 1, each valid until the next one starts."""
    order = Window.partitionBy(*ORDER).orderBy("polled_at")
    by_start = Window.partitionBy(*ORDER).orderBy("valid_from")
    state = F.struct("status", "filled_qty")
    # The first row's predecessor is null, which no struct equals.
    starts = states.withColumn("changed", ~state.eqNullSafe(F.lag(state).over(order))).where("changed")
    return starts.withColumnRenamed("polled_at", "valid_from").select(
        *ORDER, F.row_number().over(by_start).cast("long").alias("number"), "status", "filled_qty",
        "valid_from", F.lead("valid_from").over(by_start).alias("valid_to"))
