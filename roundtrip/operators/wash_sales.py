"""Realised losses that don't count, as the same symbol was opened again around the sale.

Lots are matched first in, first out, so on a symbol's axis of opened quantity
(see ``lots``) all that lies beyond a close's range is still open after it. One
number per loss thus tells what is left of every fill.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roundtrip.functions.calendar import utc_date
from roundtrip.functions.numbers import QTY_TYPE
from roundtrip.operators.lots import KEYS, quantity_ranges, realised_lots

# A fill up to this many days before or after a sale replaces what was sold.
DAYS = 30
REPLACED = T.StructType([
    T.StructField("account_number", T.StringType()), T.StructField("open_execution_id", T.StringType()),
    T.StructField("close_execution_id", T.StringType()), T.StructField("replacement_execution_id", T.StringType()),
    T.StructField("symbol", T.StringType()), T.StructField("direction", T.StringType()),
    T.StructField("replaced_qty", QTY_TYPE), T.StructField("qty", QTY_TYPE), T.StructField("profit", T.DoubleType())])


def wash_sales(classified: DataFrame, lots: DataFrame) -> DataFrame:
    """One row per loss and fill that replaces part of it, with the part of the loss that doesn't count.

    ``lots`` are the ``matched_lots`` of ``classified``. Losses take in turn what
    they need of the fills around them, so each symbol of an account is gone
    through in order, holding only the fills of two months at a time.
    """
    ranges = quantity_ranges(classified)
    day = F.datediff(utc_date(F.col("at")), F.lit("1970-01-01").cast("date"))
    opens = ranges.where(F.col("is_open") & F.col("fill.at").isNotNull()).select(
        *KEYS, F.col("fill.at").alias("at"), F.col("fill.place").alias("place"), F.col("fill.id").alias("open_execution_id"),
        "since", "till")
    # Fills come as soon as a loss may use them.
    opens = opens.withColumn("day", day - DAYS)
    used_up = ranges.where(~F.col("is_open")).select("account_number", F.col("fill.id").alias("close_execution_id"), "till")
    places = lots.select("account_number", F.col("open.id").alias("open_execution_id"), F.col("open.place").alias("open_place"),
                         F.col("close.id").alias("close_execution_id"), F.col("close.place").alias("place"))
    losses = (realised_lots(lots).where((F.col("profit") < 0) & F.col("closed_at").isNotNull())
              .join(places, ["account_number", "open_execution_id", "close_execution_id"])
              .join(used_up, ["account_number", "close_execution_id"])
              .select(*KEYS, F.col("closed_at").alias("at"), "place", "open_place", "open_execution_id",
                      "close_execution_id", "till", "qty", "profit").withColumn("day", day))
    is_loss = F.col("close_execution_id").isNotNull()
    ordered = opens.unionByName(losses, allowMissingColumns=True).repartition(*KEYS).sortWithinPartitions(
        *KEYS, "day", is_loss, "place", "open_place")
    replaced = ordered.drop("at", "place", "open_place").mapInArrow(_replace, REPLACED)
    part = F.col("replaced_qty").cast("double") / F.col("qty").cast("double")
    return replaced.withColumn("disallowed_loss", -F.col("profit") * part).drop("qty", "profit")


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each loss what it can have of the fills around it, earliest first."""
    schema = to_arrow_schema(REPLACED)
    key, fills = None, OrderedDict()
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if key != (key := tuple(row[name] for name in KEYS)):
                fills = OrderedDict()
            if row["close_execution_id"] is None:
                fills[row["open_execution_id"]] = [row["day"], row["since"], row["till"], row["till"] - row["since"]]
                continue
            wanted, gone = row["qty"], []
            for name, fill in fills.items():
                since_day, since, till, left = fill
                given = min(wanted, left, till - max(since, row["till"]))
                # What is too old, sold or given away stays so for all later losses.
                if given <= 0 or since_day < row["day"] - 2 * DAYS:
                    gone.append(name)
                elif name != row["open_execution_id"]:
                    found.append({**row, "replacement_execution_id": name, "replaced_qty": given})
                    fill[3] -= given
                    wanted -= given
                    if not wanted:
                        break
            for name in gone:
                del fills[name]
        yield pa.RecordBatch.from_pylist(found, schema=schema)
