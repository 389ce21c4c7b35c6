"""Account observations and the account registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundtrip.functions.calendar import utc_date
from roundtrip.functions.numbers import to_double


def read_account_feed(feed: DataFrame) -> DataFrame:
    """Account observations with typed equity and the UTC observation date.

    Every row is kept, exact copies included; unreadable or missing equity
    becomes null.
    """
    return feed.select(
        "account_number", "currency", "type",
        to_double(F.col("equity")).alias("equity"),
        "observed_at",
        utc_date(F.col("observed_at")).alias("date"))
