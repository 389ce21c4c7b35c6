"""Account registry and equity snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCT = "account_number"


def new_accounts(registry: DataFrame, observations: DataFrame) -> DataFrame:
    """Accounts observed but not registered, one row each, with currency and
    type from the earliest observation (ties: smallest currency, then
    smallest type, nulls last)."""
    first = F.min(F.struct(
        F.col("observed_at"),
        F.col("currency").isNull(), F.col("currency"),
        F.col("type").isNull(), F.col("type"))).alias("_first")
    seen = (observations.groupBy(ACCT).agg(first)
            .select(ACCT, F.col("_first.currency").alias("currency"),
                    F.col("_first.type").alias("type")))
    return seen.join(registry.select(ACCT), ACCT, "left_anti")


def append_accounts(registry: DataFrame, observations: DataFrame) -> DataFrame:
    """The registry after inserting unseen accounts; existing rows never change."""
    return registry.select(ACCT, "currency", "type").unionByName(
        new_accounts(registry, observations))


def daily_snapshots(observations: DataFrame) -> DataFrame:
    """One equity per account and UTC day from the day's earliest
    observation, even when its equity is null (ties: smallest non-null)."""
    first = F.min(F.struct(F.col("observed_at"), F.col("equity").isNull(),
                           F.col("equity"))).alias("_first")
    return (observations.groupBy(ACCT, "date").agg(first)
            .select(ACCT, F.col("_first.equity").alias("equity"), "date"))


def lookup_accounts(registry: DataFrame, keys: DataFrame) -> DataFrame:
    """Look many account numbers up at once; misses are reported, not raised."""
    wanted = keys.select(ACCT).where(F.col(ACCT).isNotNull()).distinct()
    found = registry.select(ACCT, "currency", "type", F.lit(True).alias("found"))
    return (wanted.join(found, ACCT, "left")
            .select(ACCT, F.coalesce("found", F.lit(False)).alias("found"),
                    "currency", "type"))


# Reference SQL (DuckDB, tables registered as views under their names) used
# by the tests as an independent statement of what the functions return.
NUMBER_RE = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"

TYPED_OBSERVATIONS_SQL = f"""
SELECT account_number, currency, type,
       CASE WHEN regexp_full_match(equity, '{NUMBER_RE}')
            THEN TRY_CAST(trim(equity) AS DOUBLE) END AS equity,
       observed_at,
       CAST(timezone('UTC', observed_at) AS DATE) AS date
FROM account_feed
"""

FIRST_EQUITY_PER_DAY_SQL = f"""
WITH obs AS ({TYPED_OBSERVATIONS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY account_number, date
    ORDER BY observed_at, equity IS NULL, equity) AS rn
  FROM obs)
SELECT account_number, equity, date FROM ranked WHERE rn = 1
"""

REGISTRY_WITH_NEW_ACCOUNTS_SQL = """
WITH ranked AS (
  SELECT account_number, currency, type, row_number() OVER (
    PARTITION BY account_number
    ORDER BY observed_at, currency NULLS LAST, type NULLS LAST) AS rn
  FROM account_feed)
SELECT account_number, currency, type FROM accounts
UNION ALL
SELECT account_number, currency, type FROM ranked
WHERE rn = 1 AND account_number NOT IN (SELECT account_number FROM accounts)
"""

REGISTRY_LOOKUP_SQL = """
SELECT k.account_number, a.account_number IS NOT NULL AS found, a.currency, a.type
FROM (SELECT DISTINCT account_number FROM account_feed) k
LEFT JOIN accounts a ON a.account_number = k.account_number
"""

BAD_ACCOUNT_TYPE_SQL = f"""
SELECT account_number, type FROM ({REGISTRY_WITH_NEW_ACCOUNTS_SQL})
WHERE type IS NOT NULL AND type NOT IN ('paper', 'live')
"""

EQUITY_CHANGE_SQL = f"""
WITH s AS ({FIRST_EQUITY_PER_DAY_SQL}),
l AS (
  SELECT account_number, date, equity,
         lag(date) OVER (PARTITION BY account_number ORDER BY date) AS prev_date,
         lag(equity) OVER (PARTITION BY account_number ORDER BY date) AS prev_equity
  FROM s)
SELECT account_number, date, prev_date, equity, prev_equity,
       equity / NULLIF(prev_equity, 0) - 1 AS change_pct
FROM l WHERE prev_date IS NOT NULL
"""
