"""Data-quality checks: keys, required columns, references and ledger shape.

Parquet tables enforce no keys or NOT NULL constraints, so these checks run
as ordinary aggregates and anti-joins before (or instead of) a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundtrip.functions.calendar import utc_date

ACCT = "account_number"

# Keys of the stored tables and the trades view.
TABLE_KEYS = {
    "accounts": ["account_number"],
    "account_snapshots": ["account_number", "date"],
    "executions": ["execution_id"],
    "stop_orders": ["id"],
    "trades_view": ["account_number", "trade_id"],
}

# Columns each stored table declares as required.
REQUIRED_COLUMNS = {
    "executions": ["order_id", "created_at", "filled_at", "status", "symbol", "side",
                   "position_intent", "account_number", "trade_id"],
    "stop_orders": ["created_at", "stop_price", "qty", "symbol", "side", "type",
                    "account_number", "trade_id"],
    "trades_view": ["trade_id"],
}

ACCOUNT_TYPES = ("paper", "live")


def _key_text(df: DataFrame, cols: list[str]):
    parts = []
    for c in cols:
        dtype = dict(df.dtypes)[c]
        text = F.date_format(c, "yyyy-MM-dd") if dtype == "date" else F.col(c).cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws("|", *parts)


def duplicate_keys(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Key values of ``df`` that occur more than once."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(name).alias("table_name"), _key_text(df, key).alias("key_value"),
                    F.col("n").cast("long").alias("n")))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys across the stored tables and the trades view."""
    parts = [duplicate_keys(name, tables[name], key) for name, key in TABLE_KEYS.items()
             if name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column with its null count: a single pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.lit(name).alias("table_name"),
                         F.expr(f"stack({len(columns)}, {stacked}) as (column_name, null_count)"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [null_counts(name, tables[name], cols) for name, cols in REQUIRED_COLUMNS.items()
             if name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("null_count").cast("long"))


def check_account_type(accounts: DataFrame) -> DataFrame:
    """Registry rows whose type is present but neither ``paper`` nor ``live``."""
    return (accounts.where(F.col("type").isNotNull() & ~F.col("type").isin(*ACCOUNT_TYPES))
            .select(ACCT, "type"))


def check_account_refs(tables: dict[str, DataFrame], registry: DataFrame) -> DataFrame:
    """Rows per table and account that refer to an unregistered account."""
    known = registry.select(ACCT)
    parts = []
    for name, df in tables.items():
        parts.append(df.select(ACCT).join(known, ACCT, "left_anti")
                     .groupBy(ACCT).agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(name).alias("table_name"), ACCT, "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """Trades with more than one ledger row (mixed plain and spread legs)."""
    return (ledger.groupBy(ACCT, "trade_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
            .where(F.col("ledger_rows") > 1))


def snapshot_gaps(closed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Closed trades whose opening day has no equity snapshot."""
    days = closed.select(ACCT, "trade_id", utc_date(F.col("date_opened")).alias("day"))
    return days.join(snapshots.select(ACCT, F.col("date").alias("day")),
                     [ACCT, "day"], "left_anti").select(ACCT, "trade_id", "day")


def open_trades(ledger: DataFrame) -> DataFrame:
    """Ledger rows that are not exactly closed: open, partial or over-closed."""
    entry, exit_ = F.col("entry_qty"), F.col("exit_qty")
    state = (F.when(exit_.isNull(), "open")
             .when(entry.isNull() | (exit_ < entry), "partial")
             .otherwise("over_closed"))
    return (ledger.where(exit_.isNull() | entry.isNull() | (exit_ != entry))
            .select(ACCT, "trade_id", "symbol", "entry_qty", "exit_qty", state.alias("state")))
