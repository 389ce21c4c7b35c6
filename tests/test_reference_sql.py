"""Feed-only jobs against their reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from roundtrip.operators import accounts as account_sql
from roundtrip.operators import analytics as analytics_sql
from roundtrip.plans import jobs
from roundtrip.streaming.reports import stream_order_status_counts
from roundtrip.plans import ingest
from roundtrip.plans.ingest import Store

CASES = [
    ("read_account_feed", account_sql.TYPED_OBSERVATIONS_SQL),
    ("append_snapshots", account_sql.FIRST_EQUITY_PER_DAY_SQL),
    ("append_accounts", account_sql.REGISTRY_WITH_NEW_ACCOUNTS_SQL),
    ("lookup_account", account_sql.REGISTRY_LOOKUP_SQL),
    ("check_account_type", account_sql.BAD_ACCOUNT_TYPE_SQL),
    ("daily_equity_change", account_sql.EQUITY_CHANGE_SQL),
    ("late_arrivals", analytics_sql.LATE_ROWS_PER_POLL_DAY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("order_feed", "order_messages", "account_feed", "accounts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.execute(sql).fetchall()


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same(a: list[tuple], b: list[tuple]) -> bool:
    key = lambda row: tuple((x is None, str(x)) for x in row)
    return sorted([tuple(_norm(x) for x in r) for r in a], key=key) == \
        sorted([tuple(_norm(x) for x in r) for r in b], key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, sql):
    d = sf_dir(folder)
    job = getattr(ingest, f"{name}_job", None) or getattr(jobs, name)
    got = rows_of(job(spark, d))
    want = duck(d, sql)
    assert len(got) == len(want)
    assert same(got, want)


def test_status_counts_stream_matches_sql(spark, tmp_path):
    d = sf_dir("sf0.01")
    got = rows_of(stream_order_status_counts(spark, d, Store(str(tmp_path / "s")))
                  .select("window_start", "status", "rows"))
    assert same(got, duck(d, analytics_sql.HOURLY_STATUS_COUNTS_SQL))


def test_status_counts_keep_rows_that_land_out_of_order(spark, tmp_path):
    """The newest row lands first, in a file of its own; no row is dropped."""
    feed = spark.read.parquet(f"{sf_dir('sf0.001')}/order_feed.parquet")
    newest = feed.agg(F.max("polled_at")).first()[0]
    folder = str(tmp_path / "in")
    feed.where(F.col("polled_at") == newest).coalesce(1).write.parquet(f"{folder}/order_feed.parquet")
    store = Store(str(tmp_path / "s"))
    stream_order_status_counts(spark, folder, store, max_files=1)
    feed.where(F.col("polled_at") != newest).repartition(2).write.mode("append").parquet(
        f"{folder}/order_feed.parquet")
    got = rows_of(stream_order_status_counts(spark, folder, store, max_files=1))
    want = rows_of(feed.groupBy(F.date_trunc("hour", "polled_at"), "status").count()
                   .select(F.col("date_trunc(hour, polled_at)"), "status", "count"))
    assert same(got, want)
