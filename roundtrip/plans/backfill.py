"""Loading a history in successive loads, as repeated polling does."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from roundtrip.operators.accounts import daily_snapshots, new_accounts
from roundtrip.operators.flatten import flatten_orders, merge_candidates, select_candidates
from roundtrip.plans.book import DEFAULT_FROM_DATE, TradeBook
from roundtrip.plans.ingest import TABLES, Feeds, Store
from roundtrip.schemas import ACCOUNTS, BACKFILL_REPORT
from roundtrip.session import cut_lineage, fresh_dir
from roundtrip.sources import order_stream, read_account_feed
from roundtrip.sources.tables import count_rows, insert_if_absent, read_table, table_exists

ACCT = "account_number"
LOAD_TIMES = [dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
              for year, month in ((2026, 4), (2026, 7), (2026, 10), (2027, 1))]


def backfill_loads(spark: SparkSession, feeds: Feeds, store: Store, load_times: list[dt.datetime] = LOAD_TIMES,
                   from_date=DEFAULT_FROM_DATE) -> DataFrame:
    """Load what had landed by each of ``load_times``, then all; returns the rows of every load.

    A load inserts keys that aren't stored yet and changes nothing stored. It
    looks only at accounts with fills or stops since the load before, as the keys
    of all others are stored. Finished loads are logged in ``load_log`` and skipped
    when the backfill runs again; one that broke off adds what it still lacks.
    """
    if not table_exists(spark, store.path("accounts")):
        feeds.registry.select(*ACCOUNTS.fieldNames()).write.mode("overwrite").parquet(store.path("accounts"))
    totals = {name: 0 for name in TABLES} | {"accounts": feeds.registry.count()}
    since = covered = None
    selected: list[DataFrame] = []
    for number, until in enumerate([*sorted(load_times), None], 1):
        log = f"{store.path('load_log')}/number={number}"
        if table_exists(spark, log):
            totals = {row.table_name: row.total_rows for row in read_table(spark, log, BACKFILL_REPORT).collect()}
        else:
            # Each order row is read once; what an earlier run has loaded is read together.
            if covered != since:
                selected.append(_candidates(feeds.landed(covered, since), from_date))
            new, covered = feeds.landed(since, until), until
            selected.append(_candidates(new, from_date))
            _load(spark, selected, new, store, from_date)
            before, totals = totals, {name: count_rows(spark, store.path(name), TABLES[name][0]) for name in TABLES}
            report = [(number, until, name, totals[name] - before[name], totals[name]) for name in TABLES]
            spark.createDataFrame(report, BACKFILL_REPORT).coalesce(1).write.mode("overwrite").parquet(log)
        since = until
    return spark.read.schema(BACKFILL_REPORT).parquet(store.path("load_log")).select(*BACKFILL_REPORT.fieldNames())


def _candidates(feeds: Feeds, from_date) -> DataFrame:
    """Fill and stop versions among these rows, materialised."""
    return cut_lineage(select_candidates(flatten_orders(order_stream(feeds.order_feed, feeds.order_messages)), from_date))


def _load(spark: SparkSession, selected: list[DataFrame], new: Feeds, store: Store, from_date) -> None:
    """Insert what follows from the ``selected`` candidates, the last of them from ``new`` rows."""
    observed = read_account_feed(new.account_feed)
    seen = reduce(DataFrame.unionByName, selected).join(selected[-1].select(ACCT).distinct(), ACCT, "left_semi")
    book = TradeBook(None, from_date=from_date, candidates=cut_lineage(merge_candidates(seen)))
    rows = {"accounts": new_accounts(store.read(spark, "accounts"), observed),
            "account_snapshots": daily_snapshots(observed),
            "executions": book.executions, "stop_orders": book.stop_orders}
    for name, (schema, key) in TABLES.items():
        insert_if_absent(spark, store.path(name), rows[name], key, schema)


def backfill_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_loads(spark, Feeds.from_folder(spark, data_dir), Store(fresh_dir(spark, "backfill")))
