"""Stored-table loads and streaming ingestion."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from test_golden import at, order, row
from roundtrip.plans.ingest import Feeds, Store, ingest_batch, two_loads
from roundtrip.plans.book import TradeBook
from roundtrip.plans import backfill
from roundtrip.plans.backfill import backfill_loads
from roundtrip.plans.restate import late_accounts, page_drift, recover_rejected_orders, restate_late_orders
from roundtrip.schemas import ACCOUNT_FEED_RAW, ACCOUNTS, LEG_RAW, ORDER_FEED_RAW, ORDER_MESSAGES_RAW, ORDER_STREAM
from roundtrip.sources import order_stream, quarantine_orders
from roundtrip.sources.tables import VersionedTable
from roundtrip.streaming.ingest import LiveBook, ingest_stream, start_ingestion
from roundtrip.streaming.snapshots import stream_account_snapshots
from roundtrip.streaming.reports import DailyReport, stream_daily_performance

EXEC_KEY = ["account_number", "execution_id"]


def test_replayed_load_adds_nothing(spark, tmp_path):
    feeds = Feeds.from_folder(spark, sf_dir("sf0.001"))
    store = Store(str(tmp_path / "store"))
    first = {r.table_name: (r.new_rows, r.total_rows) for r in ingest_batch(spark, feeds, store).collect()}
    def sizes() -> dict[str, int]:
        return {name: spark.read.parquet(store.path(name)).count() for name in os.listdir(store.root)}

    before = sizes()
    rejected = quarantine_orders(feeds.order_feed, feeds.order_messages)
    assert before["quarantine"] == rejected.count() > 0
    second = {r.table_name: (r.new_rows, r.total_rows) for r in ingest_batch(spark, feeds, store).collect()}
    assert sizes() == before
    assert set(first) == {"accounts", "account_snapshots", "executions", "stop_orders"}
    assert first["executions"][0] > 0 and first["executions"][0] == first["executions"][1]
    for name, (new, total) in second.items():
        assert new == 0 and total == first[name][1]
    # Executions are exactly the matched fills, one per account and id.
    stored = store.read(spark, "executions")
    assert stored.count() == stored.select(*EXEC_KEY).distinct().count()
    assert stored.where(F.col("trade_id").isNull()).count() == 0


def test_second_load_keeps_stored_rows(spark, tmp_path):
    feeds = Feeds.from_folder(spark, sf_dir("sf0.01"))
    store = Store(str(tmp_path / "store"))
    table, counts = two_loads(spark, feeds, store, "executions")
    first = TradeBook.from_folder(spark, sf_dir("sf0.01"),
                                  polled_before=dt.datetime(2026, 7, 1))
    kept = table.join(first.executions.select(*EXEC_KEY, F.col("trade_id").alias("t1")), EXEC_KEY)
    assert kept.count() == counts[0]
    assert kept.where(~F.col("trade_id").eqNullSafe(F.col("t1"))).count() == 0
    assert table.count() == counts[0] + counts[1]


def test_restatement_lists_only_changes(spark, tmp_path):
    feeds = Feeds.from_folder(spark, sf_dir("sf0.001"))
    store = Store(str(tmp_path / "store"))
    as_of = dt.datetime(2026, 7, 1)
    changes = {tuple(r) for r in restate_late_orders(spark, feeds, store).collect()}
    old, new = ({(r.account_number, r.execution_id): r.trade_id for r in TradeBook.from_folder(
        spark, sf_dir("sf0.001"), polled_before=before).executions.collect()} for before in (as_of, None))
    assert changes == {(*key, old.get(key), new.get(key)) for key in old | new if old.get(key) != new.get(key)} != set()
    # The store holds the restated rows, and only accounts with late rows have new ones.
    stored = VersionedTable(spark, store.path("executions"), TradeBook.from_folder(spark, sf_dir("sf0.001")).executions.schema)
    assert {(r.account_number, r.execution_id): r.trade_id for r in stored.read().collect()} == new
    assert {r.account_number for r in stored.keys(1).collect()} == {r[0] for r in late_accounts(feeds, as_of).collect()}


def test_versions_replace_whole_keys(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), spark.createDataFrame([], "account_number string, n int").schema)

    def frame(*rows):
        return spark.createDataFrame(rows, table.schema)

    def held(**which):
        return sorted(map(tuple, table.read(**which).collect()), key=str)

    assert held() == []
    table.replace(frame(("a", 1), ("a", 2), ("b", 1), (None, 1)), frame(("a", 0), ("b", 0), (None, 0)), 0)
    table.replace(frame(("a", 3)), frame(("a", 0), ("b", 0)), 1)  # b is left without rows
    assert held() == [("a", 3), (None, 1)] and held(before=1) == [("a", 1), ("a", 2), ("b", 1), (None, 1)]
    assert held(of=frame(("a", 0))) == [("a", 3)] and held(of=frame(("b", 0))) == []
    table.replace(frame(("a", 4)), frame(("a", 0)), 1)  # the version is written again
    assert held() == [("a", 4), ("b", 1), (None, 1)]
    table.compact(2)
    assert held() == [("a", 4), ("b", 1), (None, 1)]
    assert {r.version for r in table.keys().collect()} == {2}


def feed_order(oid, t, intent, qty, price, legs=None, acct="A1"):
    """An order-feed row of a filled order; numbers are text."""
    return {"account_number": acct, "id": oid, "client_order_id": oid, "created_at": t, "filled_at": t, "symbol": "X",
            "side": "buy", "position_intent": intent, "status": "filled", "qty": qty, "filled_qty": qty,
            "filled_avg_price": price, "legs": legs, "polled_at": t}


def made_up_feeds(spark, orders, messages=()) -> Feeds:
    def frame(rows, schema):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    return Feeds(frame(orders, ORDER_FEED_RAW), frame(messages, ORDER_MESSAGES_RAW), frame([], ACCOUNT_FEED_RAW),
                 frame([], ACCOUNTS))


def test_stored_trade_ids_drift_when_an_earlier_trade_arrives_late(spark, tmp_path):
    """Made-up orders: a whole trade is polled months after the one that followed it."""
    late = [{**feed_order(name, at(3, day, 9), intent, "1", "5"), "polled_at": at(7, 2, 9)}
            for name, day, intent in (("a", 2, "buy_to_open"), ("b", 3, "sell_to_close"))]
    seen = [feed_order(name, at(3, 4, 9), "buy_to_open", "1", "5", acct=acct) for name, acct in (("c", "A1"), ("d", "A2"))]
    drift = page_drift(spark, made_up_feeds(spark, late + seen), Store(str(tmp_path / "store")))
    assert [(r.account_number, r.execution_id, r.stored_trade_id, r.full_trade_id, r.drift) for r in drift.collect()] == [
        ("A1", "c", 1, 2, 1)]


def test_repaired_orders_join_their_account(spark, tmp_path):
    """Made-up orders: the first one of A1 is unreadable, so its close finds no trade until it is repaired."""
    leg = {"id": "leg", "created_at": at(3, 3, 9), "filled_at": at(3, 3, 9), "symbol": "Y", "status": "filled",
           "position_intent": "buy_to_open", "qty": "", "filled_qty": "0,5", "filled_avg_price": "1,234.5"}
    leg = tuple(leg.get(f.name) for f in LEG_RAW)
    orders = [feed_order("o1", at(3, 2, 9), "buy_to_open", "1,000", "2,5"), feed_order("o2", at(3, 2, 10), "sell_to_close", "1000", "3"),
              feed_order("o3", at(3, 3, 9), "buy_to_open", "1 ", "3", [leg]), feed_order("bad", at(3, 4, 9), "buy_to_open", "1,00,0", "3"),
              feed_order("z", at(3, 2, 9), "buy_to_open", "1", "3", acct="A2"), feed_order("no", at(3, 2, 9), "buy_to_open", "x", "3", acct="A3")]
    body = {"account_number": "A4", "id": "m", "status": "filled", "symbol": "X", "created_at": "2026-03-02T10:00:00Z",
            "position_intent": "buy_to_open", "filled_qty": "12,000,000.5"}
    messages = [{"msg_id": i, "received_at": at(3, 2, 9), "body": text} for i, text in enumerate([json.dumps(body), "{"])]
    feeds, store = made_up_feeds(spark, orders, messages), Store(str(tmp_path / "store"))
    for _ in range(2):  # doing it again changes nothing
        got = recover_rejected_orders(spark, feeds, store).collect()
        assert {(r.account_number, r.execution_id): (r.filled_qty, r.filled_avg_price, r.old_trade_id, r.trade_id) for r in got} == {
            ("A1", "o1"): (1000, 2.5, None, 1), ("A1", "o2"): (1000, 3.0, None, 1), ("A1", "o3"): (1, 3.0, None, 2),
            ("A1", "leg"): (Decimal("0.5"), 1234.5, None, 3), ("A4", "m"): (Decimal("12000000.5"), None, None, 1)}
        quarantine = VersionedTable(spark, store.path("quarantine"), spark.read.parquet(
            store.path("quarantine/rows")).drop("version", "part").schema, key="source").read()
        assert {(r.order_id, r.reason) for r in quarantine.collect()} == {
            ("bad", "bad_number"), ("no", "bad_number"), (None, "not_json")}


def test_finished_loads_add_nothing_again(spark, tmp_path):
    """Made-up orders: the second load brings a close that takes part, and a new account."""
    orders = [feed_order("o1", at(3, 2, 9), "buy_to_open", "1", "2"), feed_order("o2", at(5, 2, 9), "sell_to_close", "1", "3"),
              feed_order("o3", at(6, 2, 9), "buy_to_open", "1", "3", acct="A2")]
    feeds, store = made_up_feeds(spark, orders), Store(str(tmp_path / "store"))
    feeds.account_feed = spark.createDataFrame(
        [("A1", "USD", "paper", "5", at(3, 2, 9)), ("A1", "USD", "paper", "6", at(5, 2, 9)),
         ("A1", "USD", "paper", "7", at(5, 2, 10))], ACCOUNT_FEED_RAW)
    times = [at(5, 2, 9), at(4, 1, 0)]
    got = backfill_loads(spark, feeds, store, times)
    report = sorted(map(tuple, got.collect()))
    assert [(load, name, new, total) for load, _, name, new, total in report] == [
        (1, "account_snapshots", 1, 1), (1, "accounts", 1, 1), (1, "executions", 1, 1), (1, "stop_orders", 0, 0),
        (2, "account_snapshots", 0, 1), (2, "accounts", 0, 1), (2, "executions", 0, 1), (2, "stop_orders", 0, 0),
        (3, "account_snapshots", 1, 2), (3, "accounts", 0, 1), (3, "executions", 2, 3), (3, "stop_orders", 0, 0)]
    assert sorted(map(tuple, backfill_loads(spark, feeds, store, times).collect())) == report
    assert store.read(spark, "executions").count() == 3


def test_backfill_reads_each_order_row_once(spark, tmp_path, monkeypatch):
    feeds, read = Feeds.from_folder(spark, sf_dir("sf0.001")), []
    monkeypatch.setattr(backfill, "order_stream", lambda feed, messages: read.append(feed.count()) or order_stream(feed, messages))
    backfill_loads(spark, feeds, Store(str(tmp_path / "store")))
    assert sum(read) == feeds.order_feed.count()


def _split(spark, src: str, dst: str, name: str, order: str, parts: int) -> None:
    """Land one table as several files, in ``order``, oldest file first."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    bounds = df.select(F.percentile_approx(order, [i / parts for i in range(1, parts)]).alias("q")).first().q
    edges = [None] + list(bounds) + [None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order) >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col(order) < F.lit(edges[i + 1]))
        part.coalesce(1).write.mode("append").parquet(f"{dst}/{name}.parquet")


def _exact(df):
    return df.select(*sorted(df.columns))


@pytest.mark.parametrize("parts", [3])
def test_stream_restart_equals_batch(spark, tmp_path, parts):
    src = sf_dir("sf0.001")
    early, late = str(tmp_path / "early"), str(tmp_path / "landed")
    _split(spark, src, late, "order_feed", "polled_at", parts)
    _split(spark, src, late, "order_messages", "msg_id", parts)
    _split(spark, src, late, "account_feed", "observed_at", parts)
    spark.read.parquet(f"{src}/accounts.parquet").write.parquet(f"{late}/accounts.parquet")
    store = Store(str(tmp_path / "store"))
    # First run sees only the first file of each table, then stops.
    os.makedirs(early)
    for name in ("order_feed", "order_messages", "account_feed", "accounts"):
        files = sorted(f for f in os.listdir(f"{late}/{name}.parquet") if f.endswith(".parquet"))
        os.makedirs(f"{early}/{name}.parquet")
        os.link(f"{late}/{name}.parquet/{files[0]}", f"{early}/{name}.parquet/{files[0]}")
    ingest_stream(spark, early, store, max_files=1)
    # Restart on the full landing folder with the same checkpoints.
    for name in ("order_feed", "order_messages", "account_feed"):
        files = sorted(f for f in os.listdir(f"{late}/{name}.parquet") if f.endswith(".parquet"))
        for f in files[1:]:
            os.link(f"{late}/{name}.parquet/{f}", f"{early}/{name}.parquet/{f}")
    streamed = ingest_stream(spark, early, store, max_files=1)
    batch = TradeBook.from_folder(spark, src).executions
    # Every unreadable row and message is kept with its reason.
    quarantined = spark.read.parquet(store.path("quarantine")).select("source", "msg_id", "order_id", "reason")
    expected = quarantine_orders(spark.read.parquet(f"{src}/order_feed.parquet"),
                                 spark.read.parquet(f"{src}/order_messages.parquet"))
    assert quarantined.exceptAll(expected).count() == 0
    assert expected.exceptAll(quarantined).count() == 0
    assert streamed.count() == batch.count()
    assert _exact(streamed).exceptAll(_exact(batch)).count() == 0

    snaps = stream_account_snapshots(spark, early, Store(str(tmp_path / "snaps")), max_files=1)
    assert _exact(snaps).exceptAll(_exact(TradeBook.from_folder(spark, src).snapshots)).count() == 0


def test_stream_daily_report_equals_batch(spark, tmp_path):
    src = sf_dir("sf0.001")
    got = stream_daily_performance(spark, src, Store(str(tmp_path / "daily")))
    want = TradeBook.from_folder(spark, src).daily
    cols = want.columns
    r = lambda df: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row)
                          for row in df.select(*cols).collect())
    assert r(got) == r(want)


def test_trade_that_a_late_fill_over_closes_leaves_the_report(spark, tmp_path):
    """Made-up orders, before any account observation."""
    book = LiveBook(spark, Store(str(tmp_path / "late")))
    report = DailyReport(book)

    def arrive(version, *orders) -> int:
        rows = spark.createDataFrame([row(o, at(3, 3, 1)) for o in orders], ORDER_STREAM)
        accounts = book.take_orders(rows, version)
        book.match(accounts, version)
        report.revise(book, accounts, version)
        return report.days.read().count()

    assert arrive(0, order("o1", at(3, 2, 14), "AAA", "buy_to_open", 10, 100.0),
                  order("o2", at(3, 2, 16), "AAA", "sell_to_close", 10, 110.0)) == 1
    assert arrive(1, order("o3", at(3, 2, 15), "AAA", "sell_to_close", 5, 105.0)) == 0


def test_runs_on_until_stopped(spark, tmp_path):
    """With a trigger by time, orders and observations that land later are taken in too."""
    src, landed, store = sf_dir("sf0.001"), tmp_path / "landed", Store(str(tmp_path / "store"))
    tables = ("order_feed", "order_messages", "account_feed")
    for name in tables:
        (landed / f"{name}.parquet").mkdir(parents=True)
    spark.read.parquet(f"{src}/accounts.parquet").write.parquet(str(landed / "accounts.parquet"))
    query = start_ingestion(spark, str(landed), store, trigger={"processingTime": "1 second"})
    try:
        for name in reversed(tables):
            part = spark.read.parquet(f"{src}/{name}.parquet").coalesce(1)
            part.write.mode("append").parquet(str(landed / f"{name}.parquet"))
        want = TradeBook.from_folder(spark, src)
        book, deadline = LiveBook(spark, store), time.time() + 300
        counts = {"executions": want.executions.count(), "snapshots": want.snapshots.count(), "accounts": want.accounts.count()}
        while time.time() < deadline and any(getattr(book, name).read().count() != n for name, n in counts.items()):
            assert query.isActive, query.exception()
            time.sleep(2)
    finally:
        query.stop()
    assert _exact(book.executions.read()).exceptAll(_exact(want.executions)).count() == 0
    assert _exact(book.accounts.read()).exceptAll(_exact(want.accounts)).count() == 0


def test_empty_tables_give_an_empty_report(spark, tmp_path):
    for name in ("order_feed", "order_messages", "account_feed", "accounts"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    assert stream_daily_performance(spark, str(tmp_path / "none"), Store(str(tmp_path / "store"))).count() == 0
