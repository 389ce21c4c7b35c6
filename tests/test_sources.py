"""Order readers: rejection reasons and typing of odd but valid input.

The message bodies below are made up for the test, some deliberately broken.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import sf_dir
from roundtrip.plans import TradeBook
from roundtrip.sources import load_table, order_message_rejects, parse_order_messages, read_order_feed

GOOD = ('{"id":"o1","client_order_id":"c1","created_at":"2026-03-02T14:30:00Z",'
        '"filled_at":"2026-03-02T14:30:01.5+00:00","symbol":"AAA","side":"buy",'
        '"position_intent":"buy_to_open","status":"filled","order_type":"market",'
        '"type":"market","qty":"10","filled_qty":10,"filled_avg_price":"100.25",'
        '"stop_price":null,"legs":null,"account_number":"A1","extra":true}')


def test_message_reasons(spark):
    bodies = [
        (1, GOOD),
        (2, None),
        (3, ""),
        (4, GOOD[:60]),
        (5, "[1, 2]"),
        (6, GOOD.replace('"id":"o1",', "")),
        (7, GOOD.replace('"status":"filled"', '"status":""')),
        (8, GOOD.replace("2026-03-02T14:30:00Z", "yesterday")),
        (9, GOOD.replace('"qty":"10"', '"qty":"1,5"')),
        (10, GOOD.replace('"legs":null', '"legs":[{"id":"l1","qty":"1,000"}]')),
    ]
    messages = spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 2, 15), "trade_updates", b) for i, b in bodies],
        "msg_id long, received_at timestamp, topic string, body string")
    reasons = {r.msg_id: (r.reason, r.order_id) for r in order_message_rejects(messages).collect()}
    assert reasons == {
        2: ("not_json", None), 3: ("not_json", None), 4: ("not_json", None),
        5: ("not_json", None), 6: ("missing_field", None), 7: ("missing_field", "o1"),
        8: ("bad_timestamp", "o1"), 9: ("bad_number", "o1"), 10: ("bad_number", "o1"),
    }
    accepted = parse_order_messages(messages).collect()
    assert [r.msg_id for r in accepted] == [1]
    row = accepted[0]
    assert row.filled_qty == Decimal("10") and row.qty == Decimal("10")
    assert row.filled_avg_price == 100.25 and row.account_number == "A1"
    assert row.created_at.replace(tzinfo=None) == dt.datetime(2026, 3, 2, 14, 30)
    assert row.polled_at == dt.datetime(2026, 3, 2, 15)


def test_feed_numbers(spark):
    leg = ("l1", "c", None, None, "AAA", "sell", "sell_to_close", "new", "stop", "stop",
           "5", "0", None, "95.5")
    rows = [
        ("A1", "o1", "c1", None, None, "AAA", "buy", "buy_to_open", "new", "market",
         "market", "12 ", "0", None, None, None, dt.datetime(2026, 3, 2)),
        ("A1", "o2", "c2", None, None, "AAA", "buy", "buy_to_open", "new", "market",
         "market", "1,034", "0", None, None, None, dt.datetime(2026, 3, 2)),
        ("A1", "o3", "c3", None, None, "AAA", "buy", "buy_to_open", "filled", "market",
         "market", "5", "5", "", None, None, dt.datetime(2026, 3, 2)),
        ("A1", "o4", "c4", None, None, "AAA", "buy", "buy_to_open", "new", "market",
         "market", "5", "0", None, None, [leg], dt.datetime(2026, 3, 2)),
    ]
    feed = spark.createDataFrame(rows, (
        "account_number string, id string, client_order_id string, created_at timestamp, "
        "filled_at timestamp, symbol string, side string, position_intent string, "
        "status string, order_type string, type string, qty string, filled_qty string, "
        "filled_avg_price string, stop_price string, legs array<struct<id:string,"
        "client_order_id:string,created_at:timestamp,filled_at:timestamp,symbol:string,"
        "side:string,position_intent:string,status:string,order_type:string,type:string,"
        "qty:string,filled_qty:string,filled_avg_price:string,stop_price:string>>, "
        "polled_at timestamp"))
    got = {r.id: r for r in read_order_feed(feed).collect()}
    assert set(got) == {"o1", "o4"}
    assert got["o1"].qty == Decimal("12")
    assert got["o4"].legs[0].stop_price == 95.5 and got["o4"].legs[0].qty == Decimal("5")


def test_unreadable_legs_are_rejected(spark):
    """Bodies made up for this test: legs as text, missing, null and empty."""
    body = '{"id": "o%d", "account_number": "A", "status": "new", "created_at": "2026-03-02T10:00:00Z"%s}'
    legs = [', "legs": "none"', "", ', "legs": null', ', "legs": []']
    messages = spark.createDataFrame(
        [(i, "trade_updates", body % (i, text)) for i, text in enumerate(legs)],
        "msg_id long, topic string, body string").withColumn("received_at", F.current_timestamp())
    assert [(r.msg_id, r.reason) for r in order_message_rejects(messages).collect()] == [(0, "bad_legs")]
    assert parse_order_messages(messages).count() == 3


def test_new_files_in_subfolders_give_a_new_book(spark, tmp_path):
    for name in ("order_feed", "order_messages", "account_feed", "accounts"):
        load_table(spark, sf_dir("sf0.001"), name).write.parquet(str(tmp_path / f"{name}.parquet" / "day=1"))
    first = TradeBook.shared(spark, str(tmp_path))
    assert TradeBook.shared(spark, f"{tmp_path}/") is first
    load_table(spark, sf_dir("sf0.001"), "order_feed").write.parquet(str(tmp_path / "order_feed.parquet" / "day=2"))
    assert TradeBook.shared(spark, str(tmp_path)) is not first


def test_messages_are_parsed_once(spark):
    messages = spark.createDataFrame([(1, dt.datetime(2026, 3, 2, 15), "trade_updates", GOOD)],
                                     "msg_id long, received_at timestamp, topic string, body string")
    for rows in (parse_order_messages(messages), order_message_rejects(messages)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
