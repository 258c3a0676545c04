"""Parsing tick messages and API responses, odd payloads included."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.operators.parsing import (
    decode_records,
    parse_ticks,
    quarantine_reason,
    quote_elements,
    quotes_per_body,
)

UTC = dt.timezone.utc
RECORD = "value binary, timestamp timestamp, partition int, offset bigint"

# An invented tick message, used as the base of the odd payloads below.
MESSAGE = {
    "event_id": "e-1", "event_time": "2024-01-01T00:00:00.123Z",
    "producer_time": "2024-01-01T00:00:05.123456+00:00", "producer_id": "feed-1",
    "id": "asset-1", "symbol": "a1", "current_price": 100.0, "market_cap": 100000.0,
    "total_volume": 76, "high_24h": 101.0, "low_24h": 99.0,
    "last_updated": "2024-01-01T00:00:00.123Z",
}


def parse(spark, payloads):
    rows = [(p if p is None or isinstance(p, bytes) else p.encode(), dt.datetime(2024, 1, 1, tzinfo=UTC), 0, i)
            for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, RECORD)
    return [r.asDict() for r in parse_ticks(decode_records(df)).orderBy("offset").collect()]


def with_(**changes):
    return json.dumps({**MESSAGE, **changes})


def test_message_fields_typed(spark):
    (row,) = parse(spark, [json.dumps(MESSAGE)])
    assert row["event_time"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert row["producer_time"] == dt.datetime(2024, 1, 1, 0, 0, 5, 123456)
    assert row["total_volume"] == 76.0  # integer widened
    assert row["last_updated"] == "2024-01-01T00:00:00.123Z"
    assert row["event_date"] == dt.date(2024, 1, 1)


def test_broken_empty_and_non_object_payloads_null_every_field(spark):
    rows = parse(spark, ['{"event_id": "e', "{}", "", None, "[1, 2]", '"text"', b"\xff\xfe{}"])
    for row in rows:
        assert all(row[f] is None for f in MESSAGE), row
        assert row["offset"] is not None


def test_wrong_json_types_null_only_that_field(spark):
    rows = parse(spark, [
        with_(current_price="abc"), with_(current_price="3.5"), with_(id=7), with_(extra={"a": 1}),
    ])
    assert rows[0]["current_price"] is None and rows[0]["id"] == "asset-1"
    assert rows[1]["current_price"] is None
    assert rows[2]["id"] is None and rows[2]["current_price"] == 100.0
    assert rows[3]["id"] == "asset-1"


def test_timestamp_forms(spark):
    rows = parse(spark, [
        with_(event_time="2024-01-01T05:30:00.123456+05:30"),
        with_(event_time="2024-01-01T00:00:00+00:00"),
        with_(event_time="junk"), with_(event_time="2024-01-01"),
        with_(event_time="2024-01-01T00:00:00"), with_(event_time="2024-01-01T00:00:00.1234567Z"),
    ])
    assert rows[0]["event_time"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert rows[1]["event_time"] == dt.datetime(2024, 1, 1)
    assert [r["event_time"] for r in rows[2:]] == [None] * 4
    assert rows[2]["event_date"] is None


def test_quarantine_reasons_in_order(spark):
    payloads = ["", "{oops", json.dumps({**MESSAGE, "event_id": None}), with_(id=3),
                with_(event_time="2024-01-01"), json.dumps(MESSAGE)]
    rows = [(p.encode(), dt.datetime(2024, 1, 1, tzinfo=UTC), 0, i) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, RECORD)
    reasons = [r["reason"] for r in quarantine_reason(decode_records(df)).orderBy("offset").collect()]
    assert reasons == ["empty", "malformed", "no_event_id", "no_id", "bad_event_time", None]


def test_response_explosion(spark):
    # Invented API responses: a good array, an error body, a truncated array, an empty one.
    body = json.dumps([
        {"id": "x", "symbol": "X", "current_price": 5, "name": "long name", "high_24h": "n/a"},
        7,
        {"id": "y", "current_price": None, "last_updated": "2024-01-01T00:00:00Z"},
    ])
    rows = [(1, dt.datetime(2024, 1, 1, tzinfo=UTC), 200, body),
            (2, dt.datetime(2024, 1, 1, tzinfo=UTC), 429, '{"status": "slow down"}'),
            (3, dt.datetime(2024, 1, 1, tzinfo=UTC), 200, body[:40]),
            (4, dt.datetime(2024, 1, 1, tzinfo=UTC), 200, "[]"),
            (5, dt.datetime(2024, 1, 1, tzinfo=UTC), None, None)]
    df = spark.createDataFrame(rows, "poll_id bigint, fetched_at timestamp, status_code int, body string")
    quotes = quote_elements(df).orderBy("poll_id", "position").collect()
    assert [(q["poll_id"], q["position"], q["id"]) for q in quotes] == [(1, 0, "x"), (1, 2, "y")]
    assert quotes[0]["current_price"] == 5.0 and quotes[0]["high_24h"] is None
    assert quotes[1]["last_updated"] == "2024-01-01T00:00:00Z"
    counts = {r["poll_id"]: r["n"] for r in df.select("poll_id", quotes_per_body(F.col("body")).alias("n")).collect()}
    assert counts == {1: 2, 2: 0, 3: 0, 4: 0, 5: 0}


def test_field_profile_counts_presence_nulls_and_wrong_types(spark):
    from tidemark.functions.json import json_object
    from tidemark.operators.parsing import field_profile
    payloads = [
        json.dumps(MESSAGE),
        json.dumps({**MESSAGE, "current_price": "n/a", "extra": None, "event_id": None}),
        json.dumps({"id": 5, "extra": {"big": "x" * 100}}),
        "not json",
    ]
    df = spark.createDataFrame([(p, i) for i, p in enumerate(payloads)], "text string, n int")
    objects = df.select(F.col("n").cast("string").alias("_rec"), json_object(F.col("text")).alias("_msg")).filter(
        F.col("_msg").isNotNull())
    got = {r["field"]: (r["known"], r["present"], r["nulls"], r["mistyped"], r["records"])
           for r in field_profile(objects).collect()}
    assert got["event_id"] == (True, 2, 1, 0, 3)
    assert got["current_price"] == (True, 2, 0, 1, 3)
    assert got["id"] == (True, 3, 0, 1, 3)
    assert got["extra"] == (False, 2, 1, 1, 3)
    assert got["total_volume"] == (True, 2, 0, 0, 3)


def test_responses_become_lake_rows_with_stable_ids(spark):
    from tidemark.operators.messages import lake_rows_from_quotes
    body = json.dumps([{"id": "x", "last_updated": "2024-01-01T00:00:00.500Z", "current_price": 2},
                       {"id": "y", "last_updated": "2024-01-01"}])
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 0, 1, tzinfo=UTC), 200, body)],
                               "poll_id bigint, fetched_at timestamp, status_code int, body string")
    rows = lake_rows_from_quotes(quote_elements(df)).orderBy("position").collect()
    assert rows[0]["event_time"] == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)
    assert rows[0]["event_date"] == dt.date(2024, 1, 1) and rows[0]["current_price"] == 2.0
    assert rows[1]["event_time"] is None and rows[1]["event_date"] is None
    assert rows[0]["kafka_timestamp"] is None and rows[0]["producer_id"] == "price-poller-v1"
    again = lake_rows_from_quotes(quote_elements(df)).orderBy("position").collect()
    assert [r["event_id"] for r in rows] == [r["event_id"] for r in again]
    assert rows[0]["event_id"] != rows[1]["event_id"]


def test_text_after_an_object_makes_it_broken(spark):
    from tidemark.functions.json import json_object

    # Made-up messages with something left over after the object.
    broken = ['{"a":1},0]', '{"a":[1]},0]', '{"a":1}},0]', '{"a":1} xx', '{"a":1}}', '{"a":1}{"a":2}', '{"a":1},0', '{"a":1}]', '{"a":1},{"a":2}', '{"a":1']
    rows = spark.createDataFrame([(t,) for t in [*broken, ' {"a":1} ', "{}"]], "text string")
    found = rows.where(json_object(F.col("text")).isNotNull()).collect()
    assert [r["text"] for r in found] == [' {"a":1} ', "{}"]
