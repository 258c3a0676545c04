"""Properties over generated ticks: deduplication ignores input order and
partitioning, keyed writes are idempotent and keep keys unique."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.dedup import dedup_ticks
from tidemark.operators.keyed import insert_if_absent, merge_upsert

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("event_id string, event_time timestamp, producer_time timestamp, id string, "
          "price double, partition int, offset bigint")

tick = st.tuples(
    st.one_of(st.none(), st.sampled_from(["e1", "e2", "e3", "e4"])),
    st.integers(0, 3),
    st.one_of(st.none(), st.integers(0, 3)),
    st.sampled_from(["a", "A", "a ", "b"]),
    st.one_of(st.none(), st.floats(0, 10, allow_nan=False)),
    st.integers(0, 2),
)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def frame(spark, rows):
    data = []
    for i, (eid, t, p, asset, price, part) in enumerate(rows):
        data.append((eid, T0 + dt.timedelta(seconds=t), None if p is None else T0 + dt.timedelta(seconds=p),
                     asset, price, part, i))
    return spark.createDataFrame(data, SCHEMA)


def key_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SLOW
@given(rows=st.lists(tick, min_size=1, max_size=25), parts=st.integers(1, 5))
def test_dedup_ignores_order_and_partitioning(spark, rows, parts):
    df = frame(spark, rows)
    once = key_rows(dedup_ticks(df))
    shuffled = key_rows(dedup_ticks(df.repartition(parts).orderBy("price")))
    assert once == shuffled
    keys = [(r[3], r[1]) for r in once]
    assert len(keys) == len(set(keys))


@SLOW
@given(stored=st.lists(st.tuples(st.sampled_from("abcde"), st.integers(0, 9)), max_size=8, unique_by=lambda r: r[0]),
       incoming=st.lists(st.tuples(st.sampled_from("abcdefg"), st.integers(0, 9)), max_size=8, unique_by=lambda r: r[0]))
def test_keyed_writes_are_idempotent(spark, stored, incoming):
    target = spark.createDataFrame(stored, "k string, v int")
    batch = spark.createDataFrame(incoming, "k string, v int")
    inserted = insert_if_absent(target, batch, ["k"])
    assert key_rows(insert_if_absent(inserted, batch, ["k"])) == key_rows(inserted)
    assert dict(key_rows(inserted)) == {**dict(incoming), **dict(stored)}
    merged = merge_upsert(target, batch, ["k"])
    assert key_rows(merge_upsert(merged, batch, ["k"])) == key_rows(merged)
    assert dict(key_rows(merged)) == {**dict(stored), **dict(incoming)}
    assert len(key_rows(merged)) == len({k for k, _ in stored + incoming})
