"""The one-job replay of a schedule equals running its runs one by one,
with rows placed exactly on the edges of arrival, lookback and lateness."""

from __future__ import annotations

import datetime as dt

from tidemark import schemas
from tidemark.plans.analytics import kept_ticks
from tidemark.plans.clock import Schedule
from tidemark.plans.schedule import RUN, read_counts, scheduled_ticks

START = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
SCHEDULE = Schedule(start=START, end=START + dt.timedelta(minutes=8), every=dt.timedelta(minutes=2))


def edge_lake(spark):
    """Invented lake rows around the runs at 12:00, 12:02, ... 12:08."""
    s = dt.timedelta(seconds=1)
    us = dt.timedelta(microseconds=1)
    cases = [
        # (quote time, arrival time)
        (START - 20 * 60 * s, START),                    # on the lookback edge, but 1200 s late
        (START - 20 * 60 * s - us, START),               # just outside the lookback
        (START - 1020 * s, START - 60 * s),              # exactly 1020 s late at 12:00
        (START - 1021 * s + 0.5 * s, START),             # 1021 s by whole seconds, although 1020.5 s apart
        (START + 2 * 60 * s, START + 2 * 60 * s + us),   # arrives just after the 12:02 run
        (START + 30 * s, START + 8 * 60 * s),            # arrives with the last run
        (START + 9 * 60 * s, START + 60 * s),            # quoted after every run (future quote)
        (START - 40 * 60 * s, START - 39 * 60 * s),      # read by no run
        (START + 100 * s, START + 100 * s),              # a re-poll pair: same quote, two sends
        (START + 100 * s, START + 250 * s),
    ]
    rows = []
    for i, (quote, arrival) in enumerate(cases):
        sent = arrival - s if i != 9 else arrival - 200 * s
        asset = "b" if i in (8, 9) else ("a" if i % 2 else "c")
        rows.append((f"e{i}", quote, sent, "feed", asset, "A", float(i), None, None,
                     None, None, quote.isoformat(), arrival, 0, i, quote.date()))
    return spark.createDataFrame(rows, schemas.LAKE)


def test_replay_equals_runs_one_by_one(spark):
    lake = edge_lake(spark)
    replay = {
        (r[RUN], r["event_id"], r["lateness_sec"], r["data_status"])
        for r in scheduled_ticks(lake, SCHEDULE).collect()
    }
    one_by_one = set()
    for i in range(SCHEDULE.runs):
        for r in kept_ticks(lake, SCHEDULE.settings(i)).collect():
            one_by_one.add((i, r["event_id"], r["lateness_sec"], r["data_status"]))
    assert replay == one_by_one
    runs_of = {}
    for run, event_id, _, _ in replay:
        runs_of.setdefault(event_id, set()).add(run)
    assert "e0" not in runs_of and "e1" not in runs_of and "e7" not in runs_of
    assert runs_of["e2"] == {0}          # 1020 s is still late, not too late
    assert "e3" not in runs_of           # whole seconds make it 1021
    assert runs_of["e4"] == {2, 3, 4}    # misses the 12:02 run by a microsecond
    assert runs_of["e5"] == {4}
    assert runs_of["e6"] == {1, 2, 3, 4}  # a future quote, fresh once it has arrived
    # the re-poll sent earlier wins each run that has seen it
    assert runs_of["e8"] == {1, 2} and runs_of["e9"] == {3, 4}
    reads = {r[RUN]: r["read"] for r in read_counts(lake, SCHEDULE).collect()}
    assert reads[0] == 3 and set(reads) == {0, 1, 2, 3, 4}  # e0, e2 and e3 at 12:00
