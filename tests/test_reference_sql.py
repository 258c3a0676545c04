"""Each job against its DuckDB definition, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from support import assert_same, duck

from tidemark.plans import (
    lake,
    reference_sql,
    schedule,
)


def test_scheduled_indicators_with_runs_sliced(spark, sf001):
    from tidemark import schemas
    from tidemark.operators.dedup import first_per_key
    from tidemark.operators.indicators import tick_indicators
    from pyspark.sql import functions as F

    ticks = schedule._ticks(spark, sf001, schedule.Schedule())
    sliced = tick_indicators(ticks, keys=(schedule.RUN, "id"), slice_rows=9)
    first = first_per_key(sliced, ["id", "event_time"], [F.col(schedule.RUN).asc()])
    assert_same(first.select(*schemas.columns(schemas.METRICS)),
                duck(sf001, reference_sql("scheduled_metrics_history")))
