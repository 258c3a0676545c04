"""The run clock of the scheduled analytics jobs.

An analytics run happens every two minutes and reads the last twenty minutes
of the lake. The defaults below are the run at 04:00 UTC on 2 March 2026 and
the hour of runs from 03:00 to 04:00 that ends with it; every job takes its
own ``as_of`` or schedule instead.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from tidemark.operators.freshness import FRESH_SEC, LATE_SEC, LOOKBACK, as_instant

AS_OF = as_instant("2026-03-02T04:00:00Z")
SCHEDULE_START = as_instant("2026-03-02T03:00:00Z")
EVERY = dt.timedelta(minutes=2)
# A whole quarter of a day of runs, for making up those that never happened.
QUARTER_START = as_instant("2026-03-02T00:00:00Z")
QUARTER_END = as_instant("2026-03-02T06:00:00Z")
# Stamp given to quotes loaded into the events table outside a scheduled run.
BACKFILL_AT = as_instant("2026-03-02T06:30:00Z")


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one analytics run.

    ``true_dates`` says that every row of the lake is filed under the UTC date of
    its quote time, as in a lake that the ingest or a repair has written. Runs then
    skip whole date partitions; otherwise only the quote time decides.
    """

    as_of: dt.datetime = AS_OF
    lookback: dt.timedelta = LOOKBACK
    fresh_sec: int = FRESH_SEC
    late_sec: int = LATE_SEC
    true_dates: bool = False


@dataclass(frozen=True)
class Schedule:
    """Runs at ``start``, ``start + every``, ... up to and including ``end``;
    ``true_dates`` as in ``RunSettings``."""

    start: dt.datetime = SCHEDULE_START
    end: dt.datetime = AS_OF
    every: dt.timedelta = EVERY
    lookback: dt.timedelta = LOOKBACK
    fresh_sec: int = FRESH_SEC
    late_sec: int = LATE_SEC
    true_dates: bool = False

    @property
    def runs(self) -> int:
        return int((self.end - self.start) // self.every) + 1

    def as_of(self, index: int) -> dt.datetime:
        return self.start + index * self.every

    def settings(self, index: int) -> RunSettings:
        return RunSettings(self.as_of(index), self.lookback, self.fresh_sec, self.late_sec, self.true_dates)
