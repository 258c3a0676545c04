"""Top movers: rankings of the newest tick of each asset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.freshness import ts_literal

TOP_K = 5
BOARDS = ("gainers", "losers")


def _ranked(latest: DataFrame, descending: bool, k: int, runs: Sequence[str]) -> DataFrame:
    change = F.col("change_5min")
    order = [change.desc() if descending else change.asc(), F.col("id").asc()]
    eligible = latest.filter(change.isNotNull())
    if runs:
        # One ranking per run: a group limit keeps k rows per run in every
        # task before rows meet, so a run's ranking never gathers its assets.
        w = Window.partitionBy(*runs).orderBy(*order)
        return eligible.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    top = eligible.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_gainers(latest: DataFrame, as_of=None, k: int = TOP_K, runs: Sequence[str] = ()) -> DataFrame:
    """The ``k`` latest rows with the largest non-null ``change_5min``, ties
    to the lowest id. With ``runs``, one ranking per value of those columns
    and ``processing_time`` taken from the rows."""
    return _board(latest, True, as_of, k, runs)


def top_losers(latest: DataFrame, as_of=None, k: int = TOP_K, runs: Sequence[str] = ()) -> DataFrame:
    """As ``top_gainers``, smallest change first."""
    return _board(latest, False, as_of, k, runs)


def _board(latest: DataFrame, descending: bool, as_of, k: int, runs: Sequence[str]) -> DataFrame:
    ranked = _ranked(latest, descending, k, runs)
    when = ts_literal(as_of) if as_of is not None else F.col("processing_time")
    return ranked.select(
        when.alias("processing_time"), "rank", "id", "symbol", "change_5min",
        *[c for c in runs if c != "processing_time"],
    )
