"""Running totals and ranks over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import free_names, quoted

#: A group's rows are numbered in this many blocks of key range. The blocks,
#: not the groups, are the unit of work, so one group may hold most rows.
BLOCK_BITS = 10


def running_total(
    rows: DataFrame, groups: Sequence[str], key: Column, ties: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column ``name``: the total of ``value`` over the rows that come
    before this one in its group, ordered by ``key`` and then ``ties``.

    ``key`` is an evenly spread 64-bit hash. Its top bits cut each group into
    blocks of key range; each block is summed by its own window, and what lies
    in the group's earlier blocks is added from a table of block totals.
    ``groups`` hold no nulls. With ``value`` 1 the result is a gapless rank
    from 0. ``rows`` is evaluated twice, the first time only for the columns
    that the totals need.
    """
    key_, value_, block, total, earlier, within = free_names(
        [*rows.columns, name], "_key", "_value", "_block", "_total", "_earlier", "_within")
    keyed = rows.withColumns({key_: key, value_: value.cast("long")}).withColumn(
        block, F.shiftright(key_, 64 - BLOCK_BITS)
    )
    place = [*groups, block]
    before = Window.partitionBy(*groups).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        keyed.groupBy(*place)
        .agg(F.sum(value_).alias(total))
        .select(*place, F.coalesce(F.sum(total).over(before), F.lit(0)).alias(earlier))
    )
    inside = Window.partitionBy(*place).orderBy(key_, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn(within, F.coalesce(F.sum(value_).over(inside), F.lit(0)))
        .join(totals, place)
        .withColumn(name, F.col(earlier) + F.col(within))
        .select(*map(quoted, rows.columns), name)
    )
