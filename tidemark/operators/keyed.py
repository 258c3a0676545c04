"""Keyed writes as DataFrame algebra: first write wins, and upsert.

Both take the current content of a table and the incoming rows and return
the new content; ``tidemark.sources.store`` applies them to stored tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import first_per_key


def new_keys(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
             order: Sequence[Column] = ()) -> DataFrame:
    """Incoming rows whose key the target lacks. With ``order``, a key the
    batch itself repeats keeps only its first row in that order."""
    rows = first_per_key(incoming, keys, order) if order else incoming
    # stored rows with a null key match nothing; leaving them out keeps them
    # from all hashing to one task
    stored = target.filter(has_keys(keys)).select(*keys)
    return rows.join(stored, list(keys), "left_anti")


def insert_if_absent(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                     order: Sequence[Column] = ()) -> DataFrame:
    """Stored rows never change; only unseen keys are added."""
    return target.unionByName(new_keys(target, incoming, keys, order))


def within_times(stored: DataFrame, incoming: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The stored rows whose times lie in the incoming rows' range, the only
    ones that can share a key with them. The bounds travel as microseconds,
    so no local clock change can shift them."""
    limits = incoming.agg(*[
        edge(F.unix_micros(c)).alias(f"{name}_{c}") for c in columns for name, edge in (("lo", F.min), ("hi", F.max))
    ]).first()
    for c in columns:
        low, high = (F.timestamp_micros(F.lit(limits[f"{name}_{c}"]).cast("bigint")) for name in ("lo", "hi"))
        stored = stored.filter(F.col(c).between(low, high))
    return stored


def has_keys(keys: Sequence[str]) -> Column:
    """True when every key column is set."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def merge_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                 version: Sequence[Column] = ()) -> DataFrame:
    """Every target row whose key equals an update's takes all of that
    update's columns; updates matching nothing are inserted once; other rows,
    and rows with a null key, stay as they are. ``updates`` must hold at most
    one row per non-null key, unless ``version`` orders its rows, newest
    first, and so picks the one that wins.

    Rows with a null key can never match, so they bypass the key joins; a
    hash on a null key would otherwise send all of them to one task.
    """
    cols = target.columns
    incoming = updates.select(*cols)
    if version:
        incoming = latest_update_per_key(incoming, keys, version).unionByName(
            incoming.filter(~has_keys(keys)))
    keyed_target, unkeyed_target = target.filter(has_keys(keys)), target.filter(~has_keys(keys))
    keyed_updates, unkeyed_updates = incoming.filter(has_keys(keys)), incoming.filter(~has_keys(keys))
    tagged = keyed_updates.select(*[F.col(c).alias(f"_u_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    cond = [F.col(k) == F.col(f"_u_{k}") for k in keys]
    replaced = keyed_target.join(tagged, cond, "left").select(*[
        F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in cols
    ])
    inserted = keyed_updates.join(keyed_target.select(*keys), list(keys), "left_anti")
    # A null-key update is inserted unless an identical row is stored
    # already, so applying the same updates twice changes nothing.
    stored = unkeyed_target.select(*[F.col(c).alias(f"_t_{c}") for c in cols])
    same = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in cols]
    fresh_unkeyed = unkeyed_updates.join(stored, same, "left_anti")
    return replaced.unionByName(unkeyed_target).unionByName(inserted).unionByName(fresh_unkeyed)


def latest_update_per_key(updates: DataFrame, keys: Sequence[str], version: Sequence[Column]) -> DataFrame:
    """One update per non-null key, the newest by ``version``."""
    return first_per_key(updates.filter(has_keys(keys)), keys, version)
