"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.running import running_total
from tidemark.llm.tables import documents, quoted

SHARDS = 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``.

    Each shard draws a number from the key and its own index alone; the
    largest draw wins, and a shard's chance is in proportion to its weight.
    A new last shard therefore takes keys from the others and moves none
    between them. A null key is a key like any other.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            raise ValueError("shard weights must be above 0")
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        draw = F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(float(weight))
        draws.append(F.struct(draw.alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(
    records: DataFrame, key: str, weights: Sequence[float], next_weight: float = 1.0
) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 within the shard) and
    ``grown_shard`` (the shard once one more, of ``next_weight``, is added).

    All rows and columns stay, but columns of those three names are replaced.
    Repeated keys share a shard and get slots of their own; a null key has a
    defined shard; an empty table stays empty.
    """
    key = quoted(key)
    placed = records.withColumns(
        {
            "shard": rendezvous_shard(F.col(key), weights),
            "grown_shard": rendezvous_shard(F.col(key), [*weights, next_weight]),
        }
    )
    return running_total(placed.drop("slot"), ["shard"], F.xxhash64(key), [key], F.lit(1), "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents over 16 equal shards, placed by their ids alone."""
    sized = documents(spark, root).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(sized, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
