"""Hash trees over datasets, kept only every few levels, and proofs from them.

A tree's nodes have places 0, 1, ... on each level, and every two neighbours have
one parent. Only every eighth level is stored. Whatever lies between belongs to
aligned subtrees of at most 256 stored nodes. A subtree is built again from those
whenever its inner nodes are needed, and its inner nodes are then forgotten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import quoted
from tidemark.session import stage_table

#: Levels from one stored level to the next.
STEP = 8
PROOF = "array<struct<digest: string, left: boolean>>"


def digest_of(*columns: Column) -> Column:
    """The lower-case hex SHA-256 of some values: ``-`` for null, else the size of
    its text in UTF-8 bytes, a colon and the text, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and its ``proof``."""
    def parent(node: Column, sibling: Column) -> Column:
        ahead = F.when(sibling["left"], F.concat(sibling["digest"], node))
        return F.sha2(ahead.otherwise(F.concat(node, sibling["digest"])), 256)

    return F.aggregate(proof, digest, parent)


def levels_above(digests: list[str], count: int) -> list[list[str]]:
    """``digests`` and the ``count`` levels above them. Every two neighbours are
    hashed together; a last one without a neighbour is hashed alone."""
    levels = [digests]
    for _ in range(count):
        pairs = zip_longest(levels[-1][::2], levels[-1][1::2], fillvalue="")
        levels.append([hashlib.sha256((left + right).encode()).hexdigest() for left, right in pairs])
    return levels


def in_place(records: DataFrame, order: str) -> DataFrame:
    """``records`` (``tree``, ``digest`` and more) with their ``place`` in their tree
    by ``order``, from 0, and ``height``, the number of levels above them.

    Rows are sorted into ranges and numbered there. What earlier ranges hold of a
    tree is added from a table with a row per range and tree, so one tree may
    hold any share of the rows.
    """
    order = ["tree", order, "digest"]
    row = F.monotonically_increasing_id()
    rows = stage_table(records.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", row), "tree-rows")
    span = F.shiftright("_row", 33)
    spans = rows.groupBy("tree", span.alias("_span")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_size").over(tree.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("_size").over(tree) - 1
    spans = spans.select(
        "tree", "_span", (before - F.col("_first")).alias("_shift"),
        F.when(others > 0, F.length(F.bin(others))).otherwise(0).alias("height"),
    )
    placed = rows.withColumn("_span", span).join(spans, ["tree", "_span"])
    return placed.withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_span", "_shift")


def stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build the trees over ``nodes`` (``tree``, ``place``, ``height``, ``digest`` and
    more) and store every eighth level, the lowest first and the roots last. A row
    holds the ``nodes`` that share the ancestor at place ``parent`` eight levels up."""

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights = batch["height"].to_pylist()
            found = [levels_above(d, min(h, STEP))[-1][0] for d, h in zip(batch["digests"].to_pylist(), heights)]
            left = [max(h - STEP, 0) for h in heights]
            yield pa.RecordBatch.from_arrays(
                [batch["tree"], batch["parent"], pa.array(left, pa.int32()), pa.array(found, pa.string())],
                ["tree", "place", "height", "digest"],
            )

    stored = []
    while True:
        rest = [c for c in nodes.columns if c not in ("tree", "place", "height")]
        group = F.sort_array(F.collect_list(F.struct("place", *rest))).alias("nodes")
        stored.append(stage_table(
            nodes.groupBy("tree", "height", F.shiftright("place", STEP).alias("parent")).agg(group), "tree-level"))
        if stored[-1].where("height > 0").isEmpty():
            return stored
        nodes = stored[-1].select("tree", "parent", "height", F.col("nodes.digest").alias("digests")).mapInArrow(
            tops, "tree string, place long, height int, digest string")


def with_proofs(stored: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest of the ``stored`` levels' nodes, each with its ``proof``: the
    siblings on its way up, and whether each is on the left. One without a
    neighbour has an empty sibling. ``roots`` holds what every ``tree`` hands down
    to its nodes: the ``proof`` of its root in turn, and any other columns.

    From the roots down, each subtree's inner nodes are built again from its
    stored nodes, read for the proofs, and dropped.
    """

    def siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for digests, height in zip(batch["digests"].to_pylist(), batch["height"].to_pylist()):
                levels = levels_above([*digests], min(height, STEP))[:-1]
                found.append([
                    [{"digest": level[at] if (at := i >> up ^ 1) < len(level) else "", "left": at < i >> up}
                     for up, level in enumerate(levels)] for i in range(len(digests))
                ])
            yield batch.drop_columns(["digests"]).append_column("siblings", pa.array(found, siblings_type))

    siblings_type = pa.list_(pa.list_(pa.struct([("digest", pa.string()), ("left", pa.bool_())])))
    above = roots.withColumn("parent", F.lit(0).cast("long"))
    handed_down = [c for c in roots.columns if c not in ("tree", "proof")]
    for level in reversed(stored):
        known = level.join(above, ["tree", "parent"]).withColumn("digests", F.col("nodes.digest"))
        schema = known.drop("digests").schema.add("siblings", T.DataType.fromDDL(f"array<{PROOF}>"))
        members = known.mapInArrow(siblings, schema).select(
            "tree", *handed_down, "proof", F.inline(F.arrays_zip("nodes", "siblings")))
        below = members.select("tree", *handed_down, "nodes.*", F.concat("siblings", "proof").alias("proof"))
        above = below.withColumnRenamed("place", "parent").drop("digest")
    return below.drop("place")


def manifest(records: DataFrame, group: str, order: str) -> DataFrame:
    """Prove that each of ``records`` belongs to the dataset.

    ``records`` have a ``digest`` (see ``digest_of``). Those of each ``group`` are the
    leaves of a tree by ascending ``order``; ties go by digest. The trees' roots, by
    group with null first, are the leaves of one more tree. Returns all columns
    with ``subroot``, ``root`` and ``proof``; ``folded(digest, proof)`` is the root
    as long as the record is unchanged. Null groups and orders are values of their
    own and come first; an empty table has no root.
    """
    # The keys of null and of texts keep the texts' order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    record = F.struct(*(quoted(c) for c in records.columns)).alias("record")
    stored = stored_levels(in_place(records.select(tree.alias("tree"), F.col(order).alias("order"), "digest", record), "order"))
    subroots = stored[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("nodes")[0]["digest"].alias("digest"))
    upper = stored_levels(in_place(subroots, "group"))
    roots = upper[-1].select("tree", F.col("nodes")[0]["digest"].alias("root"), F.array().cast(PROOF).alias("proof"))
    above = with_proofs(upper, roots).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return with_proofs(stored, above).select("record.*", "subroot", "root", "proof")
