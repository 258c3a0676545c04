"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrow_groups import whole_groups
from tidemark.llm.components import connected_components, local_roots
from tidemark.llm.tables import documents
from tidemark.session import stage_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included: a bit is
    1 if it is set in over half of their hashes. ASCII letters are lower-cased;
    a text shorter than a shingle is one shingle; one without words gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    counts = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed number) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array((fingerprint(text.as_py(), shingle) for text in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], marks], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of the segments of a fingerprint: the fewest of
    which one differs by at most one bit if all differ by ``max_bits``."""
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def deletion_variants(mark: Column, max_bits: int) -> Column:
    """For each bit, its segment of the fingerprint with that bit deleted,
    below a tag that names the bit. Two segments that differ by at most one
    bit share the variant in which this bit is deleted."""
    variants = []
    for first, width in segments(max_bits):
        for bit in range(width):
            rest = F.shiftrightunsigned(mark, first).bitwiseAND(F.lit(((1 << width) - 1) & ~(1 << bit)))
            variants.append(F.xxhash64(F.lit(first + bit), rest))
    return F.array(*variants)


def close_pairs(keys: np.ndarray, marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs with the same key whose marks differ by at most
    ``max_bits``; ``keys`` are sorted."""
    left, right, start, apart = [], [], np.arange(len(keys)), 0
    while len(start):
        apart += 1
        start = start[start + apart < len(keys)]
        start = start[keys[start] == keys[start + apart]]
        near = start[np.bitwise_count(marks[start] ^ marks[start + apart]) <= max_bits]
        left.append(near)
        right.append(near + apart)
    return np.concatenate([np.empty(0, int), *left]), np.concatenate([np.empty(0, int), *right])


def close_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values at
    most ``max_bits`` apart.

    Fingerprints meet where they share a deletion variant, and every pair that
    meets is verified on all 64 bits. What hangs together is returned as links
    to its smallest member, not as all pairs. Equal fingerprints count once, so
    a bucket holds different values only, however many copies a text has.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "variant"):
            values = table["fingerprint"].to_numpy()
            left, right = close_pairs(table["variant"].to_numpy(), values.view(np.uint64), max_bits)
            nodes, places = np.unique(values[np.concatenate([left, right])], return_inverse=True)
            roots = local_roots(len(nodes), places[: len(left)], places[len(left) :])
            linked = roots != np.arange(len(nodes))
            yield pa.RecordBatch.from_pydict({"a": nodes[linked], "b": nodes[roots[linked]]})

    variants = marks.select("fingerprint").distinct().select(
        "fingerprint", F.explode(deletion_variants(F.col("fingerprint"), max_bits)).alias("variant")
    )
    return variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every
    row of ``docs`` (``doc_id``, ``text``): the smallest id that can be reached
    over fingerprints at most ``max_bits`` apart.

    Null and empty texts have fingerprint 0 and link like others; repeated
    rows stay repeated; an empty table gives no rows.
    """
    marks = stage_table(fingerprints(docs, shingle), "fingerprints")
    roots = connected_components(close_links(marks, max_bits))
    grouped = marks.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "doc_id", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_duplicates(documents(spark, root))
