"""Removing repeated byte strings by a Burrows-Wheeler order of passages."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.passages import FACTOR, Texts, Windows, covered, mixed, repeated_spans, with_own_ids
from tidemark.llm.tables import documents

REPEAT_BYTES = 100
ANCHOR_BYTES = 24
#: Passages of one anchor that one task may order.
CROWD = 1_000_000
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * FACTOR)

CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary, kept_sha256 string"


def byte_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[data], offsets


def strings(texts: Texts):
    """Passages are compared byte by byte."""
    data = texts.data.tobytes()
    return lambda start, windows: data[start : start + windows + REPEAT_BYTES - 1]


def insert_column(
    order: np.ndarray, common: np.ndarray, symbols: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Put one more symbol in front of every passage's suffix.

    ``order`` sorts the suffixes within their groups and ``common`` is each
    one's common prefix with the suffix before it. Sorting stably by the new
    symbol alone keeps the order of what follows. The new common prefix is one
    more than the least common prefix between the two old places; a symbol of
    0 stands for no symbol and matches nothing.
    """
    keys = groups[order] * 512 + symbols[order]
    place = np.argsort(keys, kind="stable")
    ranked = keys[place]
    follows = np.flatnonzero((ranked[1:] == ranked[:-1]) & (ranked[1:] % 512 > 0)) + 1
    longer = np.zeros(len(order), np.int64)
    if len(follows):
        between = np.stack([place[follows - 1] + 1, place[follows] + 1], axis=1).ravel()
        longer[follows] = np.minimum.reduceat(np.append(common, 0), between)[::2] + 1
    return order[place], longer


def repeats_in_block(passages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which 100-byte strings of the passages also start earlier.

    The passages of an anchor are lined up on it, so equal strings start in the
    same column. The columns are inserted from the last to the first, one symbol
    per passage each, and after each the suffixes that begin there stand in
    sorted order with their common prefixes. Neighbours that share 100 bytes
    or more hold the same string; all but the earliest of them are repeats.
    """
    sizes = passages["windows"].to_numpy().astype(np.int64)
    lead = passages["lead"].to_numpy().astype(np.int64)
    offsets = np.append(0, np.cumsum(sizes + REPEAT_BYTES - 1))
    data = np.frombuffer(b"".join(passages["content"].to_pylist()), np.uint8)
    flags = np.zeros(int(sizes.sum()), bool)
    first_flag = np.cumsum(sizes) - sizes
    anchors = passages["anchor"].to_numpy()
    groups = np.cumsum(np.append(False, anchors[1:] != anchors[:-1]))
    several = np.flatnonzero(np.bincount(groups)[groups] > 1)
    if not len(several):
        return flags, sizes
    age = np.empty(len(sizes), np.int64)
    age[np.lexsort((passages["start"].to_numpy() + lead, passages["doc_id"].to_numpy()))] = np.arange(len(sizes))
    order, common = several, np.zeros(len(several), np.int64)
    symbols = np.zeros(len(sizes), np.int64)
    ends = (np.diff(offsets) - lead)[several]
    for column in range(int(ends.max()) - 1, -int(lead[several].max()) - 1, -1):
        at = lead[several] + column
        inside = (at >= 0) & (column < ends)
        symbols[several] = np.where(inside, data[np.where(inside, offsets[several] + at, 0)] + np.int64(1), 0)
        order, common = insert_column(order, common, symbols, groups)
        if common.max() >= REPEAT_BYTES:
            runs = np.flatnonzero(common < REPEAT_BYTES)
            ages = age[order]
            earliest = np.repeat(np.minimum.reduceat(ages, runs), np.diff(np.append(runs, len(order))))
            later = order[ages > earliest]
            flags[first_flag[later] + lead[later] + column] = True
    return flags, sizes


def remove_repeated_strings(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Drop from each row of ``docs`` (``doc_id``, ``text``) the bytes in any
    100-byte string that also starts earlier: in a document with a smaller id,
    or before it in the same one. Anchors of more than ``crowd`` passages are
    ordered in several tasks.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_bytes`` (a cut may fall inside a character) and its
    ``kept_sha256``. Null texts are empty. Rows that share an id are documents of
    their own, in the order of their texts; those without an id come first.
    """
    what = Windows(byte_hashes, strings, REPEAT_BYTES, ANCHOR_BYTES, within=True, crowd=crowd)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch[c] for c in ("doc_id", "text", "spans"))):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                gone = covered(len(data), spans.as_py())
                runs = int(np.count_nonzero(gone & ~np.append(False, gone[:-1])[: len(gone)]))
                kept = data[~gone].tobytes()
                rows.append((doc_id.as_py(), len(data), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest()))
            names = [x.split()[0] for x in CLEANED.split(", ")]
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows)))) if rows else batch.slice(0, 0)

    return with_own_ids(docs, lambda rows: repeated_spans(rows, what, repeats_in_block).mapInArrow(clean, CLEANED))


def document_strings(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the byte strings that occur earlier."""
    return remove_repeated_strings(documents(spark, root)).drop("kept_bytes")
