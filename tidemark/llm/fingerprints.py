"""Document fingerprints from the most improbable stretches of their text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.passages import FACTOR, mixed

WINDOW_BYTES = 32
#: The rarest of so many neighbouring windows is a feature of the text.
NEIGHBOURS = 64
#: A filter has 2,048 bits and takes 160 features of five bits each.
FILTER_BYTES, FILTER_FEATURES, FEATURE_BITS = 256, 160, 5

#: k * log2(k), as a whole number, for the k times that a byte occurs in a window.
#: The entropy of a window is greatest where their sum is zero.
UNIT = 1 << 20
SHARES = np.round(np.arange(WINDOW_BYTES + 1) * np.log2(np.maximum(np.arange(WINDOW_BYTES + 1), 1)) * UNIT).astype(np.int64)
GAINS = np.diff(SHARES, prepend=0)
#: Entropy is told apart in steps of a 64th of a bit.
LEVELS = int(SHARES[-1] // UNIT) + 1
WITHIN = np.arange(WINDOW_BYTES)
FACTORS = FACTOR ** np.arange(1, WINDOW_BYTES // 8 + 1, dtype=np.uint64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of every window of ``data`` (bytes), in steps from the highest.

    Moving on by one byte changes the count of two byte values only. How often
    each byte occurs in a window up to it, and from it on, is read off the sorted
    places of equal bytes; whole numbers keep the running sum exact.
    """
    size = len(data)
    if size < WINDOW_BYTES:
        return np.empty(0, np.int64)
    place = np.argsort(data, kind="stable")
    keys = data[place].astype(np.int64) * (size + WINDOW_BYTES) + place
    rank = np.arange(size)
    first = np.searchsorted(keys, np.maximum(keys - WINDOW_BYTES + 1, keys - place))
    last = np.cumsum(np.bincount(first, minlength=size))
    come, gone = np.empty(size, np.int64), np.empty(size, np.int64)
    come[place] = GAINS[rank - first + 1]
    gone[place] = GAINS[np.minimum(last - rank, WINDOW_BYTES)]
    sums = np.cumsum(come)[WINDOW_BYTES - 1 :]
    sums[1:] -= np.cumsum(gone)[: size - WINDOW_BYTES]
    return sums // UNIT


def count_levels(texts: DataFrame) -> list[int]:
    """How many windows of all ``texts`` (``text``) have each level of entropy."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(entropy_levels(text_bytes(text.as_py())), minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS), "n": total})

    counts = texts.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    found = {r["level"]: r["n"] for r in counts.collect()}
    return [found.get(level, 0) for level in range(LEVELS)]


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def features(data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hashes of the rarest window of every 64 neighbouring ones, in order and
    without repeats. ``counts`` tells how common each level of entropy is; of
    equally common windows the first counts. A shorter text is one feature."""
    if not len(data):
        return np.empty(0, np.uint64)
    levels = entropy_levels(data)
    if not len(levels):
        data, starts = np.pad(data, (0, WINDOW_BYTES - len(data))), np.zeros(1, np.int64)
    else:
        least = counts[levels] << 32 | np.arange(len(levels))
        span, reach = 1, min(NEIGHBOURS, len(levels))
        while 2 * span <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        rest = reach - span
        # The place of the rarest window never moves back from one to the next.
        starts = (np.minimum(least[: len(least) - rest], least[rest:]) if rest else least) & 0xFFFFFFFF
        starts = starts[np.append(True, starts[1:] != starts[:-1])]
    words = data[starts[:, None] + WITHIN].view("<u8")
    hashes = mixed((mixed(words) * FACTORS).sum(axis=1))
    return np.array(list(dict.fromkeys(hashes.tolist())), np.uint64)


def fingerprint(text: str | None, counts: np.ndarray) -> str:
    """The Bloom filters of a text's features as hex digits, each filled before
    the next is begun. A null or empty text has none."""
    found = features(text_bytes(text), counts)
    filters = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BYTES * 8), bool)
    owner = np.arange(len(found)) // FILTER_FEATURES
    for i in range(FEATURE_BITS):
        filters[owner, (found >> np.uint64(11 * i) & np.uint64(2047)).astype(np.int64)] = True
    return np.packbits(filters, axis=1).tobytes().hex()


def likeness(one: str, other: str) -> float:
    """How much two fingerprints have in common, from 0 to 1: for each filter of
    the shorter one, the bits that its best match shares with it beyond chance,
    as a part of those that it could share. Equal fingerprints give 1."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    few, many = sorted((
        np.unpackbits(np.frombuffer(bytes.fromhex(x), np.uint8).reshape(-1, FILTER_BYTES), axis=1).astype(np.float32)
        for x in (one, other)), key=len)
    ones, others = few.sum(axis=1)[:, None], many.sum(axis=1)[None, :]
    chance = ones * others / (FILTER_BYTES * 8)
    common = (few @ many.T - chance) / (np.minimum(ones, others) - chance)
    return float(np.clip(common.max(axis=1), 0, 1).mean())


def fingerprint_column(counts: list[int]):
    """A column function that turns a text into its fingerprint."""
    table = np.array(counts)

    @F.arrow_udf("string")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), table) for text in texts], pa.string())

    return column


@F.arrow_udf(T.DoubleType())
def likeness_column(one: pa.Array, other: pa.Array) -> pa.Array:
    """``likeness`` of two columns; null where either is null."""
    pairs = zip(one.to_pylist(), other.to_pylist())
    return pa.array([None if None in pair else likeness(*pair) for pair in pairs], pa.float64())


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (``text`` and any other columns) with their ``fingerprint``. What is
    improbable is learned from all of their texts, so only fingerprints of one
    run, or made with the same ``count_levels``, can be compared. Equal texts have
    equal fingerprints, null and empty ones an empty one."""
    return docs.withColumn("fingerprint", fingerprint_column(count_levels(docs))("text"))
