"""Removing word passages that earlier documents hold, by relative Lempel-Ziv parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.passages import FACTOR, Texts, Windows, covered, gram_hashes, mixed, repeated_spans, with_own_ids
from tidemark.llm.tables import documents

FACTOR_WORDS = 13
ANCHOR_WORDS = 4
#: An anchor with more passages than this is no reference block of its own.
CROWD = 10_000
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
BYTE_VALUES = np.where(SPACE, np.uint64(0), mixed(np.arange(1, 257, dtype=np.uint64) * FACTOR))

CLEANED = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, and the texts' bounds in words."""
    inside = ~SPACE[data]
    fresh = np.append(True, ~inside[:-1])[: len(data)]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(inside & fresh)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    data, first = data[starts[0] :], starts[0]
    place = np.arange(len(data)) - np.repeat(starts - first, np.diff(np.append(starts - first, len(data))))
    longest = int(place[inside[first:]].max()) + 1
    powers = np.cumprod(np.full(longest, FACTOR))
    sums = np.add.reduceat(BYTE_VALUES[data] * powers[np.minimum(place, longest - 1)], starts - first)
    return mixed(sums), np.searchsorted(starts, offsets)


def phrases(texts: Texts):
    """Passages are compared by the hashes of their windows."""
    hashes = gram_hashes(texts.values, FACTOR_WORDS)
    return lambda start, windows: hashes[start : start + windows].tobytes()


def parse_block(passages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Factor the passages of reference blocks (one per anchor) greedily against
    the text of smaller documents in their block.

    The block's index holds, for every phrase of 13 words, its place in the
    smallest document. A factor starts at a phrase found there and is extended
    for as long as both texts go on alike, so it has 13 words or more. The next
    one is sought from the first phrase that crosses the factor's end, as that
    phrase may be copied from elsewhere. A phrase that isn't found is passed over.

    Returns a flag for each phrase, true inside a factor, and the number of
    phrases per passage. All passages are parsed side by side.
    """
    sizes = passages["windows"].to_numpy().astype(np.int64)
    phrase = np.frombuffer(b"".join(passages["content"].to_pylist()), np.uint64)
    document = np.repeat(passages["doc_id"].to_numpy(), sizes)
    goes_on = np.ones(len(phrase), bool)
    goes_on[np.cumsum(sizes) - 1] = False
    order = np.lexsort((document, phrase))
    ranked = phrase[order]
    firsts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    index = np.empty_like(order)
    index[order] = np.repeat(order[firsts], np.diff(np.append(firsts, len(order))))
    copied = np.zeros(len(phrase), bool)
    at = np.cumsum(sizes) - sizes
    while len(at):
        found = document[index[at]] < document[at]
        here, source = at[found], index[at[found]]
        rest = [at[~found & goes_on[at]] + 1]
        while len(here):
            copied[here] = True
            here, source = here[goes_on[here]], source[goes_on[here]]
            alike = goes_on[source]
            alike[alike] = phrase[here[alike] + 1] == phrase[source[alike] + 1]
            rest.append(here[~alike] + 1)
            here, source = here[alike] + 1, source[alike] + 1
        at = np.concatenate(rest)
    return copied, sizes


def remove_repeated_passages(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Drop from each row of ``docs`` (``doc_id``, ``text``) the words in any run
    of 13 that also starts in a document with a smaller id.

    The collection is cut into reference blocks by anchor, and a passage is
    factored against the one block that can hold its matches, not all of them.
    Blocks of more than ``crowd`` passages are cut up further.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the kept words
    with single spaces) and its ``kept_sha256``. Null texts have no words; runs
    repeated within one document stay. Rows that share an id are documents of
    their own, in the order of their texts; those without an id come first.
    """
    what = Windows(word_hashes, phrases, FACTOR_WORDS, ANCHOR_WORDS, within=False, crowd=crowd)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch[c] for c in ("doc_id", "text", "spans"))):
                words = (text.as_py() or "").encode().split()
                gone = covered(len(words), spans.as_py())
                kept = b" ".join(compress(words, (~gone).tolist()))
                rows.append((doc_id.as_py(), len(words), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
            names = [x.split()[0] for x in CLEANED.split(", ")]
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows)))) if rows else batch.slice(0, 0)

    return with_own_ids(docs, lambda rows: repeated_spans(rows, what, parse_block).mapInArrow(clean, CLEANED))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    return remove_repeated_passages(documents(spark, root)).drop("kept_text")
