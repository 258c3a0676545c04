"""Finding text that documents share, without comparing them in pairs.

Every window of a fixed number of symbols (bytes or words) has an anchor: the
run of ``gram`` symbols in it with the smallest hash, the first of several.
Equal windows have equal anchors, so shared text only needs to be looked for
between places with the same anchor. Neighbouring windows mostly have the same
anchor and travel together as one passage.

A passage whose anchor occurs once in all documents is unique and goes no
further. Equal passages met in one task are settled there: the first goes on,
the others are known to be repeated. So however many documents share a
passage, each task sends it on once.

An anchor may still be crowded: many documents hold it, each with other text
around it. Its passages are cut into single windows, which meet by the hash of
the whole window instead, so they spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrow_groups import whole_groups
from tidemark.session import stage_table

#: Texts are worked on in slices of about this size; a longer text is one slice.
SLICE_BYTES = 2 << 20
#: At most this many anchors are treated as crowded; every task gets their list.
MOST_CROWDED = 1_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PASSAGE = "anchor long, doc_id long, start long, lead int, windows int, content binary, again array<int>"
SPAN = "doc_id long, start long, length long"


@dataclass
class Texts:
    """Several documents as one run of symbols. Document ``i`` holds symbols
    ``bounds[i]`` to ``bounds[i + 1]``; ``values`` are the symbols' hashes."""

    doc_ids: np.ndarray
    data: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


@dataclass
class Windows:
    """What to look for: windows of ``size`` symbols, anchored by ``gram`` of them.

    ``read`` turns the bytes of several texts and their bounds into symbol
    hashes and bounds; ``content`` gives the part of a slice of texts that
    passages are compared by, as a function of first window and windows. With
    ``within`` set, a document's own earlier text counts, not only that of
    documents with smaller ids. Anchors of more than ``crowd`` passages are
    crowded.
    """

    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    content: Callable[[Texts], Callable[[int, int], bytes]]
    size: int
    gram: int
    within: bool
    crowd: int

    def texts(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, Texts]]:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for rows, data, offsets in text_slices(batch):
            yield rows, Texts(ids[rows], data, *self.read(data, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each hash over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` values."""
    if size == 1:
        return values
    left = gram_hashes(values, size // 2)
    right = left if size % 2 == 0 else gram_hashes(values, size - size // 2)
    count = max(len(values) - size + 1, 0)
    return left[:count] * np.uint64(pow(int(FACTOR), size - size // 2, 1 << 64)) + right[size // 2 :][:count]


def text_slices(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The rows of ``batch`` in slices: which rows, their UTF-8 bytes, and where
    each row's text starts and ends. Null is an empty text."""
    text = batch["text"].fill_null("")
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def passages_of(texts: Texts, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every passage: the hash of its anchor, the symbols at which its first
    window and its anchor start, and its number of windows."""
    count = len(texts.values) - size + 1
    if count <= 0:
        return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    hashes = mixed(gram_hashes(texts.values, gram))
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = 1, size - gram + 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:count], least[reach - span :][:count])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    for bound in texts.bounds[1:-1]:
        anchors[max(bound - size + 1, 0) : bound] = -1
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    windows = np.diff(np.append(starts, count))
    real = anchors[starts] >= 0
    starts, windows = starts[real], windows[real]
    return hashes[anchors[starts]], starts, anchors[starts], windows


def anchor_places(docs: DataFrame, what: Windows) -> DataFrame:
    """``anchor``, ``doc_id`` and ``place`` (first symbol) of every passage. The
    first passage with an anchor in a task's slice of texts counts all ``n`` of
    them there; the others have ``n`` 0 and a key that spreads them."""

    def list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in what.texts(batch):
                anchors, starts, _, _ = passages_of(texts, what.size, what.gram)
                doc = np.searchsorted(texts.bounds, starts, side="right") - 1
                _, first, which, count = np.unique(anchors, return_index=True, return_inverse=True, return_counts=True)
                repeats = first[which] != np.arange(len(anchors))
                doc_ids, places = texts.doc_ids[doc], starts - texts.bounds[doc]
                yield pa.RecordBatch.from_pydict({
                    "anchor": np.where(repeats, spread_keys(doc_ids, places), anchors).view(np.int64),
                    "doc_id": doc_ids,
                    "place": places.astype(np.int32),
                    "n": np.where(repeats, 0, count[which]).astype(np.int32),
                })

    return docs.mapInArrow(list_places, "anchor long, doc_id long, place int, n int")


def spread_keys(doc_ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Keys for rows that no other row needs to meet: one for each stretch of a
    document, so that they spread but still compress."""
    return mixed(doc_ids.astype(np.uint64) * FACTOR + (places >> 10).astype(np.uint64))


def shared_places(docs: DataFrame, what: Windows) -> DataFrame:
    """Per document, the ``places`` of passages whose anchor occurs again, and
    the ``crowded`` anchors first met there, with their number of passages."""
    crowded = F.when(F.col("met") > what.crowd, F.struct("anchor", "met"))
    return (
        anchor_places(docs, what)
        .withColumn("met", F.sum("n").over(Window.partitionBy("anchor"))).where("n != 1 or met > 1")
        .groupBy("doc_id").agg(F.collect_list("place").alias("places"), F.collect_list(crowded).alias("crowded"))
    )


def crowded_anchors(places: DataFrame, crowd: int) -> np.ndarray:
    """Anchors with more than ``crowd`` passages and more than a fixed share of
    all, of which there can be no more than ``MOST_CROWDED``."""
    total = places.agg(F.sum(F.size("places"))).first()[0] or 0
    found = places.select(F.explode("crowded").alias("found")).select("found.*")
    found = found.where(F.col("met") > max(crowd, total // MOST_CROWDED)).select("anchor").distinct()
    return found.toArrow()["anchor"].to_numpy().view(np.uint64)


def collect_passages(docs: DataFrame, what: Windows, crowded: np.ndarray) -> DataFrame:
    """The passages that start at the ``places`` of each document, with their
    content. Those with ``crowded`` anchors are cut into single windows.

    Content is null where the same task holds the passage earlier. Such
    neighbours are joined into one row, with a key that spreads them. If only
    other documents' text counts, a document's first copy of a passage stands for
    all of them and lists where they start ``again``.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in what.texts(batch):
                anchors, starts, marks, windows = passages_of(texts, what.size, what.gram)
                places = batch["places"][rows]
                sizes = np.diff(places.offsets.to_numpy())
                wanted = np.repeat(texts.bounds[:-1], sizes) + places.flatten().to_numpy(zero_copy_only=False)
                keep = np.flatnonzero(np.isin(starts, wanted))
                doc = np.searchsorted(texts.bounds, starts[keep], side="right") - 1
                keep = keep[np.lexsort((starts[keep], texts.doc_ids[doc]))]
                anchors, starts, marks, windows = (x[keep] for x in (anchors, starts, marks, windows))
                cut = np.isin(anchors, crowded)
                if cut.any():
                    parts = np.where(cut, windows, 1)
                    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                    cut, anchors, starts, marks, windows = (
                        np.repeat(x, parts) for x in (cut, anchors, starts, marks, windows))
                    starts, windows = starts + step, np.where(cut, 1, windows)
                    anchors = np.where(cut, mixed(gram_hashes(texts.values, what.size)[starts]), anchors)
                doc = np.searchsorted(texts.bounds, starts, side="right") - 1
                lead, places = marks - starts, starts - texts.bounds[doc]
                content, owners, held, owner = what.content(texts), {}, [], []
                for row, (start, count, ahead) in enumerate(zip(starts.tolist(), windows.tolist(), lead.tolist())):
                    passage = content(start, count)
                    owner.append(owners.setdefault((passage, ahead), row))
                    held.append(passage if owner[row] == row else None)
                owner = np.array(owner, np.int64)
                known = owner != np.arange(len(owner))
                own = known & (doc[owner] == doc) & (not what.within)
                again = listed(places[own], owner[own], len(owner))
                rest = np.flatnonzero(~own)
                known, doc, starts, places, windows = (x[rest] for x in (known, doc, starts, places, windows))
                follows = known[1:] & known[:-1] & (doc[1:] == doc[:-1]) & (starts[1:] == (starts + windows)[:-1])
                begins = np.flatnonzero(~np.append(False, follows)[: len(known)])
                doc_ids, picked = texts.doc_ids[doc], rest[begins]
                keys = np.where(known, spread_keys(doc_ids, places), anchors[rest]).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "anchor": keys[begins], "doc_id": doc_ids[begins],
                    "start": places[begins], "lead": lead[picked].astype(np.int32),
                    "windows": np.add.reduceat(windows, begins).astype(np.int32),
                    "content": pa.array(held, pa.binary()).take(pa.array(picked)), "again": again.take(pa.array(picked)),
                })

    return docs.mapInArrow(collect, PASSAGE)


def listed(values: np.ndarray, rows: np.ndarray, count: int) -> pa.ListArray:
    """For each of ``count`` rows the list of its ``values``, null if it has none."""
    sizes = np.bincount(rows, minlength=count)
    offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    values = pa.array(values[np.argsort(rows, kind="stable")].astype(np.int32))
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(sizes == 0))


def copied_runs(again: pa.ChunkedArray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places ``again`` lists for the row of each run, and which run each is for."""
    sizes = pc.fill_null(pc.list_value_length(again), 0).to_numpy()
    values = pc.list_flatten(again).to_numpy()
    times = sizes[row]
    run = np.repeat(np.arange(len(row)), times)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
    return values[(np.cumsum(sizes) - sizes)[row[run]] + nth], run


def flagged_runs(flags: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of set ``flags``, which belong to rows of ``sizes``: each run's row,
    its first place in the row and its length."""
    ends = np.cumsum(sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    new_row = np.append(True, row[1:] != row[:-1])[: len(row)]
    begins = np.flatnonzero(flags & (new_row | ~np.append(False, flags[:-1])[: len(row)]))
    stops = np.flatnonzero(flags & (np.append(new_row[1:], True) | ~np.append(flags[1:], False))[: len(row)])
    return row[begins], begins - (ends - sizes)[row[begins]], stops - begins + 1


def repeated_spans(
    docs: DataFrame, what: Windows, settle: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """``docs`` with column ``spans``: the runs of symbols (``start``,
    ``length``), in any order and overlapping, that repeated windows cover.

    ``settle`` takes all passages with some anchors and returns a flag for each
    of their windows, true if the window also occurs earlier, and the number of
    windows of each passage.
    """

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            known = table.filter(table["content"].is_null())
            yield from known.select(["doc_id", "start"]).append_column(
                "length", pa.array(known["windows"].to_numpy().astype(np.int64) + what.size - 1)
            ).to_batches()
            open_ones = table.filter(table["content"].is_valid())
            if open_ones.num_rows:
                row, first, length = flagged_runs(*settle(open_ones))
                copies, run = copied_runs(open_ones["again"], row)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": open_ones["doc_id"].to_numpy()[np.append(row, row[run])],
                    "start": np.append(open_ones["start"].to_numpy()[row] + first, copies + first[run]),
                    "length": np.append(length, length[run]) + what.size - 1,
                })

    places = stage_table(shared_places(docs, what), "places")
    found = docs.join(places.select("doc_id", "places"), "doc_id", "left")
    found = found.withColumn("places", F.coalesce("places", F.array().cast("array<int>")))
    passages = collect_passages(found, what, crowded_anchors(places, what.crowd))
    spans = (
        passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(decide, SPAN)
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    return docs.join(spans, "doc_id", "left")


def with_own_ids(docs: DataFrame, clean: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``clean(docs)`` for ``docs`` (``doc_id``, ``text``) whose ids may be null or
    repeat. Only then are rows numbered first: by id, null first, and text."""
    docs = docs.select("doc_id", "text")
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null")
    if shared.isEmpty():
        return clean(docs)
    # These numbers ascend from range to range and within each.
    numbered = stage_table(
        docs.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text")
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered")
    cleaned = clean(numbered.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    rest = [c for c in cleaned.columns if c != "row"]
    return cleaned.join(numbered.select("row", "doc_id"), "row").select("doc_id", *rest)


def covered(size: int, spans: list[dict] | None) -> np.ndarray:
    """Which of ``size`` symbols lie in any of ``spans``."""
    edges = np.zeros(size + 1, np.int64)
    for span in spans or ():
        edges[span["start"]] += 1
        edges[span["start"] + span["length"]] -= 1
    return np.cumsum(edges[:-1]) > 0
