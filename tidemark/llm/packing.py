"""Packing token sequences by shortest-pack-first over the length histogram."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.running import running_total
from tidemark.llm.tables import documents
from tidemark.session import stage_table

CAPACITY = 4096
END_OF_DOCUMENT = 2
ID_BYTES = 4
#: Distinct words whose ids a task remembers before it starts afresh.
WORD_CACHE = 1_000_000
#: Tokenizers do not count the separators \x1c to \x1f as white space; Python does.
WORD = re.compile(r"[\S\x1c-\x1f]+")

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = f"{PIECES}, sequence_id long, offset long"


class WordIds(dict[str, bytes]):
    """Token ids by word, as little-endian 32-bit numbers, for tokenizers that
    drop white space.

    No token of such a tokenizer spans white space, so each distinct word is
    encoded once, when it is first asked for, and its ids are remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        stem = word.rstrip(".,;:!?")
        if stem != word and stem[-1:].isalnum():
            # Tokens end with a run of letters or digits, so the stem's ids serve here too.
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, WORD.findall(text)))


@lru_cache(maxsize=1)
def worker_word_ids(path: str) -> WordIds:
    """One per Python worker, which keeps what it remembers from task to task."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's tokens with an end mark, cut into pieces of at most
    ``capacity``: ``doc_id``, ``start``, ``length``, ``ids_crc32`` and
    ``doc_tokens``. A null or empty text is its end mark alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = words.of_text(text.as_py() or "") + END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
                for start in range(0, len(ids), capacity * ID_BYTES):
                    piece = ids[start : start + capacity * ID_BYTES]
                    rows.append((
                        doc_id, start // ID_BYTES, len(piece) // ID_BYTES, zlib.crc32(piece), len(ids) // ID_BYTES
                    ))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], [x.split()[0] for x in PIECES.split(", ")]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def packing_patterns(
    histogram: dict[int, int], capacity: int = CAPACITY
) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """How to pack ``histogram`` (pieces per length): pairs of a pattern and the
    number of packs filled by it. A pattern lists lengths and how many pieces of
    each a pack holds.

    Lengths are placed longest first, each into the shortest packs that have
    room for it, and into new ones only when no pack has room. A pack takes as
    many pieces of a length as its room and the number left call for. Equal
    packs are held as one pattern with a count, so the work depends on the
    number of different lengths, not pieces.
    """
    by_room: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and (rooms := sorted((r for r, packs in by_room.items() if packs and r >= length), reverse=True)):
            changed = []
            for room in rooms:
                while left and by_room[room]:
                    pattern, count = by_room[room].pop()
                    times = min(room // length, max(left // count, 1))
                    filled = min(left // times, count)
                    if filled < count:
                        by_room[room].append((pattern, count - filled))
                    changed.append((room - times * length, ((*pattern, (length, times)), filled)))
                    left -= times * filled
            for room, pack in changed:
                by_room[room].append(pack)
        most = capacity // length
        for times, count in ((most, left // most), (left % most, 1)):
            if times and count:
                by_room[capacity - times * length].append((((length, times),), count))
    return [pack for packs in by_room.values() for pack in packs]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``.

    Only the length histogram, at most ``capacity`` rows, reaches the driver.
    A length in a pattern stands for a range of ranks among the pieces of that
    length, dealt in turn to the pattern's packs, by which each piece finds its
    sequence.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, used, sequences = [], defaultdict(int), 0
    for pattern, count in packing_patterns(histogram, capacity):
        offset = 0
        for length, times in pattern:
            slots.append((length, used[length], sequences, offset, count))
            used[length] += count * times
            offset += length * times
        sequences += count
    lengths, ranks, firsts, offsets, packs = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5).T
    rank_bits = 48
    keys = (lengths << rank_bits) | ranks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["_rank"].to_numpy()
            slot = np.searchsorted(keys, (batch["length"].to_numpy() << rank_bits) | rank, side="right") - 1
            columns = [batch[x.split()[0]] for x in PIECES.split(", ")]
            turn, pack = np.divmod(rank - ranks[slot], packs[slot])
            placed = [firsts[slot] + pack, offsets[slot] + turn * lengths[slot]]
            yield pa.RecordBatch.from_arrays(
                [*columns, *map(pa.array, placed)], [x.split()[0] for x in PACKED.split(", ")]
            )

    ranked = running_total(
        pieces, ["length"], F.xxhash64("doc_id", "start"), ["doc_id", "start", "ids_crc32"], F.lit(1), "_rank"
    )
    return ranked.mapInArrow(place, PACKED)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack the tokens of all ``docs`` (``doc_id``, ``text``) into sequences of
    at most ``capacity``: one row per piece, with its sequence and its offset there.

    A document longer than a sequence is cut every ``capacity`` tokens. Repeated
    rows are packed each time; null ids are kept; an empty table gives no rows.
    """
    return pack_pieces(stage_table(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return pack_documents(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
