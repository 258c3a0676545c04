"""Grouping spelling variants of words by scanning sorted word lists."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise, product
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_groups import whole_groups
from tidemark.session import stage_table

#: Words are runs of Latin letters, with the accented ones of Western Europe.
LETTERS = "[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word is a variant of a near one that is at least so many times as frequent.
TIMES_AS_FREQUENT = 5

FOUND = "word string, n_near long, rarity long, near string"


def letter_runs(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``run`` for every run of ``least_letters`` letters or more in
    the whole ``text`` of ``docs``, A to Z in lower case. A null text has none."""
    run = F.col("found")
    lowered = F.when(run.rlike("[A-Z]"), F.translate(run, CAPITALS, CAPITALS.lower())).otherwise(run)
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_letters},}}"), 0)).alias("found"))
    return runs.select("doc_id", lowered.alias("run"))


def frequent_words(runs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its occurrences ``n``, for words long and frequent enough."""
    words = runs.where(F.char_length("run") >= least_letters).groupBy(F.col("run").alias("word"))
    return words.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def halves(word: Column) -> Column:
    """Where a word can meet those one edit away, of which one half is always
    untouched: the first half or the last, as the shorter word is cut. A word
    can be the shorter of two, or one letter longer than the other."""
    length = F.char_length(word)
    places = []
    for shorter in (length, length - 1):
        cut = F.floor(shorter / 2)
        for backward, text, untouched in ((False, word, cut), (True, F.reverse(word), shorter - cut)):
            half = F.left(text, untouched.cast("int"))
            places.append(F.struct(F.lit(backward).alias("backward"), shorter.alias("shorter"), text.alias("text"), half.alias("half")))
    return F.array(*places)


def next_row(row: tuple[int, ...], equal: int) -> tuple[int, ...]:
    """The row of the edit matrix after one more letter of a listed word.

    Row ``i`` holds the distances of the listed word's first ``i`` letters from the
    first ``i`` - 1, ``i`` and ``i`` + 1 of the other; the rest is further off than
    one edit. The bits of ``equal`` tell which of the other's letters at those
    places (from the one before) the new letter equals. Two stands for too far.
    """
    less, same, more = row
    left = min(less + (not equal & 1), same + 1)
    middle = min(same + (not equal & 2), more + 1, left + 1)
    return tuple(min(x, 2) for x in (left, middle, min(more + (not equal & 4), middle + 1)))


ROWS = list(product(range(3), repeat=3))
NEXT = [[ROWS.index(next_row(row, equal)) for equal in range(8)] for row in ROWS]
#: The rows of an empty prefix, of two equal prefixes, and of prefixes too far apart.
EMPTY, EQUAL, TOO_FAR = (ROWS.index(row) for row in ((2, 0, 1), (1, 0, 1), (2, 2, 2)))


def words_one_edit_away(words: list[str]) -> Iterator[tuple[int, int]]:
    """All pairs of places in the sorted list ``words``, the smaller first, whose
    words differ by exactly one inserted, deleted or replaced letter.

    From each word, the rest of the list is scanned once. Words there reuse the
    matrix rows of the prefix that they share with the one before. Once a prefix
    is more than one edit away, every word that begins with it is skipped.
    """
    count = len(words)
    shared = [0, *(len(commonprefix(pair)) for pair in pairwise(words))]
    # Where the next word is that shares less; skipping hops along these.
    hop, open_ones = [count] * count, []
    for i, same in enumerate(shared):
        while open_ones and shared[open_ones[-1]] > same:
            hop[open_ones.pop()] = i
        open_ones.append(i)
    longest = max(map(len, words), default=0)
    for at, word in enumerate(words):
        places: dict[str, int] = {}
        for i, letter in enumerate(word, 1):
            places[letter] = places.get(letter, 0) | 1 << i
        rows, known, i = [EMPTY] + [EQUAL] * longest, len(word), at + 1
        while i < count:
            depth = min(shared[i], known)
            row = rows[depth]
            for letter in words[i][depth:]:
                row = NEXT[row][places.get(letter, 0) >> depth & 7]
                depth += 1
                if row == TOO_FAR:
                    break
                rows[depth] = row
            known, i = depth, i + 1
            if row == TOO_FAR:
                while i < count and shared[i] >= depth:
                    i = hop[i]
            elif abs(len(word) - depth) <= 1 and ROWS[row][len(word) - depth + 1] == 1:
                yield at, i - 1


def near_words(words: DataFrame) -> DataFrame:
    """Per ``word`` and half that it shares with near words: their number, and
    the most frequent of them (of equals the first) with its negative count."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "place"):
            found = []
            rows = zip(*(table[c].to_pylist() for c in ("place", "backward", "shorter", "text", "n")))
            for (_, backward, shorter), group in groupby(rows, itemgetter(0, 1, 2)):
                texts, counts = zip(*(row[3:] for row in group))
                if min(map(len, texts)) > shorter:
                    continue  # no shorter word to meet
                words = [text[::-1] for text in texts] if backward else texts
                nearest: dict[int, list] = {}
                for pair in words_one_edit_away(texts):
                    one, other = (words[i] for i in pair)
                    # Two longer words meet elsewhere, as do those that share both halves.
                    first_half = one[: shorter // 2] == other[: shorter // 2]
                    if min(len(one), len(other)) == shorter and first_half != backward:
                        for a, b in (pair, pair[::-1]):
                            nearest.setdefault(a, []).append((-counts[b], words[b]))
                found += [(words[i], len(near), *min(near)) for i, near in nearest.items()]
            if found:
                yield pa.RecordBatch.from_pydict(dict(zip(("word", "n_near", "rarity", "near"), zip(*found))))

    placed = words.select("n", F.inline(halves(F.col("word")))).withColumn("place", F.xxhash64("backward", "shorter", "half"))
    lists = placed.select("place", "backward", "shorter", "text", "n").repartition("place")
    return lists.sortWithinPartitions("place", "backward", "shorter", "text").mapInArrow(scan, FOUND)


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it through ``forms``
    (``word``, ``form``, which never lead back). Every round doubles the reach."""
    roots = stage_table(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = stage_table(roots.join(ahead, "root", "left"), "word-forms")
        roots = reached.select("word", F.coalesce("further", "root").alias("root"))
        if reached.where("further is not null").isEmpty():
            return roots


def group_variants(words: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Tell which of ``words`` (``word``, its count ``n``) are variants of others.

    Returns every word with ``n_near``, the words that differ from it by exactly
    one inserted, deleted or replaced letter; ``form``, the most frequent of
    those (of equals the first) if it is at least ``times`` as frequent, with its
    count ``form_n``; and ``root``, reached by following the forms to the last,
    which is the word itself if it has none. Words must not be null or repeat.

    Only words that share half their letters are listed together, so a task
    needs memory for such lists, not for the vocabulary.
    """
    words = stage_table(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct("rarity", "near")).alias("best")
    )
    accepted = -F.col("best.rarity") >= times * F.col("n")
    found = stage_table(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, F.col("best.near")).alias("form"), F.when(accepted, -F.col("best.rarity")).alias("form_n"),
    ), "words")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
