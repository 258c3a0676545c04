"""Language identification: known words first, then ever shorter letter runs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import documents

#: The model is fitted on about this many labelled documents per language, picked
#: by a hash of their id, and remembers all of their words.
TRAINING_DOCS = 1_000
GRAM_SIZES = (5, 4, 3, 2, 1)
SMOOTHING = 0.5

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


class LanguageModel:
    """Log frequencies per language of words and of the letter runs in them.

    All of them are rows of one table, ``scores``, with a column per language.
    """

    def __init__(self, counts: dict[tuple[str, str], int]):
        self.languages = sorted({language for language, _ in counts})
        self.scores = np.empty((0, len(self.languages)))
        self.words = self.add_table(counts)
        self.grams = {}
        for size in GRAM_SIZES:
            found: Counter = Counter()
            for (language, word), count in counts.items():
                padded = f" {word} "
                for i in range(len(padded) - size + 1):
                    found[language, padded[i : i + size]] += count
            self.grams[size] = self.add_table(found)
        self.grams[1].pop(" ", None)

    def add_table(self, counts: dict[tuple[str, str], int]) -> dict[str, int]:
        """Add the log frequencies of some words or runs; returns their rows."""
        rows = {text: i for i, text in enumerate(dict.fromkeys(text for _, text in counts))}
        columns = {language: i for i, language in enumerate(self.languages)}
        table = np.full((len(rows), len(columns)), SMOOTHING)
        for (language, text), count in counts.items():
            table[rows[text], columns[language]] += count
        first = len(self.scores)
        self.scores = np.concatenate([self.scores, np.log(table / table.sum(axis=0))])
        return {text: first + i for text, i in rows.items()}

    def unseen_word(self, word: str) -> list[int]:
        """Rows of the longest letter runs of ``word`` that are known; a blank
        stands for the word's ends."""
        padded = f" {word} "
        for size, rows in self.grams.items():
            found = [rows[g] for i in range(len(padded) - size + 1) if (g := padded[i : i + size]) in rows]
            if found:
                return found
        return []

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability among those known, or
        ``und`` and 0 for a text without letters. A known word counts by its own
        log frequency, another by the mean over its known letter runs."""
        words = Counter(LETTERS.findall((text or "").lower()))
        # Signs such as a raised two or a fraction are found like letters, but are none.
        if not self.languages or not any(map(str.isalpha, chain.from_iterable(words))):
            return UNKNOWN, 0.0
        rows, weights = [], []
        for word, count in words.items():
            if (row := self.words.get(word)) is not None:
                rows.append(row)
                weights.append(count)
            elif found := self.unseen_word(word):
                rows += found
                weights += [count / len(found)] * len(found)
        total = np.array(weights) @ self.scores[rows] if rows else np.zeros(len(self.languages))
        likelihood = np.exp(total - total.max())
        best = int(likelihood.argmax())
        return self.languages[best], float(likelihood[best] / likelihood.sum())


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def fit(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Fit a model on the ``labelled`` rows (``doc_id``, ``text``, ``lang``):
    about ``training_docs`` of each language, and all of a language with fewer.
    The driver gets the words of these documents, so their number bounds the model."""
    shares = labelled.groupBy("lang").agg((F.lit(float(training_docs)) / F.count(F.lit(1))).alias("_share"))
    sample = labelled.join(F.broadcast(shares), "lang").where(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 33) < F.col("_share") * 2**31
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter = Counter()
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words.update((lang, word) for word in LETTERS.findall(text.as_py().lower()))
            langs, found = zip(*words) if words else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(found, pa.string()), pa.array(words.values(), pa.int64())],
                ["lang", "word", "n"],
            )

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    totals = counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return LanguageModel({(r["lang"], r["word"]): r["n"] for r in totals.collect()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``
    (``doc_id``, ``text``), judged by the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if the model knows no language. Equal scores go to the language that
    sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.identify(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` has a letter of any script."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [any(map(str.isalpha, text.as_py() or "")) for text in batch["text"]]
            yield batch.filter(pa.array(found, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def training_rows(docs: DataFrame) -> DataFrame:
    """The labelled documents that are not held out."""
    return docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, root)
    return identify_languages(docs, fit(training_rows(docs))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
