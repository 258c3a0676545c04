"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``docs`` holds what the stage
before it kept, and returns documents again; the last returns sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, language, mixing, packing, simhash, tables
from tidemark.session import fresh_folder
from tidemark.sources.store import remove_staged


def kept_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``kept``, a null id included."""
    [name] = tables.free_names(docs.columns, "_kept")
    ids = kept.select(F.col("doc_id").alias(name))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: those without text or without a letter.

    Without labels to learn from, no language is known, but text with a letter
    is still in one, so it stays.
    """
    model = language.fit(language.training_rows(docs))
    if not model.languages:
        return language.with_letters(docs)
    found = language.identify_languages(docs, model)
    return kept_rows(docs, found.where(F.col("lang_pred") != language.UNKNOWN))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of all with the same text."""
    return kept_rows(docs, exact_dedup.deduplicate(docs, exact_dedup.file_row()).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs)
    return kept_rows(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and cut documents so that each source has its share of words."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_languages),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``, each written down before
    the next one reads it, and removed once that one is written."""
    folder, docs = fresh_folder(spark, "corpus"), tables.documents(spark, root)
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
        if place:
            remove_staged(spark, [f"{folder}/{place - 1}"])
    return docs
