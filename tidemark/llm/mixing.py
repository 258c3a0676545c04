"""Mixing sources to target weights with exact word budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.running import running_total
from tidemark.llm.tables import documents, free_names, quoted, word_count

#: No source, and so no document, is read more often than this.
MAX_EPOCHS = 3


def rotating_weight(place: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources in their order."""
    return (place - 1) % 3 + 1


def source_targets(sizes: DataFrame, weight=rotating_weight, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """From one row per source (``source_key``, ``source_size``), the words
    each source should give (``target``).

    The targets add up to all sources' sizes and follow the weights, except
    that none exceeds ``max_epochs`` times its source. What a full source
    cannot give is shared out among the others by weight. Sources are filled
    in the order in which they reach their limit, so prefix sums over one row
    per source settle every round of resharing at once.
    """
    everything = Window.partitionBy()
    by_name = Window.partitionBy().orderBy("source_key")
    ranked = sizes.withColumns(
        {
            "weight": weight(F.row_number().over(by_name)).cast("double"),
            "limit": F.col("source_size") * max_epochs,
        }
    )
    filling = (
        Window.partitionBy().orderBy(F.col("limit") / F.col("weight"), "source_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = lambda column: F.coalesce(F.sum(column).over(filling), F.lit(0))
    left = F.sum("source_size").over(everything) - before("limit")
    level = left / (F.sum("weight").over(everything) - before("weight"))
    return (
        ranked.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .select(
            "source_key", "source_size",
            F.least(F.col("limit").cast("double"), F.col("_level") * F.col("weight")).alias("target"),
        )
    )


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``taken`` (words
    of this document in the mix, repeats counted) to every document.

    Each source is read in an order of hash-random keys: as many whole epochs
    as its target holds, then the documents before the point where the rest
    of the budget is used up. The document at that point gives only its first
    words, so a source's words meet its target, rounded to a whole number.
    Null sources are one source, the last; null and empty texts give nothing;
    a repeated row counts each time. Columns with the added names are replaced.
    """
    source, before = free_names(docs.columns, "source_key", "_before")
    sized = docs.withColumns(
        {
            "size": word_count(F.col("text")),
            # Ordered like the source by code point, with null last.
            source: F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1")),
        }
    ).drop("source_size", "target", "taken")
    sizes = sized.groupBy(F.col(source).alias("source_key")).agg(F.sum("size").alias("source_size"))
    placed = running_total(
        sized, [source], F.xxhash64(F.lit(seed), "doc_id"), ["doc_id", "size"], F.col("size"), before
    )
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col(before)
    last = F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return (
        placed.join(source_targets(sizes).withColumnRenamed("source_key", source), source)
        .withColumn("taken", (epochs * F.col("size") + last).cast("long"))
        .drop(source, before)
    )


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its word number ``count``, unchanged."""
    words = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(words, F.lit(1), count), "")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each document as often as
    it is taken, the last time perhaps only its first words. Documents
    without words, which no budget can count, stay as they are."""
    kept = docs.select("doc_id", "text", "source", F.struct(*map(quoted, docs.columns)).alias("_row"))
    size, words = F.col("size"), F.col("taken")
    copies = F.when(size == 0, F.lit(1)).otherwise(F.ceil(words / size)).cast("int")
    left = F.transform(F.array_repeat(F.lit(0), copies), lambda _, copy: words - copy * size)
    each = mix_sources(kept, seed).withColumn("_left", F.explode(left))
    cut = F.when(F.col("_left") < size, first_words(F.col("text"), F.col("_left").cast("int")))
    return each.select(
        *(
            F.coalesce(cut, "text").alias(c) if c == "text" else F.col("_row")[c].alias(c)
            for c in docs.columns
        )
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed by source, with weights 1, 2, 3 in rotation."""
    return mix_sources(documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken")
