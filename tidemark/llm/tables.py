"""Tables the training-data jobs read, and column expressions they share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_names(taken: Sequence[str], *names: str) -> list[str]:
    """``names``, each with enough underscores added that none is in ``taken``."""
    while {n.lower() for n in names} & {t.lower() for t in taken}:
        names = [f"{name}_" for name in names]
    return list(names)


def quoted(column: str) -> str:
    """A column's name, safe to use where names may hold dots or backticks."""
    return "`" + column.replace("`", "``") + "`"
