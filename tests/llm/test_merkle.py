"""Dataset manifests against trees built in one piece."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [sha(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 700, "b": 1, "": 257, "é": 256}])
def test_every_record_is_proved_and_no_other(spark, sizes):
    rows = [(i, group, f"text {i % 50}", "x") for group, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "id long, group string, text string, `tree.place` string").repartition(7)
    records = table.withColumn("digest", merkle.digest_of(F.col("id"), F.col("text")))
    found = merkle.manifest(records, "group", "id").withColumns({
        "same": merkle.folded(F.col("digest"), F.col("proof")) == F.col("root"),
        "changed": merkle.folded(F.sha2("digest", 256), F.col("proof")) == F.col("root"),
    }).collect()
    leaves = {(group, i): sha(f"{len(str(i))}:{i}{len(text)}:{text}") for i, group, text, _ in rows}
    subroots = {group: plain_root([leaves[group, i] for i in range(size)]) for group, size in sizes.items()}
    root = plain_root([subroots[group] for group in sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))])
    assert {(r["group"], r["id"]): r["digest"] for r in found} == leaves and len(found) == len(rows)
    assert all(r["same"] and not r["changed"] and r["root"] == root and r["subroot"] == subroots[r["group"]] for r in found)


def test_odd_records_have_a_place_of_their_own(spark):
    rows = [(None, None, None), (None, None, ""), (1, None, "a"), (1, None, "a"), (1, "a", "é" * 100_000)]
    records = spark.createDataFrame(rows, "id long, group string, text string")
    records = records.withColumn("digest", merkle.digest_of(F.col("id"), F.col("text")))
    found = merkle.manifest(records, "group", "id").withColumn("top", merkle.folded(F.col("digest"), F.col("proof"))).collect()
    assert len(found) == 5 and len({r["root"] for r in found}) == 1 and all(r["top"] == r["root"] for r in found)
    assert len({r["digest"] for r in found}) == 4
    assert merkle.manifest(records.limit(0), "group", "id").count() == 0
