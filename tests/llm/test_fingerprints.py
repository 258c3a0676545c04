"""Fingerprints of improbable text, checked against plain entropies."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import fingerprints as fp


@pytest.mark.parametrize("size", [0, 31, 32, 33, 500])
@pytest.mark.parametrize("values", [1, 3, 256])
def test_entropy_of_every_window(size, values):
    data = np.random.default_rng(size).integers(0, values, size).astype(np.uint8)
    expected = []
    for i in range(size - fp.WINDOW_BYTES + 1):
        counts = np.array(list(Counter(data[i : i + fp.WINDOW_BYTES].tolist()).values()))
        expected.append((counts * np.log2(counts)).sum())
    found = fp.entropy_levels(data)
    assert len(found) == max(len(expected), 0) and np.allclose(found, expected, atol=1.001)


def test_the_rarest_window_of_each_neighbourhood_is_chosen():
    data = np.random.default_rng(1).integers(97, 110, 400).astype(np.uint8)
    levels = fp.entropy_levels(data)
    counts = np.bincount(levels, minlength=fp.LEVELS)
    rare = [min(range(i, i + fp.NEIGHBOURS), key=lambda j: (counts[levels[j]], j)) for i in range(len(levels) - fp.NEIGHBOURS + 1)]
    alone = [fp.features(data[i : i + fp.WINDOW_BYTES], counts)[0] for i in dict.fromkeys(rare)]
    assert fp.features(data, counts).tolist() == alone


def test_likeness_tells_edited_from_other_texts(spark):
    rng = np.random.default_rng(2)
    prose = lambda words: " ".join(f"w{n}" for n in rng.integers(0, 3000, words))
    text, other = prose(3000), prose(3000)
    texts = [text, text, text[:12_000] + other[:3000], other, None, "", "short", "short", "x" * 5000, "é" * 20]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string").repartition(3)
    found = [r["fingerprint"] for r in fp.fingerprint_documents(docs).orderBy("doc_id").collect()]
    assert found[0] == found[1] and found[4] == found[5] == "" and found[6] == found[7] != found[9]
    assert fp.likeness(found[0], found[1]) == 1 and fp.likeness("", "") == 1 and fp.likeness("", found[0]) == 0
    assert 0.7 < fp.likeness(found[0], found[2]) < 0.95 and fp.likeness(found[0], found[3]) < 0.1
    pairs = spark.createDataFrame([(found[0], found[2]), (None, found[0])], "a string, b string")
    assert [r[0] for r in pairs.select(fp.likeness_column("a", "b")).collect()] == [fp.likeness(found[0], found[2]), None]
    assert fp.fingerprint_documents(docs.where(F.lit(False))).count() == 0
