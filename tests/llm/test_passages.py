"""How shared text is looked for: crowded anchors and factors, on made-up rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import lempel_ziv, passages


def test_a_line_in_every_document_is_spread_over_many_groups(spark):
    draw = np.random.default_rng(1).integers(0, 10**6, (300, 40))
    line = "all rights are reserved by the".split()
    texts = [" ".join([*map(str, row[:20]), *line, *map(str, row[20:])]) for row in draw]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)

    def largest_group(crowd):
        what = passages.Windows(lempel_ziv.word_hashes, lempel_ziv.phrases, 13, 4, within=False, crowd=crowd)
        places = passages.shared_places(docs, what).cache()
        found = passages.collect_passages(docs.join(places, "doc_id"), what, passages.crowded_anchors(places, crowd))
        return found.groupBy("anchor").count().agg(F.max("count")).first()[0]

    assert largest_group(10_000) > 50
    assert largest_group(20) < 20
    assert {r["n_removed"] for r in lempel_ziv.remove_repeated_passages(docs, 20).collect()} == {0}


@pytest.mark.parametrize("crowd", [5, 10_000])
def test_a_phrase_repeated_within_documents_travels_once_for_each(spark, crowd):
    rows = [(n, " ".join([*["north", "south"] * 200, str(n), *["east", "west", str(n)] * 100])) for n in range(1, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    what = passages.Windows(lempel_ziv.word_hashes, lempel_ziv.phrases, 13, 4, within=False, crowd=crowd)
    places = passages.shared_places(docs, what).cache()
    found = passages.collect_passages(docs.join(places, "doc_id"), what, passages.crowded_anchors(places, crowd))
    assert found.groupBy("anchor").count().agg(F.max("count")).first()[0] <= 16
    removed = {r["doc_id"]: r["n_removed"] for r in lempel_ziv.remove_repeated_passages(docs, crowd).collect()}
    assert removed == {n: 400 if n > 1 else 0 for n in range(1, 9)}


@pytest.mark.parametrize("seed", range(20))
def test_factors_cover_every_phrase_of_a_smaller_document(seed):
    draw = np.random.default_rng(seed)
    sizes = draw.integers(1, 11, 40)
    documents = np.repeat(np.arange(20), 2)[draw.permutation(40)]
    phrases = [draw.integers(0, 12, size).astype(np.uint64) for size in sizes]
    table = pa.table({"doc_id": documents, "windows": sizes, "content": [p.tobytes() for p in phrases]})
    smallest = {}
    for document, held in zip(documents, phrases):
        for phrase in held.tolist():
            smallest[phrase] = min(smallest.get(phrase, document), document)
    expected = [smallest[p] < document for document, held in zip(documents, phrases) for p in held.tolist()]
    copied, found = lempel_ziv.parse_block(table)
    assert copied.tolist() == expected
    assert found.tolist() == sizes.tolist()
