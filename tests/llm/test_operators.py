"""The training-data operators against brute force, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (
    exact_dedup, language, lempel_ziv, mixing, neighbours, packing, sharding, simhash, suffix_dedup, warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def prose(seed: int, count: int) -> list[str]:
    return [f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, count)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, a shared passage, and odd rows.
    Column ``size`` clashes with a name that some operators add."""
    base, passage = prose(1, 300), prose(2, 30)
    texts = [
        " ".join(base), "\n".join(base), " ".join([*base[:290], "new", *base[291:]]),
        " ".join([*prose(3, 50), *passage, *prose(4, 20)]), " ".join([*passage, *prose(5, 60)]),
        None, "", "   ", "a", "12 34", "é" * 300, "ab" * 400, " ".join(passage * 5), " ".join(prose(6, 9000)),
    ]
    return [(i * 3, t, "en" if i % 2 else None, ("b", None, "a")[i % 3], "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_dedup_keeps_the_longest_then_first(docs, rows, nothing):
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), doc_id))
    expected = {
        doc_id: (min(group)[1], len(group), hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items() for _, doc_id in group
    }
    found = exact_dedup.deduplicate(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)
    assert exact_dedup.deduplicate(nothing).count() == 0


def test_different_texts_with_one_digest_are_noticed(docs):
    hits = docs.select(F.col("doc_id").cast("string").alias("locator"), F.lit("same").alias("digest"))
    with pytest.raises(ValueError, match="share the digest"):
        exact_dedup.check_bytes(docs, F.col("doc_id").cast("string"), hits)


def repeated(rows, size, split, within):
    """Which symbols a window of ``size`` covers that starts earlier."""
    first, found = {}, {}
    for doc_id, text, *_ in rows:
        symbols = split((text or "").encode())
        gone = np.zeros(len(symbols), bool)
        for i in range(len(symbols) - size + 1):
            owner = first.setdefault(tuple(symbols[i : i + size]), (doc_id, i))
            if owner < (doc_id, i) if within else owner[0] < doc_id:
                gone[i : i + size] = True
        found[doc_id] = (symbols, gone)
    return found


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_repeated_passages_match_brute_force(docs, rows, nothing, crowd):
    expected = {
        doc_id: (len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode())
        for doc_id, (words, gone) in repeated(rows, 13, bytes.split, within=False).items()
    }
    found = lempel_ziv.remove_repeated_passages(docs, crowd).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == expected
    assert lempel_ziv.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_repeated_strings_match_brute_force(docs, rows, nothing, crowd):
    expected = {
        doc_id: (int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
        for doc_id, (data, gone) in repeated(rows, 100, bytes, within=True).items()
    }
    found = suffix_dedup.remove_repeated_strings(docs, crowd).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept_bytes"])) for r in found} == expected
    assert suffix_dedup.remove_repeated_strings(nothing).count() == 0


def test_near_duplicates_match_brute_force(docs, rows, nothing):
    marks = {doc_id: simhash.fingerprint(text) for doc_id, text, *_ in rows}
    root = {doc_id: doc_id for doc_id in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if ((marks[a] ^ marks[b]) & (2**64 - 1)).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == root
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {d: f"{m % 2**64:016x}" for d, m in marks.items()}
    assert simhash.near_duplicates(nothing).count() == 0


def test_languages_are_told_apart_on_held_out_text(spark, docs, nothing):
    words = {"en": ["the", "and", "house", "with"], "de": ["der", "und", "haus", "mit"]}
    rng = np.random.default_rng(0)
    labelled = spark.createDataFrame(
        [(i, " ".join(rng.choice(words[lang], 8)), lang) for i in range(200) for lang in words],
        "doc_id long, text string, lang string",
    )
    model = language.fit(labelled)
    assert model.identify("The house, and houses")[0] == "en"
    assert model.identify("Häuser und der")[0] == "de"
    found = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert {d for d, r in found.items() if r["lang_pred"] == "und"} == {15, 18, 21, 27}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert [model.identify(text)[0] for text in ("\u00b2 \u00bd", "3 % _")] == ["und", "und"]
    assert language.fit(labelled.limit(0)).identify("the") == ("und", 0.0)
    assert language.identify_languages(nothing, model).count() == 0


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    common = [(i, "the house and the garden", "en") for i in range(5000)]
    rare = [(5000 + i, "das haus und der garten", "de") for i in range(5)]
    labelled = spark.createDataFrame(common + rare, "doc_id long, text string, lang string")
    model = language.fit(labelled, training_docs=50)
    assert model.identify("das haus")[0] == "de" and model.identify("the house")[0] == "en"


def test_documents_with_a_letter_stay_when_no_language_can_be_learned(spark, docs, rows):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_languages(spark, unlabelled, "")
    assert kept.columns == docs.columns
    expected = {doc_id for doc_id, text, *_ in rows if any(map(str.isalpha, text or ""))}
    assert {r["doc_id"] for r in kept.collect()} == expected != set()


def test_mix_meets_every_target(docs, nothing):
    taken = mixing.mix_sources(docs)
    sources = taken.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")
    ).collect()
    assert all(abs(r["taken"] - r["target"]) <= 0.5 and r["target"] <= 3 * r["size"] for r in sources)
    assert sum(r["target"] for r in sources) == pytest.approx(sum(r["size"] for r in sources))
    assert taken.where("taken > 3 * size").count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("size <> 'x'").count() == 0
    words = mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == sum(r["taken"] for r in sources)
    assert mixing.mixed_documents(nothing).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark, nothing):
    keys = spark.range(3000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"))
    placed = sharding.assign_shards(keys.union(keys.limit(5)), "doc_id", [1.0, 2.0, 1.0]).collect()
    assert all(r["grown_shard"] in (r["shard"], 3) for r in placed)
    slots = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(3)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert len(slots[1]) == pytest.approx(1500, rel=0.1)
    assert sharding.assign_shards(nothing, "doc_id", [1.0]).count() == 0


def test_packing_places_every_token_once(docs, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path).orderBy("sequence_id", "offset").collect()
    ends: dict[int, int] = {}
    for piece in pieces:
        assert piece["offset"] == ends.get(piece["sequence_id"], 0)
        ends[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert max(ends.values()) <= 4096
    for doc_id, text, *_ in rows:
        ids = np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        assert sum(p["length"] for p in own) == len(ids)
        assert all(p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) for p in own)
    assert packing.pack_documents(nothing, path).count() == 0


@pytest.mark.parametrize("common", [150, 300, 1])
def test_packing_leaves_little_padding_when_one_length_dominates(common):
    histogram = {length: 500 for length in range(300, 500)} | {common: 100_000}
    patterns = packing.packing_patterns(histogram)
    placed: dict[int, int] = {}
    for pattern, count in patterns:
        assert sum(length * times for length, times in pattern) <= 4096
        for length, times in pattern:
            placed[length] = placed.get(length, 0) + times * count
    assert placed == histogram
    tokens = sum(length * count for length, count in histogram.items())
    assert sum(count for _, count in patterns) <= 1.05 * tokens / 4096


def test_copies_of_one_length_share_sequences(spark):
    pieces = spark.range(1000).selectExpr(
        "id AS doc_id", "0L AS start", "IF(id < 900, 150L, 700L) AS length", "id AS ids_crc32", "0L AS doc_tokens"
    )
    sequences: dict[int, list] = {}
    for piece in packing.pack_pieces(pieces).collect():
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    assert sum(map(len, sequences.values())) == 1000 and len(sequences) <= 54
    for placed in sequences.values():
        placed.sort()
        assert [offset for offset, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]


@pytest.mark.parametrize("text", [
    "a\x1cb\x85c\u3000d", "Don't, don't. 'S, 3.14!! ...", "ΟΔΟΣ. e\u0301,\u0301 x.", "<|endoftext|>. a<|ENDOFTEXT|>,",
])
def test_remembered_words_give_the_ids_of_whole_texts(text):
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.of_text(text), "<u4").tolist() == expected


@pytest.mark.parametrize("split", [200, 1 << 20])
def test_archives_return_what_was_written(spark, tmp_path, split):
    pages = [(1, "http://a/\r\nx: y", "é" * 50), (2, None, None), (3, "u", ""), (4, "u", "é" * 50), (5, "u", "\x1f\x8b\x08")]
    table = warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    warc.write_archives(table.coalesce(1), str(tmp_path / "warc")).write.parquet(str(tmp_path / "files"))
    records = warc.read_archives(spark.read.parquet(str(tmp_path / "files")), split).collect()
    found = {r["headers"]["WARC-Record-ID"]: (r["headers"]["WARC-Type"], bytes(r["payload"]).decode()) for r in records}
    assert len(records) == 5 and found == {
        "<urn:page:1>": ("revisit", ""), "<urn:page:2>": ("revisit", ""), "<urn:page:3>": ("response", ""),
        "<urn:page:4>": ("response", "é" * 50), "<urn:page:5>": ("response", "\x1f\x8b\x08"),
    }


@pytest.mark.parametrize("split", [200, 1 << 20])
@pytest.mark.parametrize("place", [0, 150])
def test_a_damaged_record_is_reported(spark, tmp_path, split, place):
    # Made-up records; the third is corrupted on purpose.
    records = [bytearray(warc.archive_record(i, "u", b"page %d" % i, None)) for i in range(5)]
    records[2][place : place + 20] = b"\xff" * 20
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    files = spark.createDataFrame([(str(tmp_path / "a.warc.gz"), sum(map(len, records)))], warc.FILES)
    with pytest.raises(Exception, match="damaged record at byte"):
        warc.read_archives(files, split).collect()


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[100:200] = vectors[100]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(data + odd, "vec_id long, vector array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10, shard_rows=200).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10]
        hits += len({r["vec_id"] for r in found if r["query_id"] == query} & set(best.tolist()))
    assert len(found) == 300 and hits >= 270
    assert neighbours.nearest(table.limit(0), table.limit(0), 10).count() == 0


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    passage = " ".join(prose(7, 40))
    rows = [(None, passage), (3, f"{passage} end"), (3, "short"), (3, None), (None, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    words = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in lempel_ziv.remove_repeated_passages(docs).collect())
    assert words == [(0, 1, 0), (0, 40, 0), (3, 0, 0), (3, 1, 0), (3, 41, 40)]
    data = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in suffix_dedup.remove_repeated_strings(docs).collect())
    size = len(passage)
    assert data == [(0, 5, 0), (0, size, 0), (3, 0, 0), (3, 5, 0), (3, size + 4, size)]


def test_callers_keep_their_columns_whatever_the_names(spark, docs):
    names = ["_key", "_value", "_block", "_total", "_within", "_earlier", "_before", "_kept", "source_key", "a.b", "weight"]
    extra = docs.select("*", *(F.lit(name).alias(name) for name in names))
    results = [
        sharding.assign_shards(extra, "doc_id", [1.0, 1.0]), mixing.mix_sources(extra), mixing.mixed_documents(extra),
        corpus_pipeline.kept_rows(extra, extra.where("doc_id > 3")),
    ]
    for result in results:
        found = result.select(*(f"`{name}`" for name in names)).distinct().collect()
        assert [tuple(row) for row in found] == [tuple(names)]


def test_every_word_of_the_training_texts_is_known(spark):
    # More words than any ranking by frequency would keep; each occurs once.
    letters = lambda i: "".join(chr(97 + int(d)) for d in f"{i:06d}")
    rows = [(i, " ".join(letters(i * 500 + k) for k in range(500)), "aa") for i in range(60)]
    rows += [(100 + i, "kkkkkk " * 9, "bb") for i in range(3)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(model.words) == 30_001 and letters(29_999) in model.words


def test_language_scores_match_a_plain_calculation(spark):
    rows = [(0, "ab ab cd", "x"), (1, "ab ef", "y")]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    # Counts of the words ab, cd, ef in x and y, each with half a count added.
    counts = np.array([[2, 1], [1, 0], [0, 1]]) + 0.5
    known = np.log(counts / counts.sum(axis=0))
    score = lambda logs: np.exp(logs) / np.exp(logs).sum()
    assert model.identify("ab AB cd")[1] == pytest.approx(score(2 * known[0] + known[1]).max())
    # Unseen, with no known run of five to three signs; of the runs of two, " a" and "ab" are known.
    runs = {}
    for text, lang, n in (("ab", 0, 2), ("cd", 0, 1), ("ab", 1, 1), ("ef", 1, 1)):
        for i in range(3):
            runs.setdefault(f" {text} "[i : i + 2], np.full(2, 0.5))[lang] += n
    logs = np.log(np.array(list(runs.values())) / sum(runs.values()))
    found = [logs[list(runs).index(run)] for run in (" a", "f ")]
    assert model.identify("axf")[1] == pytest.approx(score(np.mean(found, axis=0)).max())


def test_archives_keep_every_field_and_other_records(spark, tmp_path):
    assert warc.open_store("file:///a/b")[1] == "/a/b"
    head = b"WARC/1.1\r\nWARC-Type: conversion\r\nContent-Type: text/plain\r\nContent-Length: 8\r\n\r\n"
    assert warc.parse_record(head + b"a\r\n\r\nbcd\r\n\r\n")[1] == b"a\r\n\r\nbcd"
    pages = [(1, "u", "é"), (2, "u", None), (3, "u", "é"), (9, "u", ""), (None, "u", "x")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: tuple(r)[1:] for r in warc.page_archive(spark, str(tmp_path)).collect()}
    sha1 = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert found == {
        1: (2, sha1("é"), "revisit", 3), 3: (2, sha1("é"), "response", None), 2: (0, sha1(""), "revisit", 9),
        9: (0, sha1(""), "response", None), None: (1, sha1("x"), "response", None),
    }
