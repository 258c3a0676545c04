"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidemark.llm import spelling


def one_edit_apart(one: str, other: str) -> bool:
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int], times: int) -> dict[str, tuple]:
    forms, found = {}, {}
    for word, n in counts.items():
        near = [(-counts[w], w) for w in counts if one_edit_apart(word, w)]
        best = min(near, default=(0, None))
        forms[word] = best[1] if near and -best[0] >= times * n else None
        found[word] = (n, len(near), forms[word], counts.get(forms[word]))
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (*row, root)
    return found


@pytest.mark.parametrize("letters", ["ab", "abcdé", "aß\U0001f600"])
def test_scanning_a_sorted_list_finds_every_near_pair(letters):
    rng = random.Random(letters)
    for shortest in (0, 3):
        words = sorted({"".join(rng.choices(letters, k=rng.randint(shortest, 7))) for _ in range(60)})
        pairs = sorted(spelling.words_one_edit_away(words))
        assert pairs == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit_apart(words[i], words[j])]


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(4)
    counts = {"".join(rng.choices("abc", k=rng.randint(1, 8))): 5 ** rng.randint(0, 6) for _ in range(500)}
    counts |= {"naïveté": 100, "naiveté": 5, "lonely": 7}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.group_variants(words).collect()}
    assert found == plain_variants(counts, spelling.TIMES_AS_FREQUENT)
    assert any(form and form != root for *_, form, _, root in found.values())
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_words_of_whole_texts_are_counted(spark):
    texts = ["Window windows, WINDOW's", None, "", "ÀÉîôöù×ÿÿÿÿÿÿ short ab1cdefgh", "İstanbul istanbul", "window " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, run string")
    found = {r["word"]: r["n"] for r in spelling.frequent_words(spelling.letter_runs(docs), least_count=2).collect()}
    lower = str.maketrans({c: c.lower() for c in spelling.CAPITALS})
    runs = Counter(w.translate(lower) for t in texts * 2 if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    # The signs × and ÷ lie among the accented letters.
    assert found == {w: n for w, n in runs.items() if len(w) >= 6} and found["window"] == 100_004
