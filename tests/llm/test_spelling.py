"""Spelling variants against comparing every pair of words. Words are made up."""

from __future__ import annotations

import random

import pytest

from alphaweave.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(counts):
    near = {a: [b for b in counts if _near(a, b)] for a in counts}
    form = {}
    for a, found in near.items():
        best = min(found, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 10 * counts[a] else None
    out = set()
    for a in counts:
        root = a
        while form[root]:
            root = form[root]
        out.add((a, form[a], root, counts[a], len(near[a]), counts.get(form[a])))
    return out


@pytest.mark.parametrize("room", [1 << 23, 40, 2])
def test_variants_equal_brute_force(spark, monkeypatch, room):
    # Small rooms make for several passes and for full filters; the result stays the same.
    monkeypatch.setattr(spelling, "PASS_BLOCKS", room)
    rng = random.Random(5)
    counts = {}
    for _ in range(25):
        word = "".join(rng.choices("aabcdeéÿ", k=rng.randint(7, 12)))
        counts[word] = rng.choice([3, 50, 5000])
        for _ in range(8):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "z" + word[i], "é"]) + word[i + 1:]
            counts[word] = rng.choice([2, 3, 40, 400])
    counts["x" * 90], counts["x" * 91] = 2, 20
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {tuple(r) for r in spelling.variants(words).collect()}
    assert got == _variants(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Seventh ÀÉÎÕÜßÿ seventh, sixsix once-only1"), (2, None), (3, ""), (4, "SEVENTH ÀÉÎÕÜßÿ Àéîõüßÿ")],
        "doc_id long, text string")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("seventh", 3), ("ÀÉÎÕÜßÿ", 2)}
    assert spelling.variants(spelling.word_counts(docs.limit(0))).count() == 0
