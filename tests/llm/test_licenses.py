"""License labels against plain Python over every text. Texts are made up."""

from __future__ import annotations

import random
import re

from alphaweave.llm import licenses
from alphaweave.llm.store import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _places(text):
    words = WORD.findall(_lower(text))
    return len(words), sorted((i, t.label) for t in licenses.PHRASES for i in range(len(words))
                              if words[i:i + len(t.text.split())] == t.text.split())


def test_phrases_equal_brute_force(spark):
    rng = random.Random(6)
    parts = ["MIT", "license", "License,", "apache", "general", "Public", "É", "é1", "the", "Mİt", "mit-"]
    texts = [None, "", "mit license " * 3000, "mit", "license"]
    texts += [" ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    docs = stored(spark.createDataFrame([(i, t, "k", "s") for i, t in enumerate([*texts, texts[9]])],
                                        "doc_id long, text string, key string, spans string"), "docs")
    got = {r.doc_id: r for r in licenses.license_labels(docs.union(docs.where("doc_id = 7"))).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate([*texts, texts[9]]):
        n, found = _places(text or "")
        row = got[i]
        assert (row.n_words, row.n_base) == (n, len(found)), text
        starts = [at for at, _ in found]
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if found else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) or not found
        assert 0 <= row.score <= 1
    assert licenses.license_labels(docs.limit(0)).count() == 0


def test_statements_are_found_despite_edits(spark):
    grant = next(t.text for t in licenses.STATEMENTS if t.label == "mit").split()
    edited = grant[:20] + ["new", "words"] + grant[20:40] + grant[43:]
    half = grant[:len(grant) // 2]
    docs = spark.createDataFrame(
        [(1, "intro " * 50 + " ".join(edited) + " end"), (2, " ".join(half)), (3, "Licensed under CC BY-NC 4.0."),
         (4, "prose about a permission")], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.license_labels(docs).collect()}
    assert (got[1].labels, got[2].labels, got[4].labels) == ("mit", "", "")
    assert got[3].labels == "cc-by,cc-by-nc" and not got[3].n_base
    assert got[1].score > 0.9 > 0.6 > got[2].score > 0.4 and got[4].score == 0


def test_common_words_equals_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.choices(range(4), k=rng.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert licenses.common_words(a, b) == best[-1][-1]
