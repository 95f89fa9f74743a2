"""Corpus operators against brute force, known answers and held-out rows, odd rows included.

All texts are made up for the tests, the identifiers and insults in them too.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from alphaweave.llm import (classifier, keysets, language, maxscore, merkle, mixing, neardup,
                            personal, queries, toxicity, words)
from alphaweave.llm.store import stored

SYLLABLES = {"xa": ["lo", "mi", "rado", "tes", "una"], "yb": ["kra", "sch", "ung", "wek", "zor"]}
DOCUMENTS = "doc_id long, text string, node string, label string"


def prose(rng, kind="xa", words=80):
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 4))) for _ in range(words))


def table(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return stored(spark.createDataFrame([(i, t, "n", "l") for i, t in rows], DOCUMENTS), "test-docs")


def _classes(texts, threshold=0.8):
    """Every pair compared: the smallest index of each text's class."""
    sets = []
    for t in texts:
        words = re.findall(r"[0-9a-z]+", (t or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else t or "")
    parent = list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            near = a == b if isinstance(a, str) or isinstance(b, str) else \
                len(a & b) >= threshold * len(a | b)
            if near:
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    return [top(i) for i in range(len(texts))]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "one two", "One, two!", "...", "???", "..."]
    for _ in range(12):
        words = prose(rng, words=rng.randint(20, 150)).split()
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 4, 9])):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(99)
            texts.append(" ".join(copy))
    docs = table(spark, enumerate(texts))
    got = {r.doc_id: r.class_id for r in neardup.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == _classes(texts)
    kept = neardup.without_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))


def test_near_duplicates_without_ids_or_rows(spark):
    docs = table(spark, [(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (None, "z")])
    rows = neardup.near_duplicates(docs).collect()
    assert sorted((r.class_id or -1) for r in rows) == [-1, 4, 4, 4]
    assert neardup.near_duplicates(docs.limit(0)).count() == 0
    assert neardup.without_near_duplicates(docs).count() == 2


def test_near_duplicates_state_only_what_holds_for_large_groups(spark):
    words = prose(random.Random(4)).split()
    docs = table(spark, [(i, " ".join([*words[:i], f"edit{i}", *words[i + 1:]])) for i in range(40)])
    found = neardup.near_duplicates(docs)
    # No number of links: most pairs of a group are never compared.
    assert found.columns == ["doc_id", "class_id", "row_key", "label"]
    assert {r.class_id for r in found.collect()} == {0}


def test_parity_masks_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 30, 3000):
        left = rng.choice(1 << 20, size, replace=False).astype(np.uint32)
        right = np.concatenate([left[size // 5:], rng.integers(1 << 20, 1 << 21, 7)]).astype(
            np.uint32)
        differ = neardup.parity_mask(left) ^ neardup.parity_mask(right)
        bits = int(np.unpackbits(differ.view(np.uint8)).sum())
        assert bits <= len(np.setxor1d(left, right))


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(1)
    a, b = np.arange(1, 301, dtype=np.uint32), np.arange(61, 361, dtype=np.uint32)
    elements = np.concatenate([a, b]) * np.uint32(2654435761)
    made = neardup.prob_min_hash(elements, np.ones(600, np.float32), np.array([300, 300]), 2048)
    assert (made[0] == made[1]).mean() == pytest.approx(240 / 360, abs=0.05)
    weights = rng.random(300).astype(np.float32) + 0.1
    same = neardup.prob_min_hash(np.tile(elements[:300], 2), np.concatenate([weights, 3 * weights]),
                                 np.array([300, 300]), 512)
    # Only the proportions of the weights count.
    assert (same[0] == same[1]).mean() > 0.99


def test_registers_keep_the_least_of_repeated_arrivals():
    rng = np.random.default_rng(5)
    slot, value = rng.integers(0, 40, 2000), rng.integers(0, 1 << 60, 2000).astype(np.uint64)
    found, wanted = (np.full(50, np.iinfo(np.uint64).max) for _ in range(2))
    neardup._keep_least(found, slot, value)
    np.minimum.at(wanted, slot, value)
    assert (found == wanted).all()
    one = neardup.prob_min_hash(np.array([7, 8, 9], np.uint32), np.ones(3, np.float32),
                                np.array([1, 0, 2]), 8)
    assert one[0].tolist() == [7] * 8 and one[1].tolist() == [0] * 8 and set(one[2]) <= {8, 9}


@pytest.mark.parametrize("width", [1, 4, 5])
def test_looked_up_rows_are_summed_by_text(monkeypatch, width):
    monkeypatch.setattr(words, "_LOOKED_UP", 16)
    rng = np.random.default_rng(width)
    sizes = rng.integers(0, 30, 40) * rng.integers(0, 2, 40)
    ends, weights = np.append(0, np.cumsum(sizes)), rng.random((100, width))
    places = rng.integers(0, 100, ends[-1]).astype(np.int32)
    found = words.looked_up(words.paired(weights), places, ends)[:, :width]
    assert np.allclose(found, [weights[places[a:b]].sum(axis=0) for a, b in zip(ends, ends[1:])])
    assert not words.looked_up(words.paired(weights), places[:0], np.zeros(4, np.int64)).any()


def test_marking_rows_sends_no_text_to_python(spark, capsys):
    rows = table(spark, [(i, f"text {i}") for i in range(300)]).withColumn("key", F.xxhash64("doc_id"))
    keys = rows.where("doc_id % 10 = 0").select("key")
    marked, name = keysets.marked(rows, "key", keys)
    marked.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert marked.columns == [*rows.columns, name] and marked.count() == 300
    hits = {r.doc_id for r in marked.where(name).collect()}
    assert set(range(0, 300, 10)) <= hits and len(hits) < 40
    assert marked.where(f"{name} is null").count() == 0


def test_language_fuses_text_with_context(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, k), k, k, f"{k}.host.test", "host.test", "test")
            for i in range(40) for k in SYLLABLES]
    # No text says which: the host's language decides. Without letters nothing is accepted.
    rows += [(900, None, None, "xa", "xa.host.test", "host.test", "test"),
             (901, "12345 !!", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, language string, declared string, "
                                       "host string, domain string, suffix string")
    found = language.identify(docs, language.fit_letters(docs), ["doc_id"])
    got = {(r.doc_id, r.language, r.accepted) for r in found.collect()}
    assert {(i, k, True) for i in range(40) for k in SYLLABLES} <= got
    assert (900, "xa", False) in got and len([1 for g in got if g[0] == 901 and not g[2]]) == 1
    none = docs.limit(0)
    assert language.identify(none, language.fit_letters(none), ["doc_id"]).count() == 0


def test_rare_and_many_languages_are_found(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, words=20), "xa") for i in range(2500)] + [(9000, prose(rng, "yb"), "yb")]
    # Further languages of one document each, of letters that no other has.
    rows += [(9001 + i, f"{chr(0x4e00 + i) * 3} " * 30, f"z{i}") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, language string").withColumns(
        {c: F.lit(None).cast("string") for c in ("declared", "suffix", "host", "domain")})
    found = language.identify(docs, language.fit_letters(docs), ["doc_id"]).collect()
    assert {(r.doc_id, r.language) for r in found} == {(i, k) for i, _, k in rows}


def test_address_of_pages(spark):
    page = spark.createDataFrame([
        ("https://user@A.Site.example.org:80/x", '<html lang="de-AT"><style>p{}</style><b>Hi</b>'),
        ("no address", None)], "url string, html string")
    first, second = language.with_address(page).collect()
    assert (first.declared, first.host, first.domain, first.suffix, first.text.split()) == (
        "de", "a.site.example.org", "example.org", "org", ["Hi"])
    assert second.host is None and second.text is None


def test_personal_data_by_form_and_context(spark):
    rng = random.Random(2)
    rows = [(i, f"{prose(rng, words=5)} write to a{i}@mail.test for details {prose(rng, words=5)}")
            for i in range(30)]
    rows += [(100, "x write to ref99812 for details y"), (101, "x build ref99812x of today"),
             (102, None), (103, "call +1 (212) 555-0101 or 10.0.0.256 or 10.0.0.1, 4111 1111 1111 1111")]
    docs = table(spark, rows)
    got = {r.doc_id: r for r in personal.personal_spans(docs).collect()}
    assert [(s.start, s.end) for s in got[100].found] == [(11, 19)] and not got[100].known
    assert not got[101].found and not got[102].known
    assert sorted(s.kind for s in got[103].known) == [1, 2, 3]
    texts = {r.doc_id: r.text for r in personal.redact(docs).collect()}
    assert texts[100] == "x write to <email> for details y" and texts[102] is None
    assert texts[103] == "call <phone> or 10.0.0.256 or <ip>, <card>"


def test_contexts_shared_with_ordinary_numbers_find_nothing(spark):
    docs = table(spark, [(i, f"please see {f'a{i}@mail.test' if i < 52 else 7000 + i} for more")
                         for i in range(100)])
    rows = personal.personal_spans(docs).collect()
    assert sum(len(r.known) for r in rows) == 52 and not any(r.found for r in rows)


def test_accepted_words_lead_on_to_further_contexts(spark):
    # Each context has too few addresses of its own: it needs the words that the last one found.
    texts = [f"ask k0 a{i}@mail.test" for i in range(30)]
    for k in range(4):
        texts += [f"ask k{k} ref{k}00{i}" for i in range(4)]
        texts += [f"ask k{k + 1} ref{k}00{i}" for i in range(4)]
        texts += [f"ask k{k + 1} b{i}@mail.test" for i in range(21)]
    texts += [f"ask k4 ref400{i}" for i in range(4)]
    rows = personal.personal_spans(table(spark, enumerate(texts))).collect()
    assert all(len(r.known) + len(r.found) == 1 for r in rows)


def test_fingerprints_follow_edits(spark):
    rng = random.Random(8)
    texts = ["\n".join(prose(rng, words=30) for _ in range(rng.randint(4, 9))) for _ in range(20)]
    edited = [t[:len(t) // 2] + prose(rng, words=len(t) // 14) for t in texts]
    rows = [*zip(range(20), texts, edited), (20, "", ""), (21, None, "x"), (22, texts[0], texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string")
    got = {r.doc_id: r for r in merkle.compare_versions(docs, ("edited",)).collect()}
    for row in got.values():
        assert row.near_edited == pytest.approx(
            merkle.likeness(row.fingerprint, row.edited_fingerprint))
    assert all(0.2 < got[i].near_edited < 0.8 for i in range(20))
    assert [got[i].near_edited for i in (20, 21, 22)] == [1, 0, 1]
    assert got[0].fingerprint == got[22].fingerprint and got[20].fingerprint == merkle.fingerprints(
        pa.array([""]))[0][0].as_py()
    lines = texts[0].split("\n") + ["last line here"]
    edited = merkle.fingerprints(pa.array(["\n".join(lines)] + ["\n".join(lines[:-1] + ["new"])]))[0]
    assert len(merkle.changed(*edited.to_pylist())) == 1
    assert merkle.compare_versions(docs.limit(0), ("edited",)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    data = np.repeat(rng.normal(size=(700, 12)), 2, axis=0)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5050, [float("nan")] * 12), (5100, [None] * 12), (5150, [1.0]), (None, [1.0] * 12)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in maxscore.top_k(vectors, vectors.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = np.floor(data * 256).astype(int)
    assert set(got) == set(range(0, 1400, 50))
    for q, found in got.items():
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(score)), -score)) if i != q][:5]
        assert sorted(found) == [(k + 1, i, score[i]) for k, i in enumerate(best)]


@pytest.mark.parametrize("tile_bytes", [1, maxscore.TILE_BYTES])
def test_top_k_merges_the_shards_of_a_tile(spark, monkeypatch, tile_bytes):
    monkeypatch.setattr(maxscore, "TILE_BYTES", tile_bytes)
    data = np.random.default_rng(9).integers(-3, 4, size=(2 * maxscore.SHARD_ROWS + 700, 6)).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)],
                                    "vec_id long, embedding array<double>").coalesce(1)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score)
           for r in maxscore.top_k(vectors, vectors.where("vec_id % 1000 = 0")).collect()}
    assert len(got) == 5 * len(data[::1000])
    for q in range(0, len(data), 1000):
        score = 65536 * (data @ data[q])
        best = [i for i in np.lexsort((np.arange(len(score)), -score)) if i != q][:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, score[i]) for i in best]


def test_top_k_is_full_where_the_own_id_is_repeated(spark):
    rows = [(0, [9.0, 1.0])] * 4 + [(i, [1.0, float(i)]) for i in range(1, 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = maxscore.top_k(vectors, vectors.where("vec_id = 0")).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 7), (2, 6), (3, 5), (4, 4), (5, 3)]


def test_toxic_severity_on_held_out_rows(spark):
    rng = random.Random(6)
    insults = ["grobian", "schnoddle", "wurzelkopp"]

    def rows(start, n):
        for i in range(start, start + n):
            bad = i % 4 == 0
            words = prose(rng).split() + (rng.choices(insults, k=rng.randint(1, 6)) if bad else [])
            rng.shuffle(words)
            yield i, " ".join(words), int(bad)

    schema = "doc_id long, text string, label int"
    model = toxicity.fit(spark.createDataFrame(rows(0, 400), schema))
    held = spark.createDataFrame([*rows(1000, 200), (1, None, 0), (2, "", 0)], schema)
    got = toxicity.severity(held, model).join(held, "doc_id").collect()
    assert len(got) == 202 and all(r.toxic == bool(r.label) for r in got)
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) > 1


def test_classifier_and_mixture_meet_targets(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, "xa" if i % 4 else "yb"), "n", "xa" if i % 4 else "yb") for i in range(400)]
    docs = stored(spark.createDataFrame(rows + [(900, None, "n", None)], DOCUMENTS), "test-docs")
    labelled = docs.where("doc_id < 200")
    targets = {"xa": 0.5, "yb": 0.5}
    for keep in ((), ("xa",)):
        mixture, domains = mixing.mix(docs, labelled, targets, keep)
        got = mixture.toPandas()
        shares = np.stack(got["shares"])
        truth = got["doc_id"].map({i: domains.index(r[3]) for i, r in enumerate(rows)})
        known = truth.notna().to_numpy()
        assert (shares[known].argmax(axis=1) == truth[known]).all()
        tokens = (got["rate"] * got["tokens"]).to_numpy() @ shares
        assert tokens / tokens.sum() == pytest.approx([0.5, 0.5], abs=0.01)
        assert (got["rate"] >= 0).all() and (not keep or (got["rate"][truth == 0] >= 1).all())
    out = mixing.resampled(docs, mixture)
    assert out.columns == docs.columns
    assert out.count() == mixture.agg(F.sum("copies")).first()[0]
    assert mixing.mix(docs.limit(0), labelled.limit(0), targets)[0].count() == 0
    model = classifier.fit(labelled)
    assert classifier.score(docs.select("doc_id", "text"), model).count() == 401


def test_pipeline_keeps_prose_of_languages_without_target(spark, tmp_path):
    rng = random.Random(12)
    rows = [(i, prose(rng, "xa" if i % 4 else "yb"), "en" if i % 4 else "it") for i in range(200)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "test-docs")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.mix_domains(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in out.collect()) == list(range(200))


def test_texts_stay_if_no_language_is_stated(spark):
    rows = [(0, "lorem ipsum"), (1, "12 !"), (2, None), (3, "\u4e00\u4e01")]
    docs = spark.createDataFrame([(*r, None, "web") for r in rows],
                                 "doc_id long, text string, lang string, source string")
    model = language.fit_letters(docs.select("text", F.col("lang").alias("language")))
    found = language.identify(queries.document_context(docs), model, ["doc_id"]).collect()
    assert [(r.language, r.accepted) for r in found] == [(None, False)] * 4
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3]
