"""The registered corpus queries on small tables, against plain Python over every text.

All texts, identifiers and keys are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from alphaweave.llm import classifier, mixing, neardup, personal, queries, toxicity

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, found):
    digits = [int(d) for d in re.sub(r"[^0-9]", "", found)]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _spans(text):
    return {kind: [(m.start(), m.end()) for m in re.finditer(form, text) if _valid(kind, m[0])]
            for kind, form in FORMS.items()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    parts = ["a.b@mail.test", "x@y", "10.0.0.1", "256.1.1.1", "4111 1111 1111 1111", "é", "\n",
             "4111-1111-1111-1112", "+1 (212) 555-0101", "+12", "word", "12", ", ", "@@", "+49.30.1234567"]
    rows = [(i, "".join(rng.choice(parts) + rng.choice([" ", "", ","]) for _ in range(rng.randint(0, 12))))
            for i in range(300)]
    # One long made-up word beside each key, far longer than a context usually is.
    rows += [(1000 + i, f'{"long" * 60} secret = "{hashlib.sha1(b"%d" % i).hexdigest()}" end')
             for i in range(12)]
    rows += [(2000, None), (2001, ""), (2002, "+1 212 555 0101 " * 3000), (1, rows[1][1])]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "k", "s", "c") for i, t in rows], """
        doc_id long, text string, span_key string, spans string, copies string""").write.parquet(
        f"{path}/documents.parquet")
    return str(path)


def test_personal_data_counts_and_spans(spark, folder):
    got = sorted(queries.personal_data(spark, folder).collect(), key=lambda r: r.doc_id)
    docs = sorted(spark.read.parquet(f"{folder}/documents.parquet").collect(), key=lambda r: r.doc_id)
    assert len(got) == len(docs)
    for row, doc in zip(got, docs):
        spans = _spans(doc.text or "")
        assert [row[f"n_{k}"] for k in FORMS] == [len(spans[k]) for k in FORMS]
        listed = ",".join(f"{k}:{a}:{b}" for k in FORMS for a, b in spans[k])
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert listed in row.spans and (row.n_found > 0) == (1000 <= row.doc_id < 2000)


def test_personal_data_keeps_columns_of_any_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = personal.redact(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.where("doc_id = 1003 and span_key = 'k' and spans = 's'").first().text.endswith(
        'secret = "<secret>" end')


def test_columns_named_like_row_keys_survive(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("spans", "row_key")
    kept = neardup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("row_key = 's'").count() == kept.count()
    labelled = spark.createDataFrame([("a", "word"), ("b", "12 12")] * 5, "label string, text string")
    mixture, _ = mixing.mix(docs, labelled, {"a": 1.0, "b": 1.0})
    assert mixing.resampled(docs, mixture).columns == docs.columns
    stated = docs.withColumns({"lang": F.lit("en"), "source": F.lit("web")})
    assert corpus_pipeline.identify_language(spark, stated, folder).columns == stated.columns


def test_no_labels_mean_no_severity(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for label in ("cast(null as int)", "0"):
        labels = docs.selectExpr("doc_id", f"{label} as label")
        model = toxicity.fit(classifier.sample_labelled(labels.where("label is not null"), docs))
        rows = toxicity.severity(docs, model).collect()
        assert len(rows) == docs.count()
        assert {(r.severity, r.grade, r.toxic) for r in rows} == {(0.0, 0, False)}
