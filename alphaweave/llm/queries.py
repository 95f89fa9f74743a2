"""Registered corpus queries: each applies one operator to its whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaweave.llm import (align, bpe, classifier, language, licenses, maxscore, mixing,
                            neardup, packing, personal, toxicity)
from alphaweave.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ranks_path() -> str:
    """Rank file of the multilingual byte-level vocabulary."""
    return _tokenizer_file("byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    ranks = bpe.read_ranks(ranks_file or ranks_path())
    encoded = bpe.encode_documents(_table(spark, folder, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_token_index(spark: SparkSession, folder: str,
                       tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as bit-packed token ids and list what the files hold."""
    with open(tokenizer_file or _tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        config = f.read()
    path = scratch_path(spark, "packed-tokens")
    packing.write_packed(_table(spark, folder, "documents"), config, path)
    return packing.read_packed(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return neardup.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", "class_id")


def document_context(documents: DataFrame) -> DataFrame:
    """Evidence columns of documents: the stated language, and the source as host."""
    return documents.withColumns({
        "declared": F.col("lang"), "host": F.col("source"), "domain": F.col("source"),
        "suffix": F.lit(None).cast("string")})


def page_and_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and every web page, from letters learned on the documents.

    A row has either ``doc_id`` or ``page_id``.
    """
    documents = _table(spark, folder, "documents")
    model = language.fit_letters(documents.select("text", F.col("lang").alias("language")))
    context = ["text", "declared", "suffix", "host", "domain"]
    rows = document_context(documents).select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), *context).union(
        language.with_address(_table(spark, folder, "pages")).select(
            F.lit(None).cast("long"), "page_id", *context))
    return language.identify(rows, model, ["doc_id", "page_id"])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document.

    The counts and ``base_sha256`` cover the spans of known form; ``spans`` has those found by
    context too, and ``n_found`` counts these.
    """
    rows = personal.personal_spans(_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, personal.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", names[s["kind"]], s["start"], s["end"])), ",")

    def number(place: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == place)).cast("long")

    return rows.select(
        "doc_id", *[number(i).alias(f"n_{kind}") for i, kind in enumerate(personal.FORMS)],
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.concat("known", "found")).alias("spans"),
        F.size("found").cast("long").alias("n_found"))


#: Wanted share of the tokens of each domain: prose by language, and text of poor quality.
DOMAIN_TARGETS = {"en": 0.5, "fr": 0.16, "de": 0.16, "es": 0.14, "poor": 0.04}


def labelled_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``label`` and ``text`` of a bounded sample: the language of good texts, or ``poor``."""
    picked = classifier.sample_labelled(
        labels.where("quality is not null").select("doc_id", F.col("quality").alias("label")),
        documents, extra=("lang",))
    return picked.select(F.when(F.col("label") == 0, "poor").otherwise(F.col("lang")).alias(
        "label"), "text")


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and copies of every document so that the domains' tokens meet their targets."""
    documents = _table(spark, folder, "documents")
    rows, domains = mixing.mix(
        documents, labelled_domains(documents, _table(spark, folder, "labels")), DOMAIN_TARGETS)
    return rows.select("doc_id", "tokens", *[
        F.round(F.col("shares")[i], 6).alias(f"share_{name}") for i, name in enumerate(domains)],
        "rate", "copies")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; rows with a checksum of remainder 2 by 4 are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~held_out & F.col("quality").isin(0, 1))
    model = classifier.fit(classifier.sample_labelled(
        labels.select("doc_id", F.col("quality").alias("label")), documents))
    # With labels of one kind or none there is nothing to tell apart.
    good = F.col("probabilities")[model.classes.index(1)] if 1 in model.classes else F.lit(0.0)
    score = F.round(good, 9)
    return classifier.score(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"),
        (score >= 0.7).cast("int").alias("predicted"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(F.col("toxic").isin(0, 1))
    model = toxicity.fit(classifier.sample_labelled(
        labels.select("doc_id", F.col("toxic").alias("label")), documents,
        toxicity.SAMPLE_ROWS))
    return toxicity.severity(documents, model)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return maxscore.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def token_alignment(spark: SparkSession, folder: str, ranks_file: str | None = None,
                    piece_file: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary meet in every document."""
    with open(ranks_file or _tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as ranks, \
            open(piece_file or _tokenizer_file("piece_bpe_32k.model"), "rb") as model:
        return align.alignment_digests(_table(spark, folder, "documents"), ranks.read(), model.read())


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or grants."""
    return licenses.license_labels(_table(spark, folder, "documents"))
