"""From raw documents to token ids: the corpus pipeline.

Each stage takes the documents that the one before it has written, and all but the last
return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaweave.llm import bpe, language, mixing, neardup, personal, queries
from alphaweave.llm.store import spare_name, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: without letters, or undecided.

    If no document states its language, there is nothing to decide: all with letters stay.
    """
    model = language.fit_letters(docs.select("text", F.col("lang").alias("language")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"[a-zA-Z]|[^\x00-\x7F]"))
    key, name = F.xxhash64("doc_id", "text", "lang", "source"), spare_name(docs, "row_key")
    found = language.identify(queries.document_context(docs).withColumn(name, key), model, [name])
    rejected = stored(found.where("not accepted").select(name).distinct(), "rejected")
    return docs.withColumn(name, key).join(rejected, name, "left_anti").drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return neardup.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return personal.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of scarce languages and drop poor ones until the shares are right.

    Prose of every language stays, whether the language has a target or not.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    labelled = stored(queries.labelled_domains(docs, labels), "labelled")
    prose = labelled.where("label <> 'poor'").select("label").distinct().collect()
    rates, _ = mixing.mix(docs, labelled, queries.DOMAIN_TARGETS,
                          keep=tuple(r.label for r in prose))
    return mixing.resampled(docs, rates)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return bpe.encode_documents(docs, bpe.read_ranks(queries.ranks_path()))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("domain mix", mix_domains),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each stage's result for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
