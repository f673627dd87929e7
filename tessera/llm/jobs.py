"""Ready-made jobs: each applies one operator to a whole table in a folder of Parquet tables.

Every job is ``job(spark, tables_dir) -> DataFrame``, with one row for each row of its table
unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bpe,
    decontamination,
    labelled,
    licences,
    line_dedup,
    near_duplicates,
    page_text,
    private_data,
    quality_model,
    repetition,
    source_divergence,
    token_alignment,
    toxicity,
    url_filter,
)
from tessera.sources.tables import load


def repetition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether the quality rules keep it."""
    return repetition.repetition_rules(load(spark, tables_dir, "documents"), keep=["doc_id"])


def private_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data and secrets in every document."""
    found = private_data.personal_data(load(spark, tables_dir, "documents"), keep=["doc_id"])
    counts = [F.size(F.filter("base", _of_kind(k))).cast("long").alias(f"n_{k}") for k in private_data.FORMATS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(private_data.span_list(F.col("base")), 256).alias("base_sha256"),
        private_data.span_list(F.array_sort(F.concat("base", "learned"))).alias("spans"),
    )


def _of_kind(kind: str):
    return lambda x: x["kind"] == kind


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, by a model trained on labelled documents outside the held-out third."""
    documents = load(spark, tables_dir, "documents")
    sample = labelled.training_texts(documents, load(spark, tables_dir, "labels"), "toxic", toxicity.PER_CLASS).persist()
    model = toxicity.train_toxicity(sample)
    sample.unpersist()
    return _scored(toxicity.toxicity(documents, model, keep=["doc_id"]), threshold)


def quality_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Quality of every document, by a model trained on labelled documents outside the held-out third."""
    documents = load(spark, tables_dir, "documents")
    sample = labelled.training_texts(documents, load(spark, tables_dir, "labels"), "quality", quality_model.PER_CLASS)
    return _scored(quality_model.quality(documents, quality_model.train_quality(sample), keep=["doc_id"]), threshold)


def _scored(rows: DataFrame, threshold: float) -> DataFrame:
    more = [c for c in rows.columns if c not in ("doc_id", "score")]
    return rows.select("doc_id", labelled.held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *more)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(load(spark, tables_dir, "documents")).drop("text_hash")


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.licence_notices(load(spark, tables_dir, "documents"), keep=["doc_id"])


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every page, by its URL alone."""
    return url_filter.filter_urls(load(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that every document holds; ``leaked`` tells whether there are any."""
    found = decontamination.contamination(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", (F.size("items") > 0).alias("leaked"), "items")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_text(load(spark, tables_dir, "pages"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    return bpe.round_trip_digests(load(spark, tables_dir, "documents"), keep=["doc_id"])


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the wording of every source of documents differs from its language's other sources; ranked rows per source."""
    return source_divergence.source_divergence(load(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up on every document, and how usual its links are in the corpus."""
    documents = load(spark, tables_dir, "documents").select("doc_id", "text")
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return token_alignment.align_tokenizers(documents).select(*columns)


def common_line_report(spark: SparkSession, tables_dir: str, least_docs: int = 10) -> DataFrame:
    """Every document's lines, how many of them ``least_docs`` documents share, and a digest of the text without these."""
    documents = load(spark, tables_dir, "documents")
    cleaned = line_dedup.drop_common_lines(documents, line_dedup.index_lines(documents, least_docs), keep=["doc_id"])
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
