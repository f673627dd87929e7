"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept.  ``run`` writes every stage's
result as Parquet under the shared checkpoint folder and reads it back for the next, so a
lost executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontamination, near_duplicates, private_data, repetition
from tessera.session import fresh_dir
from tessera.sources.tables import load


def whole_rows(docs: DataFrame) -> DataFrame:
    """Texts beside their whole rows, so added columns cannot clash with those of ``docs``."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the repetition rules keep."""
    return repetition.repetition_rules(whole_rows(docs), keep=["row"]).where("kept").select("row.*")


def near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    found = decontamination.contamination(whole_rows(docs), load(spark, sf_dir, "benchmark"), keep=["row"])
    return found.where("size(items) = 0").select("row.*")


def remove_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets in their texts replaced by their kind."""
    return private_data.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its ``doc_id``."""
    return bpe.encode_texts(docs, keep=["doc_id"])


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate),
    ("benchmark decontamination", decontaminate),
    ("private data", remove_private_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
