"""Labelled training texts, in a bounded number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every third document, by a checksum of its id, is held out of all training.
FOLDS, HELD_OUT = 3, 1


def held_out(key: str = "doc_id"):
    """Whether a document is kept for measuring accuracy (false for a null id)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """Columns ``text`` and ``label`` (0 or 1) of at most ``per_class`` documents of each label.

    Documents are taken in the order of a hash of their id, never from the held-out part.
    Rows without an id, text or label are passed over, and an id with two different
    labels too.  The chosen ids are bounded, so they are broadcast to the scan.
    """
    known = (
        labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1) & ~held_out(key))
        .groupBy(F.col(key).alias("id"))
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
        .where("label = other")
        .select("id", "label")
    )
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class) for value in (0, 1)]
    texts = documents.select(F.col(key).alias("id"), "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(chosen[0].unionAll(chosen[1])), "id").select("text", "label").distinct()
