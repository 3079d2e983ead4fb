"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from scenetrack.llm.sides import kept

#: Labelled documents that a classifier is fitted on. All documents are scored.
SAMPLE_ROWS = 20_000


def fold(key: str, folds: int) -> Column:
    """A document's fold: the checksum of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of ``rows`` documents at most, by a hash of their ``doc_id``.

    ``learn`` says which documents may be learnt from. Labels other than 0 and 1 are left out.
    """
    chosen = labels.where(learn & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64(F.lit(19), "doc_id"), "doc_id").limit(rows))
    return kept(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label"))
