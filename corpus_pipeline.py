"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from scenetrack.llm import mixing, ngram_join, packing, queries
from scenetrack.session import new_run_dir


def _wrapped(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, with the whole row beside them, safe from columns that the stage adds."""
    return docs.select(*used, F.struct("*").alias("_row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return queries.scored_quality(spark, _wrapped(docs, "doc_id", "text"), sf_dir).where("score >= 0.3").select("_row.*")


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic passages."""
    return queries.scored_toxicity(spark, _wrapped(docs, "doc_id", "text"), sf_dir).where("score < 0.7").select("_row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies or equal texts, the one of smallest ``doc_id``."""
    return ngram_join.one_of_each(_wrapped(docs, "doc_id", "text")).select("_row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for, up to twice."""
    return mixing.repeated(mixing.mix_sources(_wrapped(docs, "doc_id", "text", "source"))).select("_row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and places in sequences of 4096 tokens, copies of a document in different ones."""
    return packing.pack_pieces(packing.token_pieces(docs, queries.tokenizer_file()))


STAGES = [("quality", keep_good), ("toxicity", keep_civil), ("near_copies", keep_one_of_each), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder of tables."""
    folder, docs = new_run_dir(spark, "corpus_pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
