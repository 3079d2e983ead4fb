"""Jobs over a folder of tables, each with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from scenetrack.llm import (chat, labelled, mixing, multi_index, ngram_join, packing, quality, repeated_passages, sharding, term_search,
                            token_files, toxicity, voronoi_join)
from scenetrack.session import new_run_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer of the token queries, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def scored_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with their quality ``score``, learnt from four fifths of the labelled ones."""
    learn = labelled.fold("doc_id", 5) != 0
    sample = labelled.labelled_sample(docs, _table(spark, sf_dir, "labels"), "quality", learn)
    return quality.score_quality(docs, quality.fit_quality(sample))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of each document to be a good one; those below 0.3 are predicted to be bad."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return scored_quality(spark, docs, sf_dir).select(
        "doc_id", (labelled.fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def scored_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with their toxicity ``score`` and ``passages``, learnt from two thirds of the labelled ones."""
    learn = labelled.fold("doc_id", 3) != 1
    sample = labelled.labelled_sample(docs, _table(spark, sf_dir, "labels"), "toxic", learn)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(sample))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of each document to be toxic, with its toxic passages; from 0.7 on it is predicted to be."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return scored_toxicity(spark, docs, sf_dir).select(
        "doc_id", (labelled.fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in a uniform random order over 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every logged conversation that no longer one begins with, rendered as a training text."""
    return chat.render_conversations(_table(spark, sf_dir, "conversations"))


def _vectors(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """All vectors, and those whose id is divisible by 100 as queries."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vectors, vectors.where(F.col("vec_id") % 100 == 0)


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors found for each hundredth one, by Euclidean distance."""
    found = multi_index.nearest_neighbours(*_vectors(spark, sf_dir))
    return found.select("query_id", "rank", "vec_id", "score")


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest inner products of each hundredth vector with all others, in whole 1/1024ths."""
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    scaled = [v.where(voronoi_join.finite(F.col("vector"))).withColumn("vector", whole) for v in _vectors(spark, sf_dir)]
    return voronoi_join.highest_products(*scaled).select("query_id", "rank", "vec_id", "score")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 4096 tokens, with checksums of their ids."""
    pieces = packing.token_pieces(_table(spark, sf_dir, "documents"), tokenizer_file())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(pieces)


def token_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    folder = new_run_dir(spark, "token_archive")
    token_files.write_tokens(_table(spark, sf_dir, "documents"), folder, tokenizer_file())
    return token_files.read_tokens(spark, folder, with_ids=False)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their class of near copies: word 5-gram sets with a similarity of 0.8 or more."""
    return ngram_join.similar_documents(_table(spark, sf_dir, "documents"))


def documents_of_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, ranked by the weight of the terms they share."""
    return term_search.rank_documents(_table(spark, sf_dir, "benchmark"), _table(spark, sf_dir, "documents"))


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words or more that an earlier document has too."""
    left = repeated_passages.remove_repeats(_table(spark, sf_dir, "documents"))
    return left.select("doc_id", F.col("words").alias("n_words"), F.col("removed").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
