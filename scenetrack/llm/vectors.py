"""Vector search in blocks: which rows take part, how they are dealt, and the merge of results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from scenetrack.llm.sides import lookup

#: Data rows that one task holds, and scores that it computes at a time.
DATA_ROWS, SCORES = 16_384, 2 ** 21
#: Rows on which codebooks and pivots are fitted. Everything else uses all rows.
SAMPLE_ROWS = 20_000


def finite(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    limit = F.lit(float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)), F.lit(False))


def same_length(df: DataFrame) -> DataFrame:
    """Rows whose ``vector`` has the commonest length (of equally common ones the longest)."""
    top = df.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return df.where(F.size("vector") == (top["n"] if top else 0))


def sample_matrix(df: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """``rows`` vectors at most, chosen by a hash of their id, so reruns choose the same."""
    taken = df.select("vector").orderBy(F.xxhash64(F.lit(5), "vec_id"), "vec_id").limit(rows).toPandas()
    return np.stack(taken["vector"]).astype(float) if len(taken) else np.zeros((0, 1))


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * x @ centres.T, 0)


def centroids(x: np.ndarray, count: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Centres of ``x`` by Lloyd's method, fewer than ``count`` if ``x`` has fewer distinct rows."""
    x_distinct = np.unique(x, axis=0)
    rng = np.random.default_rng(seed)
    centres = x_distinct[rng.choice(len(x_distinct), min(count, len(x_distinct)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(x, centres).argmin(1)
        size = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, x)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def deal(counts: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each group, for blocks of about ``rows`` rows.

    Small neighbouring groups share a block; a large group is spread over several.
    """
    ends = np.cumsum(counts)
    first = (ends - counts) // rows
    return first, np.maximum(np.ceil(counts / rows).astype(int), 1)


def dealt(group: str, key: str, first: np.ndarray, span: np.ndarray) -> Column:
    """The block of a row, by the group in column ``group`` and a hash of column ``key``."""
    at = lambda values: lookup(values.tolist())[F.col(group)]
    return (at(first) + F.pmod(F.xxhash64(F.lit(7), key), at(span))).cast("int")


Score = Callable[[np.ndarray, np.ndarray], np.ndarray]


def best_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int, rough: Score, exact: Score) -> Iterator[tuple]:
    """Id, found ids and scores of each query: the ``k`` rows of lowest score within the groups that it names.

    ``rough`` compares all by matrix products. Whatever may be among the best within its rounding
    error is then scored by ``exact``, so ties fall to the smaller id.
    """
    x, ids = np.stack(block["vector"]).astype(float), block["vec_id"].to_numpy(dtype=np.int64)
    groups, group = np.unique(block["part"], return_inverse=True)
    largest, step = np.abs(x).max(), max(SCORES // len(x), 1)
    for at in range(0, len(queries), step):
        some = queries.iloc[at:at + step]
        q = np.stack(some["vector"]).astype(float)
        scores = rough(q, x)
        slack = 1e-12 * x.shape[1] * max(largest, np.abs(q).max()) ** 2
        for row, own, vector, parts in zip(scores, some["vec_id"], q, some["parts"]):
            seen = np.flatnonzero(np.isin(groups, parts)[group] & (ids != own))
            if len(seen) > k:
                seen = seen[row[seen] <= np.partition(row[seen], k - 1)[k - 1] + 2 * slack]
            final = exact(vector, x[seen])
            order = np.lexsort((ids[seen], final))[:k]
            yield own, ids[seen][order], final[order]


def search_blocks(queries: DataFrame, data: DataFrame, blocks: int, k: int, rough: Score, exact: Score,
                  kind: str = "double") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` lowest scores of each query.

    ``queries``: query_id, vector and wanted, an array of ``struct<block, parts>`` with the groups to
    search in each data block. ``data``: vec_id, vector, part (its group) and block, from 0 to
    ``blocks`` - 1. Each data row moves once, to the task of its block. Only queries are copied, to the
    blocks that they want; they follow the block's rows and stream past them.
    """
    stored = data.select("block", F.lit(False).alias("asks"), "vec_id", F.col("vector").cast("array<double>").alias("vector"),
                         "part", F.lit(None).cast("array<int>").alias("parts"))
    asked = queries.select("query_id", "vector", F.explode_outer("wanted").alias("to")).select(
        F.col("to.block").alias("block"), F.lit(True).alias("asks"), F.col("query_id").alias("vec_id"),
        F.col("vector").cast("array<double>").alias("vector"), F.lit(None).cast("int").alias("part"), "to.parts").where(F.col("block").isNotNull())

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch[~batch["asks"]])
            asking = batch[batch["asks"]]
            if len(asking):
                held = [pd.concat(held)]
                found = list(best_in_block(asking, held[0], k, rough, exact)) if len(held[0]) else []
                if found:
                    own, ids, scores = zip(*found)
                    yield pd.DataFrame({"query_id": np.repeat(own, [len(i) for i in ids]), "vec_id": np.concatenate(ids),
                                        "score": np.concatenate(scores)})

    together = stored.unionByName(asked).repartitionById(max(blocks, 1), F.col("block")).sortWithinPartitions("asks")
    found = together.mapInPandas(local, f"query_id bigint, vec_id bigint, score {kind}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
