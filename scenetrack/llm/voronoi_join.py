"""Exact top-k search by inner product, as a join of queries and data grouped around pivots.

Every row belongs to its nearest pivot. Two figures per group, its rows and its radius, bound
each inner product with a query: query . pivot plus or minus |query| * radius. The lower bounds
give a score that k rows surely reach; groups whose upper bound stays below it are not searched,
and a query is copied only to the groups that it needs. Data rows, the larger side, move once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from scenetrack.llm.vectors import (DATA_ROWS, SAMPLE_ROWS, centroids, deal, dealt, finite,
                                    same_length, sample_matrix, search_blocks, squared_distances)

LONG = 2 ** 63 - 1


def groups_needed(products: np.ndarray, norm: float, counts: np.ndarray, radii: np.ndarray, k: int) -> np.ndarray:
    """Groups that may hold one of a query's ``k`` best rows, given its inner products with the pivots."""
    rows = counts > 0
    low, high = products - norm * radii, products + norm * radii
    order = np.argsort(-np.where(rows, low, -np.inf), kind="stable")
    enough = np.searchsorted(np.cumsum(counts[order]), k + 1)  # one more, as the query's own row may be among them
    sure = low[order[enough]] if enough < len(order) and rows[order[enough]] else -np.inf
    slack = 1e-9 * (np.abs(products).max() + norm * radii.max() + 1)
    return np.flatnonzero(rows & (high >= sure - slack))


def inner_products(query: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; sums beyond 64 bits stop at the largest long."""
    if np.abs(query).max(initial=0) * np.abs(x).max(initial=0) * len(query) < 2 ** 53:
        return (x @ query).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(query, row)) for row in x]
    return np.array([min(max(v, -LONG), LONG) for v in exact], dtype=np.int64)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 64,
                     sample: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` rows of highest inner product with each query, other than the query's own.

    Both tables have ``vec_id`` and ``vector``, whose components are whole numbers. Returns
    query_id, rank from 1, vec_id and score; ties go to the smaller id. ``pivots`` are fitted on
    ``sample`` rows at most; they decide how much is copied, never what is found. Null or empty
    vectors, those with null or non-finite components and those of an unusual length take no part.
    A repeated id counts once per row as data. Other columns are not carried, and without vectors or
    queries nothing is found.
    """
    usable = lambda df: df.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(finite(F.col("vector")))
    data = same_length(usable(vectors))
    fitted = sample_matrix(data, sample)
    width = fitted.shape[1]
    centres = centroids(fitted if len(fitted) else np.zeros((1, width)), pivots)

    @F.pandas_udf("struct<part: int, away: double>")
    def nearest(vector: pd.Series) -> pd.DataFrame:
        x = np.stack(vector).astype(float)
        part = squared_distances(x, centres).argmin(1)
        return pd.DataFrame({"part": part.astype(np.int32), "away": np.sqrt(((x - centres[part]) ** 2).sum(1))})

    data = data.withColumn("near", nearest("vector")).select("vec_id", "vector", "near.part", "near.away")
    counts, radii = np.zeros(len(centres), dtype=np.int64), np.zeros(len(centres))
    for row in data.groupBy("part").agg(F.count("*").alias("n"), F.max("away").alias("r")).collect():  # one row per pivot
        counts[row["part"]], radii[row["part"]] = row["n"], row["r"]
    first, span = deal(counts, DATA_ROWS)

    @F.pandas_udf("array<struct<block: int, parts: array<int>>>")
    def wanted(vector: pd.Series) -> pd.Series:
        found = []
        for q in np.stack(vector).astype(float):
            blocks: dict[int, list[int]] = {}
            for part in groups_needed(centres @ q, float(np.sqrt(q @ q)), counts, radii, k):
                for block in range(first[part], first[part] + span[part]):
                    blocks.setdefault(block, []).append(int(part))
            found.append([{"block": int(b), "parts": parts} for b, parts in blocks.items()])
        return pd.Series(found)

    asked = usable(queries).where(F.size("vector") == width).dropDuplicates(["vec_id"])
    asked = asked.select(F.col("vec_id").alias("query_id"), "vector", wanted("vector").alias("wanted"))
    data = data.select("vec_id", "vector", "part", dealt("part", "vec_id", first, span).alias("block"))
    found = search_blocks(asked, data, int((first + span).max()), k, lambda q, x: -(q @ x.T), lambda q, x: -inner_products(q, x), "bigint")
    return found.withColumn("score", -F.col("score"))
