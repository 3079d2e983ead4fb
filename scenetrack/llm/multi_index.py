"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector has its own codebook, so few centroids make many cells. A query walks
through pairs of centroids in the order of their summed distance, by a heap, until the cells
that it has seen hold a given share of all rows, and ranks those rows by exact distance.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from scenetrack.llm.vectors import (DATA_ROWS, SAMPLE_ROWS, centroids, deal, dealt, finite,
                                    same_length, sample_matrix, search_blocks, squared_distances)


def nearest_cells(left: np.ndarray, right: np.ndarray, counts: np.ndarray, rows: int) -> list[int]:
    """Cells in the order of ``left[i] + right[j]`` until they hold ``rows`` rows; empty ones are skipped."""
    by_left, by_right = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    a, b, heap, seen, cells = left[by_left], right[by_right], [(left.min() + right.min(), 0, 0)], 0, []
    while heap and seen < rows:
        _, i, j = heapq.heappop(heap)
        cell = int(by_left[i]) * len(right) + int(by_right[j])
        if counts[cell]:
            cells.append(cell)
            seen += counts[cell]
        # Each pair is reached from one other pair only: along its row, or down the first column.
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return cells


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, centres: int = 64,
                       visit: float = 0.5, sample: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest rows found for each query by Euclidean distance, other than the query's own.

    Both tables have ``vec_id`` and ``vector``. Returns query_id, rank from 1, vec_id and score, the
    exact distance; ties go to the smaller id. ``centres`` per half are fitted on ``sample`` rows at
    most, and every row is indexed. ``visit`` is the share of all rows that a query looks at: for
    clustered vectors a few hundredths do, while vectors without any structure need about half for
    a recall of 0.95. Null or zero vectors, those with null or non-finite components and those of an
    unusual length take no part. A repeated id is searched once as a query; as data each row counts.
    Other columns are not carried, and without vectors or queries nothing is found.
    """
    usable = lambda df: df.select("vec_id", "vector").where(finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    data = same_length(usable(vectors))
    fitted = sample_matrix(data, sample)
    width = fitted.shape[1]
    half = max(width // 2, 1)
    if not len(fitted):
        fitted = np.zeros((1, width))
    books = [centroids(fitted[:, :half], centres), centroids(fitted[:, half:], centres)]

    @F.pandas_udf("int")
    def cell_of(vector: pd.Series) -> pd.Series:
        x = np.stack(vector).astype(float)
        near = [squared_distances(part, book).argmin(1) for part, book in zip((x[:, :half], x[:, half:]), books)]
        return pd.Series(near[0] * len(books[1]) + near[1])

    data = data.withColumn("part", cell_of("vector"))
    counts = np.zeros(len(books[0]) * len(books[1]), dtype=np.int64)
    for row in data.groupBy("part").count().collect():  # at most centres * centres rows
        counts[row["part"]] = row["count"]
    first, span = deal(counts, DATA_ROWS)
    total = int(counts.sum())

    @F.pandas_udf("array<struct<block: int, parts: array<int>>>")
    def wanted(vector: pd.Series) -> pd.Series:
        x = np.stack(vector).astype(float)
        near = [squared_distances(part, book) for part, book in zip((x[:, :half], x[:, half:]), books)]
        found = []
        for left, right in zip(*near):
            blocks: dict[int, list[int]] = {}
            for cell in nearest_cells(left, right, counts, int(np.ceil(visit * total)) + k):
                for block in range(first[cell], first[cell] + span[cell]):
                    blocks.setdefault(block, []).append(cell)
            found.append([{"block": int(b), "parts": cells} for b, cells in blocks.items()])
        return pd.Series(found)

    asked = usable(queries).where(F.size("vector") == width).dropDuplicates(["vec_id"])
    asked = asked.repartition(max(1, -(-asked.count() // 64)), "vec_id")  # walks through cells are long for small rows
    asked = asked.select(F.col("vec_id").alias("query_id"), "vector", wanted("vector").alias("wanted"))
    data = data.withColumn("block", dealt("part", "vec_id", first, span))
    rough = lambda q, x: squared_distances(q, x)
    exact = lambda q, x: np.sqrt(((x - q) ** 2).sum(1))
    return search_blocks(asked, data, int((first + span).max()), k, rough, exact)
