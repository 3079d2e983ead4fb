"""Uniform shuffles into shards of exact sizes.

Rows are dealt over blocks by a hash of their key. A communication matrix says how many rows
each block sends to each slice of each shard. Its entries follow the multivariate
hypergeometric law, which is the law that a uniform permutation of all rows would give. Each
block permutes its rows and cuts them by its matrix row, the rows are exchanged, and each slice
permutes what it received. Slice sizes are known beforehand, so places need no second count.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from scenetrack.llm.sides import lookup


def even_parts(total: int, parts: int) -> list[int]:
    """``total`` cut into ``parts`` numbers at most one apart, larger ones first."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are good ones, by inverting the law around its mean.

    The window spans twelve standard deviations to each side, beyond which a double holds no
    probability, so totals of any size can be drawn.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    total = good + bad
    mean = drawn * good / total
    spread = 12 * math.sqrt(mean * (bad / total) * (total - drawn) / max(total - 1, 1)) + 12
    k = np.arange(max(low, math.floor(mean - spread)), min(high, math.ceil(mean + spread)) + 1, dtype=float)
    ratio = (good - k[:-1]) * (drawn - k[:-1]) / ((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    log_p = np.concatenate([[0.0], np.cumsum(np.log(ratio))])
    mass = np.cumsum(np.exp(log_p - log_p.max()))
    return int(k[0]) + int(np.searchsorted(mass, rng.random() * mass[-1], side="right"))


def communication_matrix(sent: list[int], received: list[int], seed: int) -> list[list[int]]:
    """Random counts with row sums ``sent`` and column sums ``received``, as a shuffle gives them."""
    rng, room, matrix = np.random.default_rng(seed), list(received), []
    for rows in sent:
        left, open_room, line = rows, sum(room), []
        for i, free in enumerate(room):
            open_room -= free
            taken = hypergeometric(rng, free, open_room, left)
            line.append(taken)
            room[i] -= taken
            left -= taken
        matrix.append(line)
    return matrix


def _ends(counts: list[int]) -> list[int]:
    return np.cumsum(counts).tolist()


def _passed(ends: Column, place: Column) -> Column:
    """Number of parts that end at or before ``place``."""
    return F.size(F.filter(ends, lambda end: end <= place))


def shuffle_into_shards(df: DataFrame, key: list[str], shards: int = 16, seed: int = 17,
                        blocks: int = 128, slices: int = 8) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place there, gapless from 0.

    Shard sizes differ by one row at most. The order depends on ``seed`` and the rows alone, not
    on how the input is partitioned. Input columns named ``shard`` or ``slot`` are replaced.
    Null keys and repeated rows are rows like any other; equal rows are interchangeable. An
    empty table gives an empty one. Work per task is the rows over ``blocks``, or over
    ``shards * slices``; raise both for more executors.
    """
    own = [c for c in df.columns if c not in ("shard", "slot")]
    whole = [c for c in own if "map<" not in dict(df.dtypes)[c]]
    mix = lambda n, cols: F.xxhash64(F.lit(seed * 8 + n), *cols)
    rows = df.select(F.struct(*own).alias("row"), F.pmod(mix(0, key), F.lit(blocks)).cast("int").alias("block"),
                     mix(1, key).alias("first"), mix(2, key).alias("second"), mix(3, whole).alias("tie"))
    counted = {r["block"]: r["count"] for r in rows.groupBy("block").count().collect()}
    sent = [counted.get(b, 0) for b in range(blocks)]
    sizes = [even_parts(n, slices) for n in even_parts(sum(sent), shards)]
    matrix = [np.reshape(line, (shards, slices)) for line in
              communication_matrix(sent, [n for shard in sizes for n in shard], seed)]

    shard_ends = lookup([_ends(m.sum(axis=1)) for m in matrix])
    slice_ends = lookup([[_ends(s) for s in m] for m in matrix])
    starts = lookup([[end - n for end, n in zip(_ends(s), s)] for s in sizes])

    local = Window.partitionBy("block").orderBy("first", "tie")
    rows = rows.withColumn("place", F.row_number().over(local) - F.lit(1).cast("bigint"))
    rows = rows.withColumn("shard", _passed(shard_ends[F.col("block")], F.col("place")))
    before = F.when(F.col("shard") > 0, F.get(shard_ends[F.col("block")], F.col("shard") - 1)).otherwise(0)
    rows = rows.withColumn("slice", _passed(slice_ends[F.col("block")][F.col("shard")], F.col("place") - before))
    again = Window.partitionBy("shard", "slice").orderBy("second", "tie")
    slot = starts[F.col("shard")][F.col("slice")] + F.row_number().over(again) - 1
    return rows.select("row.*", "shard", slot.cast("bigint").alias("slot"))
