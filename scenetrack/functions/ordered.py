"""Order-dependent scans that stay balanced when one key is very large.

Both helpers range-partition the rows on their sort order first. A range
partitioner samples the data, so a key holding a third of all rows is cut
into many blocks of ordinary size instead of landing in one task. Each block
is scanned locally, and a summary with one row per block carries the
effect of the other blocks back.

The rows tagged with their block are checkpointed to the shared folder
before use: the scan and the summary both read them, and two separate range
exchanges would sample different boundaries. The checkpoint also cuts the
lineage, so a lost executor does not rerun the upstream work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenetrack.session import shuffle_partitions

_BLOCK = "_block"


def _blocks(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Rows range-partitioned on ``order`` and tagged with their block, written
    once so that every consumer sees the same block of each row."""
    ranged = df.repartitionByRange(n, *order).withColumn(_BLOCK, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def later_minimums(df: DataFrame, keys: list[str], order: str,
                   flags: dict[str, Column], blocks: int | None = None) -> DataFrame:
    """Add, per flag, the smallest ``order`` value of a later row of the same key.

    For each row and each ``name -> condition`` in ``flags``, column ``name``
    holds min(order) over rows of the same ``keys`` with a larger ``order``
    for which the condition is true, or NULL when there is none. Keys must
    not be NULL. Rows that tie on ``order`` within a key may see each other
    as later.
    """
    n = blocks or shuffle_partitions(df.sparkSession)
    names = list(flags)
    flagged = df.select("*", *[F.when(cond, F.col(order)).alias(f"_f_{name}")
                               for name, cond in flags.items()])
    ranged = _blocks(flagged, [*[F.col(k) for k in keys], F.col(order)], n)

    # Minimum over later rows inside the block: descending order with a frame
    # that ends just before the current row.
    inner = (Window.partitionBy(*keys, _BLOCK).orderBy(F.col(order).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.select("*", *[F.min(f"_f_{name}").over(inner).alias(f"_l_{name}")
                                 for name in names])

    # One row per (key, block): minimum of every later block of the key.
    summary = ranged.groupBy(*keys, _BLOCK).agg(
        *[F.min(f"_f_{name}").alias(f"_b_{name}") for name in names])
    after = (Window.partitionBy(*keys).orderBy(F.col(_BLOCK).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*keys, _BLOCK, *[F.min(f"_b_{name}").over(after).alias(f"_c_{name}")
                                            for name in names])

    # Equi-join on the window's own partitioning: only the small carry side moves.
    joined = local.join(carry, [*keys, _BLOCK], "inner")
    return joined.select(*[joined[c] for c in df.columns],
                         *[F.least(f"_l_{name}", f"_c_{name}").alias(name) for name in names])


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                blocks: int | None = None) -> DataFrame:
    """Number all rows 1..n in the given total order without a single-task sort.

    Rows are range-partitioned on the order, numbered inside their block and
    shifted by the row count of all earlier blocks (one small row per block,
    at most ``blocks`` rows, so broadcasting it is bounded).
    """
    n = blocks or shuffle_partitions(df.sparkSession)
    ranged = _blocks(df, order, n)
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy(_BLOCK).orderBy(*order)))
    counts = ranged.groupBy(_BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(_BLOCK, F.coalesce(F.sum("_n").over(
        Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), _BLOCK)
    return out.select(*[out[c] for c in df.columns],
                      (F.col("_off") + F.col("_local")).cast("long").alias(name))
