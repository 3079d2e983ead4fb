"""Joins with small tables, and tables kept for several readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from scenetrack.session import shared_dir

#: Rows up to which a side with a few plain columns is sent to every executor (a few MB).
BROADCAST_ROWS = 50_000


def lookup(numbers: list) -> Column:
    """A constant array of whole numbers, or of such arrays, to look values up in."""
    written = lambda n: f"array({','.join(map(written, n))})" if isinstance(n, list) else f"{int(n)}L"
    return F.expr(written(numbers))


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later readers agree on it."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """Keep ``df`` and mark it for broadcast if its counted rows are few; larger ones shuffle."""
    df = kept(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
