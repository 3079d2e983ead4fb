"""Keeping rows by a flag computed in the same plan.

A plain ``filter`` on a derived column is pushed below the projection that
computes it, and the optimizer copies the column's whole definition into the
filter condition once per reference. Filters get no common-subexpression
elimination, so a flag built from JSON parsing or date parsing would be
computed several times per row. Exploding a one-element array instead keeps
the projection (and its shared subexpressions) below the row selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, flag: Column) -> DataFrame:
    """Rows of ``df`` where ``flag`` is true (NULL counts as false)."""
    keep = F.explode(F.when(F.coalesce(flag, F.lit(False)), F.array(F.lit(True))))
    return df.select("*", keep.alias("_keep_row")).drop("_keep_row")
