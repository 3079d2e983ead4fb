"""Render logged conversations as training texts, keeping only the longest snapshots.

Chat services log a conversation again after each turn, so most logged conversations are the
beginning of a longer one. A conversation's prefixes are known by rolling hashes of its turns; one
whose whole hash is a proper prefix of another is left out before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from scenetrack.llm.sides import kept


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with their position from 1; a row logged twice in one conversation counts once."""
    rows = turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull())
    said = F.struct("turn", "role", "text")
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = rows.withColumn("again", F.lag(said).over(by_turn).eqNullSafe(said)).where(~F.col("again"))
    return rows.withColumn("position", F.row_number().over(by_turn)).withColumn("last", F.lead("conv_id").over(by_turn).isNull())


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no longer one begins with; of equal ones the smallest.

    Two conversations agree in a prefix if roles and texts agree turn by turn. Null and empty
    texts differ. The hash of a prefix joins the hashes of its turns and their positions, 128
    bits in all, so it rolls along a conversation in one pass.
    """
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    said = lambda n: F.xxhash64(F.lit(n), "position", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    marks = _ordered(turns).select("conv_id", "position", "last", F.bit_xor(said(1)).over(so_far).alias("h1"), F.bit_xor(said(2)).over(so_far).alias("h2"))
    marks = kept(marks)
    prefix = ["position", "h1", "h2"]
    whole = marks.where("last").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"))
    longer = marks.where("NOT last").select(*prefix).distinct()
    return whole.join(longer, prefix, "left_anti").select("conv_id")


def plain(text: Column) -> Column:
    """Text that cannot be taken for a turn's marker: ``<|`` becomes ``< |``; null is empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``turns`` and ``text``.

    Each turn reads ``<|role|>``, a line break, its text and ``<|end|>`` with a line break. A null
    role reads ``unknown``, null turn numbers come last, and turns with one number follow each
    other by role and text. Rows without ``conv_id`` belong to no conversation and are left out.
    Further columns are ignored. An empty table gives an empty one. A rendered conversation is
    one value, so one conversation must fit a task; groups of equal ones never meet in one.
    """
    turn = F.concat(F.lit("<|"), plain(F.coalesce("role", F.lit("unknown"))), F.lit("|>\n"), plain(F.col("text")), F.lit("<|end|>\n"))
    chosen = _ordered(turns.join(maximal_conversations(turns), "conv_id", "left_semi"))
    spoken = chosen.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("position", turn.alias("said")))).alias("all"))
    return spoken.select("conv_id", F.size("all").alias("turns"), F.array_join(F.col("all.said"), "").alias("text"))
