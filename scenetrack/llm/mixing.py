"""Mix sources of text to target weights, repeating or sampling whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from scenetrack.llm.sides import kept, small_side

#: Consecutive parts of a source's random order, so that no task holds a whole source.
PARTS_LOG2 = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn. ``share`` times all sizes
    is dealt out by weight; a source that would exceed ``max_epochs`` times its size stops there
    and its excess goes to the others by weight, until none exceeds. That fixed point is one
    common level: each target is the lesser of its cap and level times weight. With caps sorted
    by cap over weight, the stopped sources come first, so running sums find the level.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    w = sizes.withColumn("weight", cycle[(F.row_number().over(everything) - 1) % len(weights)])
    w = w.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    w = w.withColumn("level", (total - F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap"))
                     / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(Window.partitionBy())
    target = F.when(level.isNull(), F.col("cap")).otherwise(F.least("cap", level * F.col("weight")))
    return w.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 29) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, how often the mix repeats the document.

    Sizes are words. Every document of a source is repeated the whole number of times that fits
    its target. For the rest, documents are taken in a seeded random order until their sizes
    reach it, so a source misses its target by half a document at most. A null text has size 0;
    null is a source of its own; rows with equal keys are taken together. Input columns with the
    names of the added ones are replaced. Texts are never shuffled: a source's random order is
    cut at one value, which the documents are then compared with. Texts of any length count whole, and
    an empty table gives an empty one.
    """
    added = ("size", "source_size", "target", "copies")
    own = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*own).alias("row"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       F.xxhash64(F.lit(seed), F.col(key)).alias("draw"))
    order = kept(rows.select("source", "size", "draw", F.shiftright("draw", 64 - PARTS_LOG2).alias("part")))
    parts = kept(order.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = small_side(targets.select(
        F.col("source").alias("of"), "source_size", "target", F.floor(epochs).cast("int").alias("whole"),
        ((epochs - F.floor(epochs)) * F.col("source_size")).alias("rest")))

    # Only the part of a source in which its rest runs out needs its documents in order.
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("end", F.sum("part_size").over(ahead)).withColumn("start", F.col("end") - F.col("part_size"))
    last = parts.join(targets, F.col("source").eqNullSafe(F.col("of"))).where("start < rest AND rest <= end")
    last = small_side(last.select("of", F.col("part").alias("of_part"), "start", "rest"))
    near = order.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    reached = F.col("start") + F.sum("size").over(Window.partitionBy("of", "of_part").orderBy("draw")) - F.col("size") / 2
    edge = near.withColumn("reached", reached).groupBy("of", "of_part").agg(
        F.max(F.when(F.col("reached") <= F.col("rest"), F.col("draw"))).alias("cut"))
    below = F.try_subtract(F.shiftleft(F.col("of_part").cast("bigint"), 64 - PARTS_LOG2), F.lit(1))
    edge = edge.select(F.col("of").alias("edge_of"), F.coalesce("cut", below).alias("cut"))
    plan = small_side(targets.join(edge, F.col("of").eqNullSafe(F.col("edge_of")), "left").drop("edge_of", "rest"))
    extra = F.when(F.col("draw") <= F.col("cut"), 1).otherwise(0)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "row.*", "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes; documents with no copy go."""
    taken = mixed.where(F.col("copies") > 0)
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copy")
