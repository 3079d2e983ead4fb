"""Capacity-limited admission and job requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenetrack.functions.ids import job_name
from scenetrack.functions.ordered import global_rank

# Share of all rows sorted on each side of the last admitted one.
SELECTION_MARGIN = 0.001


def admit_first(rows: DataFrame, order: list[str], k: int, flag: str = "admitted") -> DataFrame:
    """Flag the first ``k`` rows in ``order`` (a total order) true, the rest false.

    Quantiles of the first column enclose the k-th row. Rows before and after them are counted,
    and only those between are sorted.
    """
    if k <= 0:
        return rows.withColumn(flag, F.lit(False))
    rows, first = rows.checkpoint(eager=True), F.col(order[0])
    n, known = rows.select(F.count(F.lit(1)), F.count(first)).first()
    if k >= n:
        return rows.withColumn(flag, F.lit(True))
    nulls, left = n - known, k
    part = F.when(first.isNull(), "between").otherwise("after")  # nulls come first
    if k > nulls:
        share = (k - nulls) / known
        shares = [max(share - SELECTION_MARGIN, 0.0), min(share + SELECTION_MARGIN, 1.0)]
        bounds = rows.select(F.percentile_approx(first, shares, int(10 / SELECTION_MARGIN)).cast("array<string>")).first()[0]
        low, high = [F.lit(b).cast(rows.schema[order[0]].dataType) for b in bounds]
        part = F.when(first.isNull() | (first < low), "before").when(first > high, "after").otherwise("between")
        left -= rows.filter(part == "before").count()
    ranked = global_rank(rows.filter(part == "between"), [F.col(c) for c in order], name="_rank")
    return (rows.filter(part != "between").withColumn(flag, part == "before")
            .unionByName(ranked.withColumn(flag, F.col("_rank") <= left).drop("_rank")))


def environment(granule_id: Column, attempt: Column, debug_bucket: Column,
                source_granule_id: Column, output_bucket: Column) -> Column:
    """Ordered job environment; DEBUG_BUCKET and SOURCE_GRANULE_ID only when
    non-empty."""
    def entry(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))
    items = F.array(entry("OUTPUT_BUCKET", output_bucket), entry("GRANULE_ID", granule_id),
                    entry("ATTEMPT", attempt), entry("DEBUG_BUCKET", debug_bucket),
                    entry("SOURCE_GRANULE_ID", source_granule_id))
    return F.filter(items, lambda e: ~(e["name"].isin("DEBUG_BUCKET", "SOURCE_GRANULE_ID")
                                       & F.coalesce(e["value"] == "", F.lit(True))))


def submission_manifest(items: DataFrame, queue: str, definition: str, output_bucket: str,
                        keep: list[str] | None = None) -> DataFrame:
    """One job request per work item (granule_id, source_granule_id, attempt,
    debug_bucket); ``keep`` columns of the item are carried in front."""
    keep = keep or []
    debug = F.col("debug_bucket") if "debug_bucket" in items.columns else F.lit(None).cast("string")
    return items.select(
        *keep,
        job_name("granule_id", "attempt").alias("job_name"),
        F.lit(queue).alias("job_queue"),
        F.lit(definition).alias("job_definition"),
        F.lit(output_bucket).alias("output_bucket"),
        environment(F.col("granule_id"), F.col("attempt"), debug, F.col("source_granule_id"),
                    F.lit(output_bucket)).alias("environment"))
