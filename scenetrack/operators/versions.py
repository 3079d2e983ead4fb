"""Ledger versions stored copy-on-write by acquisition day.

Version ``n`` lives in ``{ledger_dir}/v{n}``: the day partitions it rewrote
and a manifest with one row per acquisition day naming the folder that holds
that day's current records. Merging a batch reads and rewrites only the days
the batch touches; every other day is shared with earlier versions. The
manifest is written last, so a version without one is incomplete and ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenetrack.functions.ids import granule_acquisition_date
from scenetrack.operators import ledger as lg
from scenetrack.session import list_names, path_exists

DAY = "_day"


def day_part(granule_id: Column) -> Column:
    """Partition of a ledger record: its acquisition day, or ``none``."""
    return F.coalesce(F.date_format(granule_acquisition_date(granule_id), "yyyy-MM-dd"),
                      F.lit("none"))


def manifest(spark: SparkSession, ledger_dir: str, before: int) -> tuple[int, dict[str, str]]:
    """The newest complete version before ``before`` and its day -> folder map.

    The map has one entry per acquisition day, so it is small.
    """
    versions = sorted((int(name[1:]) for name in list_names(spark, ledger_dir)
                       if name.startswith("v") and name[1:].isdigit()), reverse=True)
    for n in versions:
        path = f"{ledger_dir}/v{n:08d}/_manifest"
        if n < before and path_exists(spark, f"{path}/_SUCCESS"):
            return n, {r.day: r.path for r in spark.read.parquet(path).collect()}
    return -1, {}


def write_manifest(spark: SparkSession, version: str, days: dict[str, str]) -> None:
    """Complete the version in folder ``version``: from now on it is the newest."""
    spark.createDataFrame(sorted(days.items()), "day string, path string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{version}/_manifest")


def _ledger_of(spark: SparkSession, paths: list[str], seq: str = "bigint") -> DataFrame:
    if not paths:
        return lg.fold_ledger(spark.createDataFrame([], lg.WRITE_SCHEMA.replace("seq bigint", f"seq {seq}")))
    return spark.read.parquet(*paths).select(*lg.LEDGER_COLUMNS)


def latest_version(spark: SparkSession, ledger_dir: str) -> int:
    """Number of the newest complete version, -1 when there is none."""
    return manifest(spark, ledger_dir, 1 << 62)[0]


def current_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The newest complete ledger version below ``ledger_dir``."""
    _, days = manifest(spark, ledger_dir, 1 << 62)
    return _ledger_of(spark, sorted(days.values()))


def publish_merge(spark: SparkSession, ledger_dir: str, writes: DataFrame, batch_id: int,
                  log: DataFrame | None = None) -> None:
    """Merge a batch into the ledger and publish version ``batch_id``.

    Copy on write by acquisition day: only the days the batch touches are
    read, merged and written; the new manifest points every other day at the
    folder of the version that last wrote it. ``log`` holds all writes so far;
    keys whose new writes are not the latest ones are refolded from it. If the log
    is partitioned by ``_day`` as well, only the days of the batch are read.
    """
    _, days = manifest(spark, ledger_dir, batch_id)
    tagged = writes.withColumn(DAY, day_part(F.col("granule_id")))
    touched = [r[0] for r in tagged.select(DAY).distinct().collect()]
    old = _ledger_of(spark, sorted(days[d] for d in touched if d in days), dict(writes.dtypes)["seq"])
    if log is not None and DAY in log.columns:
        log = log.filter(F.col(DAY).isin(touched))
    merged = lg.merge_ledger(old, tagged.drop(DAY), log)
    out = f"{ledger_dir}/v{batch_id:08d}"
    # Rebalance by day: few files per day, and adaptive execution still
    # splits a day that holds a large share of the records.
    merged.withColumn(DAY, day_part(F.col("granule_id"))).hint("rebalance", DAY) \
        .write.mode("overwrite").partitionBy(DAY).parquet(f"{out}/data")
    for d in touched:
        days[d] = f"{out}/data/{DAY}={d}"
    write_manifest(spark, out, days)
