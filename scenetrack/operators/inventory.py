"""Daily listings of the ledger store and the processing-events report.

A listing is a Parquet table of object versions (``bucket, key, version_id,
is_latest, is_delete_marker, last_modified_date``) labelled by ``dt``
(``yyyy-MM-dd-HH-mm``, so text order is time order). When the listing is
stored partitioned by ``dt`` every filter on ``dt`` prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenetrack.constants import DEFAULT_LEDGER_BUCKET, DEFAULT_LEDGER_PREFIX
from scenetrack.functions.times import date_midnight

LISTING_COLUMNS = ["bucket", "key", "version_id", "is_latest", "is_delete_marker",
                   "last_modified_date", "dt"]


def since(listing: DataFrame, start: str | None = None) -> DataFrame:
    """Listing rows with ``dt >= start`` (all rows when ``start`` is None)."""
    return listing if start is None else listing.filter(F.col("dt") >= F.lit(start))


def latest_snapshot(listing: DataFrame) -> DataFrame:
    """Rows of the newest listing; the maximum is taken before any flag filter.

    The maximum is a scalar subquery, so on a ``dt``-partitioned listing it
    becomes a partition filter of the scan.
    """
    newest = listing.select(F.max("dt")).scalar()
    return listing.filter(F.col("dt") == newest)


def live(listing: DataFrame) -> DataFrame:
    """Current, not deleted object versions; a NULL flag drops the row."""
    return listing.filter(F.col("is_latest") & ~F.col("is_delete_marker"))


def _after(key: Column, pattern: str) -> Column:
    """First capture of ``pattern`` in the key, NULL (never '') when absent."""
    return F.nullif(F.regexp_extract(key, pattern, 1), F.lit(""))


def processing_events(snapshot: DataFrame) -> DataFrame:
    """Fields parsed from the keys of live ledger objects.

    ``state`` comes from ``state=`` (or ``outcome=`` in keys without
    ``state=``), ``granule_id`` is anchored at a path-segment start so it
    never matches inside ``source_granule_id=``. No de-duplication.
    """
    key = F.col("key")
    state = F.when(key.contains("state="), _after(key, r"state=(\w+)")).otherwise(
        _after(key, r"outcome=(\w+)"))
    return live(snapshot).select(
        state.alias("state"),
        _after(key, r"platform=(\w+)").alias("platform"),
        date_midnight(_after(key, r"acquisition_date=([0-9-]+)")).alias("acquisition_date"),
        _after(key, r"(?:^|/)granule_id=([\w.]+)").alias("granule_id"),
        _after(key, r"source_granule_id=([\w.]+)").alias("source_granule_id"),
        _after(key, r"attempt=([0-9]+)").try_cast("int").alias("attempt"),
        "last_modified_date",
        "key",
    )


def processing_events_legacy(snapshot: DataFrame) -> DataFrame:
    """The original view's literal patterns: ``outcome=`` only, the first
    ``granule_id=`` anywhere in the key, and no source ID."""
    key = F.col("key")
    return live(snapshot).select(
        _after(key, r"outcome=(\w+)").alias("outcome"),
        _after(key, r"platform=(\w+)").alias("platform"),
        date_midnight(_after(key, r"acquisition_date=([0-9-]+)")).alias("acquisition_date"),
        _after(key, r"granule_id=([\w.]+)").alias("granule_id"),
        _after(key, r"attempt=([0-9]+)").try_cast("int").alias("attempt"),
        "last_modified_date",
        "key",
    )


def state_summary(events: DataFrame) -> DataFrame:
    """Records and distinct granules per state, platform and acquisition date."""
    return events.groupBy("state", "platform", "acquisition_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("granule_id").alias("granules"))


def approx_state_summary(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """As ``state_summary`` with sketch-based distinct granule counts.

    The HLL sketch keeps exact coupons for small groups and has a relative
    standard error of about 1.04 / sqrt(2**lg_k) (under 1% at lg_k = 14), and
    partial sketches merge map-side, so no group's granules are gathered.
    """
    return events.groupBy("state", "platform", "acquisition_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("granule_id", lg_k))),
                   F.lit(0)).cast("long").alias("granules"))


def snapshot_diff(listing: DataFrame) -> DataFrame:
    """Keys that appeared or disappeared between consecutive listings.

    One aggregation over (label, key): every live key is tagged as present
    at its own label and as present-before at the next label. The label
    table has one row per listing day.
    """
    labels = listing.select("dt").distinct()
    # One row per listing label: a short table, ordered without partitioning.
    nexts = labels.select("dt", F.lead("dt").over(Window.orderBy("dt")).alias("next_dt"))
    alive = live(listing).select("dt", "key").distinct()
    here = alive.select("dt", "key", F.lit(1).alias("now"), F.lit(0).alias("before"))
    shifted = (alive.join(F.broadcast(nexts), "dt")
               .filter(F.col("next_dt").isNotNull())
               .select(F.col("next_dt").alias("dt"), "key", F.lit(0).alias("now"),
                       F.lit(1).alias("before")))
    first = labels.select(F.min("dt")).scalar()
    tagged = here.unionByName(shifted).filter(F.col("dt") != first)
    flags = tagged.groupBy("dt", "key").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    return flags.filter(F.col("now") != F.col("before")).select(
        "dt", "key", F.when(F.col("now") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"))


def next_label(dt: Column) -> Column:
    """The label one day after ``dt``, same time of day."""
    ts = F.try_to_timestamp(dt, F.lit("yyyy-MM-dd-HH-mm"))
    return F.date_format(ts + F.expr("INTERVAL 1 DAY"), "yyyy-MM-dd-HH-mm")


def new_listing(objects: DataFrame, label: Column, bucket: str = DEFAULT_LEDGER_BUCKET,
                prefix: str = DEFAULT_LEDGER_PREFIX) -> DataFrame:
    """A listing labelled ``label`` of the objects under ``prefix``."""
    return objects.filter(F.col("key").startswith(prefix.rstrip("/") + "/")).select(
        F.lit(bucket).alias("bucket"),
        "key",
        F.lit(None).cast("string").alias("version_id"),
        F.lit(True).alias("is_latest"),
        F.lit(False).alias("is_delete_marker"),
        F.col("last_modified").alias("last_modified_date"),
        label.alias("dt"),
    )
