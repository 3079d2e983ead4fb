"""Auxiliary data readiness and queue capacity.

A scene is ready when the auxiliary catalog holds a daily file for its
acquisition day under that year's folder. Rather than searching keys by
prefix for every scene, every usable key is reduced to its day token once,
and scenes join that small per-day table on equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenetrack.constants import ACTIVE_JOB_STATUSES, AUX_PRODUCTS, AUX_ROOT

# Folder year, product and the file's yyyyDDD day token.
_AUX_KEY = r"^" + AUX_ROOT + r"/([0-9]{4})/(" + "|".join(AUX_PRODUCTS) + r")\.A([0-9]{4})([0-9]{3})"


def aux_keys(aux: DataFrame) -> DataFrame:
    """Auxiliary keys of the wanted products with folder year, product, file
    year and day-of-year token; other keys are left out."""
    k = F.col("key")
    return aux.filter(k.rlike(_AUX_KEY)).select(
        "key",
        F.regexp_extract(k, _AUX_KEY, 1).alias("folder_year"),
        F.regexp_extract(k, _AUX_KEY, 2).alias("product"),
        F.regexp_extract(k, _AUX_KEY, 3).alias("file_year"),
        F.concat(F.regexp_extract(k, _AUX_KEY, 3), F.regexp_extract(k, _AUX_KEY, 4)).alias("day_token"))


def aux_days(aux: DataFrame) -> DataFrame:
    """Distinct usable keys per day token (folder year equal to file year).

    One row per calendar day that has data: its size is bounded by the days
    of the catalog's span, not by the number of scenes.
    """
    usable = aux_keys(aux).filter(F.col("folder_year") == F.col("file_year"))
    return usable.groupBy("day_token").agg(F.count_distinct("key").alias("aux_keys"))


def aux_readiness(granules: DataFrame, aux: DataFrame) -> DataFrame:
    """One row per distinct granule with the number of matching auxiliary keys.

    ``granules`` has ``granule_id`` and ``acquisition_date``.
    """
    distinct = granules.select("granule_id", "acquisition_date").dropDuplicates(["granule_id"])
    days = aux_days(aux)
    joined = distinct.join(days, F.date_format("acquisition_date", "yyyyDDD") == days.day_token,
                           "left")
    keys = F.coalesce(F.col("aux_keys"), F.lit(0)).cast("long")
    return joined.select("granule_id", "acquisition_date", keys.alias("aux_keys"),
                         (keys > 0).alias("ready"))


def with_readiness(scenes: DataFrame, aux: DataFrame) -> DataFrame:
    """``scenes`` with ``ready``: whether their acquisition day has auxiliary data.

    Readiness depends on the day alone, so scenes meet one row per calendar
    day and are never shuffled, however many share a granule.
    """
    days = aux_days(aux).select("day_token", F.lit(True).alias("ready"))
    day = F.date_format("acquisition_date", "yyyyDDD")
    joined = scenes.join(F.broadcast(days), day == F.col("day_token"), "left").drop("day_token")
    return joined.withColumn("ready", F.coalesce("ready", F.lit(False)))


def aux_coverage(aux: DataFrame) -> DataFrame:
    """Usable and misfiled auxiliary keys per day with valid day-of-year."""
    k = aux_keys(aux)
    day = F.try_to_date(F.col("day_token"), "yyyyDDD")
    k = k.withColumn("day", day).filter(F.col("day").isNotNull())
    usable = F.col("folder_year") == F.col("file_year")
    return k.groupBy("day").agg(
        F.count_distinct(F.when(usable & (F.col("product") == "VJ104ANC"), F.col("key"))).alias("vj104anc"),
        F.count_distinct(F.when(usable & (F.col("product") == "VNP04ANC"), F.col("key"))).alias("vnp04anc"),
        F.count_distinct(F.when(~usable, F.col("key"))).alias("misfiled"))


def queue_capacity(queues: DataFrame, jobs: DataFrame, threshold: int) -> DataFrame:
    """Active jobs per queue, tested strictly against ``threshold``.

    Every queue appears, with 0 when it has no jobs; jobs of unknown queues
    are ignored. A job listed twice counts twice.
    """
    counts = (jobs.filter(F.col("status").isin(ACTIVE_JOB_STATUSES))
              .groupBy(F.col("job_queue").alias("queue_name"))
              .agg(F.count(F.lit(1)).alias("active_count")))
    active = F.coalesce(F.col("active_count"), F.lit(0)).cast("long")
    return queues.select("queue_name").join(counts, "queue_name", "left").select(
        "queue_name", active.alias("active_count"), F.lit(threshold).cast("int").alias("threshold"),
        (active < threshold).alias("below"))


def free_slots(queues: DataFrame, jobs: DataFrame, queue: str, threshold: int) -> int:
    """max(threshold - active jobs of ``queue``, 0): one number on the driver."""
    row = (queue_capacity(queues, jobs, threshold).filter(F.col("queue_name") == queue)
           .select("active_count").first())
    active = row[0] if row else 0
    return max(threshold - active, 0)


def queue_status_counts(jobs: DataFrame, queues: DataFrame) -> DataFrame:
    """Jobs per known queue and status, with the oldest creation time."""
    known = jobs.join(queues.select(F.col("queue_name").alias("job_queue")), "job_queue", "left_semi")
    return known.groupBy(F.col("job_queue").alias("queue_name"), "status").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_distinct("job_id").alias("distinct_jobs"),
        F.min("created_at").alias("oldest_created"))
