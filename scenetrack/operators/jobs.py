"""Job change events: typed reading, classification and failure routing.

Each event's ``detail`` is parsed once into a variant; every field used
downstream is extracted from it, and the raw text is kept as ``job_info``
for the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenetrack.constants import (DEAD_LETTER, DEFAULT_JOB_DEFINITION, DEFAULT_QUEUE_ARN,
                                  FAILURE_NONRETRYABLE, FAILURE_RETRYABLE, FINISHED_JOB_STATUSES,
                                  HOST_LOSS_PREFIX, JOB_EVENT_SOURCE, NONRETRYABLE, RETRY,
                                  RETRYABLE, SUCCESS)
from scenetrack.functions import jsonx
from scenetrack.functions.rows import rows_where
from scenetrack.functions.times import iso_utc_seconds, seconds_between
from scenetrack.operators.ingest import Split

ENV_TYPE = "array<struct<name:string,value:string>>"


def detail_fields(v: Column) -> dict[str, Column]:
    """Job fields of a parsed detail variant, with their documented defaults."""
    def s(path: str) -> Column:
        return F.try_variant_get(v, path, "string")
    attempts = F.try_variant_get(v, "$.attempts", "array<variant>")
    return {
        "job_id": s("$.jobId"),
        "job_name": s("$.jobName"),
        "job_queue": s("$.jobQueue"),
        "job_definition": s("$.jobDefinition"),
        "status": s("$.status"),
        "status_reason": s("$.statusReason"),
        "job_attempts": F.coalesce(F.size(attempts), F.lit(0)).cast("int"),
        "max_attempts": F.coalesce(F.try_variant_get(v, "$.retryStrategy.attempts", "int"),
                                   F.lit(1)),
        "exit_code": F.try_variant_get(v, "$.container.exitCode", "int"),
        "environment": F.try_variant_get(v, "$.container.environment", ENV_TYPE),
        "started_at": F.try_variant_get(v, "$.startedAt", "long"),
        "stopped_at": F.try_variant_get(v, "$.stoppedAt", "long"),
    }


def read_job_events(events: DataFrame) -> Split:
    """Events whose detail is a JSON object, with typed envelope and job fields.

    Rows whose detail is not a JSON object go to rejects (event_id, reason,
    raw detail). The parsed fields ride along in ``_d`` for downstream use.
    """
    v = jsonx.parse(F.col("detail"))
    parsed = events.select("*", v.alias("_v"))
    ok = jsonx.is_object(F.col("_v"))
    rejects = rows_where(parsed, ~ok).select(
        "event_id", F.when(F.col("_v").isNull(), F.lit("detail is not JSON"))
        .otherwise(F.lit("detail is not a JSON object")).alias("reason"),
        F.col("detail").alias("raw"))
    d = detail_fields(F.col("_v"))
    rows = rows_where(parsed, ok).select(
        "event_id", "detail_type", "source", iso_utc_seconds(F.col("time")).alias("event_time"),
        "received_at", d["job_id"].alias("job_id"), d["job_name"].alias("job_name"),
        d["job_queue"].alias("job_queue"), d["job_definition"].alias("job_definition"),
        d["status"].alias("status"), d["status_reason"].alias("status_reason"),
        F.col("detail").alias("job_info"),
        F.struct(*[c.alias(k) for k, c in d.items()]).alias("_d"))
    return Split(rows, rejects)


READ_COLUMNS = ["event_id", "detail_type", "source", "event_time", "received_at", "job_id",
                "job_name", "job_queue", "job_definition", "status", "status_reason", "job_info"]


EVENT_COLUMNS = ["event_id", "detail_type", "source", "time", "received_at", "detail"]


def first_arrival() -> Column:
    """Of several deliveries of an event the earliest, then the one with the smallest detail text."""
    return F.min_by(F.struct(*EVENT_COLUMNS), F.struct("received_at", "detail"))


def dedupe_job_events(events: DataFrame) -> DataFrame:
    """One row per event_id: earliest received_at, then smallest detail text.

    A single aggregation with map-side partial results, so many copies of one
    event never meet in one task.
    """
    return events.groupBy("event_id").agg(first_arrival().alias("_w")).select("_w.*")


def terminal_job_events(read: DataFrame, queue_arn: str = DEFAULT_QUEUE_ARN,
                        definition: str = DEFAULT_JOB_DEFINITION) -> DataFrame:
    """Finished jobs of one queue and job definition, as the event rule selects them."""
    return read.filter((F.col("source") == JOB_EVENT_SOURCE)
                       & (F.col("job_queue") == queue_arn)
                       & F.col("job_definition").contains(definition)
                       & F.col("status").isin(FINISHED_JOB_STATUSES))


def classify(exit_code: Column, status_reason: Column) -> Column:
    """SUCCESS for exit 0; a host loss without exit code is retryable; all else is not."""
    return (F.when(exit_code == 0, F.lit(SUCCESS))
            .when(exit_code.isNull() & F.coalesce(status_reason, F.lit("")).startswith(HOST_LOSS_PREFIX),
                  F.lit(FAILURE_RETRYABLE))
            .otherwise(F.lit(FAILURE_NONRETRYABLE)))


def job_facts(terminal: DataFrame) -> DataFrame:
    """Tries used and allowed, exit code, reason (empty when absent) and state."""
    d = F.col("_d")
    reason = F.coalesce(d["status_reason"], F.lit(""))
    return terminal.select(
        "*", d["job_attempts"].alias("job_attempts"), d["max_attempts"].alias("max_attempts"),
        d["exit_code"].alias("exit_code"), reason.alias("reason"),
        classify(d["exit_code"], reason).alias("state"))


def fact_columns() -> list[Column | str]:
    """Output columns of ``job_facts`` rows."""
    return ["event_id", "received_at", "job_id", "status", "job_attempts", "max_attempts",
            "exit_code", F.col("reason").alias("status_reason"), "job_info"]


def _last_value(env: Column, name: str) -> Column:
    return F.try_element_at(F.filter(env, lambda e: e["name"] == name), F.lit(-1))["value"]


def job_work_items(rows: DataFrame, with_debug: bool = False) -> Split:
    """Work item from each job's container environment; the last repeated name wins.

    ``debug_bucket`` is NULL unless ``with_debug``. Rows without the
    environment, a name, or a readable attempt go to rejects.
    """
    env = F.col("_d.environment")
    gid, sid, raw_attempt = (_last_value(env, "GRANULE_ID"), _last_value(env, "SOURCE_GRANULE_ID"),
                             _last_value(env, "ATTEMPT"))
    attempt = F.trim(raw_attempt).try_cast("int")
    debug = _last_value(env, "DEBUG_BUCKET") if with_debug else F.lit(None).cast("string")
    reason = (F.when(env.isNull(), F.lit("no container environment"))
              .when(gid.isNull(), F.lit("no GRANULE_ID"))
              .when(sid.isNull(), F.lit("no SOURCE_GRANULE_ID"))
              .when(raw_attempt.isNull(), F.lit("no ATTEMPT"))
              .when(attempt.isNull(), F.lit("ATTEMPT is not an integer")))
    items = rows.select("*", gid.alias("granule_id"), sid.alias("source_granule_id"),
                        attempt.alias("attempt"), debug.alias("debug_bucket"),
                        reason.alias("_reason"))
    ok = rows_where(items, F.col("_reason").isNull()).drop("_reason")
    rejects = rows_where(items, F.col("_reason").isNotNull()).select(
        "event_id", F.col("_reason").alias("reason"), F.col("job_info").alias("raw"))
    return Split(ok, rejects)


WORK_ITEM_COLUMNS = ["event_id", "received_at", "granule_id", "source_granule_id", "attempt",
                     "debug_bucket"]


def work_item_body(granule_id: Column, source_granule_id: Column, attempt: Column,
                   debug_bucket: Column) -> Column:
    """JSON work item with nulls kept."""
    return F.to_json(F.struct(granule_id.alias("granule_id"),
                              source_granule_id.alias("source_granule_id"),
                              attempt.alias("attempt"), debug_bucket.alias("debug_bucket")),
                     {"ignoreNullFields": "false"})


def destination(state: Column, job_attempts: Column, max_attempts: Column) -> Column:
    """retry for a retryable failure on its last try, dead_letter for a
    non-retryable one, NULL otherwise (more tries than allowed routes nowhere)."""
    return (F.when((state == FAILURE_RETRYABLE) & (job_attempts == max_attempts), F.lit(RETRY))
            .when(state == FAILURE_NONRETRYABLE, F.lit(DEAD_LETTER)))


def routed(items: DataFrame) -> DataFrame:
    """Work items of classified jobs with their destination and failure type."""
    dest = destination(F.col("state"), F.col("job_attempts"), F.col("max_attempts"))
    return items.select("*", dest.alias("destination")).withColumn(
        "failure_type", F.when(F.col("destination") == RETRY, F.lit(RETRYABLE))
        .when(F.col("destination") == DEAD_LETTER, F.lit(NONRETRYABLE)))


def route_failures(items: DataFrame) -> DataFrame:
    """Messages for the retry and dead-letter queues, attempt unchanged."""
    r = items if "destination" in items.columns else routed(items)
    r = r.filter(F.col("destination").isNotNull())
    return r.select("event_id", "received_at", "destination", "failure_type", "granule_id",
                    "source_granule_id", "attempt",
                    work_item_body(F.col("granule_id"), F.col("source_granule_id"),
                                   F.col("attempt"), F.col("debug_bucket")).alias("body"))


def failures_by_day(facts: DataFrame) -> DataFrame:
    """Finished-job outcomes per day of event time, state and exit code."""
    return facts.groupBy(F.to_date("event_time").alias("day"), "state", "exit_code").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("job_id").alias("jobs"))


def job_duration_percentiles(read: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and mean, approximate median and 95th percentile of run time
    per outcome and queue. ``percentile_approx`` keeps a mergeable sketch per
    group, with rank error at most 1/accuracy of the group."""
    d = F.col("_d")
    rows = read.filter(F.col("status").isin(FINISHED_JOB_STATUSES)
                       & d["started_at"].isNotNull() & d["stopped_at"].isNotNull())
    rows = rows.select(
        "job_queue",
        classify(d["exit_code"], F.coalesce(d["status_reason"], F.lit(""))).alias("state"),
        ((d["stopped_at"].cast("double") - d["started_at"].cast("double")) / F.lit(1000.0)).alias("duration"))
    q = F.percentile_approx("duration", [0.5, 0.95], accuracy)
    agg = rows.groupBy("state", "job_queue").agg(
        F.count(F.lit(1)).alias("jobs"), F.avg("duration").alias("mean_seconds"), q.alias("_q"))
    return agg.select("state", "job_queue", "jobs", "mean_seconds",
                      F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"))


def compute_usage_by_day(read: DataFrame) -> DataFrame:
    """vCPU hours of finished jobs' tries per day and queue, and the part lost to failed ones.

    A job counts once, by its latest event. A try counts on the UTC day it started if both its
    times are known and in order; it is lost unless its own container exited with 0. A job
    without a positive number of vCPUs counts as one.
    """
    finished = read.filter((F.col("source") == JOB_EVENT_SOURCE) & F.col("job_id").isNotNull()
                           & F.col("status").isin(FINISHED_JOB_STATUSES))
    last = finished.groupBy("job_id").agg(F.max_by(
        F.struct("job_queue", "job_info"), F.struct("received_at", "event_id", "job_info")).alias("_l"))
    v = last.select("_l.job_queue", jsonx.parse(F.col("_l.job_info")).alias("_v"))
    given = F.when(~jsonx.kind(F.col("_v"), "$.container.vcpus").isin("STRING", "BOOLEAN"),
                   F.try_variant_get("_v", "$.container.vcpus", "double"))
    tries = v.select("job_queue", F.when(given > 0, given).otherwise(1.0).alias("vcpus"),
                     F.explode(F.try_variant_get("_v", "$.attempts", "array<variant>")).alias("_t"))
    start, stop, code = (jsonx.whole(F.col("_t"), path) for path in ("$.startedAt", "$.stoppedAt", "$.container.exitCode"))
    tries = tries.select("job_queue", "vcpus", start.alias("start"), stop.alias("stop"), code.alias("code")).filter("stop >= start")
    millis = (F.col("stop").cast("double") - F.col("start").cast("double")) * F.col("vcpus")  # whole numbers add up to the same sum in any order
    day = F.date_from_unix_date(F.floor(F.col("start") / 86_400_000).try_cast("int"))
    return tries.groupBy(day.alias("day"), "job_queue").agg(
        F.count(F.lit(1)).alias("tries"), (F.sum(millis) / 3_600_000).alias("vcpu_hours"),
        (F.sum(F.when(F.col("code") == 0, 0.0).otherwise(millis)) / 3_600_000).alias("lost_vcpu_hours"))


def event_lag_by_day(events: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Landing delay of job change events per day of event time."""
    t = iso_utc_seconds(F.col("time"))
    rows = events.select(t.alias("event_time"), "received_at").filter(F.col("event_time").isNotNull())
    lag = seconds_between(F.col("event_time"), F.col("received_at"))
    return rows.withColumn("lag", lag).groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") > late_seconds).alias("late_events"),
        F.max("lag").alias("max_lag_seconds"))


def job_details_of(job_info: Column) -> dict[str, Column]:
    """Facts of a stored job detail; ``present`` is false for NULL, non-object
    or empty-object details."""
    v = jsonx.parse(job_info)
    present = F.coalesce(F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0, F.lit(False))
    d = detail_fields(v)
    return {"present": present, **d}
