"""The monitor job and job-event reports.

``monitor_jobs`` turns finished-job events into ledger writes (every outcome,
with its job detail) and routes final retryable failures to the retry queue
and non-retryable ones to the dead-letter queue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenetrack.constants import DEFAULT_JOB_DEFINITION, DEFAULT_QUEUE_ARN, JOB_EVENT_SOURCE
from scenetrack.functions.ordered import global_rank
from scenetrack.operators import jobs
from scenetrack.operators import ledger as lg
from scenetrack.operators import retry
from scenetrack.plans.ledger import LOOKUP_ATTEMPTS_SQL
from scenetrack.plans.outputs import write_partitioned, write_sides
from scenetrack.session import new_run_dir
from scenetrack.sources.tables import read_table

MONITOR_COLUMNS = ["event_id", "received_at", "granule_id", "source_granule_id", "attempt",
                   "state", "job_info", "destination"]


@dataclass
class MonitorRun:
    outcomes: DataFrame
    writes: DataFrame
    routes: DataFrame
    rejects: DataFrame


def batch_events(events: DataFrame) -> DataFrame:
    """Events of the job service only: a raw-column filter that reaches the
    Parquet scan, so other events are never decoded."""
    return events.filter(F.col("source") == JOB_EVENT_SOURCE)


def classified_items(events: DataFrame, queue_arn: str = DEFAULT_QUEUE_ARN,
                     definition: str = DEFAULT_JOB_DEFINITION,
                     with_debug: bool = False) -> tuple[DataFrame, DataFrame]:
    """Finished jobs with facts, state, work item and destination; and rejects."""
    read = jobs.read_job_events(batch_events(events))
    facts = jobs.job_facts(jobs.terminal_job_events(read.rows, queue_arn, definition))
    items = jobs.job_work_items(facts, with_debug)
    return jobs.routed(items.rows), read.rejects.unionByName(items.rejects)


def monitor_jobs(events: DataFrame, queue_arn: str = DEFAULT_QUEUE_ARN,
                 definition: str = DEFAULT_JOB_DEFINITION, seq_base: int = 0) -> MonitorRun:
    """Outcomes, ledger writes (seq in order of received_at, event_id, job_info), routes, rejects."""
    items, rejects = classified_items(events, queue_arn, definition)
    # Outcomes, writes and routes all derive from the decoded items: decode once.
    items = items.drop("_d").checkpoint(eager=True)
    outcomes = items.select(*MONITOR_COLUMNS)
    ranked = global_rank(outcomes, [F.col("received_at"), F.col("event_id"), F.col("job_info")], name="_n")
    writes = ranked.select(
        (F.lit(seq_base) + F.col("_n")).alias("seq"), "granule_id", "source_granule_id",
        "attempt", "state", "job_info", F.col("received_at").alias("written_at"),
        F.lit("monitor").alias("writer"))
    return MonitorRun(outcomes, writes, jobs.route_failures(items), rejects)


def write_run(run: MonitorRun, path: str) -> None:
    run.writes.write.mode("overwrite").parquet(f"{path}/ledger_writes")
    run.routes.write.mode("overwrite").partitionBy("destination").parquet(f"{path}/routes")
    run.rejects.write.mode("overwrite").parquet(f"{path}/rejects")
    run.outcomes.write.mode("overwrite").parquet(f"{path}/outcomes")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_events")


def _terminal_facts(spark: SparkSession, root: str) -> DataFrame:
    read = jobs.read_job_events(batch_events(_events(spark, root))).rows
    return jobs.job_facts(jobs.terminal_job_events(read))


def read_job_events(spark: SparkSession, root: str) -> DataFrame:
    """Job events with typed envelope and job fields."""
    read = jobs.read_job_events(_events(spark, root))
    write_sides(spark, "read_job_events", {"rejects": read.rejects})
    return read.rows.select(*jobs.READ_COLUMNS)


def dedupe_job_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event identifier."""
    return jobs.dedupe_job_events(_events(spark, root))


def terminal_job_events(spark: SparkSession, root: str) -> DataFrame:
    """Finished jobs of the processing queue and definition."""
    read = jobs.read_job_events(batch_events(_events(spark, root))).rows
    return jobs.terminal_job_events(read).select("event_id", "received_at", "job_id", "status",
                                                 "job_info")


def job_facts(spark: SparkSession, root: str) -> DataFrame:
    """Tries, exit code and reason of each finished job."""
    return _terminal_facts(spark, root).select(*jobs.fact_columns())


def classify_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each finished job."""
    return _terminal_facts(spark, root).select(
        "event_id", "received_at", "job_id", "exit_code",
        F.col("reason").alias("status_reason"), "state")


def job_work_items(spark: SparkSession, root: str) -> DataFrame:
    """Work items recovered from job environments; jobs without one go to rejects."""
    items = jobs.job_work_items(_terminal_facts(spark, root))
    write_sides(spark, "job_work_items", {"rejects": items.rejects})
    return items.rows.select(*jobs.WORK_ITEM_COLUMNS)


def job_work_items_with_debug(spark: SparkSession, root: str) -> DataFrame:
    """Work items carrying the debug bucket too; jobs without one go to rejects."""
    items = jobs.job_work_items(_terminal_facts(spark, root), with_debug=True)
    write_sides(spark, "job_work_items_with_debug", {"rejects": items.rejects})
    return items.rows.select(*jobs.WORK_ITEM_COLUMNS)


def route_failures(spark: SparkSession, root: str) -> DataFrame:
    """Retry and dead-letter messages of failed jobs, written partitioned by destination."""
    items, _ = classified_items(_events(spark, root))
    return write_partitioned(spark, "routes", jobs.route_failures(items), "destination")


def monitor_jobs_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole monitor job; writes, routes and rejects go to a new run folder."""
    base = read_table(spark, root, "ledger_writes").select(F.max("seq")).first()[0] or 0
    run = monitor_jobs(_events(spark, root), seq_base=int(base))
    out = new_run_dir(spark, "monitor")
    write_run(run, out)
    return spark.read.parquet(f"{out}/outcomes")


def failures_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes per day, state and exit code."""
    return jobs.failures_by_day(_terminal_facts(spark, root))


def job_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Run-time quantiles per outcome and queue."""
    return jobs.job_duration_percentiles(jobs.read_job_events(_events(spark, root)).rows)


def compute_usage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """vCPU hours per day and queue, and the part lost to failed tries."""
    return jobs.compute_usage_by_day(jobs.read_job_events(batch_events(_events(spark, root))).rows)


def event_lag_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Landing delay of events per day."""
    return jobs.event_lag_by_day(_events(spark, root))


def lookup_job_details(spark: SparkSession, root: str) -> DataFrame:
    """Job details stored with each point lookup's winning ledger record."""
    requests = read_table(spark, root, "lookup_requests")
    writes = lg.writes_of(read_table(spark, root, "ledger_writes"), requests)
    found = lg.lookup_attempts(requests, lg.fold_ledger(writes))
    d = jobs.job_details_of(F.col("job_info"))
    outcome = (F.when(~F.col("found"), F.lit("not_found"))
               .when(~d["present"], F.lit("no_detail")).otherwise(F.lit("detail")))
    has = outcome == "detail"
    return found.select(
        "request_id", outcome.alias("outcome"),
        F.when(has, d["job_id"]).alias("job_id"),
        F.when(has, d["job_attempts"]).alias("job_attempts"),
        F.when(has, d["max_attempts"]).alias("max_attempts"),
        F.when(has, d["exit_code"]).alias("exit_code"),
        F.when(has, F.coalesce(d["status_reason"], F.lit(""))).alias("status_reason"))


def route_delivery_check(spark: SparkSession, root: str) -> DataFrame:
    """Routed failures against the messages that reached each queue."""
    items, _ = classified_items(_events(spark, root))
    key = ["destination", "granule_id", "source_granule_id", "attempt"]
    sent = (items.filter(F.col("destination").isNotNull()).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("routed")))
    decoded = retry.decode_work_items(read_table(spark, root, "retry_messages")).rows
    got = (decoded.groupBy(F.col("queue").alias("destination"), "granule_id", "source_granule_id",
                           "attempt").agg(F.count(F.lit(1)).alias("delivered")))
    joined = sent.join(got, key, "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(0)).cast("long")
    return joined.select(*key, "routed", delivered.alias("delivered"),
                         (delivered == 0).alias("missing"))


# The same results as plain SQL over the raw tables, for tests.

READ_JOB_EVENTS_SQL = """
WITH e AS (
  SELECT *, CASE WHEN json_valid(detail) THEN json_type(detail) END AS t FROM job_events
)
SELECT event_id, detail_type, source,
  CAST(try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS event_time, received_at,
  json_extract_string(detail, '$.jobId') AS job_id,
  json_extract_string(detail, '$.jobName') AS job_name,
  json_extract_string(detail, '$.jobQueue') AS job_queue,
  json_extract_string(detail, '$.jobDefinition') AS job_definition,
  json_extract_string(detail, '$.status') AS status,
  json_extract_string(detail, '$.statusReason') AS status_reason,
  detail AS job_info
FROM e WHERE t = 'OBJECT'
"""

TERMINAL_JOB_EVENTS_SQL = f"""
SELECT * FROM ({READ_JOB_EVENTS_SQL})
WHERE source = 'aws.batch'
  AND job_queue = 'arn:aws:batch:xx-north-1:123456789012:job-queue/scene-mask-queue'
  AND strpos(job_definition, 'SceneMaskJobDef') > 0
  AND status IN ('FAILED', 'SUCCEEDED')
"""

JOB_FACTS_SQL = f"""
WITH t AS ({TERMINAL_JOB_EVENTS_SQL})
SELECT event_id, received_at, job_id, status,
  CAST(coalesce(json_array_length(job_info, '$.attempts'), 0) AS INTEGER) AS job_attempts,
  coalesce(TRY_CAST(json_extract_string(job_info, '$.retryStrategy.attempts') AS INTEGER), 1)
    AS max_attempts,
  TRY_CAST(json_extract_string(job_info, '$.container.exitCode') AS INTEGER) AS exit_code,
  coalesce(status_reason, '') AS status_reason, job_info
FROM t
"""

CLASSIFY_JOBS_SQL = f"""
SELECT event_id, received_at, job_id, exit_code, status_reason,
  CASE WHEN exit_code = 0 THEN 'SUCCESS'
       WHEN exit_code IS NULL AND starts_with(status_reason, 'Host EC2') THEN 'FAILURE_RETRYABLE'
       ELSE 'FAILURE_NONRETRYABLE' END AS state,
  job_attempts, max_attempts, job_info
FROM ({JOB_FACTS_SQL})
"""

_ENV = ("from_json(json_extract(job_info, '$.container.environment'), "
        "'[{\"name\": \"VARCHAR\", \"value\": \"VARCHAR\"}]')")


def _env_value(name: str) -> str:
    return f"list_filter({_ENV}, lambda e: e.name = '{name}')[-1].value"


WORK_ITEMS_SQL = f"""
WITH c AS ({CLASSIFY_JOBS_SQL}),
w AS (
  SELECT *, {_env_value('GRANULE_ID')} AS granule_id,
         {_env_value('SOURCE_GRANULE_ID')} AS source_granule_id,
         TRY_CAST(trim({_env_value('ATTEMPT')}) AS INTEGER) AS attempt,
         {_env_value('DEBUG_BUCKET')} AS debug_value
  FROM c
)
SELECT * FROM w
WHERE granule_id IS NOT NULL AND source_granule_id IS NOT NULL AND attempt IS NOT NULL
"""

JOB_WORK_ITEMS_SQL = f"""
SELECT event_id, received_at, granule_id, source_granule_id, attempt,
       CAST(NULL AS VARCHAR) AS debug_bucket
FROM ({WORK_ITEMS_SQL})
"""

JOB_WORK_ITEMS_WITH_DEBUG_SQL = f"""
SELECT event_id, received_at, granule_id, source_granule_id, attempt, debug_value AS debug_bucket
FROM ({WORK_ITEMS_SQL})
"""

MONITOR_JOBS_SQL = f"""
SELECT event_id, received_at, granule_id, source_granule_id, attempt, state, job_info,
  CASE WHEN state = 'FAILURE_RETRYABLE' AND job_attempts = max_attempts THEN 'retry'
       WHEN state = 'FAILURE_NONRETRYABLE' THEN 'dead_letter' END AS destination
FROM ({WORK_ITEMS_SQL})
"""

ROUTE_FAILURES_SQL = f"""
SELECT event_id, received_at, destination,
  CASE destination WHEN 'retry' THEN 'RETRYABLE' ELSE 'NONRETRYABLE' END AS failure_type,
  granule_id, source_granule_id, attempt,
  json_object('granule_id', granule_id, 'source_granule_id', source_granule_id,
              'attempt', attempt, 'debug_bucket', NULL) AS body
FROM ({MONITOR_JOBS_SQL}) WHERE destination IS NOT NULL
"""

FAILURES_BY_DAY_SQL = f"""
WITH c AS ({CLASSIFY_JOBS_SQL}), r AS ({READ_JOB_EVENTS_SQL})
SELECT CAST(r.event_time AS DATE) AS day, c.state, c.exit_code, count(*) AS events,
       count(DISTINCT c.job_id) AS jobs
FROM c JOIN (SELECT DISTINCT event_id, received_at, job_info, event_time FROM r) r
  ON r.event_id = c.event_id AND r.received_at = c.received_at AND r.job_info = c.job_info
GROUP BY ALL
"""

EVENT_LAG_BY_DAY_SQL = """
WITH e AS (
  SELECT CAST(try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS t, received_at
  FROM job_events
),
l AS (
  SELECT t, CAST(floor((epoch_us(received_at) - epoch_us(t)) / 1e6) AS BIGINT) AS lag
  FROM e WHERE t IS NOT NULL
)
SELECT CAST(t AS DATE) AS day, count(*) AS events, count(*) FILTER (WHERE lag > 3600) AS late_events,
       max(lag) AS max_lag_seconds
FROM l GROUP BY ALL
"""

DEDUPE_JOB_EVENTS_SQL = """
SELECT event_id,
  arg_min(detail_type, (received_at, detail)) AS detail_type,
  arg_min(source, (received_at, detail)) AS source,
  arg_min(time, (received_at, detail)) AS time,
  min(received_at) AS received_at,
  arg_min(detail, (received_at, detail)) AS detail
FROM job_events GROUP BY event_id
"""


COMPUTE_USAGE_BY_DAY_SQL = """
WITH last AS (
  SELECT json_extract_string(detail, '$.jobQueue') AS job_queue, detail::JSON AS d
  FROM job_events
  WHERE source = 'aws.batch' AND json_valid(detail)
    AND json_extract_string(detail, '$.status') IN ('FAILED', 'SUCCEEDED')
    AND json_extract_string(detail, '$.jobId') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(detail, '$.jobId')
                             ORDER BY received_at DESC, event_id DESC, detail DESC) = 1
), tries AS (
  SELECT job_queue, coalesce(CASE WHEN try_cast(d->>'$.container.vcpus' AS DOUBLE) > 0
                                  THEN try_cast(d->>'$.container.vcpus' AS DOUBLE) END, 1) AS vcpus,
         unnest(CAST(d->'$.attempts' AS JSON[])) AS t
  FROM last WHERE json_type(d, '$.attempts') = 'ARRAY'
), timed AS (
  SELECT job_queue, vcpus, try_cast(t->>'$.startedAt' AS BIGINT) AS a, try_cast(t->>'$.stoppedAt' AS BIGINT) AS b,
         coalesce(t->>'$.container.exitCode' = '0', false) AS good
  FROM tries
)
SELECT CAST(make_timestamp(a * 1000) AS DATE) AS day, job_queue, count(*) AS tries,
       sum((b - a) * vcpus) / 3600000 AS vcpu_hours,
       sum(CASE WHEN good THEN 0 ELSE (b - a) * vcpus END) / 3600000 AS lost_vcpu_hours
FROM timed WHERE b >= a GROUP BY ALL
"""

LOOKUP_JOB_DETAILS_SQL = f"""
WITH d AS (
  SELECT request_id, found,
    CASE WHEN json_valid(job_info) AND json_type(job_info) = 'OBJECT' AND len(json_keys(job_info)) > 0 THEN job_info END AS j
  FROM ({LOOKUP_ATTEMPTS_SQL})
)
SELECT request_id, CASE WHEN NOT found THEN 'not_found' WHEN j IS NULL THEN 'no_detail' ELSE 'detail' END AS outcome,
  json_extract_string(j, '$.jobId') AS job_id,
  CASE WHEN j IS NOT NULL THEN coalesce(json_array_length(j, '$.attempts'), 0) END AS job_attempts,
  CASE WHEN j IS NOT NULL THEN coalesce(TRY_CAST(json_extract_string(j, '$.retryStrategy.attempts') AS INT), 1) END AS max_attempts,
  TRY_CAST(json_extract_string(j, '$.container.exitCode') AS INT) AS exit_code,
  CASE WHEN j IS NOT NULL THEN coalesce(json_extract_string(j, '$.statusReason'), '') END AS status_reason
FROM d
"""
