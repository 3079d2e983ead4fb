"""The ingest job: notifications to submissions and ledger writes.

``plan_ingest`` decides every arrival: ``submitted`` (auxiliary data present
and within the queue's free capacity, in arrival order), ``deferred`` (ready
but beyond capacity; nothing is recorded, as the notification will be seen
again) or ``awaiting`` (no auxiliary data yet). Submitted arrivals get a job
request and a SUBMITTED ledger write, awaiting ones an AWAITING write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenetrack.constants import (AWAITING, DEFAULT_JOB_DEFINITION, DEFAULT_OUTPUT_BUCKET,
                                  DEFAULT_QUEUE, DEFAULT_THRESHOLD, SUBMITTED)
from scenetrack.functions.ids import job_name
from scenetrack.functions.ordered import global_rank
from scenetrack.operators import admission, ingest, readiness
from scenetrack.plans.ledger import granule_date_sql
from scenetrack.plans.outputs import write_sides
from scenetrack.session import new_run_dir
from scenetrack.sources.tables import read_table

DECISION_COLUMNS = ["batch_id", "position", "record_index", "granule_id", "source_granule_id",
                    "decision", "job_name"]


@dataclass
class IngestPlan:
    decisions: DataFrame
    submissions: DataFrame
    writes: DataFrame
    deferred: DataFrame
    rejects: DataFrame
    failed_batches: DataFrame | None = None


def _messages(spark: SparkSession, root: str, first_only: bool = False) -> DataFrame:
    return ingest.queue_messages(read_table(spark, root, "queue_batches"), first_only)


def scenes_of(messages: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Scene catalog rows and all rejects (undecodable messages, bad names)."""
    arrivals = ingest.object_arrivals(messages, materialize)
    scenes = ingest.catalog_scenes(arrivals.rows)
    return scenes.rows, arrivals.rejects.unionByName(scenes.rejects)


def decide(scenes: DataFrame, aux: DataFrame, free: int) -> DataFrame:
    """Decision per scene row given ``free`` queue slots."""
    flagged = readiness.with_readiness(scenes, aux)
    ranked = admission.admit_first(flagged.filter("ready"), ingest.ARRIVAL_ORDER, free)
    out = ranked.unionByName(flagged.filter("NOT ready").withColumn("admitted", F.lit(False)))
    decision = (F.when(~F.col("ready"), F.lit("awaiting"))
                .when(F.col("admitted"), F.lit("submitted")).otherwise(F.lit("deferred")))
    return out.withColumn("decision", decision).withColumn(
        "job_name", F.when(F.col("decision") == "submitted", job_name("granule_id", "attempt")))


def plan_ingest(messages: DataFrame, aux: DataFrame, queues: DataFrame, jobs: DataFrame,
                queue: str = DEFAULT_QUEUE, threshold: int = DEFAULT_THRESHOLD,
                definition: str = DEFAULT_JOB_DEFINITION,
                output_bucket: str = DEFAULT_OUTPUT_BUCKET, seq_base: int = 0,
                strict: bool = False, fail_fast: bool = False) -> IngestPlan:
    """Decide every notified scene; see the module docstring.

    Ledger writes get seq ``seq_base + 1, 2, ...`` in arrival order. In
    ``strict`` mode a batch containing any reject fails as a whole: none of
    its arrivals are decided and it is listed in ``failed_batches``. With
    ``fail_fast`` any reject raises ``ValueError`` before anything is decided,
    as a single-invocation consumer would.
    """
    # Every output derives from the decoded messages: decode them once.
    scenes, rejects = scenes_of(messages, materialize=True)
    if fail_fast:
        first = rejects.orderBy("batch_id", "position", "record_index").first()
        if first is not None:
            raise ValueError(f"batch {first.batch_id} message {first.position}: {first.reason}")
    scenes = scenes.checkpoint(eager=True)
    failed = None
    if strict:
        failed = rejects.groupBy("batch_id").agg(
            F.min_by("reason", F.struct("position", "record_index")).alias("reason"))
        scenes = scenes.join(failed.select("batch_id"), "batch_id", "left_anti")
    free = readiness.free_slots(queues, jobs, queue, threshold)
    decided = decide(scenes, aux, free).checkpoint(eager=True)
    plan = plan_from_decisions(decided, rejects, queue, definition, output_bucket, seq_base)
    plan.failed_batches = failed
    return plan


def plan_from_decisions(decided: DataFrame, rejects: DataFrame, queue: str, definition: str,
                        output_bucket: str, seq_base: int) -> IngestPlan:
    """Job requests, ledger writes and deferred rows of decided scenes."""
    decisions = decided.select(*DECISION_COLUMNS)
    submitted = decided.filter(F.col("decision") == "submitted")
    submissions = admission.submission_manifest(
        submitted, queue, definition, output_bucket,
        keep=["batch_id", "position", "record_index", "granule_id", "source_granule_id",
              "attempt"])
    recorded = decided.filter(F.col("decision").isin("submitted", "awaiting"))
    ranked = global_rank(recorded.select(*ingest.ARRIVAL_ORDER, "granule_id", "source_granule_id",
                                         "attempt", "decision"),
                         [F.col(c) for c in ingest.ARRIVAL_ORDER], name="_n")
    writes = ranked.select(
        (F.lit(seq_base) + F.col("_n")).alias("seq"), "granule_id", "source_granule_id",
        F.col("attempt").cast("int").alias("attempt"),
        F.when(F.col("decision") == "submitted", F.lit(SUBMITTED)).otherwise(F.lit(AWAITING))
        .alias("state"),
        F.lit(None).cast("string").alias("job_info"),
        F.col("received_at").alias("written_at"), F.lit("ingest").alias("writer"))
    deferred = decided.filter(F.col("decision") == "deferred").select(
        "batch_id", "position", "record_index", "granule_id", "source_granule_id", "received_at")
    return IngestPlan(decisions, submissions, writes, deferred, rejects)


def write_plan(plan: IngestPlan, path: str) -> None:
    """Write every output of an ingest run below ``path``."""
    plan.submissions.write.mode("overwrite").parquet(f"{path}/submissions")
    plan.writes.write.mode("overwrite").parquet(f"{path}/ledger_writes")
    plan.deferred.write.mode("overwrite").parquet(f"{path}/deferred")
    plan.rejects.write.mode("overwrite").parquet(f"{path}/rejects")
    if plan.failed_batches is not None:
        plan.failed_batches.write.mode("overwrite").parquet(f"{path}/failed_batches")
    plan.decisions.write.mode("overwrite").parquet(f"{path}/decisions")


def _log_max_seq(spark: SparkSession, root: str) -> int:
    row = read_table(spark, root, "ledger_writes").select(F.max("seq")).first()
    return int(row[0] or 0)


def _run(spark: SparkSession, root: str, first_only: bool = False,
         strict: bool = False) -> DataFrame:
    plan = plan_ingest(_messages(spark, root, first_only), read_table(spark, root, "aux_objects"),
                       read_table(spark, root, "job_queues"), read_table(spark, root, "active_jobs"),
                       seq_base=_log_max_seq(spark, root), strict=strict)
    out = new_run_dir(spark, "ingest")
    write_plan(plan, out)
    return spark.read.parquet(f"{out}/decisions")


# Entry points reading the tables of ``root``.

def queue_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered message with its batch and position."""
    return _messages(spark, root)


def queue_messages_first_only(spark: SparkSession, root: str) -> DataFrame:
    """Only the first message of each delivered batch."""
    return _messages(spark, root, first_only=True)


def object_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Created objects named by the notifications; undecodable messages go to rejects."""
    out = ingest.object_arrivals(_messages(spark, root), materialize=True)
    write_sides(spark, "object_arrivals", {"rejects": out.rejects})
    return out.rows


def catalog_scenes(spark: SparkSession, root: str) -> DataFrame:
    """The scene catalog of all arrivals; bad messages and names go to rejects."""
    scenes, rejects = scenes_of(_messages(spark, root), materialize=True)
    write_sides(spark, "catalog_scenes", {"rejects": rejects})
    return scenes.select(*ingest.SCENE_COLUMNS)


def catalog_granules(spark: SparkSession, root: str) -> DataFrame:
    """Validated granule IDs of the write log and the point lookups."""
    ids = read_table(spark, root, "ledger_writes").select("granule_id").unionByName(
        read_table(spark, root, "lookup_requests").select("granule_id"))
    return ingest.catalog_granules(ids)


def aux_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Readiness of every catalogued granule."""
    scenes = scenes_of(_messages(spark, root))[0]
    return readiness.aux_readiness(scenes, read_table(spark, root, "aux_objects"))


def aux_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Usable and misfiled auxiliary files per day."""
    return readiness.aux_coverage(read_table(spark, root, "aux_objects"))


def queue_capacity(spark: SparkSession, root: str,
                   threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Active jobs per queue against the threshold."""
    return readiness.queue_capacity(read_table(spark, root, "job_queues"),
                                    read_table(spark, root, "active_jobs"), threshold)


def queue_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per queue and status."""
    return readiness.queue_status_counts(read_table(spark, root, "active_jobs"),
                                         read_table(spark, root, "job_queues"))


def admit_ready(spark: SparkSession, root: str, queue: str = DEFAULT_QUEUE,
                threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Ready arrivals admitted in arrival order up to the free capacity."""
    scenes = scenes_of(_messages(spark, root))[0]
    free = readiness.free_slots(read_table(spark, root, "job_queues"),
                                read_table(spark, root, "active_jobs"), queue, threshold)
    ready = readiness.with_readiness(scenes, read_table(spark, root, "aux_objects")).filter("ready")
    admitted = admission.admit_first(ready, ingest.ARRIVAL_ORDER, free)
    return admitted.select("batch_id", "position", "record_index", "granule_id",
                           "source_granule_id", "admitted")


def submission_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A job request for every catalogued scene."""
    scenes = scenes_of(_messages(spark, root))[0]
    return admission.submission_manifest(
        scenes, DEFAULT_QUEUE, DEFAULT_JOB_DEFINITION, DEFAULT_OUTPUT_BUCKET,
        keep=["batch_id", "position", "record_index"])


def duplicate_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Scenes notified more than once."""
    return ingest.duplicate_notifications(scenes_of(_messages(spark, root))[0])


def ingest_readiness_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals, granules and ready granules per acquisition date."""
    scenes = scenes_of(_messages(spark, root))[0]
    return readiness.with_readiness(scenes, read_table(spark, root, "aux_objects")).groupBy("acquisition_date").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_distinct("granule_id").alias("granules"),
        F.count_distinct(F.when(F.col("ready"), F.col("granule_id"))).alias("ready_granules"))


def plan_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole ingest over every message; side outputs written to a new run folder."""
    return _run(spark, root)


def plan_ingest_first_only(spark: SparkSession, root: str) -> DataFrame:
    """Ingest handling only the first message of each batch."""
    return _run(spark, root, first_only=True)


def strict_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest where a batch with any bad message or name fails as a whole."""
    return _run(spark, root, strict=True)


# The same results as plain SQL over the raw tables, for tests.

QUEUE_MESSAGES_SQL = """
SELECT batch_id, CAST(i - 1 AS INTEGER) AS position, records[i].messageId AS message_id,
       records[i].body AS body, received_at
FROM queue_batches, range(1, CAST(coalesce(len(records), 0) + 1 AS BIGINT)) t(i)
"""

QUEUE_MESSAGES_FIRST_ONLY_SQL = """
SELECT batch_id, 0 AS position, records[1].messageId AS message_id, records[1].body AS body,
       received_at
FROM queue_batches WHERE len(records) > 0
"""

# Messages whose body and Message decode, exploded into created-object records.
OBJECT_ARRIVALS_SQL = f"""
WITH m AS ({QUEUE_MESSAGES_SQL}),
b AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type FROM m
),
c AS (
  SELECT *, CASE WHEN body_type = 'OBJECT' AND json_type(body, '$.Message') = 'VARCHAR'
                 THEN json_extract_string(body, '$.Message') END AS msg
  FROM b
),
d AS (
  SELECT *, CASE WHEN json_valid(msg) THEN json_type(msg) END AS msg_type FROM c
),
ok AS (
  SELECT * FROM d
  WHERE msg_type = 'OBJECT'
    AND coalesce(CASE WHEN msg_type = 'OBJECT' THEN json_type(msg, '$.Records') END, 'NULL')
        IN ('ARRAY', 'NULL')
),
r AS (
  SELECT ok.*, CAST(i AS INTEGER) AS record_index,
         json_extract(msg, '$.Records[' || i || ']') AS rec
  FROM ok, range(0, CAST(coalesce(json_array_length(msg, '$.Records'), 0) AS BIGINT)) t(i)
)
SELECT batch_id, position, record_index, message_id,
       json_extract_string(rec, '$.eventName') AS event_name,
       json_extract_string(rec, '$.s3.bucket.name') AS bucket,
       json_extract_string(rec, '$.s3.object.key') AS object_key, received_at
FROM r
WHERE (json_extract_string(rec, '$.eventName') IS NULL
       OR starts_with(json_extract_string(rec, '$.eventName'), 'ObjectCreated:'))
  AND json_type(rec) = 'OBJECT'
  AND json_extract_string(rec, '$.s3.bucket.name') IS NOT NULL
  AND json_extract_string(rec, '$.s3.object.key') IS NOT NULL
"""

# Scene catalog: name without its last extension, tokens 2 and 5.
CATALOG_SCENES_SQL = f"""
WITH a AS ({OBJECT_ARRIVALS_SQL}),
n AS (
  SELECT batch_id, position, record_index, message_id, received_at,
    regexp_replace(regexp_extract(object_key, '[^/]*$'), '^(\\.*[^.].*)\\.[^.]*$', '\\1') AS sid
  FROM a
),
t AS (
  SELECT *, string_split(sid, '_') AS tok FROM n
),
d AS (
  SELECT *, tok[3] AS t2,
    CASE WHEN len(tok) >= 6 AND regexp_matches(tok[3], '^[0-9]{{8}}T[0-9]{{6}}')
         THEN CAST(try_strptime(substr(tok[3], 1, 8), '%Y%m%d') AS DATE) END AS day
  FROM t
),
g AS (
  SELECT *, 'HLS.S30.' || tok[6] || '.' || strftime(day, '%Y%j') || 'T' || substr(t2, 10, 6)
            || '.v2.0' AS gid
  FROM d
  WHERE day IS NOT NULL AND CAST(substr(t2, 10, 2) AS INT) < 24
    AND CAST(substr(t2, 12, 2) AS INT) < 60 AND CAST(substr(t2, 14, 2) AS INT) < 60
)
SELECT batch_id, position, record_index, sid AS source_granule_id, gid AS granule_id,
       tok[6] AS tile, day AS acquisition_date, 0 AS attempt, message_id, received_at
FROM g WHERE len(string_split(gid, '.')) = 6
"""

_SCENES_COLS = ("batch_id, position, record_index, source_granule_id, granule_id, tile, "
                "acquisition_date, attempt")

CATALOG_SCENES_ONLY_SQL = f"SELECT {_SCENES_COLS} FROM ({CATALOG_SCENES_SQL})"

AUX_DAYS_SQL = """
SELECT regexp_extract(key, '^lasrc_aux/LADS/([0-9]{4})/(VJ104ANC|VNP04ANC)\\.A([0-9]{7})', 3)
         AS day_token, count(DISTINCT key) AS aux_keys
FROM aux_objects
WHERE regexp_matches(key, '^lasrc_aux/LADS/([0-9]{4})/(VJ104ANC|VNP04ANC)\\.A([0-9]{7})')
  AND regexp_extract(key, '^lasrc_aux/LADS/([0-9]{4})/', 1)
      = substr(regexp_extract(key, '\\.A([0-9]{7})', 1), 1, 4)
GROUP BY 1
"""

AUX_READINESS_SQL = f"""
WITH s AS (SELECT DISTINCT granule_id, acquisition_date FROM ({CATALOG_SCENES_SQL})),
d AS ({AUX_DAYS_SQL})
SELECT s.granule_id, s.acquisition_date, coalesce(d.aux_keys, 0) AS aux_keys,
       coalesce(d.aux_keys, 0) > 0 AS ready
FROM s LEFT JOIN d ON d.day_token = strftime(s.acquisition_date, '%Y%j')
"""

AUX_COVERAGE_SQL = """
WITH k AS (
  SELECT key,
    regexp_extract(key, '^lasrc_aux/LADS/([0-9]{4})/(VJ104ANC|VNP04ANC)\\.A([0-9]{4})([0-9]{3})', 1) AS fy,
    regexp_extract(key, '^lasrc_aux/LADS/([0-9]{4})/(VJ104ANC|VNP04ANC)\\.A([0-9]{4})([0-9]{3})', 2) AS product,
    TRY_CAST(regexp_extract(key, '^lasrc_aux/LADS/([0-9]{4})/(VJ104ANC|VNP04ANC)\\.A([0-9]{4})([0-9]{3})', 3) AS INT) AS y,
    TRY_CAST(regexp_extract(key, '^lasrc_aux/LADS/([0-9]{4})/(VJ104ANC|VNP04ANC)\\.A([0-9]{4})([0-9]{3})', 4) AS INT) AS doy
  FROM aux_objects
  WHERE regexp_matches(key, '^lasrc_aux/LADS/([0-9]{4})/(VJ104ANC|VNP04ANC)\\.A([0-9]{4})([0-9]{3})')
),
v AS (
  SELECT *, CAST(make_date(y, 1, 1) + (doy - 1) * INTERVAL 1 DAY AS DATE) AS day,
         CAST(fy AS INT) = y AS usable
  FROM k
  WHERE doy BETWEEN 1 AND CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 366 ELSE 365 END
)
SELECT day,
  count(DISTINCT key) FILTER (WHERE usable AND product = 'VJ104ANC') AS vj104anc,
  count(DISTINCT key) FILTER (WHERE usable AND product = 'VNP04ANC') AS vnp04anc,
  count(DISTINCT key) FILTER (WHERE NOT usable) AS misfiled
FROM v GROUP BY day
"""

QUEUE_CAPACITY_SQL = """
SELECT q.queue_name, count(j.job_id) AS active_count, 10000 AS threshold,
       count(j.job_id) < 10000 AS below
FROM job_queues q LEFT JOIN active_jobs j ON j.job_queue = q.queue_name
  AND j.status IN ('SUBMITTED', 'PENDING', 'RUNNABLE', 'STARTING', 'RUNNING')
GROUP BY q.queue_name
"""

QUEUE_STATUS_COUNTS_SQL = """
SELECT q.queue_name, j.status, count(*) AS jobs, count(DISTINCT j.job_id) AS distinct_jobs,
       min(j.created_at) AS oldest_created
FROM active_jobs j JOIN job_queues q ON q.queue_name = j.job_queue
GROUP BY q.queue_name, j.status
"""

DUPLICATE_NOTIFICATIONS_SQL = f"""
SELECT source_granule_id, any_value(granule_id) AS granule_id, count(*) AS arrivals,
  count(DISTINCT message_id) AS messages, min(received_at) AS first_received,
  max(received_at) AS last_received
FROM ({CATALOG_SCENES_SQL}) GROUP BY source_granule_id HAVING count(*) > 1
"""

INGEST_READINESS_BY_DAY_SQL = f"""
WITH s AS ({CATALOG_SCENES_SQL}), r AS ({AUX_READINESS_SQL})
SELECT s.acquisition_date, count(*) AS arrivals, count(DISTINCT s.granule_id) AS granules,
  count(DISTINCT s.granule_id) FILTER (WHERE r.ready) AS ready_granules
FROM s LEFT JOIN r ON r.granule_id = s.granule_id GROUP BY s.acquisition_date
"""

FREE_SQL = """
SELECT greatest(10000 - (SELECT count(*) FROM active_jobs WHERE job_queue = 'scene-mask-queue'
  AND status IN ('SUBMITTED', 'PENDING', 'RUNNABLE', 'STARTING', 'RUNNING')), 0)
"""

# Ready arrivals numbered in arrival order; the first free ones are admitted.
ADMIT_READY_SQL = f"""
WITH s AS ({CATALOG_SCENES_SQL}), r AS ({AUX_READINESS_SQL}),
ready AS (
  SELECT s.*, row_number() OVER (ORDER BY received_at, batch_id, position, record_index) AS n
  FROM s JOIN r ON r.granule_id = s.granule_id AND r.ready
)
SELECT batch_id, position, record_index, granule_id, source_granule_id,
       n <= ({FREE_SQL}) AS admitted
FROM ready
"""

PLAN_INGEST_SQL = f"""
WITH s AS ({CATALOG_SCENES_SQL}), a AS ({ADMIT_READY_SQL})
SELECT s.batch_id, s.position, s.record_index, s.granule_id, s.source_granule_id,
  CASE WHEN a.admitted IS NULL THEN 'awaiting' WHEN a.admitted THEN 'submitted'
       ELSE 'deferred' END AS decision,
  CASE WHEN a.admitted THEN replace(s.granule_id, '.', '-') || '_0' END AS job_name
FROM s LEFT JOIN a ON a.batch_id = s.batch_id AND a.position = s.position
  AND a.record_index = s.record_index
"""

SUBMISSION_MANIFEST_SQL = f"""
SELECT batch_id, position, record_index, replace(granule_id, '.', '-') || '_0' AS job_name,
  'scene-mask-queue' AS job_queue, 'SceneMaskJobDef' AS job_definition,
  'scene-mask-output' AS output_bucket,
  CASE WHEN coalesce(source_granule_id, '') = ''
    THEN [{{'name': 'OUTPUT_BUCKET', 'value': 'scene-mask-output'}},
          {{'name': 'GRANULE_ID', 'value': granule_id}}, {{'name': 'ATTEMPT', 'value': '0'}}]
    ELSE [{{'name': 'OUTPUT_BUCKET', 'value': 'scene-mask-output'}},
          {{'name': 'GRANULE_ID', 'value': granule_id}}, {{'name': 'ATTEMPT', 'value': '0'}},
          {{'name': 'SOURCE_GRANULE_ID', 'value': source_granule_id}}] END AS environment
FROM ({CATALOG_SCENES_SQL})
"""

CATALOG_GRANULES_SQL = """
WITH ids AS (
  SELECT granule_id FROM ledger_writes UNION SELECT granule_id FROM lookup_requests
),
p AS (
  SELECT granule_id, string_split(granule_id, '.') AS parts, ({date}) AS day FROM ids
)
SELECT granule_id, day IS NOT NULL AS valid,
  CASE WHEN day IS NOT NULL THEN parts[1] END AS product,
  CASE WHEN day IS NOT NULL THEN parts[2] END AS platform,
  CASE WHEN day IS NOT NULL THEN parts[3] END AS tile,
  CASE WHEN day IS NOT NULL THEN CAST(day AS TIMESTAMP)
    + TRY_CAST(substr(parts[4], 9, 2) AS INT) * INTERVAL 1 HOUR
    + TRY_CAST(substr(parts[4], 11, 2) AS INT) * INTERVAL 1 MINUTE
    + TRY_CAST(substr(parts[4], 13, 2) AS INT) * INTERVAL 1 SECOND END AS begin_datetime,
  CASE WHEN day IS NOT NULL THEN parts[5] || '.' || parts[6] END AS version,
  day AS acquisition_date,
  CASE WHEN day IS NOT NULL THEN parts[4] END AS time_token,
  CASE WHEN day IS NOT NULL THEN granule_id END AS canonical_id
FROM p
"""

CATALOG_GRANULES_SQL = CATALOG_GRANULES_SQL.replace("{date}", granule_date_sql("granule_id"))
