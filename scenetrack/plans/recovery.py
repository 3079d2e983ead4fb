"""Jobs that find scenes the tracker lost, skipped or outdated, and submit them.

All but ``recover_stalled_scenes`` keep to the free capacity of the processing queue and append their
decisions to the write log, so a rerun on the longer log only finds what was deferred. Retries of
stalled scenes neither check the capacity nor write to the log, as all retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenetrack.constants import AWAITING, DEAD_LETTER, DEFAULT_JOB_DEFINITION, DEFAULT_OUTPUT_BUCKET, DEFAULT_QUEUE, DEFAULT_THRESHOLD, SUBMITTED
from scenetrack.functions.ids import job_name
from scenetrack.functions.ordered import global_rank
from scenetrack.operators import admission, ingest, jobs, readiness, recovery, retry
from scenetrack.operators.ledger import KEY
from scenetrack.plans import ingest as ingest_plans
from scenetrack.plans import monitor
from scenetrack.plans.store import waiting_and_ready
from scenetrack.plans.retry import DECODED_MESSAGES_SQL
from scenetrack.session import new_run_dir
from scenetrack.sources.tables import read_table

#: The processing image in use.
CURRENT_IMAGE = "registry.example.internal/scene-mask:3.8"


def _free(spark: SparkSession, root: str, queue: str, threshold: int) -> int:
    return readiness.free_slots(read_table(spark, root, "job_queues"), read_table(spark, root, "active_jobs"), queue, threshold)


def _last_seq(writes: DataFrame) -> int:
    return int(writes.select(F.max("seq")).first()[0] or 0)


def _requests(items: DataFrame, queue: str) -> DataFrame:
    return admission.submission_manifest(items, queue, DEFAULT_JOB_DEFINITION, DEFAULT_OUTPUT_BUCKET, keep=[*KEY, "attempt"])


def _decided(spark: SparkSession, job: str, decisions: DataFrame) -> tuple[DataFrame, str]:
    """The decisions written once, so that every output of the job follows from the same ones, and the job's folder."""
    out = new_run_dir(spark, job)
    decisions.write.parquet(f"{out}/decisions")
    return spark.read.schema(decisions.schema).parquet(f"{out}/decisions"), out


def _ready_first(rows: DataFrame, aux: DataFrame, order: list[str], free: int) -> DataFrame:
    """``decision`` of new scenes: awaiting without auxiliary data, else submitted up to ``free``, then deferred."""
    flagged = readiness.with_readiness(rows, aux)
    ready = admission.admit_first(flagged.filter("ready"), order, free)
    decision = F.when(~F.col("ready"), "awaiting").when(F.col("admitted"), "submitted").otherwise("deferred")
    return ready.unionByName(flagged.filter("NOT ready").withColumn("admitted", F.lit(False))).withColumn("decision", decision)


def recover_missed_scenes(spark: SparkSession, root: str, queue: str = DEFAULT_QUEUE, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Ingest notified scenes that the log never recorded: skipped in their batch, deferred or lost.

    Each is decided once, however often it was notified, in the order of first arrivals.
    """
    writes = read_table(spark, root, "ledger_writes")
    missed = _ready_first(_missed(spark, root, writes), read_table(spark, root, "aux_objects"), ingest.ARRIVAL_ORDER,
                          _free(spark, root, queue, threshold))
    decided, out = _decided(spark, "recover_missed_scenes", missed)
    state = F.when(F.col("decision") == "submitted", SUBMITTED).otherwise(AWAITING)
    _requests(decided.filter("decision = 'submitted'"), queue).write.parquet(f"{out}/submissions")
    recovery.writes_after(decided.filter("decision <> 'deferred'"), ingest.ARRIVAL_ORDER, state, _last_seq(writes), "recovery") \
        .write.parquet(f"{out}/ledger_writes")
    name = F.when(F.col("decision") == "submitted", job_name("granule_id", "attempt"))
    return decided.select(*KEY, "arrivals", "first_received", "decision", name.alias("job_name"))


def _stalled(spark: SparkSession, root: str, ledger: DataFrame, writes: DataFrame) -> DataFrame:
    return recovery.stalled_scenes(ledger, writes, read_table(spark, root, "active_jobs"), read_table(spark, root, "retry_messages"))


def _missed(spark: SparkSession, root: str, writes: DataFrame) -> DataFrame:
    scenes = ingest_plans.scenes_of(ingest.queue_messages(read_table(spark, root, "queue_batches")))[0]
    return recovery.missed_scenes(scenes, writes).withColumn("attempt", F.lit(0))


def recover_lost_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Record finished jobs whose outcome never reached the write log, and route the failures among them.

    Writes the missing ledger writes, the messages for both queues and the rejected events.
    """
    writes = read_table(spark, root, "ledger_writes")
    items, rejects = monitor.classified_items(read_table(spark, root, "job_events"))
    found, out = _decided(spark, "recover_lost_outcomes", recovery.lost_outcomes(items, writes))
    ranked = global_rank(found, [F.col(c) for c in ("received_at", "event_id", *KEY, "attempt", "state")], name="_n")
    ranked.select((F.lit(_last_seq(writes)) + F.col("_n")).alias("seq"), *KEY, "attempt", "state", "job_info",
                  F.col("received_at").alias("written_at"), F.lit("recovery").alias("writer")).write.parquet(f"{out}/ledger_writes")
    jobs.route_failures(found).write.partitionBy("destination").parquet(f"{out}/routes")
    rejects.write.parquet(f"{out}/rejects")
    return found.select(*KEY, "attempt", "state", "event_id", "job_info", "destination")


def triage_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Scenes in the dead-letter queue: which still need work, and why they failed.

    Writes the message IDs of open scenes, which ``redrive_dead_letters`` takes as its choice, and the rejected messages.
    """
    dead = retry.decode_work_items(read_table(spark, root, "retry_messages").filter(F.col("queue") == DEAD_LETTER))
    scenes, out = _decided(spark, "triage_dead_letters", recovery.dead_scenes(dead.rows, read_table(spark, root, "ledger_writes")))
    dead.rows.join(scenes.filter("status = 'open'"), KEY, "left_semi").select("message_id").distinct().write.parquet(f"{out}/open_messages")
    dead.rejects.write.parquet(f"{out}/rejects")
    return scenes


def recover_stalled_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Submit scenes again whose last attempt left no result, running job or retry message."""
    writes = read_table(spark, root, "ledger_writes")
    decided, out = _decided(spark, "recover_stalled_scenes", _stalled(spark, root, recovery.states_only(writes), writes))
    split = recovery.within_attempts(decided)
    _requests(split.rows, DEFAULT_QUEUE).write.parquet(f"{out}/submissions")
    split.rejects.write.parquet(f"{out}/rejects")
    return split.rows.select(*KEY, "last_state", "attempt", job_name("granule_id", "attempt").alias("job_name"))


def reprocess_outdated(spark: SparkSession, root: str, image: str = CURRENT_IMAGE, queue: str = DEFAULT_QUEUE,
                       threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Submit scenes again whose last success came from another image than ``image``, the oldest success first."""
    writes = read_table(spark, root, "ledger_writes")
    split = recovery.within_attempts(recovery.outdated_scenes(writes, image))
    released = admission.admit_first(split.rows, ["success_seq"], _free(spark, root, queue, threshold), flag="released")
    decided, out = _decided(spark, "reprocess_outdated", released)
    items = decided.filter("released")
    _requests(items, queue).write.parquet(f"{out}/submissions")
    recovery.writes_after(items, ["success_seq"], F.lit(SUBMITTED), _last_seq(writes), "recovery").write.parquet(f"{out}/ledger_writes")
    split.rejects.write.parquet(f"{out}/rejects")
    return decided.select(*KEY, "last_image", "attempt", "released")


#: Reasons to submit a scene that take turns at the free capacity, the most urgent first.
_TURNS = ["released", "missed", "outdated"]


def catch_up(spark: SparkSession, root: str, image: str = CURRENT_IMAGE, queue: str = DEFAULT_QUEUE,
             threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Plan stalled, waiting, missed and outdated scenes in one go, so that they share the free capacity.

    Stalled scenes are retries: all are submitted, and each takes up a slot. The rest of the capacity
    goes to waiting scenes whose auxiliary data has arrived, then to missed ones, then to outdated ones.
    """
    writes, aux = read_table(spark, root, "ledger_writes"), read_table(spark, root, "aux_objects")
    ledger = recovery.states_only(writes).checkpoint(eager=True)
    stalled = recovery.within_attempts(_stalled(spark, root, ledger, writes).checkpoint(eager=True))
    outdated = recovery.within_attempts(recovery.outdated_scenes(writes, image).checkpoint(eager=True))
    missed = readiness.with_readiness(_missed(spark, root, writes), aux)
    new = waiting_and_ready(ledger, aux).select(*KEY, F.lit("released").alias("reason"), F.lit(0).alias("attempt"), F.col("awaiting_seq").alias("place"), F.lit(True).alias("ready"))
    new = new.unionByName(missed.select(*KEY, F.lit("missed").alias("reason"), "attempt", *ingest.ARRIVAL_ORDER, "ready"), allowMissingColumns=True)
    new = new.unionByName(outdated.rows.select(*KEY, F.lit("outdated").alias("reason"), "attempt", F.col("success_seq").alias("place"), F.lit(True).alias("ready")),
                          allowMissingColumns=True)
    new = new.withColumn("turn", F.array_position(F.array(*map(F.lit, _TURNS)), F.col("reason"))).checkpoint(eager=True)
    order = ["turn", "place", *ingest.ARRIVAL_ORDER, *KEY]
    free = max(_free(spark, root, queue, threshold) - stalled.rows.count(), 0)
    admitted = admission.admit_first(new.filter("ready"), order, free)
    planned = admitted.unionByName(new.filter("NOT ready").withColumn("admitted", F.lit(False))).unionByName(
        stalled.rows.select(*KEY, F.lit("stalled").alias("reason"), "attempt", F.lit(True).alias("ready"), F.lit(True).alias("admitted")), allowMissingColumns=True)
    decision = F.when(~F.col("ready"), "awaiting").when(F.col("admitted"), "submitted").otherwise("deferred")
    decided, out = _decided(spark, "catch_up", planned.withColumn("decision", decision))
    state = F.when(F.col("decision") == "submitted", SUBMITTED).otherwise(AWAITING)
    _requests(decided.filter("decision = 'submitted'"), queue).write.parquet(f"{out}/submissions")
    recovery.writes_after(decided.filter("decision <> 'deferred'"), order, state, _last_seq(writes), "recovery").write.parquet(f"{out}/ledger_writes")
    stalled.rejects.unionByName(outdated.rejects).write.parquet(f"{out}/rejects")
    name = F.when(F.col("decision") == "submitted", job_name("granule_id", "attempt"))
    return decided.select(*KEY, "reason", "attempt", "decision", name.alias("job_name"))


# The same results as plain SQL over the raw tables, for tests.

RECOVER_MISSED_SCENES_SQL = f"""
WITH s AS ({ingest_plans.CATALOG_SCENES_SQL}), r AS ({ingest_plans.AUX_READINESS_SQL}),
m AS (
  SELECT granule_id, source_granule_id, count(*) AS arrivals, min(received_at) AS first_received,
    min((received_at, batch_id, position, record_index)) AS first
  FROM s WHERE (granule_id, source_granule_id) NOT IN (SELECT (granule_id, source_granule_id) FROM ledger_writes) GROUP BY ALL
),
d AS (
  SELECT m.*, r.ready, row_number() OVER (PARTITION BY r.ready ORDER BY first) <= ({ingest_plans.FREE_SQL}) AS admitted
  FROM m JOIN r USING (granule_id)
)
SELECT granule_id, source_granule_id, arrivals, first_received,
  CASE WHEN NOT ready THEN 'awaiting' WHEN admitted THEN 'submitted' ELSE 'deferred' END AS decision,
  CASE WHEN ready AND admitted THEN replace(granule_id, '.', '-') || '_0' END AS job_name
FROM d
"""

# Without a success, failures are never refiled, and a submission holds until the next outcome.
RECOVER_STALLED_SCENES_SQL = f"""
WITH k AS (
  SELECT granule_id AS g, source_granule_id AS s, coalesce(bool_or(state = 'SUCCESS'), false) AS done,
    coalesce(max(seq) FILTER (WHERE state LIKE 'FAILURE%'), -1) AS outcome, max(written_at) AS written
  FROM ledger_writes GROUP BY ALL
),
a AS (
  SELECT g, s, written, max(attempt) AS a, max(attempt) FILTER (WHERE state = 'FAILURE_RETRYABLE') AS lost,
    max(attempt) FILTER (WHERE state = 'FAILURE_NONRETRYABLE') AS failed
  FROM k JOIN ledger_writes w ON w.granule_id = g AND w.source_granule_id = s
  WHERE NOT done AND (state LIKE 'FAILURE%' OR (state = 'SUBMITTED' AND seq > outcome)) GROUP BY ALL
),
o AS (
  SELECT *, coalesce(lost = a, false) AS again FROM a
  WHERE coalesce(failed <> a, true)
    AND coalesce(written <= (SELECT min(listed_at) FROM active_jobs), true)
    AND NOT EXISTS (SELECT 1 FROM active_jobs WHERE status IN ('SUBMITTED', 'PENDING', 'RUNNABLE', 'STARTING', 'RUNNING')
      AND job_name IN (replace(g, '.', '-') || '_' || a, replace(g, '.', '-') || '_' || (a + 1)))
    AND NOT EXISTS (SELECT 1 FROM ({DECODED_MESSAGES_SQL}) m
      WHERE m.queue = 'retry' AND m.granule_id = g AND m.source_granule_id = s AND m.attempt = a)
)
SELECT g AS granule_id, s AS source_granule_id, CASE WHEN again THEN 'FAILURE_RETRYABLE' ELSE 'SUBMITTED' END AS last_state,
  CAST(a + again::INT AS INT) AS attempt, replace(g, '.', '-') || '_' || (a + again::INT) AS job_name
FROM o
"""

REPROCESS_OUTDATED_SQL = f"""
WITH k AS (
  SELECT granule_id, source_granule_id, max(seq) FILTER (WHERE state = 'SUCCESS') AS done,
    max(seq) FILTER (WHERE state = 'SUBMITTED') AS submitted, CAST(max(attempt) + 1 AS INT) AS attempt
  FROM ledger_writes GROUP BY ALL
),
i AS (
  SELECT k.*, CASE WHEN json_valid(w.job_info) AND json_type(w.job_info, '$.container.image') = 'VARCHAR'
                   THEN json_extract_string(w.job_info, '$.container.image') END AS last_image
  FROM k JOIN ledger_writes w ON w.seq = k.done WHERE coalesce(k.submitted < k.done, true)
)
SELECT granule_id, source_granule_id, last_image, attempt, row_number() OVER (ORDER BY done) <= ({ingest_plans.FREE_SQL}) AS released
FROM i WHERE last_image IS DISTINCT FROM '{CURRENT_IMAGE}'
"""

RECOVER_LOST_OUTCOMES_SQL = f"""
WITH l AS (
  SELECT * FROM ({monitor.MONITOR_JOBS_SQL}) m
  WHERE NOT EXISTS (SELECT 1 FROM ledger_writes w WHERE w.granule_id = m.granule_id AND w.source_granule_id = m.source_granule_id
                    AND w.attempt = m.attempt AND w.state = m.state)
  QUALIFY row_number() OVER (PARTITION BY granule_id, source_granule_id, attempt, state
                             ORDER BY received_at DESC, event_id DESC, job_info DESC) = 1
),
k AS (
  SELECT granule_id, source_granule_id, bool_or(state = 'SUCCESS') AS done, max(attempt) AS newest
  FROM (SELECT granule_id, source_granule_id, attempt, state FROM ledger_writes
        UNION ALL SELECT granule_id, source_granule_id, attempt, state FROM l) GROUP BY ALL
)
SELECT granule_id, source_granule_id, attempt, state, event_id, job_info,
  CASE WHEN NOT done AND attempt = newest THEN destination END AS destination
FROM l JOIN k USING (granule_id, source_granule_id)
"""

TRIAGE_DEAD_LETTERS_SQL = f"""
WITH s AS (
  SELECT granule_id, source_granule_id, max(attempt) AS attempt, count(DISTINCT message_id) AS messages, min(sent_at) AS first_sent
  FROM ({DECODED_MESSAGES_SQL}) WHERE queue = 'dead_letter' GROUP BY ALL
),
w AS (
  SELECT granule_id, source_granule_id, bool_or(state = 'SUCCESS') AS done, arg_max(state, seq) AS last FROM ledger_writes GROUP BY ALL
),
f AS (
  SELECT granule_id, source_granule_id, CASE WHEN json_valid(job_info) AND json_type(job_info) = 'OBJECT' THEN job_info END AS j
  FROM ledger_writes WHERE state = 'FAILURE_NONRETRYABLE'
  QUALIFY row_number() OVER (PARTITION BY granule_id, source_granule_id ORDER BY seq DESC) = 1
)
SELECT granule_id, source_granule_id, attempt, messages, first_sent,
  CASE WHEN done THEN 'finished' WHEN last = 'SUBMITTED' THEN 'running' ELSE 'open' END AS status,
  TRY_CAST(json_extract_string(j, '$.container.exitCode') AS INTEGER) AS exit_code,
  CASE WHEN j IS NOT NULL THEN coalesce(json_extract_string(j, '$.statusReason'), '') END AS status_reason
FROM s LEFT JOIN w USING (granule_id, source_granule_id) LEFT JOIN f USING (granule_id, source_granule_id)
"""
