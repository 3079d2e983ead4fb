"""Continuous versions of the ingest, monitor, requeue and ledger jobs.

Every stream reads Parquet files as they land in a folder and handles each
micro-batch with ``foreachBatch``. Outputs of batch ``n`` are written to
folders named ``batch=n`` and overwritten when a batch is replayed after a
restart, so the checkpoint plus these folders give exactly-once results.
Ledger versions are published to ``ledger/v{n}`` copy-on-write by acquisition
day: a batch rewrites only the days it touches, and each version's manifest
maps every day to the folder holding it. The newest complete manifest is the
current ledger; each batch reads only the version before it.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenetrack.constants import (DEFAULT_JOB_DEFINITION, DEFAULT_OUTPUT_BUCKET, DEFAULT_QUEUE,
                                  DEFAULT_THRESHOLD, RETRY)
from scenetrack.functions.ids import granule_acquisition_date
from scenetrack.functions.times import utc_now
from scenetrack.operators import jobs as job_events
from scenetrack.operators import ledger as lg
from scenetrack.operators import readiness, retry
from scenetrack.plans import ingest as ingest_plans
from scenetrack.plans import monitor as monitor_plans
from scenetrack.plans.retry import REQUEUE_COLUMNS
from scenetrack.operators.versions import DAY, current_ledger, day_part, publish_merge
from scenetrack.session import list_names, modified_at, new_run_dir, path_exists
from scenetrack.sources.tables import SCHEMAS, table_path


# More free slots than any table has rows.
UNLIMITED = 1 << 62
DECISION_SCHEMA = ("batch_id bigint, position int, record_index int, granule_id string, source_granule_id string, "
                   "decision string, job_name string")
REQUEUE_SCHEMA = ("message_id string, granule_id string, source_granule_id string, attempt int, job_name string, "
                  "output_bucket string, environment array<struct<name:string,value:string>>")


def source(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None,
           pattern: str | None = None) -> DataFrame:
    """Streaming read of ``table``'s Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def run(stream: DataFrame, handle: Callable[[DataFrame, int], None], state_dir: str,
        available_now: bool = True, processing_time: str | None = None, output_mode: str = "append"):
    """Start the stream with its checkpoint below ``state_dir``.

    With ``available_now`` the call returns once everything present has
    been handled; otherwise it returns the running query.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(_once(stream.sparkSession, state_dir, handle))
              .option("checkpointLocation", f"{state_dir}/_checkpoint"))
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def _batches(spark: SparkSession, path: str, before: int, schema: str) -> DataFrame:
    """Rows written by batches before ``before`` (empty when none)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).filter(F.col("batch") < before).drop("batch")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _carried(spark: SparkSession, path: str, batch_id: int, default: int = 0) -> int:
    """The number that the batch before ``batch_id`` left at ``path``."""
    before = f"{path}/batch={batch_id - 1}"
    return spark.read.parquet(before).first()[0] if path_exists(spark, before) else default


def _carry(spark: SparkSession, path: str, batch_id: int, number: int) -> None:
    _write_batch(spark.createDataFrame([(number,)], "number long"), path, batch_id)


def _once(spark: SparkSession, state_dir: str, handle: Callable[[DataFrame, int], None]
          ) -> Callable[[DataFrame, int], None]:
    """Run ``handle`` for a batch unless an earlier attempt of it completed.

    A batch that is replayed after a restart keeps the outputs, and so the
    decisions, of its first complete run; a marker written after all outputs
    tells a complete run from a partial one.
    """
    def guarded(batch: DataFrame, batch_id: int) -> None:
        marker = f"{state_dir}/done/batch={batch_id}"
        if path_exists(spark, f"{marker}/_SUCCESS"):
            return
        handle(batch, batch_id)
        spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(marker)
    return guarded


# Ledger from the write log.

def stream_ledger(spark: SparkSession, folder: str, state_dir: str,
                  files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Merge each micro-batch of ledger writes into the ledger and publish it."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Kept once: the merge reads the batch several times, and late writes need the log.
        _write_batch(batch.select(*lg.WRITE_COLUMNS), f"{state_dir}/log", batch_id)
        log = _batches(spark, f"{state_dir}/log", batch_id + 1, lg.WRITE_SCHEMA)
        writes = spark.read.parquet(f"{state_dir}/log/batch={batch_id}")
        publish_merge(spark, f"{state_dir}/ledger", writes, batch_id, log)
    run(source(spark, folder, "ledger_writes", files_per_batch, pattern), handle, state_dir)
    return current_ledger(spark, f"{state_dir}/ledger")


# Running write counts.

def stream_state_summary(spark: SparkSession, folder: str, state_dir: str,
                         files_per_batch: int | None = None,
                         pattern: str | None = None) -> DataFrame:
    """Writes and distinct granules per state and acquisition date, kept current.

    Each batch adds its write counts and new granules to the result of the
    batch before. Of the granules seen so far it reads those of its own
    acquisition dates.
    """
    seen_path, result_path = f"{state_dir}/granules", f"{state_dir}/result"
    group = ["state", "acquisition_date"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("state", granule_acquisition_date("granule_id").alias("acquisition_date"), "granule_id",
                            day_part(F.col("granule_id")).alias(DAY))
        # One row per granule and state; their days are few.
        new = rows.groupBy(*group, "granule_id", DAY).agg(F.count(F.lit(1)).alias("writes")).checkpoint(eager=True)
        if path_exists(spark, seen_path):
            seen = spark.read.schema(f"state string, granule_id string, {DAY} string, batch bigint").parquet(seen_path)
            days = [r[0] for r in new.select(DAY).distinct().collect()]
            seen = seen.filter((F.col("batch") < batch_id) & F.col(DAY).isin(days))
            fresh = new.join(seen, ["state", "granule_id"], "left_anti")
        else:
            fresh = new
        fresh.select("state", "granule_id", DAY).write.mode("overwrite").partitionBy(DAY).parquet(f"{seen_path}/batch={batch_id}")
        counts = [new.select(*group, "writes", F.lit(0).alias("granules")), fresh.select(*group, F.lit(0).alias("writes"), F.lit(1).alias("granules"))]
        if path_exists(spark, f"{result_path}/batch={batch_id - 1}"):
            counts.append(spark.read.parquet(f"{result_path}/batch={batch_id - 1}"))
        total = functools.reduce(DataFrame.unionByName, counts).groupBy(*group).agg(
            F.sum("writes").cast("long").alias("writes"), F.sum("granules").cast("long").alias("granules"))
        _write_batch(total, result_path, batch_id)

    run(source(spark, folder, "ledger_writes", files_per_batch, pattern), handle, state_dir)
    return summary_result(spark, state_dir)


def summary_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The running counts as of the last completed batch."""
    done = [int(name.removeprefix("batch=")) for name in list_names(spark, f"{state_dir}/done") if name.startswith("batch=")]
    if not done:
        return spark.createDataFrame([], "state string, acquisition_date date, writes bigint, granules bigint")
    return spark.read.parquet(f"{state_dir}/result/batch={max(done)}")


# Redelivered job events.

def stream_dedupe_job_events(spark: SparkSession, folder: str, state_dir: str,
                             files_per_batch: int | None = None,
                             pattern: str | None = None) -> DataFrame:
    """Pass on the first arrival of each event id; seen ids live in checkpointed state.

    The state keeps each id's first row with the times of the first and the
    last micro-batch that had the id; they are equal only when the id is new.
    No time limit applies.
    """
    fields = [f for f in SCHEMAS["job_events"].fields if f.name in job_events.EVENT_COLUMNS]
    events = source(spark, folder, "job_events", files_per_batch, pattern).withColumn("_at", F.current_timestamp())
    firsts = events.groupBy("event_id").agg(
        job_events.first_arrival().alias("_row"), F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    firsts = firsts.filter(F.col("_first") == F.col("_last")).select("_row.*")
    out = f"{state_dir}/events"
    run(firsts, lambda batch, batch_id: _write_batch(batch, out, batch_id), state_dir, output_mode="update")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return _batches(spark, out, 1 << 62, schema).select(*job_events.EVENT_COLUMNS)


# Requeue.

def stream_requeue(spark: SparkSession, folder: str, state_dir: str,
                   output_bucket: str = DEFAULT_OUTPUT_BUCKET, files_per_batch: int | None = None,
                   pattern: str | None = None) -> DataFrame:
    """Requeue each micro-batch of retry messages; submissions and dead letters
    are written per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        out = retry.requeue(batch, output_bucket)
        _write_batch(out.rows, f"{state_dir}/submissions", batch_id)
        _write_batch(out.rejects, f"{state_dir}/dead_letter", batch_id)
    stream = source(spark, folder, "retry_messages", files_per_batch, pattern).filter(
        F.col("queue") == RETRY)
    run(stream, handle, state_dir)
    return _batches(spark, f"{state_dir}/submissions", 1 << 62, REQUEUE_SCHEMA).select(*REQUEUE_COLUMNS)


# Monitor.

def stream_monitor(spark: SparkSession, folder: str, state_dir: str,
                   files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Monitor each micro-batch of job events and keep the ledger current.

    Writes of batch ``n`` get seq values after every write of earlier
    batches, in (received_at, event_id) order.
    """
    writes_path = f"{state_dir}/writes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        base = _carried(spark, f"{state_dir}/last_seq", batch_id)
        result = monitor_plans.monitor_jobs(batch, seq_base=base)
        _write_batch(result.writes, writes_path, batch_id)
        result.routes.write.mode("overwrite").partitionBy("destination").parquet(
            f"{state_dir}/routes/batch={batch_id}")
        _write_batch(result.rejects, f"{state_dir}/rejects", batch_id)
        writes = spark.read.parquet(f"{writes_path}/batch={batch_id}")
        _carry(spark, f"{state_dir}/last_seq", batch_id, base + writes.count())
        publish_merge(spark, f"{state_dir}/ledger", writes.select(*lg.WRITE_COLUMNS), batch_id)

    run(source(spark, folder, "job_events", files_per_batch, pattern), handle, state_dir)
    return current_ledger(spark, f"{state_dir}/ledger")


# Ingest.

def stream_ingest(spark: SparkSession, folder: str, state_dir: str, aux_path: str,
                  queues_path: str | None = None, jobs_path: str | None = None,
                  threshold: int = DEFAULT_THRESHOLD, queue: str = DEFAULT_QUEUE,
                  files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Ingest each micro-batch of queue batches.

    The auxiliary catalog and, when given, the queue and job listings are
    re-read every batch. Submissions made after the newest job listing count
    against capacity as well; older ones are either listed or finished. Without
    listings the capacity never binds. Scenes beyond it are decided again in the
    next batch, ahead of its own. Returns each arrival's latest decision.
    """
    writes_path, subs_path = f"{state_dir}/writes", f"{state_dir}/submissions"
    waiting_path, unlisted_path = f"{state_dir}/deferred", f"{state_dir}/unlisted"

    def handle(batch: DataFrame, batch_id: int) -> None:
        aux = spark.read.schema(SCHEMAS["aux_objects"]).parquet(aux_path)
        base = _carried(spark, f"{state_dir}/last_seq", batch_id)
        pending = spark.createDataFrame([], "job_name string, submitted_at timestamp_ntz")
        messages = ingest_plans.ingest.queue_messages(batch)
        if queues_path and jobs_path:
            queues = spark.read.schema(SCHEMAS["job_queues"]).parquet(queues_path)
            jobs = spark.read.schema(SCHEMAS["active_jobs"]).parquet(jobs_path)
            listed_at = jobs.select(F.max("listed_at")).first()[0] or modified_at(spark, jobs_path)
            # Submissions that no listing has shown yet; only these are carried on.
            unlisted = f"{unlisted_path}/batch={batch_id - 1}"
            if path_exists(spark, unlisted):
                pending = (spark.read.parquet(unlisted).filter(F.col("submitted_at") > F.lit(listed_at))
                           .join(jobs.select("job_name"), "job_name", "left_anti"))
            free = max(readiness.free_slots(queues, jobs, queue, threshold) - pending.count(), 0)
        else:
            free = UNLIMITED
        scenes, rejects = ingest_plans.scenes_of(messages)
        if path_exists(spark, f"{waiting_path}/batch={batch_id - 1}"):
            scenes = scenes.unionByName(spark.read.parquet(f"{waiting_path}/batch={batch_id - 1}"))
        # Decided once; every output is taken from the stored rows.
        _write_batch(ingest_plans.decide(scenes, aux, free), f"{state_dir}/decisions", batch_id)
        decided = spark.read.parquet(f"{state_dir}/decisions/batch={batch_id}")
        _write_batch(decided.filter("decision = 'deferred'").select(*scenes.columns), waiting_path, batch_id)
        plan = ingest_plans.plan_from_decisions(decided, rejects, queue, DEFAULT_JOB_DEFINITION,
                                                DEFAULT_OUTPUT_BUCKET, base)
        _write_batch(plan.submissions.withColumn("submitted_at", utc_now()), subs_path, batch_id)
        if free != UNLIMITED:
            new = spark.read.parquet(f"{subs_path}/batch={batch_id}").select("job_name", "submitted_at")
            _write_batch(pending.select("job_name", "submitted_at").unionByName(new), unlisted_path, batch_id)
        _write_batch(plan.writes, writes_path, batch_id)
        _carry(spark, f"{state_dir}/last_seq", batch_id, base + spark.read.parquet(f"{writes_path}/batch={batch_id}").count())
        _write_batch(plan.rejects, f"{state_dir}/rejects", batch_id)

    run(source(spark, folder, "queue_batches", files_per_batch, pattern), handle, state_dir)
    if not path_exists(spark, f"{state_dir}/decisions"):  # nothing has arrived yet
        return spark.createDataFrame([], DECISION_SCHEMA)
    decisions = spark.read.parquet(f"{state_dir}/decisions")
    latest = decisions.groupBy("batch_id", "position", "record_index").agg(
        F.max_by(F.struct(*ingest_plans.DECISION_COLUMNS), "batch").alias("latest"))
    return latest.select("latest.*")


# Entry points: stream the table files of ``root`` as they are.

def table_files(root: str, name: str) -> str:
    """Path by which a stream reads table ``name``, be it one file or a folder of files.

    The wildcard matters: without one, a stream takes no path of a single file.
    """
    return f"{root.rstrip('/')}/{name}[.]parquet"


def stream_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """The ledger kept current from the write log read as a stream."""
    return stream_ledger(spark, table_files(root, "ledger_writes"), new_run_dir(spark, "stream_ledger"))


def stream_state_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Running write counts per state and acquisition date."""
    return stream_state_summary(spark, table_files(root, "ledger_writes"), new_run_dir(spark, "stream_state_summary"))


def stream_dedupe_job_events_job(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of every job event id from the event stream."""
    return stream_dedupe_job_events(spark, table_files(root, "job_events"), new_run_dir(spark, "stream_dedupe"))


def stream_requeue_job(spark: SparkSession, root: str) -> DataFrame:
    """Requeue run continuously over the retry queue."""
    return stream_requeue(spark, table_files(root, "retry_messages"), new_run_dir(spark, "stream_requeue"))


def stream_monitor_job(spark: SparkSession, root: str) -> DataFrame:
    """Monitor run continuously over job events; returns the final ledger."""
    return stream_monitor(spark, table_files(root, "job_events"), new_run_dir(spark, "stream_monitor"))


def stream_ingest_uncapped_job(spark: SparkSession, root: str) -> DataFrame:
    """Continuous ingest where capacity never binds."""
    return stream_ingest(spark, table_files(root, "queue_batches"), new_run_dir(spark, "stream_ingest_uncapped"),
                         aux_path=table_path(root, "aux_objects"), threshold=UNLIMITED)


def stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Continuous ingest within the processing queue's capacity."""
    return stream_ingest(spark, table_files(root, "queue_batches"), new_run_dir(spark, "stream_ingest"),
                         aux_path=table_path(root, "aux_objects"),
                         queues_path=table_path(root, "job_queues"),
                         jobs_path=table_path(root, "active_jobs"))
