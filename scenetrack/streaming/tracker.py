"""The whole tracker run continuously: file arrivals and finished jobs keep one ledger current.

Both streams are read by one query, so a single writer appends to the log. A write's place in the log
is made of its own times and IDs. That puts a late one between earlier ones, and the ledger doesn't
depend on how the streams were cut into micro-batches or on which of them ran ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenetrack.constants import AWAITING, DEFAULT_JOB_DEFINITION, DEFAULT_OUTPUT_BUCKET, DEFAULT_QUEUE, DEFAULT_THRESHOLD, SUBMITTED
from scenetrack.operators import admission, ingest, jobs, readiness, versions
from scenetrack.operators.ledger import WRITE_COLUMNS
from scenetrack.plans import ingest as ingest_plans
from scenetrack.plans import monitor as monitor_plans
from scenetrack.plans.tracker import TRACKED_COLUMNS, follow_up
from scenetrack.session import new_run_dir, path_exists
from scenetrack.sources.tables import read_table
from scenetrack.streaming.jobs import run, source, table_files

#: A write's place: its time, then arrivals before outcomes, then what orders either of them.
PLACE = {"at": "timestamp_ntz", "outcome": "boolean", "batch_id": "bigint", "position": "int", "record_index": "int",
         "event_id": "string", "job_info": "string"}


def _place(**fields: Column) -> Column:
    return F.struct(*[fields.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in PLACE.items()])


def log_entries(decided: DataFrame, finished: DataFrame) -> DataFrame:
    """Ledger writes of decided arrivals and finished jobs; ``seq`` is the place in the log.

    Repeated rows of one delivery have the same place and make one write.
    """
    first = decided.filter(F.col("decision") != "deferred").select(
        _place(at=F.col("received_at"), outcome=F.lit(False), **{c: F.col(c) for c in ("batch_id", "position", "record_index")}).alias("seq"),
        "granule_id", "source_granule_id", "attempt",
        F.when(F.col("decision") == "submitted", SUBMITTED).otherwise(AWAITING).alias("state"), F.lit(None).cast("string").alias("job_info"))
    last = finished.select(
        _place(at=F.col("received_at"), outcome=F.lit(True), event_id=F.col("event_id"), job_info=F.col("job_info")).alias("seq"),
        "granule_id", "source_granule_id", "attempt", "state", "job_info")
    return first.unionByName(last).select(*WRITE_COLUMNS).dropDuplicates(["granule_id", "source_granule_id", "seq"])


def stream_track_scenes(spark: SparkSession, arrivals: str, events: str, tables: str, state_dir: str,
                        files_per_batch: int | None = None, arrivals_pattern: str | None = None, events_pattern: str | None = None,
                        queue: str = DEFAULT_QUEUE, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Track scenes from queue batches landing in ``arrivals`` and job events landing in ``events``.

    The auxiliary catalog, queues and job listing are read anew from ``tables`` for each micro-batch.
    Submissions take up capacity until a newer job listing shows them. Each micro-batch writes its
    part of the log, job requests, dead letters and rejects below ``state_dir`` and publishes the
    ledger. From earlier batches it reads the slots taken, the ledger and, for keys with late writes,
    the log, both only for the acquisition days that it touches.
    """
    def free_slots(batch_id: int) -> tuple[int, object, int]:
        """Free slots, the time of the listing, and slots taken since."""
        listing, taken, before = read_table(spark, tables, "active_jobs"), 0, f"{state_dir}/slots/batch={batch_id - 1}"
        listed_at = listing.select(F.max("listed_at")).first()[0]
        if path_exists(spark, before):
            last = spark.read.parquet(before).first()
            taken = last.taken if last.listed_at == listed_at else 0
        return max(readiness.free_slots(read_table(spark, tables, "job_queues"), listing, queue, threshold) - taken, 0), listed_at, taken

    def handle(batch: DataFrame, batch_id: int) -> None:
        def stored(name: str, df: DataFrame, *by: str) -> DataFrame:
            """Write an output of this batch once; all that follows from it reads it back."""
            path = f"{state_dir}/{name}/batch={batch_id}"
            df.write.mode("overwrite").partitionBy(*by).parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        free, listed_at, taken = free_slots(batch_id)
        messages = ingest.queue_messages(batch.filter("arrival IS NOT NULL").select("arrival.*"))
        scenes, message_rejects = ingest_plans.scenes_of(messages, materialize=True)
        decided = stored("decisions", ingest_plans.decide(scenes, read_table(spark, tables, "aux_objects"), free))
        items, event_rejects = monitor_plans.classified_items(batch.filter("event IS NOT NULL").select("event.*"))
        finished = stored("outcomes", items.drop("_d"))

        submitted = decided.filter("decision = 'submitted'")
        requests, dead_letters = follow_up(
            admission.submission_manifest(submitted, queue, DEFAULT_JOB_DEFINITION, DEFAULT_OUTPUT_BUCKET, keep=["granule_id", "source_granule_id", "attempt"]),
            jobs.route_failures(finished))
        stored("job_requests", requests)
        stored("dead_letters", dead_letters)
        stored("message_rejects", message_rejects)
        stored("event_rejects", event_rejects)
        stored("slots", spark.createDataFrame([(listed_at, taken + submitted.count())], "listed_at timestamp_ntz, taken bigint"))

        entries = log_entries(decided, finished)
        writes = stored("log", entries.withColumn(versions.DAY, versions.day_part(F.col("granule_id"))), versions.DAY)
        log = spark.read.schema(T.StructType([*writes.schema.fields, T.StructField("batch", T.LongType())])).parquet(f"{state_dir}/log").filter(F.col("batch") <= batch_id)
        versions.publish_merge(spark, f"{state_dir}/ledger", writes.select(*WRITE_COLUMNS), batch_id, log)

    arrived = source(spark, arrivals, "queue_batches", files_per_batch, arrivals_pattern).select(F.struct("*").alias("arrival"))
    ended = source(spark, events, "job_events", files_per_batch, events_pattern).select(F.struct("*").alias("event"))
    run(arrived.unionByName(ended, allowMissingColumns=True), handle, state_dir)
    return versions.current_ledger(spark, f"{state_dir}/ledger").select(*TRACKED_COLUMNS)


def stream_track_scenes_job(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after all arrivals and job events of the tables in ``root``, read as two streams."""
    return stream_track_scenes(spark, table_files(root, "queue_batches"), table_files(root, "job_events"), root,
                               new_run_dir(spark, "stream_track_scenes"))
