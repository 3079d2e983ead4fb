"""The whole tracker: arrivals and finished jobs feed one ledger.

Ingest and monitor both append to one write log. A single step numbers its writes, in the order
in which their messages and events came in, so the ledger folded from it sees a scene's whole
way: waiting, submitted, failed, tried again, done.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenetrack.constants import DEAD_LETTER, DEFAULT_OUTPUT_BUCKET
from scenetrack.functions.ordered import global_rank
from scenetrack.operators import ingest, retry
from scenetrack.operators import ledger as lg
from scenetrack.plans.ingest import IngestPlan, plan_ingest
from scenetrack.plans.monitor import MonitorRun, monitor_jobs
from scenetrack.plans.outputs import write_sides
from scenetrack.sources.tables import read_table

TRACKED_COLUMNS = [c for c in lg.LEDGER_COLUMNS if c != "seq"]
REQUEST_COLUMNS = ["granule_id", "source_granule_id", "attempt", "job_name", "job_queue", "job_definition",
                   "output_bucket", "environment"]


@dataclass
class Tracked:
    writes: DataFrame  # the log
    requests: DataFrame  # first attempts and retries
    dead_letters: DataFrame  # final failures, and retries that can't be made


def shared_log(*logs: DataFrame) -> DataFrame:
    """One log of the writes of several writers, with a new ``seq``.

    Writes are ordered by ``written_at``; at equal times by the writer's name, then by the order
    that the writer gave them.
    """
    joined = logs[0]
    for log in logs[1:]:
        joined = joined.unionByName(log)
    order = [F.col(c) for c in ("written_at", "writer", "seq")]
    return global_rank(joined, order, name="_n").withColumn("seq", F.col("_n")).drop("_n")


def follow_up(submissions: DataFrame, routes: DataFrame, output_bucket: str = DEFAULT_OUTPUT_BUCKET) -> tuple[DataFrame, DataFrame]:
    """Job requests for first attempts and for failures routed to retry, and dead letters for all other failures."""
    messages = routes.select(F.col("event_id").alias("message_id"), F.col("received_at").alias("sent_at"),
                             F.col("destination").alias("queue"), "failure_type", "body")
    again = retry.requeue(messages, output_bucket)
    requests = submissions.select(*REQUEST_COLUMNS).unionByName(again.rows.select(*REQUEST_COLUMNS))
    final = messages.filter(F.col("queue") == DEAD_LETTER).select("message_id", F.lit("failed for good").alias("reason"),
                                                                       F.col("body").alias("raw"))
    return requests, final.unionByName(again.rejects)


def track(arrived: IngestPlan, finished: MonitorRun, output_bucket: str = DEFAULT_OUTPUT_BUCKET) -> Tracked:
    """The shared log and the job requests of an ingest and a monitor run."""
    return Tracked(shared_log(arrived.writes, finished.writes), *follow_up(arrived.submissions, finished.routes, output_bucket))


def track_scenes(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after all arrivals and job events; the log, requests, dead letters and rejects are written."""
    tables = {name: read_table(spark, root, name) for name in ("queue_batches", "aux_objects", "job_queues", "active_jobs", "job_events")}
    arrived = plan_ingest(ingest.queue_messages(tables["queue_batches"]), tables["aux_objects"], tables["job_queues"], tables["active_jobs"])
    finished = monitor_jobs(tables["job_events"])
    run = track(arrived, finished)
    out = write_sides(spark, "track_scenes", {
        "ledger_writes": run.writes, "job_requests": run.requests, "dead_letters": run.dead_letters,
        "message_rejects": arrived.rejects, "event_rejects": finished.rejects})
    return lg.fold_ledger(spark.read.parquet(f"{out}/ledger_writes")).select(*TRACKED_COLUMNS)
