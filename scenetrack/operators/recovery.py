"""Scenes that fell out of the tracker's hands, found by comparing what should have happened with the write log.

Each function returns candidates only: one row per scene key, with all that is needed to decide
about it. ``scenetrack.plans.recovery`` admits them, requests jobs and writes the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenetrack.constants import (ACTIVE_JOB_STATUSES, FAILURE_NONRETRYABLE, FAILURE_RETRYABLE, FAILURES,
                                  SUBMITTED, SUCCESS)
from scenetrack.functions import jsonx
from scenetrack.functions.ids import job_name
from scenetrack.functions.ordered import global_rank
from scenetrack.functions.times import utc_now
from scenetrack.operators import ledger as lg
from scenetrack.operators import jobs, retry
from scenetrack.operators.ingest import ARRIVAL_ORDER, Split
from scenetrack.operators.ledger import KEY


def states_only(writes: DataFrame) -> DataFrame:
    """The ledger without job details, which are most of its bytes."""
    return lg.fold_ledger(writes.withColumn("job_info", F.lit(None).cast("string")))


def missed_scenes(scenes: DataFrame, writes: DataFrame) -> DataFrame:
    """Notified scenes of which the log has no write at all.

    ``arrivals`` counts every notification of the scene; the place of its first one in the arrival
    order rides along.
    """
    first = F.min(F.struct(*ARRIVAL_ORDER))
    notified = scenes.groupBy(*KEY).agg(F.count(F.lit(1)).alias("arrivals"), F.min("acquisition_date").alias("acquisition_date"),
                                        first.alias("_first"))
    missed = notified.join(writes.select(*KEY).distinct(), KEY, "left_anti")
    return missed.select(*KEY, "arrivals", "acquisition_date", F.col("_first.received_at").alias("first_received"), "_first.*")


def stalled_scenes(ledger: DataFrame, writes: DataFrame, jobs: DataFrame, messages: DataFrame) -> DataFrame:
    """Scenes without a success whose last attempt is neither running, nor queued for a retry, nor given up.

    ``last_state`` says how the last attempt ended, and ``attempt`` (a long) is the one to make now: the
    next after a failure, the same again when the job vanished without an outcome. A scene written
    after the job listing was made may have a job that the listing doesn't show, so it is left alone.
    Job names lack the source ID, so a job of another source of the granule counts as well.
    """
    state, attempt = F.col("state"), F.col("attempt").cast("long")
    last = ledger.groupBy(*KEY).agg(
        F.bool_or(state == SUCCESS).alias("done"),
        F.max(F.when(state.isin(SUBMITTED, *FAILURES), attempt)).alias("last"),
        F.max(F.when(state == FAILURE_RETRYABLE, attempt)).alias("lost"),
        F.max(F.when(state == FAILURE_NONRETRYABLE, attempt)).alias("failed"))
    failed_now = F.coalesce(F.col("lost") == F.col("last"), F.lit(False))
    open_ = last.filter(~F.col("done") & F.col("last").isNotNull() & ~F.coalesce(F.col("failed") == F.col("last"), F.lit(False)))

    listed_at = jobs.select(F.min("listed_at")).first()[0]
    if listed_at is not None:
        open_ = open_.join(writes.filter(F.col("written_at") > F.lit(listed_at)).select(*KEY).distinct(), KEY, "left_anti")
    running = jobs.filter(F.col("status").isin(ACTIVE_JOB_STATUSES)).select("job_name").distinct()
    for number in (F.col("last"), F.col("last") + 1):
        open_ = open_.withColumn("job_name", job_name("granule_id", number)).join(running, "job_name", "left_anti")
    queued = retry.next_attempts(messages).rows.select(*KEY, (F.col("attempt").cast("long") - 1).alias("last")).distinct()
    open_ = open_.join(queued, [*KEY, "last"], "left_anti")
    return open_.select(*KEY, F.when(failed_now, F.lit(FAILURE_RETRYABLE)).otherwise(F.lit(SUBMITTED)).alias("last_state"),
                        (F.col("last") + failed_now.cast("long")).alias("attempt"))


def outdated_scenes(writes: DataFrame, image: str) -> DataFrame:
    """Scenes whose last success was not made by ``image`` and that nobody has submitted since.

    ``last_image`` is NULL if the stored job detail doesn't name one. ``success_seq`` is the success's
    place in the log and ``attempt`` (a long) the next one.
    """
    succeeded = F.col("state") == SUCCESS
    made_by = F.when(succeeded, jsonx.string_field(jsonx.parse(F.col("job_info")), "$.container.image"))
    # The image is taken out of each success before the shuffle, which then carries no job details.
    narrow = writes.select(*KEY, "seq", "state", "attempt", made_by.alias("image"))
    last = narrow.groupBy(*KEY).agg(
        F.max_by(F.struct("image"), F.when(succeeded, F.col("seq"))).alias("_made"),
        F.max(F.when(succeeded, F.col("seq"))).alias("success_seq"),
        F.max(F.when(F.col("state") == SUBMITTED, F.col("seq"))).alias("_submitted"),
        (F.max("attempt").cast("long") + 1).alias("attempt"))
    made = F.col("_made.image")
    again = F.coalesce(F.col("_submitted") > F.col("success_seq"), F.lit(False))
    return last.filter(F.col("success_seq").isNotNull() & ~again & ~made.eqNullSafe(F.lit(image))).select(
        *KEY, made.alias("last_image"), "attempt", "success_seq")


def within_attempts(rows: DataFrame) -> Split:
    """Rows whose long ``attempt`` fits the ledger's column; the others can't be submitted and are rejects."""
    fits = F.col("attempt") <= retry.LAST_ATTEMPT
    return Split(rows.filter(fits).withColumn("attempt", F.col("attempt").cast("int")),
                 rows.filter(~fits).select(*KEY, F.lit("attempt cannot be raised").alias("reason")))


def writes_after(rows: DataFrame, order: list[str], state: Column, last_seq: int, writer: str) -> DataFrame:
    """Ledger writes for ``rows`` (key and attempt) in ``order``, all later than ``last_seq``."""
    ranked = global_rank(rows.withColumn("_state", state), [F.col(c) for c in order], name="_n")
    return ranked.select((F.lit(last_seq) + F.col("_n")).alias("seq"), *KEY, F.col("attempt").cast("int").alias("attempt"),
                         F.col("_state").alias("state"), F.lit(None).cast("string").alias("job_info"),
                         utc_now().alias("written_at"), F.lit(writer).alias("writer"))


def lost_outcomes(items: DataFrame, writes: DataFrame) -> DataFrame:
    """Outcomes of finished jobs that the write log lacks, one row per scene, attempt and state.

    ``items`` are routed work items. Of several events the last received one counts. A scene that has
    succeeded or gone on to a later attempt keeps no ``destination``.
    """
    outcome = [*KEY, "attempt", "state"]
    event = F.struct("event_id", "received_at", "job_info", "destination", "failure_type", "debug_bucket")
    last = items.groupBy(*outcome).agg(F.max_by(event, F.struct("received_at", "event_id", "job_info")).alias("_e"))
    lost = last.join(writes.select(*outcome).distinct(), outcome, "left_anti").select(*outcome, "_e.*")
    known = writes.select(*outcome).join(lost.select(*KEY).distinct(), KEY, "left_semi").unionByName(lost.select(*outcome))
    newest = known.groupBy(*KEY).agg(F.bool_or(F.col("state") == SUCCESS).alias("_done"), F.max("attempt").alias("_newest"))
    current = ~F.col("_done") & (F.col("attempt") == F.col("_newest"))
    return lost.join(newest, KEY).withColumn("destination", F.when(current, F.col("destination"))).drop("_done", "_newest")


def dead_scenes(messages: DataFrame, writes: DataFrame) -> DataFrame:
    """Scenes of decoded dead-letter messages, with what the write log says of them.

    ``status`` is finished after any success, running if the last write is a submission, else open. The
    exit code and reason come from the scene's last non-retryable failure.
    """
    scenes = messages.groupBy(*KEY).agg(F.max("attempt").alias("attempt"), F.count_distinct("message_id").alias("messages"),
                                        F.min("sent_at").alias("first_sent"))
    failed = F.col("state") == FAILURE_NONRETRYABLE
    log = writes.join(messages.select(*KEY).distinct(), KEY, "left_semi").groupBy(*KEY).agg(
        F.bool_or(F.col("state") == SUCCESS).alias("_done"), F.max_by("state", "seq").alias("_last"),
        F.max_by(F.when(failed, F.struct("job_info")), F.when(failed, F.col("seq"))).alias("_failure"))
    parsed = scenes.join(log, KEY, "left").withColumn("_v", jsonx.parse(F.col("_failure.job_info")))
    detail, is_object = jobs.detail_fields(F.col("_v")), jsonx.keys(F.col("_v")).isNotNull()
    status = F.when(F.col("_done"), "finished").when(F.col("_last") == SUBMITTED, "running").otherwise("open")
    return parsed.select(*KEY, "attempt", "messages", "first_sent", status.alias("status"),
                         F.when(is_object, detail["exit_code"]).alias("exit_code"),
                         F.when(is_object, F.coalesce(detail["status_reason"], F.lit(""))).alias("status_reason"))
