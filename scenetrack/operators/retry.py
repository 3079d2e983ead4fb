"""Retry-queue messages: decoding, resubmission and redrive.

A retry message body is a work item ``{granule_id, source_granule_id,
attempt, debug_bucket}``. Resubmission raises the attempt by one with no
cap, writes no ledger record and does not check capacity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenetrack.constants import (DEAD_LETTER, DEFAULT_JOB_DEFINITION, DEFAULT_QUEUE, RETRY,
                                  WORK_ITEM_FIELDS)
from scenetrack.functions import jsonx
from scenetrack.functions.rows import rows_where
from scenetrack.operators.admission import submission_manifest
from scenetrack.operators.ingest import Split


# The largest attempt number that the ledger's column holds.
LAST_ATTEMPT = 2**31 - 1


def decode_work_items(messages: DataFrame) -> Split:
    """Strictly decode message bodies into work items (attempt unchanged).

    Only the four lower-case fields may appear; both IDs must be JSON
    strings; a missing attempt means 0, a present one must be a JSON integer
    that has a successor.
    """
    v = jsonx.parse(F.col("body"))
    m = messages.select("*", v.alias("_v"))
    keys = jsonx.keys(F.col("_v"))
    extra = F.array_except(keys, F.array(*[F.lit(k) for k in WORK_ITEM_FIELDS]))
    akind = jsonx.kind(F.col("_v"), "$.attempt")
    attempt = F.when(akind.isNull(), F.lit(0)).otherwise(
        F.when(akind.isin(jsonx.INTEGER_TYPES), F.try_variant_get(F.col("_v"), "$.attempt", "int")))
    gid = jsonx.string_field(F.col("_v"), "$.granule_id")
    sid = jsonx.string_field(F.col("_v"), "$.source_granule_id")
    debug = F.try_variant_get(F.col("_v"), "$.debug_bucket", "string")
    reason = (F.when(F.col("_v").isNull(), F.lit("body is not JSON"))
              .when(keys.isNull(), F.lit("body is not a JSON object"))
              .when(F.size(extra) > 0, F.concat(F.lit("unknown fields: "), F.array_join(extra, ",")))
              .when(gid.isNull(), F.lit("granule_id missing or not a string"))
              .when(sid.isNull(), F.lit("source_granule_id missing or not a string"))
              .when(attempt.isNull(), F.lit("attempt is not an integer"))
              .when(attempt == LAST_ATTEMPT, F.lit("attempt cannot be raised")))
    decoded = m.select("*", gid.alias("granule_id"), sid.alias("source_granule_id"),
                       attempt.alias("attempt"), debug.alias("debug_bucket"),
                       reason.alias("_reason"))
    ok = rows_where(decoded, F.col("_reason").isNull()).drop("_reason", "_v")
    rejects = rows_where(decoded, F.col("_reason").isNotNull()).select(
        "message_id", F.col("_reason").alias("reason"), F.col("body").alias("raw"))
    return Split(ok, rejects)


def next_attempts(messages: DataFrame, queue: str = RETRY) -> Split:
    """Retry messages as work items with the attempt raised by one."""
    d = decode_work_items(messages.filter(F.col("queue") == queue))
    rows = d.rows.select("message_id", "sent_at", "granule_id", "source_granule_id",
                         (F.col("attempt") + 1).alias("attempt"), "debug_bucket")
    return Split(rows, d.rejects)


def requeue(messages: DataFrame, output_bucket: str, debug_bucket: str | None = None,
            queue: str = RETRY, job_queue: str = DEFAULT_QUEUE,
            definition: str = DEFAULT_JOB_DEFINITION) -> Split:
    """Job requests for the next attempt of each usable message.

    A non-empty deployment ``debug_bucket`` replaces the output bucket.
    Unusable messages are returned as dead letters.
    """
    n = next_attempts(messages, queue)
    out_bucket = debug_bucket if debug_bucket else output_bucket
    rows = submission_manifest(n.rows, job_queue, definition, out_bucket,
                               keep=["message_id", "granule_id", "source_granule_id", "attempt"])
    return Split(rows, n.rejects)


def redrive(messages: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Chosen dead-letter messages re-labelled as retry messages.

    ``chosen`` is a table of ``message_id``; without it every dead letter is
    redriven.
    """
    dead = messages.filter(F.col("queue") == DEAD_LETTER)
    if chosen is not None:
        dead = dead.join(chosen.select("message_id").distinct(), "message_id", "left_semi")
    return dead.withColumn("queue", F.lit(RETRY))


def dead_letters_by_day(messages: DataFrame) -> DataFrame:
    """Messages and distinct messages per day, queue and failure type."""
    return messages.groupBy(F.to_date("sent_at").alias("day"), "queue", "failure_type").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("message_id").alias("distinct_messages"))
