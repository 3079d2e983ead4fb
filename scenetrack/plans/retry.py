"""The requeue job and retry-queue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scenetrack.constants import DEFAULT_OUTPUT_BUCKET
from scenetrack.operators import retry
from scenetrack.operators.ingest import Split
from scenetrack.plans.outputs import write_sides
from scenetrack.session import new_run_dir
from scenetrack.sources.tables import read_table

REQUEUE_COLUMNS = ["message_id", "granule_id", "source_granule_id", "attempt", "job_name",
                   "output_bucket", "environment"]


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retry_messages")


def write_requeue(run: Split, path: str) -> None:
    """Job requests and dead letters of one requeue run."""
    run.rows.write.mode("overwrite").parquet(f"{path}/submissions")
    run.rejects.write.mode("overwrite").parquet(f"{path}/dead_letter")


def next_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Retry messages decoded with the next attempt number; bad bodies go to rejects."""
    out = retry.next_attempts(_messages(spark, root))
    write_sides(spark, "next_attempts", {"rejects": out.rejects})
    return out.rows


def requeue(spark: SparkSession, root: str, output_bucket: str = DEFAULT_OUTPUT_BUCKET,
            debug_bucket: str | None = None) -> DataFrame:
    """Job requests for every usable retry message; unusable ones to dead letter."""
    run = retry.requeue(_messages(spark, root), output_bucket, debug_bucket)
    out = new_run_dir(spark, "requeue")
    write_requeue(run, out)
    return spark.read.parquet(f"{out}/submissions").select(*REQUEUE_COLUMNS)


def redrive_dead_letters(spark: SparkSession, root: str,
                         chosen: DataFrame | None = None) -> DataFrame:
    """Chosen dead letters pushed back through the requeue job."""
    run = retry.requeue(retry.redrive(_messages(spark, root), chosen), DEFAULT_OUTPUT_BUCKET)
    out = new_run_dir(spark, "redrive")
    write_requeue(run, out)
    return spark.read.parquet(f"{out}/submissions").select(*REQUEUE_COLUMNS)


def dead_letters_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Retry and dead-letter messages per day and failure type."""
    return retry.dead_letters_by_day(_messages(spark, root))


# Work items decoded from message bodies: only the four lower-case fields,
# string IDs, an integer attempt (0 when absent).
DECODED_MESSAGES_SQL = """
WITH m AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS t FROM retry_messages
),
o AS (
  SELECT *, json_keys(body) AS k, json_type(body, '$.attempt') AS att FROM m WHERE t = 'OBJECT'
)
SELECT message_id, queue, sent_at,
  json_extract_string(body, '$.granule_id') AS granule_id,
  json_extract_string(body, '$.source_granule_id') AS source_granule_id,
  CASE WHEN att IS NULL THEN 0
       WHEN att IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.attempt') AS INTEGER)
  END AS attempt,
  json_extract_string(body, '$.debug_bucket') AS debug_bucket
FROM o
WHERE len(list_filter(k, lambda x: x NOT IN ('granule_id', 'source_granule_id', 'attempt',
                                             'debug_bucket'))) = 0
  AND json_type(body, '$.granule_id') = 'VARCHAR'
  AND json_type(body, '$.source_granule_id') = 'VARCHAR'
  AND (att IS NULL OR TRY_CAST(CASE WHEN att IN ('BIGINT', 'UBIGINT')
                                    THEN json_extract_string(body, '$.attempt') END AS INTEGER)
                       IS NOT NULL)
"""

NEXT_ATTEMPTS_SQL = f"""
SELECT message_id, sent_at, granule_id, source_granule_id, attempt + 1 AS attempt, debug_bucket
FROM ({DECODED_MESSAGES_SQL}) WHERE queue = 'retry'
"""


def _requeue_sql(queue: str) -> str:
    return f"""
SELECT message_id, granule_id, source_granule_id, attempt + 1 AS attempt,
  replace(granule_id, '.', '-') || '_' || CAST(attempt + 1 AS VARCHAR) AS job_name,
  'scene-mask-output' AS output_bucket,
  list_filter([{{'name': 'OUTPUT_BUCKET', 'value': 'scene-mask-output'}},
               {{'name': 'GRANULE_ID', 'value': granule_id}},
               {{'name': 'ATTEMPT', 'value': CAST(attempt + 1 AS VARCHAR)}},
               {{'name': 'DEBUG_BUCKET', 'value': debug_bucket}},
               {{'name': 'SOURCE_GRANULE_ID', 'value': source_granule_id}}],
              lambda e: e.name NOT IN ('DEBUG_BUCKET', 'SOURCE_GRANULE_ID')
                        OR coalesce(e.value, '') <> '') AS environment
FROM ({DECODED_MESSAGES_SQL}) WHERE queue = '{queue}'
"""


REQUEUE_SQL = _requeue_sql("retry")
REDRIVE_DEAD_LETTERS_SQL = _requeue_sql("dead_letter")

DEAD_LETTERS_BY_DAY_SQL = """
SELECT CAST(sent_at AS DATE) AS day, queue, failure_type, count(*) AS messages,
       count(DISTINCT message_id) AS distinct_messages
FROM retry_messages GROUP BY ALL
"""
