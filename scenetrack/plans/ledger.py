"""Ledger jobs over the write log: fold, merge, lookups and ledger reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenetrack.operators import ledger as lg
from scenetrack.session import new_run_dir
from scenetrack.sources.tables import read_table


def _writes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_writes")


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return lg.fold_ledger(_writes(spark, root))


def prune_superseded(spark: SparkSession, root: str) -> DataFrame:
    """Writes not superseded by a later write of their key."""
    return lg.prune_superseded(_writes(spark, root).select(*lg.WRITE_COLUMNS))


def promote_failures(spark: SparkSession, root: str) -> DataFrame:
    """Surviving writes, failures refiled under a later success."""
    return lg.promote_failures(_writes(spark, root).select(*lg.WRITE_COLUMNS))


def fold_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The current ledger: one record per key, filed state and attempt."""
    return _ledger(spark, root)


def merge_ledger(spark: SparkSession, root: str, cut: int | None = None) -> DataFrame:
    """Fold the writes up to ``cut``, then merge the later ones into it.

    ``cut`` defaults to the median seq; any cut gives the full fold. The merged
    ledger is written as a new version.
    """
    writes = _writes(spark, root)
    if cut is None:
        cut_col = writes.select(F.percentile_approx("seq", 0.5, 100_000)).scalar()
    else:
        cut_col = F.lit(cut)
    # The existing ledger is a stored version in practice; materialize it once.
    base = lg.fold_ledger(writes.filter(F.col("seq") <= cut_col)).checkpoint(eager=True)
    merged = lg.merge_ledger(base, writes.filter(F.col("seq") > cut_col), log=writes)
    version = f"{new_run_dir(spark, 'merge_ledger')}/ledger"
    merged.write.parquet(version)
    return spark.read.schema(merged.schema).parquet(version)


def lookup_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The winning ledger record of each point lookup."""
    requests = read_table(spark, root, "lookup_requests")
    return lg.lookup_attempts(requests, lg.fold_ledger(lg.writes_of(_writes(spark, root), requests)))


def list_attempts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Attempts per key and filed state."""
    return lg.list_attempts(_ledger(spark, root), state)


def retry_loops(spark: SparkSession, root: str, min_attempt: int = 3) -> DataFrame:
    """Keys resubmitted at least ``min_attempt`` times."""
    return lg.retry_loops(_writes(spark, root), min_attempt)


def time_to_success(spark: SparkSession, root: str) -> DataFrame:
    """Time from each key's first write to its first success."""
    return lg.time_to_success(_writes(spark, root))


def ledger_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ledger records, granules and keys per state and acquisition date."""
    return lg.ledger_state_counts(_ledger(spark, root))


def progress_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How many scenes were done, in work, failed or waiting at the end of each day."""
    return lg.progress_by_day(_writes(spark, root))


def granule_history(spark: SparkSession, root: str) -> DataFrame:
    """Ordered write history of every key."""
    return lg.granule_history(_writes(spark, root))


def awaiting_backlog_by_tile(spark: SparkSession, root: str) -> DataFrame:
    """Keys still waiting for auxiliary data, per tile."""
    return lg.awaiting_backlog_by_tile(_ledger(spark, root))


def success_rate_by_tile(spark: SparkSession, root: str) -> DataFrame:
    """Share of keys with a success, per tile."""
    return lg.success_rate_by_tile(_ledger(spark, root))


def orphan_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Active jobs unknown to the ledger."""
    return lg.orphan_jobs(read_table(spark, root, "active_jobs"), _ledger(spark, root))


# The ledger by the window recipe: first later SUBMITTED / terminal / SUCCESS
# of each write, drops, refiling, then the last record per filed slot.
FOLD_LEDGER_SQL = """
WITH w AS (
  SELECT seq, granule_id, source_granule_id, attempt, state, job_info,
    min(CASE WHEN state = 'SUBMITTED' THEN seq END) OVER later AS next_submitted,
    min(CASE WHEN state IN ('SUCCESS', 'FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE')
             THEN seq END) OVER later AS next_terminal,
    min(CASE WHEN state = 'SUCCESS' THEN seq END) OVER later AS next_success
  FROM ledger_writes
  WINDOW later AS (PARTITION BY granule_id, source_granule_id ORDER BY seq
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
p AS (
  SELECT *,
    CASE WHEN state IN ('FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE') AND next_success IS NOT NULL
         THEN 'SUCCESS' ELSE state END AS filed,
    CASE WHEN state IN ('FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE') AND next_success IS NOT NULL
         THEN next_success ELSE seq END AS eff,
    CASE state WHEN 'FAILURE_RETRYABLE' THEN 2 WHEN 'FAILURE_NONRETRYABLE' THEN 1 ELSE 0 END AS prio
  FROM w
  WHERE NOT ((state = 'AWAITING' AND next_submitted IS NOT NULL)
          OR (state = 'SUBMITTED' AND next_terminal IS NOT NULL))
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY granule_id, source_granule_id, filed, attempt
                               ORDER BY eff DESC, prio DESC, seq DESC) AS rn
  FROM p
)
SELECT granule_id, source_granule_id, filed AS state, attempt, eff AS seq,
       state AS logged_state, job_info
FROM r WHERE rn = 1
"""

PRUNE_SUPERSEDED_SQL = """
WITH w AS (
  SELECT seq, granule_id, source_granule_id, attempt, state, job_info,
    max(CASE WHEN state = 'SUBMITTED' THEN seq END)
      OVER (PARTITION BY granule_id, source_granule_id) AS last_submitted,
    max(CASE WHEN state IN ('SUCCESS', 'FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE') THEN seq END)
      OVER (PARTITION BY granule_id, source_granule_id) AS last_terminal
  FROM ledger_writes
)
SELECT seq, granule_id, source_granule_id, attempt, state, job_info FROM w
WHERE NOT ((state = 'AWAITING' AND coalesce(last_submitted > seq, false))
        OR (state = 'SUBMITTED' AND coalesce(last_terminal > seq, false)))
"""

PROMOTE_FAILURES_SQL = f"""
WITH kept AS ({PRUNE_SUPERSEDED_SQL}),
s AS (SELECT granule_id, source_granule_id, seq FROM ledger_writes WHERE state = 'SUCCESS')
SELECT k.seq, k.granule_id, k.source_granule_id, k.attempt,
  CASE WHEN k.state IN ('FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE') AND n.next_success IS NOT NULL
       THEN 'SUCCESS' ELSE k.state END AS state,
  k.state AS logged_state,
  CASE WHEN k.state IN ('FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE') AND n.next_success IS NOT NULL
       THEN n.next_success ELSE k.seq END AS effective_seq,
  k.job_info
FROM kept k
LEFT JOIN (
  SELECT k2.seq, min(s.seq) AS next_success
  FROM kept k2 JOIN s ON s.granule_id = k2.granule_id
    AND s.source_granule_id = k2.source_granule_id AND s.seq > k2.seq
  GROUP BY k2.seq
) n ON n.seq = k.seq
"""

LIST_ATTEMPTS_SQL = f"""
SELECT granule_id, source_granule_id, state, list_sort(list(DISTINCT attempt)) AS attempts
FROM ({FOLD_LEDGER_SQL}) GROUP BY granule_id, source_granule_id, state
"""

RETRY_LOOPS_SQL = """
SELECT granule_id, source_granule_id, max(attempt) AS max_attempt, count(*) AS writes,
  count(*) FILTER (WHERE state = 'FAILURE_RETRYABLE') AS retryable_failures,
  bool_or(state = 'SUCCESS') AS has_success,
  min(written_at) AS first_written, max(written_at) AS last_written
FROM ledger_writes GROUP BY granule_id, source_granule_id HAVING max(attempt) >= 3
"""

TIME_TO_SUCCESS_SQL = """
WITH f AS (
  SELECT granule_id, source_granule_id, min(written_at) AS first_written,
    arg_min(written_at, seq) FILTER (WHERE state = 'SUCCESS') AS first_success,
    arg_min(attempt, seq) FILTER (WHERE state = 'SUCCESS') AS success_attempt,
    count(*) FILTER (WHERE state = 'SUCCESS') AS successes
  FROM ledger_writes GROUP BY granule_id, source_granule_id
)
SELECT granule_id, source_granule_id, first_written, first_success, success_attempt,
  CAST(floor(epoch_us(first_success) / 1e6 - epoch_us(first_written) / 1e6) AS BIGINT) AS seconds
FROM f WHERE successes > 0
"""

def granule_date_sql(column: str = "granule_id") -> str:
    """SQL for the acquisition date of a granule ID, NULL when it is not valid."""
    t = f"string_split({column}, '.')[4]"
    year = f"TRY_CAST(substr({t}, 1, 4) AS INT)"
    day = f"TRY_CAST(substr({t}, 5, 3) AS INT)"
    last = (f"CASE WHEN ({year} % 4 = 0 AND {year} % 100 <> 0) OR {year} % 400 = 0 "
            "THEN 366 ELSE 365 END")
    return f"""CASE WHEN len(string_split({column}, '.')) = 6
      AND regexp_full_match({t}, '[0-9]{{7}}T[0-9]{{6}}')
      AND TRY_CAST(substr({t}, 9, 2) AS INT) < 24
      AND TRY_CAST(substr({t}, 11, 2) AS INT) < 60
      AND TRY_CAST(substr({t}, 13, 2) AS INT) < 60
      AND {day} BETWEEN 1 AND {last}
     THEN CAST(make_date({year}, 1, 1) + ({day} - 1) * INTERVAL 1 DAY AS DATE) END"""


LEDGER_STATE_COUNTS_SQL = f"""
SELECT state, {granule_date_sql()} AS acquisition_date, count(*) AS records,
  count(DISTINCT granule_id) AS granules,
  count(DISTINCT (granule_id, source_granule_id)) AS keys
FROM ({FOLD_LEDGER_SQL}) GROUP BY ALL
"""

AWAITING_BACKLOG_BY_TILE_SQL = f"""
WITH k AS (
  SELECT granule_id, source_granule_id FROM ({FOLD_LEDGER_SQL})
  GROUP BY granule_id, source_granule_id HAVING bool_and(state = 'AWAITING')
)
SELECT CASE WHEN len(string_split(granule_id, '.')) >= 3 THEN string_split(granule_id, '.')[3] END
         AS tile,
       count(*) AS keys, count(DISTINCT granule_id) AS granules
FROM k GROUP BY ALL
"""

SUCCESS_RATE_BY_TILE_SQL = f"""
WITH k AS (
  SELECT granule_id, source_granule_id, bool_or(state = 'SUCCESS') AS s,
         bool_or(state IN ('FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE')) AS f
  FROM ({FOLD_LEDGER_SQL}) GROUP BY granule_id, source_granule_id
)
SELECT CASE WHEN len(string_split(granule_id, '.')) >= 3 THEN string_split(granule_id, '.')[3] END
         AS tile,
       count(*) AS keys, count(*) FILTER (WHERE s) AS succeeded,
       count(*) FILTER (WHERE f AND NOT s) AS failed_only,
       count(*) FILTER (WHERE s) / count(*) AS success_rate
FROM k GROUP BY ALL
"""

LOOKUP_ATTEMPTS_SQL = f"""
WITH l AS ({FOLD_LEDGER_SQL}),
best AS (
  SELECT granule_id, source_granule_id, attempt,
    arg_min(state, CASE state WHEN 'SUCCESS' THEN 0 WHEN 'FAILURE_RETRYABLE' THEN 1
      WHEN 'FAILURE_NONRETRYABLE' THEN 2 WHEN 'AWAITING' THEN 3 ELSE 4 END) AS st
  FROM l GROUP BY ALL
)
SELECT r.request_id, r.granule_id, r.source_granule_id, r.attempt,
  l.state IS NOT NULL AS found, l.state, l.logged_state, l.seq, l.job_info
FROM lookup_requests r
LEFT JOIN best b ON b.granule_id = r.granule_id AND b.source_granule_id = r.source_granule_id
  AND b.attempt = r.attempt
LEFT JOIN l ON l.granule_id = b.granule_id AND l.source_granule_id = b.source_granule_id
  AND l.attempt = b.attempt AND l.state = b.st
"""

ORPHAN_JOBS_SQL = f"""
SELECT job_id, job_name, job_queue, status, listed_at FROM active_jobs a
WHERE status IN ('SUBMITTED', 'PENDING', 'RUNNABLE', 'STARTING', 'RUNNING')
  AND NOT EXISTS (
    SELECT 1 FROM ({FOLD_LEDGER_SQL}) l
    WHERE replace(l.granule_id, '.', '-') || '_' || CAST(l.attempt AS VARCHAR) = a.job_name)
"""

GRANULE_HISTORY_SQL = """
SELECT granule_id, source_granule_id, count(*) AS writes,
  list_filter(['SUCCESS', 'FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE', 'AWAITING', 'SUBMITTED'],
              lambda s: list_contains(list(state), s)) AS states,
  list({'seq': seq, 'attempt': attempt, 'state': state, 'written_at': written_at,
        'has_job_info': job_info IS NOT NULL} ORDER BY seq) AS history
FROM ledger_writes GROUP BY granule_id, source_granule_id
"""

# Every day's log is looked at as a whole.
PROGRESS_BY_DAY_SQL = """
WITH k AS (
  SELECT d.day, w.granule_id, w.source_granule_id,
    max(CASE WHEN state = 'SUBMITTED' THEN seq END) AS submitted,
    max(CASE WHEN state IN ('SUCCESS', 'FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE') THEN seq END) AS outcome,
    bool_or(state = 'SUCCESS') AS done, bool_or(state LIKE 'FAILURE%') AS failed
  FROM (SELECT DISTINCT CAST(written_at AS DATE) AS day FROM ledger_writes) d JOIN ledger_writes w ON CAST(w.written_at AS DATE) <= d.day
  GROUP BY ALL
),
s AS (
  SELECT day, CASE WHEN done THEN 'succeeded' WHEN submitted IS NOT NULL AND (outcome IS NULL OR outcome < submitted) THEN 'submitted'
                   WHEN failed THEN 'failed' ELSE 'waiting' END AS standing FROM k
)
SELECT day, count(*) AS known, count(*) FILTER (WHERE standing = 'succeeded') AS succeeded,
  count(*) FILTER (WHERE standing = 'submitted') AS submitted, count(*) FILTER (WHERE standing = 'failed') AS failed,
  count(*) FILTER (WHERE standing = 'waiting') AS waiting
FROM s GROUP BY day
"""
