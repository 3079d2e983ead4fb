"""Job-event and retry operators against plain SQL, plus unit examples."""

import json

import pytest
from compare import assert_same

from scenetrack.operators import jobs
from scenetrack.plans import monitor, retry

CASES = [
    (monitor.read_job_events, monitor.READ_JOB_EVENTS_SQL, ("job_info",)),
    (monitor.dedupe_job_events, monitor.DEDUPE_JOB_EVENTS_SQL, ()),
    (monitor.job_facts, monitor.JOB_FACTS_SQL, ("job_info",)),
    (monitor.classify_jobs, "SELECT event_id, received_at, job_id, exit_code, status_reason, state "
                            f"FROM ({monitor.CLASSIFY_JOBS_SQL})", ()),
    (monitor.job_work_items, monitor.JOB_WORK_ITEMS_SQL, ()),
    (monitor.job_work_items_with_debug, monitor.JOB_WORK_ITEMS_WITH_DEBUG_SQL, ()),
    (monitor.monitor_jobs_job, monitor.MONITOR_JOBS_SQL, ("job_info",)),
    (monitor.route_failures, monitor.ROUTE_FAILURES_SQL, ("body",)),
    (monitor.failures_by_day, monitor.FAILURES_BY_DAY_SQL, ()),
    (monitor.event_lag_by_day, monitor.EVENT_LAG_BY_DAY_SQL, ()),
    (monitor.compute_usage_by_day, monitor.COMPUTE_USAGE_BY_DAY_SQL, ()),
    (retry.next_attempts, retry.NEXT_ATTEMPTS_SQL, ()),
    (retry.requeue, retry.REQUEUE_SQL, ()),
    (retry.redrive_dead_letters, retry.REDRIVE_DEAD_LETTERS_SQL, ()),
    (retry.dead_letters_by_day, retry.DEAD_LETTERS_BY_DAY_SQL, ()),
]


@pytest.mark.parametrize("fn,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql, json_cols):
    assert_same(fn(spark, odd), odd, sql, json_cols=json_cols)


def test_classification_examples(spark):
    # exit 0; exit 1; host loss without exit code; cancellation without exit code
    rows = [(0, "Essential container in task exited"), (1, "Essential container in task exited"),
            (None, "Host EC2 (instance i-0) terminated."), (None, "Job cancelled by user")]
    df = spark.createDataFrame(rows, "exit_code int, reason string")
    got = [r[0] for r in df.select(jobs.classify(df.exit_code, df.reason)).collect()]
    assert got == ["SUCCESS", "FAILURE_NONRETRYABLE", "FAILURE_RETRYABLE", "FAILURE_NONRETRYABLE"]


def test_routing_examples(spark):
    # dead letter; final retry; non-final retry; success; more tries than allowed
    rows = [("FAILURE_NONRETRYABLE", 1, 3), ("FAILURE_RETRYABLE", 3, 3),
            ("FAILURE_RETRYABLE", 1, 3), ("SUCCESS", 1, 3), ("FAILURE_RETRYABLE", 4, 3)]
    df = spark.createDataFrame(rows, "state string, tries int, allowed int")
    got = [r[0] for r in df.select(jobs.destination(df.state, df.tries, df.allowed)).collect()]
    assert got == ["dead_letter", "retry", None, None, None]


def test_compute_usage_ignores_redeliveries_and_odd_tries(spark):
    # Made-up events: the job's second event counts; of its tries two have times in order, one of them failed.
    hour, day = 3_600_000, "2025-03-02"
    start = 1_740_873_600_000
    tries = [{"startedAt": start, "stoppedAt": start + hour, "container": {"exitCode": 0}},
             {"startedAt": start, "stoppedAt": start + 2 * hour, "container": {}},
             {"startedAt": start, "stoppedAt": start - 1}, {"startedAt": str(start), "stoppedAt": start + hour}, {}]
    detail = {"jobId": "j", "jobQueue": "q", "status": "FAILED", "container": {"vcpus": 2}}
    rows = [("e1", 1, json.dumps(detail | {"attempts": tries[:1]})), ("e2", 2, json.dumps(detail | {"attempts": tries})),
            ("e2", 2, json.dumps(detail | {"attempts": tries})), ("e3", 3, "{cut"), ("e4", 4, json.dumps(detail | {"jobId": None}))]
    events = spark.createDataFrame(rows, "event_id string, n int, detail string").selectExpr(
        "event_id", "'x' AS detail_type", "'aws.batch' AS source", "'2025-03-02T00:00:00Z' AS time",
        "timestamp_ntz'2025-03-02 00:00:00' + make_interval(0, 0, 0, 0, 0, n) AS received_at", "detail")
    got = jobs.compute_usage_by_day(jobs.read_job_events(events).rows).collect()
    assert [(str(r.day), r.job_queue, r.tries, r.vcpu_hours, r.lost_vcpu_hours) for r in got] == [(day, "q", 2, 6.0, 4.0)]


def test_duration_percentiles_are_group_values_near_the_exact_rank(spark, odd):
    import duckdb
    got = monitor.job_duration_percentiles(spark, odd).collect()
    con = duckdb.connect()
    rows = con.execute(f"""
      SELECT json_extract_string(detail, '$.jobQueue') q,
             (json_extract(detail, '$.stoppedAt')::BIGINT
              - json_extract(detail, '$.startedAt')::BIGINT) / 1000.0 d,
             TRY_CAST(json_extract_string(detail, '$.container.exitCode') AS INT) e,
             coalesce(json_extract_string(detail, '$.statusReason'), '') r
      FROM (SELECT detail FROM read_parquet('{odd}/job_events.parquet')
            WHERE json_valid(detail) AND starts_with(ltrim(detail), '{{'))
      WHERE json_extract_string(detail, '$.status') IN ('FAILED', 'SUCCEEDED')
        AND json_extract(detail, '$.startedAt') IS NOT NULL
        AND json_extract(detail, '$.stoppedAt') IS NOT NULL""").fetchall()
    groups = {}
    for q, d, e, r in rows:
        state = ("SUCCESS" if e == 0 else "FAILURE_RETRYABLE"
                 if e is None and r.startswith("Host EC2") else "FAILURE_NONRETRYABLE")
        groups.setdefault((state, q), []).append(float(d))
    assert {(r.state, r.job_queue) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.state, r.job_queue)])
        assert r.jobs == len(values)
        assert abs(r.mean_seconds - sum(values) / len(values)) < 1e-6
        for p, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            assert v in values
            exact = max(0, int(-(-p * len(values) // 1)) - 1)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert min(abs(i - exact) for i in ranks) <= max(1, 0.01 * len(values))
