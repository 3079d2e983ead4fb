"""Ingest and monitor on one ledger. The messages, jobs and IDs of the first test are made up for it."""

import json

from ledger_model import replay
from test_ingest_modes import OTHER, SCENE, _batches, _body, _tables

from scenetrack.constants import DEFAULT_JOB_DEFINITION, DEFAULT_QUEUE_ARN, HOST_LOSS_PREFIX
from scenetrack.operators import ingest
from scenetrack.operators import ledger as lg
from scenetrack.plans import tracker
from scenetrack.plans.ingest import plan_ingest
from scenetrack.plans.monitor import monitor_jobs
from scenetrack.sources.tables import SCHEMAS, read_table


def _finished(request, minute, exit_code=None):
    """The event of a finished job that ran with the environment of a job request."""
    container = {"environment": [e.asDict() for e in request.environment]}
    if exit_code is not None:
        container["exitCode"] = exit_code
    detail = {"jobId": f"job-{minute}", "jobName": request.job_name, "jobQueue": DEFAULT_QUEUE_ARN,
              "jobDefinition": f"{DEFAULT_JOB_DEFINITION}:1", "status": "SUCCEEDED" if exit_code == 0 else "FAILED",
              "statusReason": HOST_LOSS_PREFIX, "retryStrategy": {"attempts": 1}, "attempts": [{"container": {}}],
              "container": container}
    return f"event-{minute}", f"2025-03-01 00:{minute}:00", json.dumps(detail)


def _events(spark, rows):
    events = spark.createDataFrame(rows, "event_id string, received_at string, detail string").selectExpr(
        "event_id", "'Batch Job State Change' AS detail_type", "'aws.batch' AS source", "'2025-03-01T00:00:00Z' AS time",
        "CAST(received_at AS TIMESTAMP_NTZ) AS received_at", "detail")
    return events.select(*[c for c in SCHEMAS["job_events"].names if c in events.columns])


def test_a_scene_goes_from_arrival_through_failure_and_retry_to_success(spark):
    arrived = plan_ingest(ingest.queue_messages(_batches(spark, [[_body(f"a/{SCENE}.zip"), _body(f"a/{OTHER}.zip")]])), *_tables(spark))

    def state(events):
        run = tracker.track(arrived, monitor_jobs(_events(spark, events)))
        ledger = {(r.source_granule_id, r.state, r.attempt, r.logged_state) for r in lg.fold_ledger(run.writes).collect()}
        return ledger, {r.attempt: r for r in run.requests.collect()}, run.dead_letters.count()

    waiting = (OTHER, "AWAITING", 0, "AWAITING")
    ledger, requests, dead = state([])
    assert (ledger, set(requests), dead) == ({waiting, (SCENE, "SUBMITTED", 0, "SUBMITTED")}, {0}, 0)
    lost = _finished(requests[0], 10)
    ledger, requests, dead = state([lost])
    assert (ledger, set(requests), dead) == ({waiting, (SCENE, "FAILURE_RETRYABLE", 0, "FAILURE_RETRYABLE")}, {0, 1}, 0)
    assert requests[1].job_queue == requests[0].job_queue and requests[1].job_definition == requests[0].job_definition
    done = _finished(requests[1], 20, exit_code=0)
    assert state([lost, done])[0] == {waiting, (SCENE, "SUCCESS", 0, "FAILURE_RETRYABLE"), (SCENE, "SUCCESS", 1, "SUCCESS")}
    assert state([_finished(requests[0], 10, exit_code=3)])[2] == 1


def test_the_shared_ledger_equals_a_write_by_write_replay(spark, odd):
    table = lambda name: read_table(spark, odd, name)
    arrived = plan_ingest(ingest.queue_messages(table("queue_batches")), table("aux_objects"), table("job_queues"), table("active_jobs"))
    came = {r.batch_id: r.received_at for r in table("queue_batches").select("batch_id", "received_at").collect()}
    states = {"submitted": "SUBMITTED", "awaiting": "AWAITING"}
    log = [((came[r.batch_id], 0, r.batch_id, r.position, r.record_index), r.granule_id, r.source_granule_id, 0, states[r.decision], None)
           for r in arrived.decisions.collect() if r.decision in states]
    log += [((r.received_at, 1, r.event_id, r.job_info), r.granule_id, r.source_granule_id, r.attempt, r.state, r.job_info)
            for r in monitor_jobs(table("job_events")).outcomes.collect()]
    numbered = [(n, *row[1:]) for n, row in enumerate(sorted(log, key=lambda row: row[0]))]
    want = sorted((g, s, state, attempt, logged, str(info)) for g, s, state, attempt, _, logged, info in replay(numbered))
    got = tracker.track_scenes(spark, odd).collect()
    assert sorted((r.granule_id, r.source_granule_id, r.state, r.attempt, r.logged_state, str(r.job_info)) for r in got) == want
