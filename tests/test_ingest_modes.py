"""Ingest modes: first message only, strict batches and a binding capacity.

The notifications, buckets and job listings below are made up for the tests.
"""

import json

from scenetrack.operators import ingest
from scenetrack.plans import ingest as plans

SCENE = "S2B_MSIL1C_20240402T031547_N0510_R118_T49QGD_20240402T054233"
OTHER = "S2A_MSIL1C_20240403T022801_N0510_R046_T51RTN_20240403T041926"
MSG = "message_id string"


def _body(key):
    message = {"Records": [{"eventName": "ObjectCreated:Put",
                            "s3": {"bucket": {"name": "drop"}, "object": {"key": key}}}]}
    return json.dumps({"Message": json.dumps(message)})


def _batches(spark, batches):
    rows = []
    for i, bodies in enumerate(batches):
        rows.append((i, f"2025-03-01 00:0{i}:00", [
            {"messageId": f"m{i}-{j}", "receiptHandle": "r", "body": b, "attributes": [],
             "eventSource": "q"} for j, b in enumerate(bodies)]))
    return spark.createDataFrame(
        rows, "batch_id long, t string, records array<struct<messageId:string,receiptHandle:string,"
              "body:string,attributes:array<struct<name:string,value:string>>,eventSource:string>>"
    ).selectExpr("batch_id", "CAST(t AS TIMESTAMP_NTZ) AS received_at", "records")


def _tables(spark, active=0):
    aux = spark.createDataFrame([("lasrc_aux/LADS/2024/VJ104ANC.A2024093.001.x.nc",)], "key string")
    queues = spark.createDataFrame([("scene-mask-queue",)], "queue_name string")
    jobs = spark.createDataFrame([("scene-mask-queue", "RUNNING", f"j{i}") for i in range(active)],
                                 "job_queue string, status string, job_name string")
    return aux, queues, jobs


def test_first_only_ignores_later_messages(spark):
    batches = _batches(spark, [[_body(f"a/{SCENE}.zip"), _body(f"a/{OTHER}.zip")]])
    aux, queues, jobs = _tables(spark)
    plan = plans.plan_ingest(ingest.queue_messages(batches, first_only=True), aux, queues, jobs)
    assert [(r.position, r.decision) for r in plan.decisions.collect()] == [(0, "submitted")]


def test_strict_mode_fails_a_batch_with_a_bad_message(spark):
    batches = _batches(spark, [[_body(f"a/{SCENE}.zip"), "{broken"], [_body(f"a/{OTHER}.zip")]])
    aux, queues, jobs = _tables(spark)
    plan = plans.plan_ingest(ingest.queue_messages(batches), aux, queues, jobs, strict=True)
    assert [(r.batch_id, r.decision) for r in plan.decisions.collect()] == [(1, "awaiting")]
    assert [r.batch_id for r in plan.failed_batches.collect()] == [0]


def test_capacity_defers_ready_arrivals_beyond_the_free_slots(spark):
    bodies = [[_body(f"a/{SCENE}.zip")] for _ in range(5)] + [[_body(f"a/{OTHER}.zip")]]
    batches = _batches(spark, bodies)
    aux, queues, jobs = _tables(spark, active=8)
    plan = plans.plan_ingest(ingest.queue_messages(batches), aux, queues, jobs, threshold=10,
                             seq_base=100)
    got = sorted((r.batch_id, r.decision) for r in plan.decisions.collect())
    assert got == [(0, "submitted"), (1, "submitted"), (2, "deferred"), (3, "deferred"),
                   (4, "deferred"), (5, "awaiting")]
    writes = sorted((r.seq, r.state) for r in plan.writes.collect())
    assert writes == [(101, "SUBMITTED"), (102, "SUBMITTED"), (103, "AWAITING")]
    assert plan.submissions.count() == 2 and plan.deferred.count() == 3


def test_fail_fast_raises_on_the_first_bad_message(spark):
    import pytest
    batches = _batches(spark, [[_body(f"a/{SCENE}.zip"), "{broken"]])
    aux, queues, jobs = _tables(spark)
    with pytest.raises(ValueError, match="batch 0 message 1"):
        plans.plan_ingest(ingest.queue_messages(batches), aux, queues, jobs, fail_fast=True)
