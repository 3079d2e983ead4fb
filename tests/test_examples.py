"""Worked examples of scene naming, job environments, capacity and readiness.

All bucket names, IDs and messages below are made up for the tests.
"""

import itertools
import json

from scenetrack.operators import admission, ingest, jobs, readiness, retry
from scenetrack.plans import ingest as ingest_plans

SCENE = "S2B_MSIL1C_20240402T031547_N0510_R118_T49QGD_20240402T054233"
GRANULE = "HLS.S30.T49QGD.2024093T031547.v2.0"


def _notification(keys, event="ObjectCreated:Put"):
    records = [{"eventName": event, "s3": {"bucket": {"name": "drop-zone"}, "object": {"key": k}}}
               for k in keys]
    return json.dumps({"Type": "Notification", "Message": json.dumps({"Records": records})})


def _batches(spark, bodies):
    rows = [(i, [{"messageId": f"m{i}", "receiptHandle": "r", "body": b, "attributes": [],
                  "eventSource": "aws:sqs"}]) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "batch_id long, records array<struct<messageId:string,receiptHandle:string,"
              "body:string,attributes:array<struct<name:string,value:string>>,eventSource:string>>"
    ).selectExpr("batch_id", "timestamp_ntz'2025-03-01 00:00:00' AS received_at", "records")


def test_scene_names_give_the_standard_granule(spark):
    bodies = [_notification([f"input/{SCENE}.zip"]), _notification([f"in/tiles/49/{SCENE}.zip"]),
              _notification([f"x/{SCENE}.SAFE.zip"])]
    scenes, rejects = ingest_plans.scenes_of(ingest.queue_messages(_batches(spark, bodies)))
    got = sorted((r.source_granule_id, r.granule_id) for r in scenes.collect())
    assert got == [(SCENE, GRANULE), (SCENE, GRANULE), (SCENE + ".SAFE", GRANULE)]
    assert rejects.count() == 0


def test_bad_names_and_bodies_are_rejected(spark):
    bodies = [_notification(["a/b_c_d.zip"]), _notification([f"a/{SCENE.replace('20240402T', '20240230T', 1)}.zip"]),
              "{not json", json.dumps({"Message": "{\"Records\": 5}"}), _notification([], "x"),
              _notification(["a/deleted.zip"], "ObjectRemoved:Delete"),
              _notification([f"a/{SCENE.replace('20240402T', '2024366T0', 1)}.zip"])]
    scenes, rejects = ingest_plans.scenes_of(ingest.queue_messages(_batches(spark, bodies)))
    assert scenes.count() == 0
    assert sorted(r.reason for r in rejects.collect()) == [
        "Records is not an array", "bad sensing date or time", "bad sensing date or time",
        "body is not JSON", "fewer than six name tokens"]


def test_one_two_and_zero_records(spark):
    bodies = [_notification([f"a/{SCENE}.zip"]), _notification([f"a/{SCENE}.zip", f"b/{SCENE}.zip"]),
              _notification([])]
    arrivals = ingest.object_arrivals(ingest.queue_messages(_batches(spark, bodies))).rows
    counts = {r.batch_id: r["count"] for r in arrivals.groupBy("batch_id").count().collect()}
    assert counts == {0: 1, 1: 2}


def test_readiness_needs_the_day_under_its_own_year(spark):
    aux = spark.createDataFrame([("lasrc_aux/LADS/2024/VJ104ANC.A2024093",),
                                 ("lasrc_aux/LADS/2024/VNP04ANC.A2024093.002.x.nc",),
                                 ("lasrc_aux/LADS/2025/VJ104ANC.A2024094.001.x.nc",),
                                 ("lasrc_aux/LADS/2024/MOD09CMA.A2024095.001.x.nc",)], "key string")
    granules = spark.createDataFrame(
        [("d93", "2024-04-02"), ("d94", "2024-04-03"), ("d95", "2024-04-04"),
         ("g2025", "2025-04-03")], "granule_id string, acquisition_date string"
    ).selectExpr("granule_id", "CAST(acquisition_date AS DATE) AS acquisition_date")
    got = {r.granule_id: (r.aux_keys, r.ready) for r in readiness.aux_readiness(granules, aux).collect()}
    assert got == {"d93": (2, True), "d94": (0, False), "d95": (0, False), "g2025": (0, False)}


def test_a_queue_is_below_its_threshold_until_it_is_reached(spark):
    """Each status counts as often as its place in the list says; unfinished ones make up the active jobs."""
    statuses = ["SUBMITTED", "PENDING", "RUNNABLE", "STARTING", "RUNNING", "SUCCEEDED", "FAILED"]
    listing = [(queue, status) for queue, shift in (("north", 0), ("south", 1), ("unlisted", 5)) for n, status in enumerate(statuses) for _ in range(n + shift)]
    jobs_df = spark.createDataFrame(listing, "job_queue string, status string")
    queues = spark.createDataFrame([("north",), ("south",), ("empty",)], "queue_name string")
    active = {"north": 0 + 1 + 2 + 3 + 4, "south": 1 + 2 + 3 + 4 + 5, "empty": 0}
    for threshold in (0, 1, 10, 11, 15, 16):
        got = {r.queue_name: (r.active_count, r.below) for r in readiness.queue_capacity(queues, jobs_df, threshold).collect()}
        assert got == {name: (n, n < threshold) for name, n in active.items()}
        assert all(readiness.free_slots(queues, jobs_df, name, threshold) == max(threshold - n, 0) for name, n in active.items())


def test_admission_keeps_arrival_order(spark):
    rows = spark.createDataFrame([(i, 10 - i) for i in range(10)], "id int, t int")
    got = {r.id: r.admitted for r in admission.admit_first(rows, ["t", "id"], 3).collect()}
    assert {i for i, a in got.items() if a} == {7, 8, 9}


def test_job_requests_carry_every_kind_of_work_item(spark):
    """All combinations of optional fields, against the rules written in plain Python."""
    rows = list(itertools.product(["a.b.c", "plain"], [None, "", "S2 x"], [0, 41], [None, "", " "]))
    items = spark.createDataFrame(rows, "granule_id string, source_granule_id string, attempt int, debug_bucket string")

    def expected(granule, source, attempt, debug):
        always = [("OUTPUT_BUCKET", "results"), ("GRANULE_ID", granule), ("ATTEMPT", str(attempt))]
        return granule.replace(".", "-") + f"_{attempt}", always + [(n, v) for n, v in (("DEBUG_BUCKET", debug), ("SOURCE_GRANULE_ID", source)) if v]

    requests = admission.submission_manifest(items, "north", "definition", "results").collect()
    assert sorted((r.job_name, [(e.name, e.value) for e in r.environment]) for r in requests) == sorted(expected(*row) for row in rows)


def test_requeue_raises_attempts_and_rejects_bad_bodies(spark):
    rows = [(f"m{a}", "retry", json.dumps({"granule_id": GRANULE, "source_granule_id": SCENE,
                                           "attempt": a, "debug_bucket": None}))
            for a in range(3)]
    rows += [("up", "retry", json.dumps({"GRANULE_ID": GRANULE})),
             ("txt", "retry", json.dumps({"granule_id": GRANULE, "source_granule_id": SCENE, "attempt": "1"})),
             ("none", "retry", json.dumps({"granule_id": GRANULE, "source_granule_id": SCENE})),
             ("cut", "retry", "{\"granule_id\": ")]
    df = spark.createDataFrame(rows, "message_id string, queue string, body string").selectExpr(
        "*", "timestamp_ntz'2025-03-01 00:00:00' AS sent_at")
    out = retry.next_attempts(df)
    assert sorted((r.message_id, r.attempt) for r in out.rows.collect()) == [
        ("m0", 1), ("m1", 2), ("m2", 3), ("none", 1)]
    assert sorted(r.message_id for r in out.rejects.collect()) == ["cut", "txt", "up"]


def test_work_items_take_the_last_repeated_name(spark):
    detail = {"container": {"environment": [
        {"name": "GRANULE_ID", "value": "g"}, {"name": "ATTEMPT", "value": "1"},
        {"name": "SOURCE_GRANULE_ID", "value": "s"}, {"name": "ATTEMPT", "value": " 2 "},
        {"name": "DEBUG_BUCKET", "value": "dbg"}]}}
    events = spark.createDataFrame([("e", "x", "aws.batch", "2025-03-01T00:00:00Z", json.dumps(detail))],
                                   "event_id string, detail_type string, source string, time string, "
                                   "detail string").selectExpr(
        "*", "timestamp_ntz'2025-03-01 00:00:01' AS received_at")
    read = jobs.read_job_events(events).rows
    plain = jobs.job_work_items(read).rows.first()
    debug = jobs.job_work_items(read, with_debug=True).rows.first()
    assert (plain.attempt, plain.debug_bucket, debug.debug_bucket) == (2, None, "dbg")
