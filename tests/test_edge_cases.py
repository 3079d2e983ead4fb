"""Rare inputs of the ledger, the retry queue and the streams. All rows are made up for the tests."""

import json
import tempfile

from scenetrack.functions.ids import time_token_parts
from scenetrack.operators import ledger as lg
from scenetrack.operators import retry
from scenetrack.plans import store as store_plans
from scenetrack.streaming import jobs as streams
from tests_data import write_rows

WRITES = lg.WRITE_SCHEMA


def _rows(df):
    return sorted((r.granule_id, r.state, r.attempt, r.seq) for r in df.collect())


def test_late_writes_of_keys_with_equal_seq_equal_a_full_fold(spark):
    log = spark.createDataFrame(
        [(n, g, "s", 0, state, None) for g in ("a", "b") for n, state in ((1, "AWAITING"), (3, "SUBMITTED"), (5, "SUCCESS"))], WRITES)
    base = lg.fold_ledger(log.filter("seq <> 3"))
    merged = lg.merge_ledger(base, log.filter("seq = 3"), log=log)
    assert _rows(merged) == _rows(lg.fold_ledger(log))


def test_a_time_token_ends_with_its_last_digit(spark):
    tokens = spark.createDataFrame([("2024093T031547",), ("2024093T031547\n",)], "t string")
    assert [r[0] for r in tokens.select(time_token_parts("t")["valid"]).collect()] == [True, False]


def test_an_attempt_without_successor_is_rejected_alone(spark):
    body = lambda n: json.dumps({"granule_id": "g", "source_granule_id": "s", "attempt": n})
    rows = spark.createDataFrame([("last", "retry", body(2**31 - 1)), ("good", "retry", body(4))], "message_id string, queue string, body string")
    out = retry.requeue(rows.selectExpr("*", "timestamp_ntz'2025-03-01 00:00:00' AS sent_at"), "out", job_queue="q", definition="d")
    assert [(r.message_id, r.attempt, r.job_queue, r.job_definition) for r in out.rows.collect()] == [("good", 5, "q", "d")]
    assert [r.message_id for r in out.rejects.collect()] == ["last"]


def test_an_empty_log_replays_and_publishes_to_an_empty_ledger(spark):
    empty = spark.createDataFrame([], WRITES)
    assert store_plans.replay_batches(empty, tempfile.mkdtemp(prefix="replay-"), 3).count() == 0
    path = f"{tempfile.mkdtemp(prefix='publish-')}/v1"
    store_plans.publish(lg.fold_ledger(empty), path)
    assert store_plans.read_published(spark, path).count() == 0


def test_running_counts_know_granules_without_a_date(spark):
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="state-")
    for n in (1, 2):
        write_rows(spark, "ledger_writes", [{"seq": n, "granule_id": "no date", "source_granule_id": "s", "attempt": 0, "state": "AWAITING"}], folder)
        got = streams.stream_state_summary(spark, folder, state, files_per_batch=1).collect()
    assert [(r.writes, r.granules) for r in got] == [(2, 1)]


def test_deferred_scenes_are_submitted_once_jobs_finish(spark):
    folder, state, side = (tempfile.mkdtemp(prefix=f"{n}-") for n in ("in", "state", "side"))
    scene = "S2B_MSIL1C_20240402T031547_N0510_R118_T49QGD_20240402T054233"
    body = json.dumps({"Message": json.dumps({"Records": [{"eventName": "ObjectCreated:Put", "s3": {"bucket": {"name": "drop"}, "object": {"key": f"a/{scene}.zip"}}}]})})
    write_rows(spark, "aux_objects", [{"key": "lasrc_aux/LADS/2024/VJ104ANC.A2024093.001.x.nc"}], f"{side}/aux")
    write_rows(spark, "job_queues", [{"queue_name": "scene-mask-queue"}], f"{side}/queues")

    def batch(n, listed):
        listing = f"{side}/jobs{n}"
        write_rows(spark, "active_jobs", [{"job_id": f"j{n}", "job_name": "other", "job_queue": "scene-mask-queue", "status": "SUCCEEDED", "listed_at": listed}], listing)
        write_rows(spark, "queue_batches", [{"batch_id": n, "records": [{"messageId": f"m{n}", "body": body}]}], folder)
        got = streams.stream_ingest(spark, folder, state, f"{side}/aux", f"{side}/queues", listing, threshold=1, files_per_batch=1)
        return {r.batch_id: r.decision for r in got.collect()}

    assert batch(1, "2025-01-01") == {1: "submitted"}
    assert batch(2, "2025-01-01") == {1: "submitted", 2: "deferred"}  # the listing is older than the first job
    assert batch(3, "2999-01-01") == {1: "submitted", 2: "submitted", 3: "deferred"}  # that job has left the listing
