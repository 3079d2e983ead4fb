"""Recovery of missed, stalled and outdated scenes. All rows written here are made up for the tests."""

import json
import os
import tempfile

import pytest
from compare import assert_same

from scenetrack.operators import readiness, recovery
from scenetrack.plans import recovery as plans
from scenetrack.plans.retry import redrive_dead_letters
from scenetrack.sources.tables import SCHEMAS, read_table

INPUTS = ["ledger_writes", "job_events", "queue_batches", "aux_objects", "job_queues", "active_jobs", "retry_messages"]


@pytest.mark.parametrize("job, sql", [(plans.recover_missed_scenes, plans.RECOVER_MISSED_SCENES_SQL),
                                      (plans.recover_stalled_scenes, plans.RECOVER_STALLED_SCENES_SQL),
                                      (plans.reprocess_outdated, plans.REPROCESS_OUTDATED_SQL),
                                      (plans.recover_lost_outcomes, plans.RECOVER_LOST_OUTCOMES_SQL),
                                      (plans.triage_dead_letters, plans.TRIAGE_DEAD_LETTERS_SQL)])
def test_jobs_match_sql(spark, medium, odd, job, sql):
    for folder in (medium, odd):
        assert assert_same(job(spark, folder), folder, sql) > 0


def _outputs(decided):
    """The folder in which a job left its decisions and the tables made from them."""
    return os.path.dirname(os.path.dirname(decided.inputFiles()[0].removeprefix("file://")))


def _with_writes(spark, root, out):
    """The input tables with a job's writes appended to the log."""
    folder = tempfile.mkdtemp(prefix="recovery-")
    for name in INPUTS[1:]:
        os.symlink(os.path.join(root, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    log = read_table(spark, root, "ledger_writes")
    new = spark.read.parquet(f"{out}/ledger_writes")
    assert new.selectExpr("min(seq)").first()[0] > log.selectExpr("max(seq)").first()[0] and new.count() == new.select("seq").distinct().count()
    log.unionByName(new).write.parquet(os.path.join(folder, "ledger_writes.parquet"))
    return folder


@pytest.mark.parametrize("job, left", [(plans.recover_missed_scenes, "decision = 'deferred'"), (plans.reprocess_outdated, "NOT released"),
                                       (plans.catch_up, "decision = 'deferred'")])
def test_a_rerun_returns_what_was_deferred(spark, odd, job, left):
    active = readiness.queue_capacity(read_table(spark, odd, "job_queues"), read_table(spark, odd, "active_jobs"), 0)
    active = active.filter("queue_name = 'scene-mask-queue'").first().active_count
    stalled = plans.recover_stalled_scenes(spark, odd).count() if job is plans.catch_up else 0
    first = job(spark, odd, threshold=active + stalled + 30)
    keys = lambda rows: sorted((r.granule_id, r.source_granule_id) for r in rows.collect())
    deferred = keys(first.filter(left))
    assert deferred and first.count() > len(deferred)
    requests = spark.read.parquet(f"{_outputs(first)}/submissions")
    assert requests.count() == 30 + stalled
    again = job(spark, _with_writes(spark, odd, _outputs(first)), threshold=active)
    assert keys(again) == deferred and again.filter(left).count() == len(deferred)


def test_catching_up_serves_waiting_then_missed_then_outdated_scenes(spark, odd):
    rows = plans.catch_up(spark, odd).collect()
    count = {reason: sum(r.reason == reason and r.decision != "awaiting" for r in rows) for reason in ("stalled", "released", "missed", "outdated")}
    active = readiness.queue_capacity(read_table(spark, odd, "job_queues"), read_table(spark, odd, "active_jobs"), 0)
    active = active.filter("queue_name = 'scene-mask-queue'").first().active_count
    slots = count["stalled"] + count["released"] + 1
    got = {(r.reason, r.decision): r["count"] for r in plans.catch_up(spark, odd, threshold=active + slots).groupBy("reason", "decision").count().collect()}
    assert got["stalled", "submitted"] == count["stalled"] and got["released", "submitted"] == count["released"]
    assert got["missed", "submitted"] == 1 and got["missed", "deferred"] == count["missed"] - 1 and got["outdated", "deferred"] == count["outdated"]


def _table(spark, name, rows):
    schema = SCHEMAS[name].simpleString()
    return spark.createDataFrame([(json.dumps(r),) for r in rows], "t string").selectExpr(f"from_json(t, '{schema}') AS r").select("r.*")


def _stalled(spark, log, jobs=(), messages=()):
    """Stalled scenes of one granule, given (source, attempt, state) writes in order."""
    writes = [{"seq": i, "granule_id": "a.b", "source_granule_id": s, "attempt": a, "state": state, "written_at": f"2025-03-01T00:00:{i:02}"}
              for i, (s, a, state) in enumerate(log)]
    jobs = [{"job_name": name, "job_queue": "any", "status": status, "listed_at": f"2025-03-01T00:{minute}:00"} for name, status, minute in jobs]
    messages = [{"queue": "retry", "message_id": "m", "body": json.dumps({"granule_id": "a.b", "source_granule_id": s, "attempt": a})} for s, a in messages]
    log = _table(spark, "ledger_writes", writes)
    found = recovery.stalled_scenes(recovery.states_only(log), log, _table(spark, "active_jobs", jobs), _table(spark, "retry_messages", messages))
    return {r.source_granule_id: (r.last_state, r.attempt) for r in found.collect()}


LOST = [("lost", 0, "SUBMITTED"), ("lost", 0, "FAILURE_RETRYABLE")]
GONE = [("gone", 2, "SUBMITTED")]


def test_stalled_scenes_and_what_keeps_a_scene_from_being_one(spark):
    both = {"lost": ("FAILURE_RETRYABLE", 1), "gone": ("SUBMITTED", 2)}
    assert _stalled(spark, LOST + GONE) == both
    # A success, a final failure at the last attempt, or no submission at all
    others = [("done", 0, "FAILURE_RETRYABLE"), ("done", 1, "SUCCESS"), ("failed", 0, "FAILURE_RETRYABLE"), ("failed", 1, "FAILURE_NONRETRYABLE"), ("waiting", 0, "AWAITING")]
    assert _stalled(spark, LOST + GONE + others) == both
    assert _stalled(spark, [("x", 0, "FAILURE_NONRETRYABLE"), ("x", 1, "SUBMITTED")]) == {"x": ("SUBMITTED", 1)}
    # A job of the last or next attempt, whatever its source; finished and other jobs don't count
    assert _stalled(spark, LOST + GONE, jobs=[("a-b_0", "RUNNING", 10)]) == {"gone": both["gone"]}
    assert _stalled(spark, LOST + GONE, jobs=[("a-b_3", "PENDING", 10), ("a-b_1", "FAILED", 10), ("a-b_7", "RUNNING", 10)]) == {"lost": both["lost"]}
    # A retry message for the next attempt
    assert _stalled(spark, LOST + GONE, messages=[("lost", 0), ("gone", 1)]) == {"gone": both["gone"]}
    # A write after the earliest job listing
    assert _stalled(spark, LOST + GONE, jobs=[("other", "RUNNING", "00")]) == {}


def test_attempts_beyond_the_last_are_rejected(spark):
    found = spark.createDataFrame([("g", "s", 2**31 - 1), ("g", "t", 2**31)], "granule_id string, source_granule_id string, attempt long")
    split = recovery.within_attempts(found)
    assert [r.source_granule_id for r in split.rows.collect()] == ["s"] and dict(split.rows.dtypes)["attempt"] == "int"
    assert [(r.source_granule_id, r.reason) for r in split.rejects.collect()] == [("t", "attempt cannot be raised")]


def test_recorded_outcomes_are_not_lost_again(spark, odd):
    found = plans.recover_lost_outcomes(spark, odd)
    out = _outputs(found)
    assert spark.read.parquet(f"{out}/ledger_writes").count() == found.count() > 0
    assert spark.read.parquet(f"{out}/routes").count() == found.filter("destination IS NOT NULL").count()
    assert plans.recover_lost_outcomes(spark, _with_writes(spark, odd, out)).count() == 0


def test_open_dead_letters_are_the_ones_redriven(spark, odd):
    scenes = plans.triage_dead_letters(spark, odd)
    chosen = spark.read.parquet(f"{_outputs(scenes)}/open_messages")
    again = redrive_dead_letters(spark, odd, chosen)
    wanted = {(r.granule_id, r.source_granule_id) for r in scenes.filter("status = 'open'").collect()}
    assert {(r.granule_id, r.source_granule_id) for r in again.collect()} == wanted
