"""The continuous tracker against the batch one, however its two streams are cut and stopped."""

import tempfile

import pytest
from test_streaming import _halves, _land, _rows

from scenetrack.operators import ingest, readiness
from scenetrack.operators import ledger as lg
from scenetrack.plans import tracker
from scenetrack.plans.ingest import plan_ingest
from scenetrack.plans.monitor import monitor_jobs
from scenetrack.sources.tables import read_table
from scenetrack.streaming.tracker import stream_track_scenes


@pytest.fixture(scope="module")
def batch_run(spark, odd):
    """A batch run whose capacity ends half-way: its threshold, ledger and numbers of requests and dead letters."""
    table = lambda name: read_table(spark, odd, name)
    active = readiness.queue_capacity(table("job_queues"), table("active_jobs"), 0).filter("queue_name = 'scene-mask-queue'").first().active_count
    arrived = plan_ingest(ingest.queue_messages(table("queue_batches")), table("aux_objects"), table("job_queues"), table("active_jobs"), threshold=active + 300)
    done = tracker.track(arrived, monitor_jobs(table("job_events")))
    assert arrived.deferred.count() > 0
    return active + 300, _rows(lg.fold_ledger(done.writes), tracker.TRACKED_COLUMNS), done.requests.count(), done.dead_letters.count()


@pytest.mark.parametrize("parts, ahead", [((1, 2), "arrivals"), ((2, 1), "events")])
def test_the_ledger_does_not_depend_on_batches_or_restarts(spark, odd, batch_run, parts, ahead):
    threshold, want, requests, dead_letters = batch_run
    arrivals, events, state = (tempfile.mkdtemp(prefix=p) for p in ("arrivals-", "events-", "state-"))
    batches, finished = _halves(read_table(spark, odd, "queue_batches"), "received_at"), _halves(read_table(spark, odd, "job_events"), "received_at")

    def go():
        return stream_track_scenes(spark, arrivals, events, odd, state, files_per_batch=1, threshold=threshold)

    if ahead != "events":
        _land(batches[0], ["received_at", "batch_id"], parts[0], arrivals)
    if ahead != "arrivals":
        _land(finished[0], ["received_at", "event_id"], parts[1], events)
    go()
    if ahead == "events":
        _land(batches[0], ["received_at", "batch_id"], parts[0], arrivals)
    if ahead == "arrivals":
        _land(finished[0], ["received_at", "event_id"], parts[1], events)
    _land(batches[1], ["received_at", "batch_id"], 1, arrivals, tag="b", start=100)
    _land(finished[1], ["received_at", "event_id"], 1, events, tag="b", start=100)
    got = _rows(go(), tracker.TRACKED_COLUMNS)
    short = lambda rows, others: [r[:5] for r in rows if r not in others][:20]
    assert (short(got, want), short(want, got)) == ([], [])
    assert len(got) == len(want)
    assert spark.read.parquet(f"{state}/job_requests").count() == requests
    assert spark.read.parquet(f"{state}/dead_letters").count() == dead_letters
