"""Streams against their batch equivalents, with several micro-batches and a restart."""

import json
import os
import tempfile

from scenetrack.operators import ledger as lg
from scenetrack.operators import jobs, retry
from scenetrack.plans import ingest as ingest_plans
from scenetrack.plans import monitor as monitor_plans
from scenetrack.sources.tables import read_table
from scenetrack.streaming import jobs as streams
from scenetrack.streaming.tracker import stream_track_scenes_job
from tests_data import write_rows


def _land(df, order, parts, folder, tag="a", start=0):
    """Write ``df`` as ``parts`` files in ``order``, one file per range, oldest first."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    staging = tempfile.mkdtemp(prefix="stage-")
    ranked.write.mode("overwrite").parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    for i, name in enumerate(files):
        target = os.path.join(folder, f"{tag}-{i:05d}.parquet")
        os.replace(os.path.join(staging, name), target)
        os.utime(target, (1_700_000_000 + start + i, 1_700_000_000 + start + i))
    return len(files)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_ledger_equals_fold_after_restart(spark, odd):
    writes = read_table(spark, odd, "ledger_writes")
    folder = tempfile.mkdtemp(prefix="in-")
    state = tempfile.mkdtemp(prefix="state-")
    cut = writes.selectExpr("percentile_approx(seq, 0.5)").first()[0]
    first = writes.filter(f"seq <= {cut}")
    second = writes.filter(f"seq > {cut}")
    _land(first, ["seq"], 3, folder)
    streams.stream_ledger(spark, folder, state, files_per_batch=1)
    # Stop, land later writes, restart from the checkpoint.
    _land(second, ["seq"], 2, folder, tag="b", start=100)
    got = streams.stream_ledger(spark, folder, state, files_per_batch=1)
    want = lg.fold_ledger(writes)
    assert _rows(got, lg.LEDGER_COLUMNS) == _rows(want, lg.LEDGER_COLUMNS)


def test_stream_state_summary_counts_writes(spark, odd):
    writes = read_table(spark, odd, "ledger_writes")
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="state-")
    _land(writes, ["seq"], 4, folder)
    got = streams.stream_state_summary(spark, folder, state, files_per_batch=1)
    from scenetrack.functions.ids import granule_acquisition_date
    from pyspark.sql import functions as F
    want = writes.groupBy("state", granule_acquisition_date("granule_id").alias("acquisition_date")) \
        .agg(F.count(F.lit(1)).alias("writes"), F.count_distinct("granule_id").alias("granules"))
    cols = ["state", "acquisition_date", "writes", "granules"]
    assert _rows(got, cols) == _rows(want, cols)


def test_stream_dedupe_equals_batch(spark, odd):
    events = read_table(spark, odd, "job_events")
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="state-")
    _land(events, ["received_at", "event_id"], 3, folder)
    got = streams.stream_dedupe_job_events(spark, folder, state, files_per_batch=1)
    want = jobs.dedupe_job_events(events)
    cols = ["event_id", "detail_type", "source", "time", "received_at", "detail"]
    assert _rows(got, cols) == _rows(want, cols)


def test_stream_requeue_equals_batch(spark, odd):
    messages = read_table(spark, odd, "retry_messages")
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="state-")
    _land(messages, ["sent_at", "message_id"], 3, folder)
    got = streams.stream_requeue(spark, folder, state, files_per_batch=1)
    want = retry.requeue(messages, "scene-mask-output").rows
    cols = ["message_id", "granule_id", "source_granule_id", "attempt", "job_name", "output_bucket"]
    assert _rows(got, cols) == _rows(want, cols)


def test_stream_monitor_equals_fold_of_batch_writes(spark, odd):
    events = read_table(spark, odd, "job_events")
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="state-")
    _land(events, ["received_at", "event_id"], 3, folder)
    got = streams.stream_monitor(spark, folder, state, files_per_batch=1)
    run = monitor_plans.monitor_jobs(events)
    want = lg.fold_ledger(run.writes)
    cols = ["granule_id", "source_granule_id", "state", "attempt", "logged_state", "job_info"]
    assert _rows(got, cols) == _rows(want, cols)


def test_stream_ingest_uncapped_equals_batch(spark, odd):
    batches = read_table(spark, odd, "queue_batches")
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="state-")
    _land(batches, ["received_at", "batch_id"], 3, folder)
    got = streams.stream_ingest(spark, folder, state, aux_path=f"{odd}/aux_objects.parquet",
                                threshold=1 << 62, files_per_batch=1)
    scenes, rejects = ingest_plans.scenes_of(ingest_plans.ingest.queue_messages(batches))
    want = ingest_plans.decide(scenes, read_table(spark, odd, "aux_objects"), 1 << 62)
    assert _rows(got, ingest_plans.DECISION_COLUMNS) == _rows(want, ingest_plans.DECISION_COLUMNS)
    assert {r.decision for r in got.collect()} <= {"submitted", "awaiting"}


def _halves(df, order_col):
    cut = df.selectExpr(f"percentile_approx({order_col}, 0.5)").first()[0]
    return df.filter(f"{order_col} <= '{cut}'"), df.filter(f"{order_col} > '{cut}'")


def test_stream_dedupe_restart_keeps_seen_ids(spark, odd):
    events = read_table(spark, odd, "job_events")
    first, second = _halves(events, "received_at")
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="state-")
    _land(first, ["received_at", "event_id"], 2, folder)
    streams.stream_dedupe_job_events(spark, folder, state, files_per_batch=1)
    _land(second, ["received_at", "event_id"], 2, folder, tag="b", start=100)
    got = streams.stream_dedupe_job_events(spark, folder, state, files_per_batch=1)
    cols = ["event_id", "detail_type", "source", "time", "received_at", "detail"]
    assert _rows(got, cols) == _rows(jobs.dedupe_job_events(events), cols)


def test_stream_requeue_restart_has_no_lost_or_repeated_rows(spark, odd):
    messages = read_table(spark, odd, "retry_messages")
    first, second = _halves(messages, "sent_at")
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="state-")
    _land(first, ["sent_at", "message_id"], 2, folder)
    streams.stream_requeue(spark, folder, state, files_per_batch=1)
    _land(second, ["sent_at", "message_id"], 2, folder, tag="b", start=100)
    got = streams.stream_requeue(spark, folder, state, files_per_batch=1)
    want = retry.requeue(messages, "scene-mask-output").rows
    cols = ["message_id", "granule_id", "source_granule_id", "attempt", "job_name"]
    assert _rows(got, cols) == _rows(want, cols)


def test_ledger_versions_rewrite_only_touched_days(spark):
    from scenetrack.operators.versions import current_ledger, publish_merge
    schema = "seq bigint, granule_id string, source_granule_id string, attempt int, state string, job_info string"
    g1, g2 = "HLS.S30.T1.2025060T000000.v2.0", "HLS.S30.T2.2025061T000000.v2.0"
    state = tempfile.mkdtemp(prefix="state-")
    first = spark.createDataFrame([(1, g1, "s", 0, "SUBMITTED", None), (2, g2, "s", 0, "SUBMITTED", None)], schema)
    second = spark.createDataFrame([(3, g1, "s", 0, "SUCCESS", "{}")], schema)
    publish_merge(spark, os.path.join(state, "ledger"), first, 0)
    publish_merge(spark, os.path.join(state, "ledger"), second, 1)
    written = sorted(d for d in os.listdir(os.path.join(state, "ledger", "v00000001", "data"))
                     if d.startswith("_day="))
    assert written == ["_day=2025-03-01"]
    got = sorted((r.granule_id, r.state) for r in current_ledger(spark, os.path.join(state, "ledger")).collect())
    assert got == [(g1, "SUCCESS"), (g2, "SUBMITTED")]


def test_capped_stream_counts_earlier_submissions_against_capacity(spark):
    from test_ingest_modes import SCENE, _batches, _body, _tables
    aux, queues, jobs_df = _tables(spark, active=8)
    root = tempfile.mkdtemp(prefix="tables-")
    aux.write.parquet(f"{root}/aux")
    queues.selectExpr("queue_name", "'arn' AS queue_arn", "1 AS priority", "'ENABLED' AS state") \
        .write.parquet(f"{root}/queues")
    jobs_df.selectExpr("job_name AS job_id", "job_name", "job_queue", "status",
                       "timestamp_ntz'2025-03-01 00:00:00' AS created_at",
                       "timestamp_ntz'2025-03-01 00:00:00' AS listed_at").write.parquet(f"{root}/jobs")
    batches = _batches(spark, [[_body(f"a/{SCENE}.zip")] for _ in range(4)])
    folder, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="state-")
    _land(batches, ["received_at", "batch_id"], 2, folder)
    got = streams.stream_ingest(spark, folder, state, aux_path=f"{root}/aux",
                                queues_path=f"{root}/queues", jobs_path=f"{root}/jobs",
                                threshold=10, files_per_batch=1)
    decisions = sorted((r.batch_id, r.decision) for r in got.collect())
    assert decisions == [(0, "submitted"), (1, "submitted"), (2, "deferred"), (3, "deferred")]


def _folder_tables(spark):
    """Tables stored as folders of two files each; the scenes and messages in them are made up."""
    from test_ingest_modes import OTHER, SCENE, _body
    root = tempfile.mkdtemp(prefix="tables-")
    body = json.dumps({"granule_id": "g", "source_granule_id": SCENE, "attempt": 0})
    for n, scene in enumerate([SCENE, OTHER]):
        write_rows(spark, "queue_batches", [{"batch_id": n, "received_at": f"2025-03-01T00:0{n}:00", "records": [{"messageId": f"m{n}", "body": _body(f"a/{scene}.zip")}]}],
                   f"{root}/queue_batches.parquet")
        write_rows(spark, "retry_messages", [{"message_id": f"m{n}", "queue": "retry", "body": body}], f"{root}/retry_messages.parquet")
        write_rows(spark, "ledger_writes", [{"seq": n, "granule_id": f"g{n}", "source_granule_id": "s", "attempt": 0, "state": "AWAITING"}], f"{root}/ledger_writes.parquet")
        write_rows(spark, "job_events", [{"event_id": f"e{n}", "detail": "{}"}], f"{root}/job_events.parquet")
        write_rows(spark, "active_jobs", [{"job_id": f"j{n}", "job_name": f"j{n}", "job_queue": "other", "status": "RUNNING", "listed_at": "2025-03-01T00:00:00"}], f"{root}/active_jobs.parquet")
    write_rows(spark, "aux_objects", [{"key": "lasrc_aux/LADS/2024/VJ104ANC.A2024093.001.x.nc"}], f"{root}/aux_objects.parquet")
    write_rows(spark, "job_queues", [{"queue_name": "scene-mask-queue"}], f"{root}/job_queues.parquet")
    return root


def test_streams_read_every_file_of_a_table_folder(spark):
    root = _folder_tables(spark)
    assert sorted((r.batch_id, r.decision) for r in streams.stream_ingest_job(spark, root).collect()) == [(0, "submitted"), (1, "awaiting")]
    assert streams.stream_ledger_job(spark, root).count() == 2
    assert streams.stream_dedupe_job_events_job(spark, root).count() == 2
    assert stream_track_scenes_job(spark, root).count() == 2


def test_uncapped_ingest_reads_table_folders_and_waits_for_arrivals(spark):
    root = _folder_tables(spark)
    got = streams.stream_ingest_uncapped_job(spark, root)
    assert sorted((r.batch_id, r.decision) for r in got.collect()) == [(0, "submitted"), (1, "awaiting")]
    nothing, state = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="state-")
    idle = streams.stream_ingest(spark, nothing, state, aux_path=f"{root}/aux_objects.parquet")
    assert idle.dtypes == got.dtypes and idle.count() == 0


def test_requeue_reads_table_folders_and_waits_for_messages(spark):
    got = streams.stream_requeue_job(spark, _folder_tables(spark))
    assert sorted((r.message_id, r.attempt) for r in got.collect()) == [("m0", 1), ("m1", 1)]
    idle = streams.stream_requeue(spark, tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="state-"))
    assert idle.dtypes == got.dtypes and idle.count() == 0
