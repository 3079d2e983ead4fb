"""Ledger store jobs: round trips, replay, resume and backfill."""

import json
import os
import tempfile

from compare import assert_same
from ledger_model import replay

from scenetrack.operators import ledger as lg
from scenetrack.operators import store
from scenetrack.plans import ledger as ledger_plans
from scenetrack.plans import monitor
from scenetrack.plans import store as plans
from scenetrack.sources import object_trees
from scenetrack.sources.object_trees import write_objects
from scenetrack.sources.tables import read_table

SCHEMA = "seq bigint, granule_id string, source_granule_id string, attempt int, state string, job_info string"
G = "HLS.S30.T49QGD.2024093T031547.v2.0"
S = "S2B_MSIL1C_20240402T031547_N0510_R118_T49QGD_20240402T054233"


def _canon(text):
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)


def test_export_then_import_gives_the_ledger_back(spark, medium):
    ledger = lg.fold_ledger(read_table(spark, medium, "ledger_writes"))
    exported = store.export_ledger(ledger).rows
    objects = exported.selectExpr("key", "body", "current_timestamp() AS last_modified")
    imported = store.import_ledger(objects)
    assert imported.rejects.count() == 0
    got = {(r.granule_id, r.source_granule_id, r.state, r.attempt, r.logged_state,
            _canon(r.job_info))
           for r in imported.rows.collect()}
    want = {(r.granule_id, r.source_granule_id, r.state, r.attempt, r.logged_state,
             _canon(r.job_info))
            for r in ledger.filter("granule_id NOT LIKE '%-%' AND source_granule_id NOT LIKE '%-%'")
            .collect()}
    assert got == want


def test_key_layout_for_each_state(spark):
    for state in ["SUCCESS", "FAILURE_RETRYABLE", "FAILURE_NONRETRYABLE", "AWAITING", "SUBMITTED"]:
        ledger = lg.fold_ledger(spark.createDataFrame([(1, G, S, 0, state, None)], SCHEMA))
        key = store.export_ledger(ledger, "logs/").rows.first().key
        assert key == (f"logs/state={state.lower()}/platform=S30/acquisition_date=2024-04-02"
                       f"/granule_id={G}/source_granule_id={S}/attempt=0.json")


def test_import_skips_other_names_and_rejects_bad_keys(spark):
    # made-up store objects for the test
    body = f'{{"granule_id": "{G}", "source_granule_id": "{S}", "attempt": 0, "state": "SUCCESS", "job_info": null}}'
    good = f"logs/state=success/platform=S30/acquisition_date=2024-04-02/granule_id={G}/source_granule_id={S}/attempt="
    objects = spark.createDataFrame([
        (good + "0.json", body), (good + "10.json", body), (good + "last.json", body),
        (good + "7.txt", body), (good.replace("success", "lost") + "1.json", body),
        (good + "2.json", "{truncated"),
    ], "key string, body string").selectExpr("*", "current_timestamp() AS last_modified")
    out = store.import_ledger(objects)
    assert sorted(r.attempt for r in out.rows.collect()) == [0, 10]
    assert sorted(r.reason for r in out.rejects.collect()) == [
        "body is not a JSON object", "unknown state folder"]


def test_replay_batches_equals_fold_and_resumes(spark, odd):
    writes = read_table(spark, odd, "ledger_writes").select(*lg.WRITE_COLUMNS)
    want = {tuple(r) for r in lg.fold_ledger(writes).collect()}
    state_dir = os.path.join(tempfile.mkdtemp(prefix="replay-"), "state")
    first = plans.replay_batches(writes.limit(0).unionByName(writes), state_dir, batches=3)
    assert {tuple(r) for r in first.collect()} == want
    # A second run over the same folder resumes after the last version.
    again = plans.replay_batches(writes, state_dir, batches=3)
    assert {tuple(r) for r in again.collect()} == want


def test_migrate_equals_replay_of_store_then_writes(spark):
    imported = spark.createDataFrame([
        ("k1", G, S, "SUBMITTED", 0, "SUBMITTED", None),
        ("k2", G, S, "AWAITING", 0, "AWAITING", None),
        ("k3", G, "other", "FAILURE_RETRYABLE", 1, "FAILURE_RETRYABLE", "{}"),
    ], "key string, granule_id string, source_granule_id string, state string, attempt int, "
       "logged_state string, job_info string").selectExpr("*", "current_timestamp() AS last_modified")
    writes = spark.createDataFrame([(10, G, S, 0, "SUCCESS", "{}"), (11, G, "other", 2, "SUCCESS", "{}")],
                                   SCHEMA)
    got = {(r.source_granule_id, r.state, r.attempt, r.seq, r.origin)
           for r in store.migrate(imported, writes).collect()}
    assert got == {(S, "SUCCESS", 0, 10, "writes"), (S, "AWAITING", 0, None, "store"),
                   ("other", "SUCCESS", 1, 11, "writes"), ("other", "SUCCESS", 2, 11, "writes")}


def test_publish_returns_the_fold(spark, small):
    assert_same(plans.publish_ledger(spark, small), small, ledger_plans.FOLD_LEDGER_SQL,
                json_cols=("job_info",))


def test_an_exported_ledger_comes_back_from_its_files(spark, small):
    tree = tempfile.mkdtemp(prefix="objects-") + "/a +%20b"
    writes = read_table(spark, small, "ledger_writes")
    ledger = lg.fold_ledger(writes)
    write_objects(store.export_ledger(ledger).rows, tree)
    for name, text in [("logs/notes.txt", "no record"), ("logs/state=lost/attempt=1.json", "{}"), ("attempt=3.json", "[]")]:
        os.makedirs(os.path.dirname(os.path.join(tree, name)), exist_ok=True)
        with open(os.path.join(tree, name), "w") as file:
            file.write(text)
    restored = plans.restore_ledger(spark, tree)
    record = lambda r: (r.granule_id, r.source_granule_id, r.state, r.attempt, r.logged_state, _canon(r.job_info))
    want = {record(r) for r in ledger.collect()}
    assert {record(r) for r in restored.collect()} == want and restored.count() == len(want)
    out = os.path.dirname(os.path.dirname(os.path.dirname(restored.inputFiles()[0].removeprefix("file://"))))
    assert sorted(r.path for r in spark.read.parquet(f"{out}/rejects").collect()) == ["attempt=3.json", "logs/state=lost/attempt=1.json"]
    # Later writes apply to it as to any ledger.
    g, s = next((r[0], r[1]) for r in want if r[2] == "SUBMITTED")
    merged = lg.merge_ledger(restored, spark.createDataFrame([(1, g, s, 0, "SUCCESS", None)], SCHEMA))
    assert {r.state for r in merged.collect() if (r.granule_id, r.source_granule_id) == (g, s)} == {"SUCCESS"}


def test_tasks_list_the_files_of_a_tree(spark, tmp_path):
    texts = {"top": "1", "a/x+y %41": "\u00e9\n2", "a/b/c/_d=1/e": "3", "a/b/empty": "", "a/_hidden/f": "4", "a/.g": "5"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    files = object_trees.read_objects(spark, str(tmp_path))
    assert files.inputFiles() == []  # no file is named in the plan, which the driver holds
    got = sorted(tuple(r) for r in files.collect())
    assert {key: body for key, body, _ in got} == {k: texts[k] for k in ("top", "a/x+y %41", "a/b/c/_d=1/e")}
    assert got == sorted(tuple(r) for r in object_trees._read_by_spark(spark, str(tmp_path), f"{tmp_path}/").collect())
    assert [r.key for r in object_trees.read_objects(spark, str(tmp_path), "^t").collect()] == ["top"]


def test_of_files_that_hold_one_record_the_shortest_path_counts(spark):
    key = f"state=success/platform=S30/acquisition_date={{}}/granule_id={G}/source_granule_id={S}/attempt={{}}.json"
    body = '{{"state": "{}"}}'
    names = [("2024-04-02", "00", "LONG"), ("2024-04-02", "0", "SECOND"), ("2024-04-01", "0", "FIRST"), ("2024-04-01", "3000000000", "BEYOND")]
    objects = spark.createDataFrame([(key.format(day, n), body.format(state)) for day, n, state in names], "key string, body string")
    got = store.restored(store.import_ledger(objects.selectExpr("*", "current_timestamp() AS last_modified")).rows).collect()
    assert [(r.attempt, r.logged_state) for r in got] == [(0, "FIRST")]


def test_release_reconciliation_and_stored_details_match_sql(spark, odd, medium):
    for folder in (odd, medium):
        assert assert_same(plans.release_awaiting(spark, folder), folder, plans.RELEASE_AWAITING_SQL) > 0
        assert assert_same(plans.ledger_store_reconcile(spark, folder), folder, plans.LEDGER_STORE_RECONCILE_SQL) > 0
        assert assert_same(monitor.lookup_job_details(spark, folder), folder, monitor.LOOKUP_JOB_DETAILS_SQL) > 0


def test_few_lookups_skip_most_row_groups(spark, tmp_path):
    path = str(tmp_path / "version")
    ledger = spark.range(60_000).selectExpr(
        "concat('G', lpad(cast(id * 7919 % 60000 AS string), 6, '0')) AS granule_id", "'s' AS source_granule_id", "'SUCCESS' AS state",
        "0 AS attempt", "id AS seq", "'SUCCESS' AS logged_state", "cast(id AS string) AS job_info")
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("parquet.block.size", "20000")
    try:
        plans.publish(ledger, path)
    finally:
        hadoop.unset("parquet.block.size")
    requests = spark.createDataFrame([(1, "G000123", "s", 0), (2, "G059999", "s", 0), (3, "G000123x", "s", 0), (4, None, "s", 0)],
                                     "request_id long, granule_id string, source_granule_id string, attempt int")
    got = {r.request_id: r.found for r in plans.lookup_published(spark, path, requests).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False}
    assert _rows_read(plans.read_published(spark, path).filter(plans.any_of("granule_id", ["G000123", "G059999", "G000123x"]))) < 12_000
    many = ledger.selectExpr("seq AS request_id", "granule_id", "source_granule_id", "attempt").filter("request_id < 500")
    assert plans.lookup_published(spark, path, many).filter("found").count() == 500


def _rows_read(df):
    """Rows that the Parquet reader of a plan without shuffles hands on."""
    run = df._jdf.queryExecution()
    run.toRdd().count()
    return run.executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()
