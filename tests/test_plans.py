"""Physical plans: no nested-loop or cartesian joins and no Python on the batch path."""

import pytest

from scenetrack.plans import ingest, ledger, monitor, reports, retry, store

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]

JOBS = [reports.state_summary, reports.snapshot_diff, ingest.aux_readiness, ingest.admit_ready,
        ingest.catalog_scenes, ledger.fold_ledger, ledger.merge_ledger, ledger.lookup_attempts,
        ledger.orphan_jobs, monitor.route_failures, monitor.route_delivery_check,
        monitor.lookup_job_details, retry.requeue, store.migrate_store_ledger,
        store.ledger_store_reconcile]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_nested_loops_or_python(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not [w for w in FORBIDDEN if w in plan]


def test_newest_listing_scan_reads_only_needed_columns(spark, small):
    plan = reports.state_summary(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "version_id" not in plan.split("ReadSchema")[-1].split("\n")[0]
