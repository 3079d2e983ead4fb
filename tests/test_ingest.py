"""Ingest operators against plain SQL over the raw tables, and examples."""

import pytest
from compare import assert_same

from scenetrack.plans import ingest as plans

CASES = [
    (plans.queue_messages, plans.QUEUE_MESSAGES_SQL),
    (plans.queue_messages_first_only, plans.QUEUE_MESSAGES_FIRST_ONLY_SQL),
    (plans.object_arrivals, plans.OBJECT_ARRIVALS_SQL),
    (plans.catalog_scenes, plans.CATALOG_SCENES_ONLY_SQL),
    (plans.catalog_granules, plans.CATALOG_GRANULES_SQL),
    (plans.aux_readiness, plans.AUX_READINESS_SQL),
    (plans.aux_coverage, plans.AUX_COVERAGE_SQL),
    (plans.queue_capacity, plans.QUEUE_CAPACITY_SQL),
    (plans.queue_status_counts, plans.QUEUE_STATUS_COUNTS_SQL),
    (plans.duplicate_notifications, plans.DUPLICATE_NOTIFICATIONS_SQL),
    (plans.ingest_readiness_by_day, plans.INGEST_READINESS_BY_DAY_SQL),
    (plans.admit_ready, plans.ADMIT_READY_SQL),
    (plans.submission_manifest, plans.SUBMISSION_MANIFEST_SQL),
    (plans.plan_ingest_job, plans.PLAN_INGEST_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same(fn(spark, odd), odd, sql)
