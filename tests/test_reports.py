"""Listing reports against plain SQL over the raw tables."""

import os

from compare import assert_same

from scenetrack.plans import reports
from scenetrack.sources import listings


def test_state_summary_matches_sql(spark, medium):
    n = assert_same(reports.state_summary(spark, medium), medium, reports.STATE_SUMMARY_SQL)
    assert n > 0
    assert spark.table("state_summary").count() == n


def test_processing_events_matches_sql(spark, medium):
    assert_same(reports.processing_events(spark, medium), medium, reports.PROCESSING_EVENTS_SQL)


def test_processing_events_legacy_matches_sql(spark, odd):
    assert_same(reports.processing_events_legacy(spark, odd), odd,
                reports.PROCESSING_EVENTS_LEGACY_SQL)


def test_latest_snapshot_matches_sql(spark, odd):
    assert_same(reports.latest_snapshot(spark, odd), odd, reports.LATEST_SNAPSHOT_SQL)


def test_snapshot_diff_matches_sql(spark, medium):
    assert_same(reports.snapshot_diff(spark, medium), medium, reports.SNAPSHOT_DIFF_SQL)


def test_snapshot_inventory_matches_sql(spark, odd):
    assert_same(reports.snapshot_inventory(spark, odd), odd, reports.SNAPSHOT_INVENTORY_SQL)


def test_approx_state_summary_close_to_exact(spark, medium):
    exact = {tuple(r[:3]): (r[3], r[4]) for r in reports.state_summary(spark, medium).collect()}
    approx = {tuple(r[:3]): (r[3], r[4]) for r in reports.approx_state_summary(spark, medium).collect()}
    assert exact.keys() == approx.keys()
    for k, (records, granules) in exact.items():
        a_records, a_granules = approx[k]
        assert a_records == records
        if granules < 100:
            assert a_granules == granules
        else:
            assert abs(a_granules - granules) <= 0.05 * granules


def test_approx_summary_stays_within_five_percent_on_large_groups(spark):
    from pyspark.sql import functions as F
    from scenetrack.operators import inventory as inv
    events = spark.range(300_000).select(
        (F.col("id") % 3).cast("string").alias("state"), F.lit("S30").alias("platform"),
        F.lit(None).cast("timestamp_ntz").alias("acquisition_date"),
        F.concat(F.lit("G"), (F.col("id") % 120_000).cast("string")).alias("granule_id"))
    exact = {r.state: r.granules for r in inv.state_summary(events).collect()}
    approx = {r.state: r.granules for r in inv.approx_state_summary(events).collect()}
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n


def test_a_new_listing_leaves_the_others_untouched(spark, tmp_path):
    def rows(label, *keys):
        return spark.createDataFrame([("b", k, None, True, False, None, label) for k in keys],
                                     "bucket string, key string, version_id string, is_latest boolean, "
                                     "is_delete_marker boolean, last_modified_date timestamp_ntz, dt string")
    table = str(tmp_path / "listings")
    for day in range(1, 15):
        listings.add_listings(spark, table, rows(f"2024-03-{day:02d}-01-00", "a", f"k{day}"))
    before = listings.labels(spark, table)
    assert len(before) == 14
    written = {os.path.join(d, f) for d, _, files in os.walk(table) for f in files}
    listings.add_listings(spark, table, rows("2024-03-15-01-00", "a"))
    after = listings.labels(spark, table)
    assert {k: v for k, v in after.items() if k in before} == {k: v for k, v in before.items() if k != "2024-03-01-01-00"}
    new = {os.path.join(d, f) for d, _, files in os.walk(table) for f in files} - written
    assert {part for path in new for part in path.split(os.sep) if part.startswith("label=")} == {"label=2024-03-15-01-00"}
    got = sorted((r.dt, r.key) for r in listings.read_listings(spark, table).collect())
    assert got == sorted([(f"2024-03-{d:02d}-01-00", k) for d in range(2, 15) for k in ("a", f"k{d}")] + [("2024-03-15-01-00", "a")])
    assert [r.key for r in listings.read_listings(spark, table, "2024-03-15-01-00").collect()] == ["a"]
