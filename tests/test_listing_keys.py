"""Fields parsed from listing keys, current and legacy patterns.

The keys below are made up for the test.
"""

from scenetrack.operators import inventory as inv

G = "HLS.S30.T49QGD.2024093T031547.v2.0"
S = "S2B_MSIL1C_20240402T031547_N0510_R118_T49QGD_20240402T054233"
ROW = "bucket string, key string, version_id string, is_latest boolean, is_delete_marker boolean, dt string"


def _listing(spark, keys, flags=(True, False)):
    rows = [("b", k, "v", flags[0], flags[1], "2025-04-01-01-00") for k in keys]
    return spark.createDataFrame(rows, ROW).selectExpr(
        "*", "timestamp_ntz'2025-04-01 00:00:00' AS last_modified_date")


def test_current_and_legacy_patterns(spark):
    current = f"logs/state=success/platform=S30/acquisition_date=2024-04-02/granule_id={G}/source_granule_id={S}/attempt=2.json"
    legacy = f"logs/outcome=failure/platform=S30/acquisition_date=2024-04-02/source_granule_id={S}/granule_id={G}/attempt=1.json"
    odd = "logs/state=/platform=/acquisition_date=2023-02-30/attempt=x.json"
    df = _listing(spark, [current, legacy, odd])
    got = {r.key: r for r in inv.processing_events(df).collect()}
    c, l, o = got[current], got[legacy], got[odd]
    assert (c.state, c.platform, c.granule_id, c.source_granule_id, c.attempt) == ("success", "S30", G, S, 2)
    assert str(c.acquisition_date) == "2024-04-02 00:00:00"
    assert (l.state, l.granule_id, l.source_granule_id, l.attempt) == ("failure", G, S, 1)
    assert (o.state, o.platform, o.acquisition_date, o.granule_id, o.attempt) == (None, None, None, None, None)
    old = {r.key: r for r in inv.processing_events_legacy(df).collect()}
    assert old[current].outcome is None and old[current].granule_id == G
    # the first 'granule_id=' of the legacy key sits inside 'source_granule_id='
    assert old[legacy].outcome == "failure" and old[legacy].granule_id == S


def test_flags_and_newest_label(spark):
    key = f"logs/state=awaiting/platform=S30/acquisition_date=2024-04-02/granule_id={G}/source_granule_id={S}/attempt=0.json"
    rows = [("b", key, "v1", True, False, "2025-04-01-01-00"), ("b", key, "v2", None, False, "2025-04-02-01-00"),
            ("b", key, "v3", True, True, "2025-04-02-01-00"), ("b", key, "v4", True, False, "2025-04-02-01-00")]
    df = spark.createDataFrame(rows, ROW).selectExpr(
        "*", "timestamp_ntz'2025-04-01 00:00:00' AS last_modified_date")
    assert [r.version_id for r in inv.latest_snapshot(df).orderBy("version_id").collect()] == ["v2", "v3", "v4"]
    assert inv.processing_events(inv.latest_snapshot(df)).count() == 1
