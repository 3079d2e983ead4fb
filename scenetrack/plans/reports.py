"""Reports over the daily listings of the ledger store.

Each function reads the tables it needs from folder ``root`` and returns a
DataFrame. The SQL constants state the same results in plain SQL over the
raw tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenetrack.constants import INVENTORY_KEEP_DAYS
from scenetrack.operators import inventory as inv
from scenetrack.session import new_run_dir
from scenetrack.sources import listings
from scenetrack.sources.tables import read_table


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_inventory")


def read_inventory(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """Listing rows from label ``start`` onward."""
    return inv.since(_listing(spark, root), start)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest daily listing."""
    return inv.latest_snapshot(_listing(spark, root))


def processing_events(spark: SparkSession, root: str) -> DataFrame:
    """Live ledger objects of the newest listing with fields parsed from keys."""
    return inv.processing_events(inv.latest_snapshot(_listing(spark, root)))


def processing_events_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The original view's patterns, kept for parity."""
    return inv.processing_events_legacy(inv.latest_snapshot(_listing(spark, root)))


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records and granules per state, platform and acquisition date in the
    newest listing, registered as the views ``processing_events`` and
    ``state_summary`` for SQL users."""
    events = processing_events(spark, root)
    events.createOrReplaceTempView("processing_events")
    summary = inv.state_summary(events)
    summary.createOrReplaceTempView("state_summary")
    return summary


def approx_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """``state_summary`` with sketch-based distinct counts for very large listings."""
    return inv.approx_state_summary(processing_events(spark, root))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keys added or removed between consecutive daily listings."""
    return inv.snapshot_diff(_listing(spark, root))


def snapshot_inventory(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    """Today's listing of the ledger prefix added to the kept daily listings.

    The table of listings starts from ``log_inventory``; adding to it writes only the new day.
    """
    table, existing = new_run_dir(spark, "listing"), _listing(spark, root)
    new = F.lit(label) if label else inv.next_label(existing.select(F.max("dt")).scalar())
    oldest = F.date_sub(F.to_date(F.substring(new, 1, 10)), INVENTORY_KEEP_DAYS - 1)
    listings.add_listings(spark, table, existing.filter(F.to_date(F.substring("dt", 1, 10)) >= oldest))
    listings.add_listings(spark, table, inv.new_listing(read_table(spark, root, "ledger_objects"), new))
    return listings.read_listings(spark, table)


# Live ledger objects of the newest listing, parsed from their keys.
PROCESSING_EVENTS_SQL = r"""
WITH snap AS (
  SELECT * FROM log_inventory WHERE dt = (SELECT max(dt) FROM log_inventory)
)
SELECT
  CASE WHEN strpos(key, 'state=') > 0
       THEN nullif(regexp_extract(key, 'state=(\w+)', 1), '')
       ELSE nullif(regexp_extract(key, 'outcome=(\w+)', 1), '') END AS state,
  nullif(regexp_extract(key, 'platform=(\w+)', 1), '') AS platform,
  CAST(try_strptime(nullif(regexp_extract(key, 'acquisition_date=([0-9-]+)', 1), ''), '%Y-%m-%d')
       AS TIMESTAMP) AS acquisition_date,
  nullif(regexp_extract(key, '(?:^|/)granule_id=([\w.]+)', 1), '') AS granule_id,
  nullif(regexp_extract(key, 'source_granule_id=([\w.]+)', 1), '') AS source_granule_id,
  TRY_CAST(nullif(regexp_extract(key, 'attempt=([0-9]+)', 1), '') AS INTEGER) AS attempt,
  last_modified_date,
  key
FROM snap
WHERE is_latest AND NOT is_delete_marker
"""

PROCESSING_EVENTS_LEGACY_SQL = r"""
WITH snap AS (
  SELECT * FROM log_inventory WHERE dt = (SELECT max(dt) FROM log_inventory)
)
SELECT
  nullif(regexp_extract(key, 'outcome=(\w+)', 1), '') AS outcome,
  nullif(regexp_extract(key, 'platform=(\w+)', 1), '') AS platform,
  CAST(try_strptime(nullif(regexp_extract(key, 'acquisition_date=([0-9-]+)', 1), ''), '%Y-%m-%d')
       AS TIMESTAMP) AS acquisition_date,
  nullif(regexp_extract(key, 'granule_id=([\w.]+)', 1), '') AS granule_id,
  TRY_CAST(nullif(regexp_extract(key, 'attempt=([0-9]+)', 1), '') AS INTEGER) AS attempt,
  last_modified_date,
  key
FROM snap
WHERE is_latest AND NOT is_delete_marker
"""

# Records and distinct granules per state, platform and acquisition date.
STATE_SUMMARY_SQL = f"""
SELECT state, platform, acquisition_date,
       count(*) AS records, count(DISTINCT granule_id) AS granules
FROM ({PROCESSING_EVENTS_SQL}) ev
GROUP BY state, platform, acquisition_date
"""

LATEST_SNAPSHOT_SQL = """
SELECT * FROM log_inventory WHERE dt = (SELECT max(dt) FROM log_inventory)
"""

READ_INVENTORY_SQL = "SELECT * FROM log_inventory"

# Keys live at one label but not the previous one, or the other way round.
SNAPSHOT_DIFF_SQL = """
WITH labels AS (
  SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev FROM (SELECT DISTINCT dt FROM log_inventory)
),
alive AS (
  SELECT DISTINCT dt, key FROM log_inventory WHERE is_latest AND NOT is_delete_marker
)
SELECT l.dt, a.key, 'added' AS change
FROM labels l JOIN alive a ON a.dt = l.dt
WHERE l.prev IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM alive b WHERE b.dt = l.prev AND b.key = a.key)
UNION ALL
SELECT l.dt, a.key, 'removed' AS change
FROM labels l JOIN alive a ON a.dt = l.prev
WHERE NOT EXISTS (SELECT 1 FROM alive b WHERE b.dt = l.dt AND b.key = a.key)
"""

# Kept labels (the 13 days before the new label) plus today's listing.
SNAPSHOT_INVENTORY_SQL = """
WITH newest AS (
  SELECT strftime(strptime(max(dt), '%Y-%m-%d-%H-%M') + INTERVAL 1 DAY, '%Y-%m-%d-%H-%M') AS n
  FROM log_inventory
)
SELECT bucket, key, version_id, is_latest, is_delete_marker, last_modified_date, dt
FROM log_inventory, newest
WHERE CAST(substr(dt, 1, 10) AS DATE) >= CAST(substr(n, 1, 10) AS DATE) - INTERVAL 13 DAY
UNION ALL
SELECT 'scene-ledger-store-41c9', key, CAST(NULL AS VARCHAR), true, false, last_modified, n
FROM ledger_objects, newest
WHERE starts_with(key, 'logs/')
"""
