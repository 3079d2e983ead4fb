"""Ledger publishing, store import and export, replay and release jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenetrack.constants import (DEFAULT_JOB_DEFINITION, DEFAULT_LEDGER_PREFIX,
                                  DEFAULT_OUTPUT_BUCKET, DEFAULT_QUEUE, DEFAULT_THRESHOLD,
                                  SUBMITTED)
from scenetrack.functions.ids import granule_acquisition_date
from scenetrack.functions.ordered import global_rank
from scenetrack.operators import admission, inventory, readiness, store, versions
from scenetrack.operators import ledger as lg
from scenetrack.plans.ingest import AUX_DAYS_SQL, FREE_SQL
from scenetrack.plans.ledger import FOLD_LEDGER_SQL, granule_date_sql
from scenetrack.plans.outputs import write_partitioned, write_sides
from scenetrack.session import new_run_dir, path_exists
from scenetrack.sources.object_trees import read_objects
from scenetrack.sources.tables import read_table

# Up to this many granules are looked up by a filter of the scan.
FEW_GRANULES = 100


def _writes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_writes")


def publish(ledger: DataFrame, path: str, prefix: str = DEFAULT_LEDGER_PREFIX) -> None:
    """Write a ledger version: the table and its object export, both
    partitioned by filed state, plus rejects, below a new folder ``path``.

    The table is sorted by scene key and has Bloom filters on granules, for point lookups."""
    (ledger.repartitionByRange("state", *lg.KEY).sortWithinPartitions("state", *lg.KEY)
     .write.mode("errorifexists").partitionBy("state")
     .option("parquet.bloom.filter.enabled#granule_id", "true").parquet(f"{path}/ledger"))
    export = store.export_ledger(ledger, prefix)
    export.rows.write.mode("errorifexists").partitionBy("state").parquet(f"{path}/export")
    export.rejects.write.mode("errorifexists").parquet(f"{path}/rejects")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """A published ledger; the schema is given because an empty ledger has no partitions to infer it from."""
    schema = lg.fold_ledger(spark.createDataFrame([], lg.WRITE_SCHEMA)).schema
    return spark.read.schema(schema).parquet(f"{path}/ledger").select(*lg.LEDGER_COLUMNS)


def lookup_published(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """``lookup_attempts`` against a published ledger.

    A few requests name their granules to the Parquet reader, which then skips row groups by
    their bounds and Bloom filters. Many requests are joined with the whole ledger.
    """
    ledger = read_published(spark, path)
    granules = [r[0] for r in requests.select("granule_id").distinct().limit(FEW_GRANULES + 1).collect()]
    if len(granules) <= FEW_GRANULES:
        ledger = ledger.filter(any_of("granule_id", granules))
    return lg.lookup_attempts(requests, ledger)


def any_of(column: str, values: list) -> Column:
    """Whether ``column`` is one of ``values``; long IN lists reach the Parquet reader only as a range, these don't."""
    return reduce(Column.__or__, [F.col(column) == F.lit(v) for v in values], F.lit(False))


def export_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Object key and body of every ledger record, written partitioned by filed
    state; records with unparseable granule IDs go to rejects."""
    # Objects and rejects both come from one folded ledger.
    out = store.export_ledger(lg.fold_ledger(_writes(spark, root)).checkpoint(eager=True))
    return write_partitioned(spark, "export", out.rows, "state", {"rejects": out.rejects})


def import_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows from the stored object tree; bad keys and bodies go to rejects."""
    out = store.import_ledger(read_table(spark, root, "ledger_objects"))
    write_sides(spark, "import_ledger", {"rejects": out.rejects})
    return out.rows.select(*store.IMPORT_COLUMNS)


def restore_ledger(spark: SparkSession, tree: str, prefix: str = DEFAULT_LEDGER_PREFIX) -> DataFrame:
    """Rebuild the ledger from its exported tree of JSON files below the folder ``tree``.

    The restored ledger is written as a new version, and files that hold no record to rejects.
    """
    read = store.import_ledger(read_objects(spark, tree, store.RECORD_NAME), prefix)
    out = write_sides(spark, "restore_ledger", {"rejects": read.rejects.select(F.col("key").alias("path"), "reason")})
    store.restored(read.rows).write.partitionBy("state").parquet(f"{out}/ledger")
    return read_published(spark, out)


def publish_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Fold the write log and publish it as a new version; returns the published rows."""
    out = new_run_dir(spark, "ledger")
    # The table, its export and the rejects all come from one folded ledger.
    publish(lg.fold_ledger(_writes(spark, root)).checkpoint(eager=True), out)
    return read_published(spark, out)


def migrate_store_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: stored objects first, then every write on top."""
    imported = store.import_ledger(read_table(spark, root, "ledger_objects")).rows
    return store.migrate(imported, _writes(spark, root).select(*lg.WRITE_COLUMNS))


def ledger_store_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Expected object keys against live keys of the newest listing."""
    expected = store.export_ledger(lg.fold_ledger(_writes(spark, root))).rows.select("key")
    snap = inventory.latest_snapshot(read_table(spark, root, "log_inventory"))
    live = (inventory.live(snap).filter(F.col("key").startswith(DEFAULT_LEDGER_PREFIX + "/"))
            .select("key"))
    return store.reconcile(expected, live)


def replay_batches(writes: DataFrame, state_dir: str, batches: int = 10) -> DataFrame:
    """Merge the write log into the ledger in ``batches`` seq ranges.

    Every intermediate ledger is published as a version below
    ``state_dir/ledger`` (copy-on-write by acquisition day, so a range only
    rewrites the days it touches); a rerun with the same ``state_dir``
    resumes after the last complete version. Range bounds are approximate
    quantiles of seq (one small list on the driver), stored with the
    versions so a resumed run cuts the same ranges.
    """
    spark = writes.sparkSession
    bounds_path = f"{state_dir}/bounds"
    ledger_dir = f"{state_dir}/ledger"
    if not path_exists(spark, f"{bounds_path}/_SUCCESS"):
        qs = writes.approxQuantile("seq", [i / batches for i in range(1, batches)], 0.0001)
        spark.createDataFrame([(i, int(b)) for i, b in enumerate(qs)], "i int, bound long") \
            .coalesce(1).write.mode("overwrite").parquet(bounds_path)
    cuts = [r.bound for r in spark.read.parquet(bounds_path).orderBy("i").collect()]
    edges = [None, *cuts, None]
    for i in range(versions.latest_version(spark, ledger_dir) + 1, len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        # Ranges come in seq order, so every batch is later than the ledger.
        versions.publish_merge(spark, ledger_dir, writes.filter(cond), i)
    return versions.current_ledger(spark, ledger_dir)


def ledger_replay_batches(spark: SparkSession, root: str, batches: int = 10) -> DataFrame:
    """The ledger built by merging the write log in seq-ordered batches."""
    return replay_batches(_writes(spark, root).select(*lg.WRITE_COLUMNS),
                          new_run_dir(spark, "replay"), batches)


RELEASE_ORDER = ["awaiting_seq", "granule_id", "source_granule_id"]


def waiting_and_ready(ledger: DataFrame, aux: DataFrame) -> DataFrame:
    """Keys that only wait for auxiliary data which has arrived by now."""
    waiting = lg.awaiting_keys(ledger).withColumn(
        "acquisition_date", granule_acquisition_date("granule_id"))
    ready = readiness.aux_readiness(
        waiting.filter(F.col("acquisition_date").isNotNull()).select("granule_id", "acquisition_date"),
        aux).filter("ready")
    return waiting.join(ready.select("granule_id"), "granule_id", "left_semi").select(*RELEASE_ORDER)


def release(ledger: DataFrame, aux: DataFrame, free: int) -> DataFrame:
    """Waiting keys whose auxiliary data arrived, released in awaiting order."""
    return admission.admit_first(waiting_and_ready(ledger, aux), RELEASE_ORDER, free, flag="released")


def release_awaiting(spark: SparkSession, root: str, queue: str = DEFAULT_QUEUE,
                     threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Release waiting scenes within the free capacity; job requests and
    SUBMITTED writes for the released keys go to a new run folder."""
    writes = _writes(spark, root)
    free = readiness.free_slots(read_table(spark, root, "job_queues"),
                                read_table(spark, root, "active_jobs"), queue, threshold)
    released = release(lg.fold_ledger(writes), read_table(spark, root, "aux_objects"), free)
    out = new_run_dir(spark, "release")
    released.write.parquet(f"{out}/decisions")
    result = spark.read.parquet(f"{out}/decisions")
    items = (result.filter("released").select("granule_id", "source_granule_id", "awaiting_seq")
             .withColumn("attempt", F.lit(0)))
    admission.submission_manifest(items, queue, DEFAULT_JOB_DEFINITION, DEFAULT_OUTPUT_BUCKET,
                                  keep=["granule_id", "source_granule_id"]) \
        .write.parquet(f"{out}/submissions")
    base = writes.select(F.max("seq")).first()[0] or 0
    ranked = global_rank(items, [F.col("awaiting_seq"), F.col("granule_id"),
                                 F.col("source_granule_id")], name="_n")
    ranked.select((F.lit(int(base)) + F.col("_n")).alias("seq"), "granule_id",
                  "source_granule_id", "attempt", F.lit(SUBMITTED).alias("state"),
                  F.lit(None).cast("string").alias("job_info")) \
        .write.parquet(f"{out}/ledger_writes")
    return result.select("granule_id", "source_granule_id", "awaiting_seq", "released")


# The same results as plain SQL over the raw tables, for tests.

RELEASE_AWAITING_SQL = f"""
WITH k AS (
  SELECT granule_id, source_granule_id, max(seq) AS awaiting_seq FROM ({FOLD_LEDGER_SQL})
  GROUP BY granule_id, source_granule_id HAVING bool_and(state = 'AWAITING')
)
SELECT *, row_number() OVER (ORDER BY awaiting_seq, granule_id, source_granule_id) <= ({FREE_SQL}) AS released
FROM k WHERE strftime({granule_date_sql()}, '%Y%j') IN (SELECT day_token FROM ({AUX_DAYS_SQL}))
"""

LEDGER_STORE_RECONCILE_SQL = f"""
WITH e AS (
  SELECT 'logs/state=' || lower(state) || '/platform=' || string_split(granule_id, '.')[2] || '/acquisition_date='
    || strftime({granule_date_sql()}, '%Y-%m-%d') || '/granule_id=' || granule_id || '/source_granule_id=' || source_granule_id
    || '/attempt=' || attempt || '.json' AS key
  FROM ({FOLD_LEDGER_SQL}) WHERE {granule_date_sql()} IS NOT NULL
),
l AS (
  SELECT DISTINCT key FROM log_inventory
  WHERE dt = (SELECT max(dt) FROM log_inventory) AND is_latest AND NOT is_delete_marker AND starts_with(key, 'logs/')
)
SELECT coalesce(e.key, l.key) AS key, CASE WHEN l.key IS NULL THEN 'missing_in_store' ELSE 'extra_in_store' END AS side
FROM e FULL JOIN l ON e.key = l.key WHERE e.key IS NULL OR l.key IS NULL
"""
