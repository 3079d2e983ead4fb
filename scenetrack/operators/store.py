"""The stored ledger tree: one JSON object per ledger record.

Key layout: ``{prefix}/state={state}/platform={platform}/acquisition_date=
{yyyy-MM-dd}/granule_id={granule}/source_granule_id={source}/attempt={n}.json``
with the filed state in lower case. The body names the logged state, so a
refiled failure keeps saying what it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenetrack.constants import DEFAULT_LEDGER_PREFIX, STATES
from scenetrack.functions import jsonx
from scenetrack.functions.rows import rows_where
from scenetrack.functions.ids import granule_parts
from scenetrack.operators.ingest import Split
from scenetrack.operators.ledger import KEY, LEDGER_COLUMNS, fold

RECORD_NAME = r"^attempt=[0-9]+\.json\z"
_RECORD_KEY = (r"^state=(\w+)/platform=(\w+)/acquisition_date=([0-9-]+)/granule_id=([\w.]+)"
               r"/source_granule_id=([\w.]+)/attempt=([0-9]+)\.json\z")


def export_ledger(ledger: DataFrame, prefix: str = DEFAULT_LEDGER_PREFIX) -> Split:
    """Object key and JSON body of every ledger record; unparseable granule IDs
    are rejected. Bodies keep nulls and embed ``job_info`` as JSON."""
    p = granule_parts("granule_id")
    base = prefix.rstrip("/")
    key = F.concat(
        F.lit(base + "/state="), F.lower("state"), F.lit("/platform="), p["platform"],
        F.lit("/acquisition_date="), F.date_format(p["acquisition_date"], "yyyy-MM-dd"),
        F.lit("/granule_id="), F.col("granule_id"), F.lit("/source_granule_id="),
        F.col("source_granule_id"), F.lit("/attempt="), F.col("attempt").cast("string"),
        F.lit(".json"))
    body = F.to_json(F.struct(
        F.col("granule_id"), F.col("source_granule_id"), F.col("attempt"),
        F.col("logged_state").alias("state"), jsonx.parse(F.col("job_info")).alias("job_info")),
        {"ignoreNullFields": "false"})
    tagged = ledger.select("*", p["valid"].alias("_valid"))
    rows = rows_where(tagged, F.col("_valid")).select(key.alias("key"), body.alias("body"), "state")
    rejects = rows_where(tagged, ~F.col("_valid")).select(
        F.lit("granule id does not parse").alias("reason"), *LEDGER_COLUMNS)
    return Split(rows, rejects)


def import_ledger(objects: DataFrame, prefix: str = DEFAULT_LEDGER_PREFIX) -> Split:
    """Ledger records from stored objects.

    Names other than ``attempt={n}.json`` are skipped; keys that do not fit
    the layout, unknown state folders and bodies that are not JSON objects
    are rejected with a reason. ``last_modified`` rides along.
    """
    base = prefix.rstrip("/")
    k = F.col("key")
    records = objects.filter(F.substring_index(k, "/", -1).rlike(RECORD_NAME))
    rest = F.regexp_replace(F.when(k.startswith(base), F.substring(k, len(base) + 1, 1 << 30))
                            .otherwise(k), r"^/+", "")
    v = jsonx.parse(F.col("body"))
    folder = F.regexp_extract(rest, _RECORD_KEY, 1)
    fields = records.select(
        "key", "body", "last_modified", rest.alias("_rest"), v.alias("_v"))
    matched = F.col("_rest").rlike(_RECORD_KEY)
    state = F.upper(F.regexp_extract("_rest", _RECORD_KEY, 1))
    attempt = F.regexp_extract("_rest", _RECORD_KEY, 6).try_cast("int")
    job_info = F.when(~jsonx.kind(F.col("_v"), "$.job_info").isin("VOID") &
                      jsonx.kind(F.col("_v"), "$.job_info").isNotNull(),
                      F.to_json(jsonx.field(F.col("_v"), "$.job_info")))
    reason = (F.when(~matched, F.lit("key does not fit the ledger layout"))
              .when(~folder.isin([s.lower() for s in STATES]), F.lit("unknown state folder"))
              .when(attempt.isNull(), F.lit("attempt out of range"))
              .when(~jsonx.is_object(F.col("_v")), F.lit("body is not a JSON object")))
    out = fields.select(
        "key", "last_modified", "body", reason.alias("_reason"), state.alias("state"),
        F.regexp_extract("_rest", _RECORD_KEY, 4).alias("granule_id"),
        F.regexp_extract("_rest", _RECORD_KEY, 5).alias("source_granule_id"),
        attempt.alias("attempt"),
        F.try_variant_get(F.col("_v"), "$.state", "string").alias("logged_state"),
        job_info.alias("job_info"))
    rows = rows_where(out, F.col("_reason").isNull()).drop("_reason", "body")
    rejects = rows_where(out, F.col("_reason").isNotNull()).select(
        "key", F.col("_reason").alias("reason"))
    return Split(rows, rejects)


IMPORT_COLUMNS = ["key", "state", "granule_id", "source_granule_id", "attempt", "logged_state",
                  "job_info"]

# Imported records are placed before every write, in an order in which none
# of them affects another: successes, failures, SUBMITTED, then AWAITING.
_IMPORT_BASE = -(1 << 62)
_IMPORT_ORDER = ["SUCCESS", "FAILURE_RETRYABLE", "FAILURE_NONRETRYABLE", "SUBMITTED", "AWAITING"]


def _before_all_writes(state: Column, attempt: Column) -> Column:
    """A ``seq`` for an imported record."""
    rank = F.lit(None).cast("long")
    for i, name in reversed(list(enumerate(_IMPORT_ORDER))):
        rank = F.when(state == name, F.lit(i)).otherwise(rank)
    return F.lit(_IMPORT_BASE) + rank * F.lit(1 << 40) + attempt


def restored(imported: DataFrame) -> DataFrame:
    """Imported records as a ledger, one per (key, state, attempt), to which later writes can be merged.

    If several objects hold a record, the one with the shortest key counts, then the smallest key.
    """
    best = imported.groupBy(*KEY, "state", "attempt").agg(F.min_by(
        F.struct("logged_state", "job_info"), F.struct(F.length("key"), "key")).alias("_r"))
    return best.select(*KEY, "state", "attempt", _before_all_writes(F.col("state"), F.col("attempt")).alias("seq"), "_r.*")


def migrate(imported: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply the whole write log on top of records imported from the store.

    Duplicate imported records of one (key, state, attempt) keep the newest
    object. ``origin`` tells whether a record survives unchanged from the
    store (its seq is then NULL) or comes from the writes.
    """
    latest = imported.groupBy(*KEY, "state", "attempt").agg(F.max_by(
        F.struct("logged_state", "job_info"), F.struct("last_modified", "key")).alias("_r"))
    store_rows = latest.select(
        _before_all_writes(F.col("state"), F.col("attempt")).alias("seq"),
        *KEY, "attempt", "state", F.col("_r.logged_state").alias("logged_state"),
        F.col("_r.job_info").alias("job_info"), F.lit("store").alias("origin"))
    log_rows = writes.select("seq", *KEY, "attempt", "state", F.col("state").alias("logged_state"),
                             "job_info", F.lit("writes").alias("origin"))
    folded = fold(store_rows.unionByName(log_rows), carry=["origin"])
    unchanged = (F.col("origin") == "store") & (F.col("seq") == F.col("_orig_seq"))
    return folded.select(
        *KEY, "state", "attempt", F.when(unchanged, F.lit(None).cast("long"))
        .otherwise(F.col("seq")).alias("seq"), "logged_state", "job_info",
        F.when(unchanged, F.lit("store")).otherwise(F.lit("writes")).alias("origin"))


def reconcile(expected_keys: DataFrame, live_keys: DataFrame) -> DataFrame:
    """Keys present on exactly one side, in one aggregation over the key."""
    tagged = (expected_keys.select("key", F.lit(1).alias("e"), F.lit(0).alias("l"))
              .unionByName(live_keys.select("key", F.lit(0).alias("e"), F.lit(1).alias("l"))))
    flags = tagged.groupBy("key").agg(F.max("e").alias("e"), F.max("l").alias("l"))
    return flags.filter(F.col("e") != F.col("l")).select(
        "key", F.when(F.col("e") == 1, F.lit("missing_in_store"))
        .otherwise(F.lit("extra_in_store")).alias("side"))
