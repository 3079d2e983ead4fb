"""The state ledger, folded from the append-only write log.

A scene key is (granule_id, source_granule_id). Each write stores one record
under (state, attempt), overwriting the record already filed there, and then
cleans the key across all of its attempts:

* SUBMITTED deletes earlier AWAITING records;
* any success or failure deletes earlier SUBMITTED records;
* SUCCESS refiles earlier failures under SUCCESS (non-retryable first, then
  retryable, each overwriting the success record of its attempt).

Several states may coexist in one key, and transitions are never validated.
The set-at-a-time equivalent takes the last SUBMITTED, outcome and success of
each key from one aggregation and drops what they supersede. A skew-safe
ordered scan finds the success that refiled each failure, and a last
aggregation keeps the newest record per (key, state, attempt).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenetrack.constants import (AWAITING, FAILURE_NONRETRYABLE, FAILURE_RETRYABLE,
                                  FAILURES, STATES, SUBMITTED, SUCCESS, TERMINAL)
from scenetrack.functions.ids import granule_acquisition_date, granule_tile, job_name
from scenetrack.functions.ordered import later_minimums

KEY = ["granule_id", "source_granule_id"]
WRITE_COLUMNS = ["seq", "granule_id", "source_granule_id", "attempt", "state", "job_info"]
WRITE_ID = ["seq", "granule_id", "source_granule_id", "attempt", "state"]
WRITE_SCHEMA = ("seq bigint, granule_id string, source_granule_id string, attempt int, state string, "
                "job_info string")
LEDGER_COLUMNS = ["granule_id", "source_granule_id", "state", "attempt", "seq",
                  "logged_state", "job_info"]


def _with_logged_state(writes: DataFrame) -> DataFrame:
    if "logged_state" in writes.columns:
        return writes
    return writes.withColumn("logged_state", F.col("state"))


def _last_writes(writes: DataFrame) -> DataFrame:
    """Per key, the seq of its last SUBMITTED, outcome and success, and of its first failure."""
    def seq_of(*states: str) -> Column:
        return F.when(F.col("state").isin(*states), F.col("seq"))
    return writes.groupBy(*KEY).agg(
        F.max(seq_of(SUBMITTED)).alias("_last_submitted"), F.max(seq_of(*TERMINAL)).alias("_last_outcome"),
        F.max(seq_of(SUCCESS)).alias("_last_success"), F.min(seq_of(*FAILURES)).alias("_first_failure"))


def _superseded() -> Column:
    later = F.when(F.col("state") == AWAITING, F.col("_last_submitted")).when(F.col("state") == SUBMITTED, F.col("_last_outcome"))
    return F.coalesce(later > F.col("seq"), F.lit(False))


def prune_superseded(writes: DataFrame) -> DataFrame:
    """Writes not removed by a later write of the same key; columns unchanged.

    Outcomes are never removed, so they and their job details aren't shuffled.
    """
    is_open = F.col("state").isin(AWAITING, SUBMITTED)
    still_open = writes.filter(is_open).join(_last_writes(writes), KEY).filter(~_superseded())
    return writes.filter(~is_open).unionByName(still_open.select(*writes.columns))


def _promoted(writes: DataFrame) -> DataFrame:
    """Surviving writes with the state they are filed under and the seq that filed them there.

    Only a failure with a later success needs the next one's seq, so the ordered scan reads
    just these failures and the successes that can follow one.
    """
    kept = _with_logged_state(writes).join(_last_writes(writes), KEY).filter(~_superseded())
    refiled = F.coalesce(F.col("state").isin(FAILURES) & (F.col("seq") < F.col("_last_success")), F.lit(False))
    follows = (F.col("state") == SUCCESS) & (F.col("seq") > F.col("_first_failure"))
    columns = _with_logged_state(writes).columns
    scanned = later_minimums(kept.filter(refiled | follows).select(*columns), KEY, "seq", {"effective_seq": F.col("state") == SUCCESS})
    return (kept.filter(~refiled).select(*columns, F.col("seq").alias("effective_seq"))
            .unionByName(scanned.filter(F.col("state").isin(FAILURES)).withColumn("state", F.lit(SUCCESS))))


def promote_failures(writes: DataFrame) -> DataFrame:
    """Surviving writes with failures refiled under SUCCESS when a later
    success exists; ``effective_seq`` is that success's seq."""
    filed = _promoted(writes.select(*WRITE_ID)).withColumnRenamed("state", "filed_state").withColumnRenamed("logged_state", "state")
    return writes.select(*WRITE_ID, "job_info").join(filed, WRITE_ID).select(
        "seq", *KEY, "attempt", F.col("filed_state").alias("state"), F.col("state").alias("logged_state"), "effective_seq", "job_info")


def _priority(logged_state: Column) -> Column:
    """Overwrite order among records refiled at the same moment."""
    return (F.when(logged_state == FAILURE_RETRYABLE, F.lit(2))
            .when(logged_state == FAILURE_NONRETRYABLE, F.lit(1)).otherwise(F.lit(0)))


def fold(writes: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The current ledger: one record per (key, filed state, attempt).

    ``writes`` has seq, the key, attempt, state and job_info, and may carry
    ``logged_state`` (ledger rows fed back in as writes). Columns named in
    ``carry`` ride along with the winning record, as does ``_orig_seq``.

    The ordering work runs on narrow rows; ``job_info``, the wide column, is
    joined back once for the winning records only, on their identity
    (key, attempt, original seq and state).
    """
    carry = carry or []
    w = _with_logged_state(writes)
    narrow = w.select("seq", *KEY, "attempt", "state", "logged_state", *carry)
    p = _promoted(narrow.withColumn("_orig_state", F.col("state")))
    record = F.struct(F.col("effective_seq").alias("seq"), F.col("logged_state"),
                      F.col("seq").alias("_orig_seq"), F.col("_orig_state"),
                      *[F.col(c) for c in carry])
    order = F.struct(F.col("effective_seq"), _priority(F.col("logged_state")), F.col("seq"))
    won = p.groupBy(*KEY, "state", "attempt").agg(F.max_by(record, order).alias("_w"))
    winners = won.select(*KEY, "state", "attempt", "_w.seq", "_w.logged_state", "_w._orig_seq",
                         "_w._orig_state", *[F.col(f"_w.{c}") for c in carry])
    bodies = w.filter(F.col("job_info").isNotNull()).select(
        *KEY, "attempt", F.col("seq").alias("_orig_seq"), F.col("state").alias("_orig_state"), "job_info")
    out = winners.join(bodies, [*KEY, "attempt", "_orig_seq", "_orig_state"], "left")
    return out.select(*KEY, "state", "attempt", "seq", "logged_state", "job_info", "_orig_seq",
                      *carry)


def fold_ledger(writes: DataFrame) -> DataFrame:
    """The current ledger folded from the write log."""
    return fold(writes.select(*WRITE_COLUMNS)).select(*LEDGER_COLUMNS)


def writes_of(writes: DataFrame, requests: DataFrame) -> DataFrame:
    """The writes of the scene keys named in ``requests``; a key's ledger needs no others."""
    return writes.join(requests.select(*KEY).distinct(), KEY, "left_semi")


def _as_writes(ledger: DataFrame) -> DataFrame:
    return ledger.select("seq", *KEY, "attempt", "state", "logged_state", "job_info")


def merge_ledger(ledger: DataFrame, new_writes: DataFrame,
                 log: DataFrame | None = None) -> DataFrame:
    """Apply a batch of later writes to an existing ledger.

    Keys the batch does not touch keep their rows; touched keys are refolded
    from their ledger rows (as writes of their filed state) plus the new
    writes. A key whose new writes are not all later than its ledger rows is
    refolded from ``log`` instead, when a log is given.
    """
    new = _with_logged_state(new_writes.select(*WRITE_COLUMNS))
    touched = new.groupBy(*KEY).agg(F.min("seq").alias("_first_new"))
    untouched = ledger.join(touched, KEY, "left_anti")
    old = _as_writes(ledger.join(touched, KEY, "left_semi"))
    redo = old.unionByName(new)
    if log is not None:
        newest_old = old.groupBy(*KEY).agg(F.max("seq").alias("_last_old"))
        late = (touched.join(newest_old, KEY)
                .filter(F.col("_first_new") <= F.col("_last_old")).select(*KEY))
    # Out-of-order batches are rare; only then is the log read for those keys.
    if log is not None and not late.isEmpty():
        from_log = _with_logged_state(log.select(*WRITE_COLUMNS).join(late, KEY, "left_semi"))
        in_order = old.join(late, KEY, "left_anti").unionByName(
            new.join(late, KEY, "left_anti"))
        redo = in_order.unionByName(
            from_log.unionByName(new.join(late, KEY, "left_semi")).dropDuplicates([*KEY, "seq"]))
    refolded = fold(redo).select(*LEDGER_COLUMNS)
    return untouched.select(*LEDGER_COLUMNS).unionByName(refolded)


def state_priority(state: Column) -> Column:
    """Position of a state in the declared order (SUCCESS first)."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(STATES))):
        expr = F.when(state == name, F.lit(i)).otherwise(expr)
    return expr


def lookup_attempts(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger record for each requested (granule, source, attempt).

    When several states hold the attempt, the first in declared state order
    wins, whatever its seq. The ledger is cut down to requested keys before
    the per-attempt aggregation.
    """
    wanted = requests.select(*KEY, "attempt").filter(F.col("attempt").isNotNull()).distinct()
    rows = ledger.join(wanted, [*KEY, "attempt"], "left_semi")
    best = rows.groupBy(*KEY, "attempt").agg(F.min_by(
        F.struct("state", "logged_state", "seq", "job_info"),
        state_priority(F.col("state"))).alias("_r"))
    joined = requests.join(best, [*KEY, "attempt"], "left")
    return joined.select(
        "request_id", *KEY, "attempt",
        F.col("_r").isNotNull().alias("found"),
        F.col("_r.state").alias("state"),
        F.col("_r.logged_state").alias("logged_state"),
        F.col("_r.seq").alias("seq"),
        F.col("_r.job_info").alias("job_info"),
    )


def list_attempts(ledger: DataFrame, state: str | None = None,
                  keys: DataFrame | None = None) -> DataFrame:
    """Attempt numbers filed under each state of every key, ascending.

    ``keys`` (granule_id, source_granule_id) limits the listing to those keys.
    """
    rows = ledger if state is None else ledger.filter(F.col("state") == state)
    if keys is not None:
        rows = rows.join(keys.select(*KEY).distinct(), KEY, "left_semi")
    return rows.groupBy(*KEY, "state").agg(
        F.sort_array(F.collect_set("attempt")).alias("attempts"))


def retry_loops(writes: DataFrame, min_attempt: int = 3) -> DataFrame:
    """Keys whose greatest attempt reached ``min_attempt``."""
    return (writes.groupBy(*KEY).agg(
        F.max("attempt").alias("max_attempt"),
        F.count(F.lit(1)).alias("writes"),
        F.count_if(F.col("state") == FAILURE_RETRYABLE).alias("retryable_failures"),
        F.bool_or(F.col("state") == SUCCESS).alias("has_success"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"))
        .filter(F.col("max_attempt") >= min_attempt))


def time_to_success(writes: DataFrame) -> DataFrame:
    """Time from a key's first write to its first success."""
    from scenetrack.functions.times import seconds_between
    first = F.min(F.when(F.col("state") == SUCCESS,
                         F.struct("seq", "written_at", "attempt"))).alias("_s")
    agg = writes.groupBy(*KEY).agg(F.min("written_at").alias("first_written"), first)
    return agg.filter(F.col("_s").isNotNull()).select(
        *KEY, "first_written",
        F.col("_s.written_at").alias("first_success"),
        F.col("_s.attempt").alias("success_attempt"),
        seconds_between(F.col("first_written"), F.col("_s.written_at")).alias("seconds"))


def ledger_state_counts(ledger: DataFrame) -> DataFrame:
    """Records, granules and keys per filed state and acquisition date."""
    return (ledger.withColumn("acquisition_date", granule_acquisition_date("granule_id"))
            .groupBy("state", "acquisition_date").agg(
                F.count(F.lit(1)).alias("records"),
                F.count_distinct("granule_id").alias("granules"),
                F.count_distinct("granule_id", "source_granule_id").alias("keys")))


def granule_history(writes: DataFrame) -> DataFrame:
    """Every key's writes in seq order, with the distinct states in declared order."""
    entry = F.struct("seq", "attempt", "state", "written_at",
                     F.col("job_info").isNotNull().alias("has_job_info"))
    agg = writes.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("writes"),
        F.collect_set("state").alias("_seen"),
        F.sort_array(F.collect_list(entry)).alias("history"))
    ordered = F.filter(F.array(*[F.lit(s) for s in STATES]),
                       lambda s: F.array_contains(F.col("_seen"), s))
    return agg.select(*KEY, "writes", ordered.alias("states"), "history")


def _key_flags(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(*KEY).agg(
        F.bool_and(F.col("state") == AWAITING).alias("all_awaiting"),
        F.bool_or(F.col("state") == SUCCESS).alias("has_success"),
        F.bool_or(F.col("state").isin(FAILURES)).alias("has_failure"),
        F.max("seq").alias("last_seq"))


def awaiting_keys(ledger: DataFrame) -> DataFrame:
    """Keys whose every ledger record is AWAITING, with their greatest seq."""
    return (_key_flags(ledger).filter(F.col("all_awaiting"))
            .select(*KEY, F.col("last_seq").alias("awaiting_seq")))


def awaiting_backlog_by_tile(ledger: DataFrame) -> DataFrame:
    """Waiting keys and granules per tile."""
    return (awaiting_keys(ledger).withColumn("tile", granule_tile("granule_id"))
            .groupBy("tile").agg(F.count(F.lit(1)).alias("keys"),
                                 F.count_distinct("granule_id").alias("granules")))


def success_rate_by_tile(ledger: DataFrame) -> DataFrame:
    """Per tile, keys with a success, keys with only failures, and the success share."""
    flags = _key_flags(ledger).withColumn("tile", granule_tile("granule_id"))
    agg = flags.groupBy("tile").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("has_success")).alias("succeeded"),
        F.count_if(F.col("has_failure") & ~F.col("has_success")).alias("failed_only"))
    return agg.withColumn("success_rate", F.col("succeeded") / F.col("keys"))


def orphan_jobs(active_jobs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Active jobs whose name matches no ledger record."""
    from scenetrack.constants import ACTIVE_JOB_STATUSES
    names = ledger.select(job_name("granule_id", "attempt").alias("job_name")).distinct()
    active = active_jobs.filter(F.col("status").isin(ACTIVE_JOB_STATUSES))
    return active.join(names, "job_name", "left_anti").select(
        "job_id", "job_name", "job_queue", "status", "listed_at")


def progress_by_day(writes: DataFrame) -> DataFrame:
    """Keys known, succeeded, submitted, failed and waiting at the end of each day with writes.

    Each key is reduced to one row per day on which it was written. A key's change of standing counts on
    its day, and the running sums of these changes, one row per day, are the result.
    """
    def seq_of(*states: str) -> Column:
        return F.max(F.when(F.col("state").isin(*states), F.col("seq")))
    daily = writes.groupBy(*KEY, F.to_date("written_at").alias("day")).agg(
        seq_of(SUCCESS).alias("_success"), seq_of(SUBMITTED).alias("_submitted"), seq_of(*TERMINAL).alias("_outcome"))
    by_day = Window.partitionBy(*KEY).orderBy("day")
    so_far = daily.select(*KEY, "day", *[F.max(c).over(by_day).alias(c) for c in ("_success", "_submitted", "_outcome")])
    standing = (F.when(F.col("_success").isNotNull(), "succeeded")
                .when(F.col("_submitted") > F.coalesce("_outcome", F.lit(-1)), "submitted")
                .when(F.col("_outcome").isNotNull(), "failed").otherwise("waiting"))
    moved = so_far.withColumn("_now", standing).withColumn("_before", F.lag("_now").over(by_day))
    standings = ["succeeded", "submitted", "failed", "waiting"]
    changes = moved.groupBy("day").agg(
        F.count_if(F.col("_before").isNull()).alias("known"),
        *[(F.count_if(F.col("_now") == name) - F.count_if(F.coalesce(F.col("_before") == name, F.lit(False)))).alias(name) for name in standings])
    running = Window.orderBy("day")  # one row per day
    return changes.select("day", *[F.sum(c).over(running).alias(c) for c in ("known", *standings)])
