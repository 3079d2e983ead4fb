"""The ledger fold against a write-by-write replay and against plain SQL."""

import itertools
import random

from compare import assert_same
from ledger_model import replay

from scenetrack.operators import ledger as lg
from scenetrack.plans import ledger as plans

STATES = ["SUCCESS", "FAILURE_RETRYABLE", "FAILURE_NONRETRYABLE", "AWAITING", "SUBMITTED"]
SCHEMA = "seq bigint, granule_id string, source_granule_id string, attempt int, state string, job_info string"


def _histories(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _all_short_histories(max_len=3):
    """Every history of up to ``max_len`` writes over five states and two attempts,
    each under its own key."""
    rows = []
    n = 0
    for length in range(1, max_len + 1):
        for combo in itertools.product(itertools.product(STATES, [0, 1]), repeat=length):
            n += 1
            for i, (state, attempt) in enumerate(combo):
                rows.append((i + 1, f"G{n}", "S", attempt, state, f'{{"w":{i}}}'))
    return rows


def test_fold_equals_replay_on_all_short_histories(spark):
    rows = _all_short_histories(3)
    got = {tuple(r) for r in lg.fold_ledger(_histories(spark, rows)).collect()}
    assert got == replay(rows)


def test_fold_equals_replay_on_long_random_histories_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    seq = 0
    # One hot key with many writes, plus many short keys.
    for key in range(300):
        length = 2000 if key == 0 else rnd.randint(1, 12)
        for _ in range(length):
            seq += rnd.randint(1, 3)
            rows.append((seq, f"G{key % 40}", f"S{key}", rnd.randint(0, 6),
                         rnd.choice(STATES), rnd.choice([None, "{}", f'{{"n":{seq}}}'])))
    got = {tuple(r) for r in lg.fold_ledger(_histories(spark, rows)).collect()}
    assert got == replay(rows)


def test_worked_examples(spark):
    # awaiting, submitted, retryable failure, then success on attempt 1: only SUCCESS stays
    rows = [(1, "g", "s", 0, "AWAITING", None), (2, "g", "s", 0, "SUBMITTED", None),
            (3, "g", "s", 0, "FAILURE_RETRYABLE", "{}"), (4, "g", "s", 1, "SUCCESS", "{}")]
    got = lg.fold_ledger(_histories(spark, rows)).collect()
    assert {(r.state, r.attempt) for r in got} == {("SUCCESS", 0), ("SUCCESS", 1)}
    # retryable 0, non-retryable 1, success 2: all three filed under SUCCESS
    rows = [(1, "g", "s", 0, "FAILURE_RETRYABLE", "{}"), (2, "g", "s", 1, "FAILURE_NONRETRYABLE", "{}"),
            (3, "g", "s", 2, "SUCCESS", "{}")]
    got = lg.list_attempts(lg.fold_ledger(_histories(spark, rows))).collect()
    assert [(r.state, r.attempts) for r in got] == [("SUCCESS", [0, 1, 2])]
    # failure then success on one attempt: the failure body overwrites the success
    rows = [(1, "g", "s", 0, "FAILURE_NONRETRYABLE", "fail"), (2, "g", "s", 0, "SUCCESS", "ok")]
    got = lg.fold_ledger(_histories(spark, rows)).collect()
    assert [(r.state, r.logged_state, r.job_info, r.seq) for r in got] == [
        ("SUCCESS", "FAILURE_NONRETRYABLE", "fail", 2)]


def test_merge_equals_full_fold_for_every_cut(spark):
    rows = _all_short_histories(2)
    full = {tuple(r) for r in lg.fold_ledger(_histories(spark, rows)).collect()}
    for cut in (0, 1, 2):
        writes = _histories(spark, rows)
        base = lg.fold_ledger(writes.filter(f"seq <= {cut}"))
        merged = lg.merge_ledger(base, writes.filter(f"seq > {cut}"), log=writes)
        assert {tuple(r) for r in merged.collect()} == full


def test_merge_refolds_late_keys_from_the_log(spark):
    rows = [(1, "g", "s", 0, "AWAITING", None), (3, "g", "s", 0, "SUBMITTED", None),
            (2, "g", "s", 0, "SUCCESS", "{}")]
    writes = _histories(spark, rows)
    base = lg.fold_ledger(writes.filter("seq <> 2"))
    merged = lg.merge_ledger(base, writes.filter("seq = 2"), log=writes)
    assert {tuple(r) for r in merged.collect()} == replay(rows)


def test_only_refiled_failures_and_successes_are_scanned_in_order(spark, monkeypatch):
    rows = [(1, "g", "s", 0, "SUBMITTED", None), (2, "g", "s", 0, "FAILURE_RETRYABLE", "{}"), (3, "g", "s", 1, "SUCCESS", "{}"),
            (4, "g", "s", 2, "FAILURE_RETRYABLE", "{}"), (5, "h", "s", 0, "SUCCESS", "{}"), (6, "h", "s", 1, "FAILURE_NONRETRYABLE", "{}")]
    scanned, scan = [], lg.later_minimums

    def watched(df, *args):
        scanned.extend(r.seq for r in df.collect())
        return scan(df, *args)
    monkeypatch.setattr(lg, "later_minimums", watched)
    assert {tuple(r) for r in lg.fold_ledger(_histories(spark, rows)).collect()} == replay(rows)
    assert sorted(scanned) == [2, 3]


def test_fold_matches_sql(spark, medium):
    assert_same(plans.fold_ledger(spark, medium), medium, plans.FOLD_LEDGER_SQL,
                json_cols=("job_info",))


def test_merge_matches_sql(spark, medium):
    assert_same(plans.merge_ledger(spark, medium), medium, plans.FOLD_LEDGER_SQL,
                json_cols=("job_info",))


def test_prune_and_promote_match_sql(spark, odd):
    assert_same(plans.prune_superseded(spark, odd), odd, plans.PRUNE_SUPERSEDED_SQL,
                json_cols=("job_info",))
    assert_same(plans.promote_failures(spark, odd), odd, plans.PROMOTE_FAILURES_SQL,
                json_cols=("job_info",))


def test_ledger_reports_match_sql(spark, medium):
    for fn, sql in [(plans.list_attempts, plans.LIST_ATTEMPTS_SQL),
                    (plans.retry_loops, plans.RETRY_LOOPS_SQL),
                    (plans.progress_by_day, plans.PROGRESS_BY_DAY_SQL),
                    (plans.time_to_success, plans.TIME_TO_SUCCESS_SQL),
                    (plans.ledger_state_counts, plans.LEDGER_STATE_COUNTS_SQL),
                    (plans.awaiting_backlog_by_tile, plans.AWAITING_BACKLOG_BY_TILE_SQL),
                    (plans.success_rate_by_tile, plans.SUCCESS_RATE_BY_TILE_SQL),
                    (plans.lookup_attempts, plans.LOOKUP_ATTEMPTS_SQL),
                    (plans.orphan_jobs, plans.ORPHAN_JOBS_SQL),
                    (plans.granule_history, plans.GRANULE_HISTORY_SQL)]:
        assert_same(fn(spark, medium), medium, sql, json_cols=("job_info",))


def test_progress_follows_the_folded_ledger_of_each_day(spark):
    rnd = random.Random(11)
    rows = [(i, f"G{rnd.randrange(12)}", "S", rnd.randrange(3), rnd.choice(STATES), None) for i in range(1, 121)]
    # Days don't follow seq here: a late write belongs to the day it was written on.
    day = {r[0]: min(max(r[0] // 12 + rnd.randint(-1, 1), 0), 9) for r in rows}
    writes = spark.createDataFrame([(*r, f"2025-03-{day[r[0]] + 1:02d} 12:00:00") for r in rows], SCHEMA + ", written_at string")
    got = {r.day.day - 1: (r.known, r.succeeded, r.submitted, r.failed, r.waiting) for r in lg.progress_by_day(writes).collect()}
    want = {}
    for d in set(day.values()):
        states = {}
        for g, s, state, *_ in replay(r for r in rows if day[r[0]] <= d):
            states.setdefault(g, set()).add(state)
        first = ["succeeded" if "SUCCESS" in s else "submitted" if "SUBMITTED" in s else "waiting" if s == {"AWAITING"} else "failed" for s in states.values()]
        want[d] = (len(states), *[first.count(n) for n in ("succeeded", "submitted", "failed", "waiting")])
    assert got == want
