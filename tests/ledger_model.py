"""A write-by-write model of the ledger, used as the expected result.

Each write stores its record under (state, attempt), then cleans its key:
SUBMITTED deletes AWAITING records, any outcome deletes SUBMITTED records,
and SUCCESS refiles failures under SUCCESS (non-retryable first, then
retryable). A refiled record takes the seq of the success that moved it.
"""

from __future__ import annotations

TERMINAL = {"SUCCESS", "FAILURE_RETRYABLE", "FAILURE_NONRETRYABLE"}


def replay(writes):
    """writes: iterable of (seq, granule_id, source_granule_id, attempt, state, job_info).
    Returns set of (granule_id, source_granule_id, state, attempt, seq, logged_state, job_info)."""
    stores = {}
    for seq, g, s, attempt, state, info in sorted(writes):
        store = stores.setdefault((g, s), {})
        store[(state, attempt)] = (seq, state, info)
        if state == "SUBMITTED":
            for k in [k for k in store if k[0] == "AWAITING"]:
                del store[k]
        if state in TERMINAL:
            for k in [k for k in store if k[0] == "SUBMITTED"]:
                del store[k]
        if state == "SUCCESS":
            for failed in ("FAILURE_NONRETRYABLE", "FAILURE_RETRYABLE"):
                for k in sorted(k for k in store if k[0] == failed):
                    _, logged, body = store.pop(k)
                    store[("SUCCESS", k[1])] = (seq, logged, body)
    out = set()
    for (g, s), store in stores.items():
        for (state, attempt), (seq, logged, info) in store.items():
            out.add((g, s, state, attempt, seq, logged, info))
    return out
