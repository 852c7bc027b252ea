"""The as-of lookup against a plain-Python scan of every state."""

import datetime as dt

import pytest

from riskframe.operators import asof


def _ts(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


# Made-up monitor runs: two on one day, one tie in time broken by id, a gap of days,
# and one run without a time.
STATES = [
    (1, _ts(2, 9), True, 0.9),
    (2, _ts(2, 15), False, 0.1),
    (3, _ts(5, 8), False, 0.2),
    (4, _ts(5, 8), True, 0.7),
    (5, _ts(20, 23, 59), None, None),
    (6, None, True, 1.0),
]

# Made-up events: before the first run, on a run day before and after its runs, on the
# tie instant, during the gap, after the last run, and one without a time.
EVENTS = [
    (10, _ts(1, 12)),
    (11, _ts(2, 8)),
    (12, _ts(2, 9)),
    (13, _ts(2, 12)),
    (14, _ts(2, 23)),
    (15, _ts(5, 8)),
    (16, _ts(11, 0)),
    (17, _ts(20, 23, 58)),
    (18, _ts(20, 23, 59)),
    (19, _ts(31, 10)),
    (20, None),
]


def _brute(event_time):
    if event_time is None:
        return None
    best = None
    for sid, t, drifted, share in STATES:
        if t is not None and t <= event_time and (best is None or (t, sid) > (best[1], best[0])):
            best = (sid, t, drifted, share)
    return best


@pytest.mark.parametrize("broadcast_rows", [asof.BROADCAST_ROWS, 0])
def test_latest_state_matches_brute_force(spark, broadcast_rows):
    states = spark.createDataFrame(STATES, "run_id int, run_at timestamp, drifted boolean, share double")
    events = spark.createDataFrame(EVENTS, "event_id int, at timestamp")
    out = asof.latest_at_or_before(
        events, states, "at", "run_at", "run_id", ["run_id", "drifted", "share"], broadcast_rows=broadcast_rows
    )
    assert out.columns == ["event_id", "at", "state_run_at", "state_run_id", "state_drifted", "state_share"]
    got = {r["event_id"]: r for r in out.collect()}
    assert len(got) == len(EVENTS)
    for eid, at in EVENTS:
        want = _brute(at)
        r = got[eid]
        if want is None:
            assert r["state_run_id"] is None, eid
        else:
            assert (r["state_run_id"], r["state_run_at"], r["state_drifted"], r["state_share"]) == want, eid


def test_no_states_gives_nulls(spark):
    states = spark.createDataFrame([(1, None)], "run_id int, run_at timestamp")
    events = spark.createDataFrame(EVENTS, "event_id int, at timestamp")
    out = asof.latest_at_or_before(events, states, "at", "run_at", "run_id", ["run_id"])
    rows = out.collect()
    assert len(rows) == len(EVENTS)
    assert all(r["state_run_id"] is None and r["state_run_at"] is None for r in rows)
