"""As-of lookup: for every event, the latest state recorded at or before the event's time.

Typical use: the drift verdict in force when each prediction was served.  A range join
(``state_time <= event_time``, keep the newest) would compare every event with every
state.  Instead the states are laid out on a calendar of days:

* states are grouped per day into arrays sorted by ``(time, tie-break)``;
* a calendar row exists for every day from one day before the first state to one day
  after the last, and carries the newest state of all strictly earlier days (a running
  ``last`` over the calendar, one row per day);
* each event joins the calendar on its day (clamped into the calendar, so events before
  the first state find nothing and events after the last find the final state) and picks
  the newest state of its own day at or before its time, else the carried one.

The event side is never shuffled when the calendar is broadcast; the calendar's size (days
plus states) is counted first and it is broadcast only below ``broadcast_rows``, otherwise
the planner joins on the day key (hot days are split by adaptive skew handling).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def latest_at_or_before(
    events: DataFrame,
    states: DataFrame,
    event_time: str,
    state_time: str,
    tie_break: str,
    payload: Sequence[str],
    prefix: str = "state_",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """``events`` with ``<prefix><column>`` for ``state_time`` and each of ``payload``.

    The chosen state is the one with the largest ``(state_time, tie_break)`` among those
    with ``state_time <= event_time``; null when there is none or the event time is null.
    States with a null time are ignored.
    """
    spark = events.sparkSession
    rec = F.struct(F.col(state_time).alias("_t"), F.col(tie_break).alias("_tb"), *[F.col(c) for c in payload])
    timed = states.where(F.col(state_time).isNotNull())
    per_day = timed.groupBy(F.to_date(F.col(state_time)).alias("_day")).agg(
        F.array_sort(F.collect_list(rec)).alias("_states")
    )
    bounds = per_day.agg(
        F.min("_day").alias("lo"), F.max("_day").alias("hi"), F.sum(F.size("_states")).alias("n")
    ).collect()[0]
    out_cols = [F.col("_pick._t").alias(f"{prefix}{state_time}")] + [
        F.col(f"_pick.{c}").alias(f"{prefix}{c}") for c in payload
    ]
    if bounds["lo"] is None:
        empty = F.lit(None).cast(per_day.schema["_states"].dataType.elementType)
        return events.select("*", empty.alias("_pick")).select(*events.columns, *out_cols)

    n_days = (bounds["hi"] - bounds["lo"]).days + 3
    first = F.date_sub(F.lit(bounds["lo"]), 1)
    calendar = spark.range(n_days).select(F.date_add(first, F.col("id").cast("int")).alias("_day"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    cal = calendar.join(per_day, "_day", "left").select(
        F.col("_day").alias("_key"),
        "_states",
        F.last(F.try_element_at(F.col("_states"), F.lit(-1)), ignorenulls=True).over(earlier).alias("_carry"),
    )
    if n_days + int(bounds["n"]) <= broadcast_rows:
        cal = F.broadcast(cal)

    t = F.col(event_time)
    key = F.least(F.greatest(F.to_date(t), first), F.date_add(F.lit(bounds["hi"]), 1))
    joined = events.join(cal, key == F.col("_key"), "left")
    same_day = F.filter(F.col("_states"), lambda s: s["_t"] <= t)
    pick = F.when(t.isNotNull(), F.coalesce(F.try_element_at(same_day, F.lit(-1)), F.col("_carry")))
    return joined.select("*", pick.alias("_pick")).select(*events.columns, *out_cols)
