import pytest


def test_each_day_is_written_once_however_the_stream_is_cut(spark, tmp_path):
    """Requests are made up; one has a clock far ahead, one arrives exactly when its day closes."""
    import datetime as dt
    from collections import defaultdict

    from riskframe.streaming import request_counts

    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(f"r{k % 90}", day + dt.timedelta(hours=3 * k), day + dt.timedelta(hours=3 * k + (60 if k % 7 == 0 else 1))) for k in range(100)]
    rows += [("ahead", day + dt.timedelta(days=900), day + dt.timedelta(hours=5)), ("edge", day, day + dt.timedelta(days=3))]
    rows.sort(key=lambda r: r[2])
    want = defaultdict(lambda: [0, set(), 0])
    for request, sent, received in rows:
        own = want[sent.date()]
        if received < dt.datetime.combine(sent.date(), dt.time(), dt.timezone.utc) + dt.timedelta(days=3):
            own[0] += 1
            own[1].add(request)
        else:
            own[2] += 1
    want = sorted((d, n, len(ids), n - len(ids), late) for d, (n, ids, late) in want.items())
    for name, cuts in (("one", 1), ("many", 6)):
        folder = tmp_path / name
        for c in range(cuts):
            part = rows[len(rows) * c // cuts:len(rows) * (c + 1) // cuts]
            df = spark.createDataFrame(part, "request_id string, sent_at timestamp, received_at timestamp")
            df.coalesce(1).write.mode("append").parquet(str(folder / "score_requests.parquet"))
            if c % 2 or c == cuts - 1:  # stopped and resumed between files
                paths = request_counts.run(spark, str(folder), files_per_batch=1)
        assert sorted(map(tuple, request_counts.report(spark, str(folder), paths).collect())) == want
        written = [r.day for r in request_counts.closed_days(spark, paths).collect()]
        assert len(written) == len(set(written)) >= 8 and max(written) < dt.date(2026, 4, 1)
