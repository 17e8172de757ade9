"""Thresholds over several days against sorted lists."""

import datetime as dt
import random

from tillwatch.operators.thresholds import daily_distances, rolling_thresholds

START = dt.date(2026, 11, 1)


def test_spans_answer_from_daily_summaries(spark):
    rnd = random.Random(2)
    # A busy day, a missing one, and few distances that often tie.
    rows = [(START + dt.timedelta(days=d), float(rnd.randrange(40))) for d, n in enumerate([3, 400, 0, 9, 1, 60]) for _ in range(n)]
    summaries = daily_distances(spark.createDataFrame(rows, "day date, distance double"), 20)
    assert max(len(r["largest"]) for r in summaries.collect()) == 20
    got = {(r["day"], r["days"]): (r["invoices"], r["threshold"]) for r in rolling_thresholds(summaries, 20, (1, 3, 7)).collect()}
    want = {}
    for day in {day for day, _ in rows}:
        for days in (1, 3, 7):
            known = sorted((x for d, x in rows if 0 <= (day - d).days < days), reverse=True)
            want[day, days] = len(known), known[min(20, len(known)) - 1]
    assert got == want


def test_no_invoices(spark):
    none = spark.createDataFrame([], "day date, distance double")
    assert rolling_thresholds(daily_distances(none, 5), 5, (1, 3)).collect() == []
