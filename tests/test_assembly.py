"""Invoice assembly and sessions against a plain sequential reference."""

import datetime as dt
import random

import pytest

from tillwatch.operators import assembly, monitoring, sessions

BASE = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
SCHEMA = (
    "partition int, offset long, invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date string, unit_price double, customer_id string, country string, event_ts timestamp"
)


def purchases(spark, rows):
    """rows: (invoice_no, seconds, quantity, price); offsets follow the list order."""
    data = [
        (0, i, no, "A", "x", q, "11/2/2026 8:00", p, "c", "UK", BASE + dt.timedelta(seconds=s))
        for i, (no, s, q, p) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


def reference(rows, gap=40, retention=480):
    """Sequential assembly: {number: [(first_s, last_s, lines)]} and dropped offsets."""
    by_no = {}
    for off, (no, s, q, p) in enumerate(rows):
        by_no.setdefault(no, []).append((s, off))
    out, dropped = {}, set()
    for no, items in by_no.items():
        items.sort()
        invoices, last = [], None
        for s, off in items:
            if last is not None and s - last <= gap:
                invoices[-1][1] = s
                invoices[-1][2] += 1
                last = s
            elif last is not None and s - last <= retention:
                dropped.add(off)
            else:
                invoices.append([s, s, 1])
                last = s
        out[no] = [tuple(i) for i in invoices]
    return out, dropped


def assembled(spark, rows, **kw):
    inv = assembly.assemble_invoices(purchases(spark, rows), **kw).collect()
    got = {}
    for r in inv:
        got.setdefault(r["invoice_no"], []).append(
            ((r["first_ts"] - BASE.replace(tzinfo=None)).total_seconds() if r["first_ts"].tzinfo is None
             else (r["first_ts"] - BASE).total_seconds(),
             None, r["lines"])
        )
    return {k: sorted(v) for k, v in got.items()}


LIFECYCLE = [
    ([0, 20, 60], [3], [3]),
    ([0, 41], [1], [1, 1]),
    ([0, 480], [1], [1, 1]),
    ([0, 481], [1, 1], [1, 1]),
    ([0, 300, 500], [1, 1], [1, 1, 1]),
    ([0, 40], [2], [2]),
]


@pytest.mark.parametrize("times,invoice_lines,session_lines", LIFECYCLE)
def test_lifecycle(spark, times, invoice_lines, session_lines):
    rows = [("9", t, 1, 1.0) for t in times]
    inv = assembly.assemble_invoices(purchases(spark, rows)).orderBy("first_ts").collect()
    assert [r["lines"] for r in inv] == invoice_lines
    ses = sessions.invoice_sessions(purchases(spark, rows)).orderBy("session_start").collect()
    assert [r["lines"] for r in ses] == session_lines


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows, clock = [], {}
    numbers = ["hot"] * 6 + [f"n{i}" for i in range(12)]
    for _ in range(n):
        no = rnd.choice(numbers)
        step = rnd.choice([0, 5, 20, 40, 41, 100, 300, 480, 481, 700, 2000])
        clock[no] = clock.get(no, rnd.randint(0, 3000)) + step
        rows.append((no, clock[no], rnd.randint(-3, 20), rnd.choice([0.5, 1.25, 2.0, 3.3])))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_sequential_rule(spark, seed):
    rows = _random_rows(seed)
    want, dropped = reference(rows)
    lost = assembly.late_lines_dropped(purchases(spark, rows)).collect()
    assert len(lost) == len(dropped) and {r["offset"] for r in lost} == dropped
    inv = assembly.assemble_invoices(purchases(spark, rows)).collect()
    got = {}
    for r in inv:
        first = (r["first_ts"].replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()
        last = (r["last_updated"].replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()
        got.setdefault(r["invoice_no"], []).append((first, last, r["lines"]))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


@pytest.mark.parametrize("batch_seconds", [7, 20, 60, 1000])
def test_slices_do_not_change_invoices(spark, batch_seconds):
    rows = _random_rows(7)
    want = {(no, first, lines) for no, found in reference(rows)[0].items() for first, _, lines in found}
    running = assembly.running_invoice_state(purchases(spark, rows), batch_seconds).collect()
    last = {}
    for r in sorted(running, key=lambda r: r["batch_end"]):
        first = (r["first_ts"].replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()
        last[r["invoice_no"], first] = r["lines"]
    assert {(*key, lines) for key, lines in last.items()} == want


def test_batches_are_merged_where_they_are_added_up(spark, capsys):
    assembly.running_invoice_state(purchases(spark, _random_rows(7))).explain()
    after_parts, parts = capsys.readouterr().out.split("Union", 1)
    assert parts and after_parts.count("Exchange") == 1


def test_sessions_and_silences_match_a_sorted_walk(spark):
    rows = _random_rows(8)
    times = {}
    for no, s, *_ in rows:
        times.setdefault(no, []).append(s)
    sessions_want, silences = 0, {"first": [], "le_40s": [], "le_480s": [], "gt_480s": []}
    for no, seconds in times.items():
        seconds.sort()
        for before, now in zip([None, *seconds], seconds):
            name = "first" if before is None else "le_40s" if now - before <= 40 else "le_480s" if now - before <= 480 else "gt_480s"
            silences[name].append(no)
            sessions_want += name != "le_40s"
    assert sessions.invoice_sessions(purchases(spark, rows)).count() == sessions_want
    got = {r["bucket"]: (r["gaps"], r["invoice_numbers"]) for r in sessions.session_gap_profile(purchases(spark, rows)).collect()}
    assert got == {name: (len(found), len(set(found))) for name, found in silences.items()}


def test_cancellation_windows(spark):
    # Two cancellations closing at 81 s and 122 s, an ordinary invoice closing at 45 s.
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("C1", epoch + dt.timedelta(seconds=41)),
        ("C2", epoch + dt.timedelta(seconds=82)),
        ("3", epoch + dt.timedelta(seconds=5)),
    ]
    inv = spark.createDataFrame(rows, "invoice_no string, last_updated timestamp")
    counts = {
        int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp()): r["cancelled"]
        for r in monitoring.cancellation_counts(inv).collect()
    }
    assert counts[60] == 0 and counts[120] == 1
    assert all(counts[e] == 2 for e in range(180, 541, 60))
    assert counts[600] == 1


@pytest.mark.parametrize("prices", [[1e15, 3.0], [0.00004, 0.00002], [1.23456], [0.1, 0.2, 0.3]])
def test_mean_keeps_every_price(spark, prices):
    rows = [("7", i, 1, p) for i, p in enumerate(prices)]
    mean = assembly.assemble_invoices(purchases(spark, rows)).first()["avg_unit_price"]
    assert mean == pytest.approx(sum(prices) / len(prices), rel=1e-15)


def test_one_number_busy_for_a_week(spark):
    # One number with a purchase every 30 s for a week, cut by the retention of an earlier invoice.
    rows = [("hot", 0, 1, 1.0)] + [("hot", 100 + 30 * i, 2, 1.5) for i in range(20_160)]
    got = assembly.assemble_invoices(purchases(spark, rows)).orderBy("first_ts").collect()
    want, dropped = reference(rows)
    assert [r["lines"] for r in got] == [n for _, _, n in want["hot"]]
    assert {r["offset"] for r in assembly.late_lines_dropped(purchases(spark, rows)).collect()} == dropped
    last = assembly.running_invoice_state(purchases(spark, rows)).orderBy("batch_end").collect()[-1]
    assert (last["lines"], last["avg_unit_price"]) == (got[-1]["lines"], 1.5)
