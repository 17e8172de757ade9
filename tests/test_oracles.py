"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from tillwatch.plans import feed, feed_sql, history, history_sql, review, training

TABLES = ["training_lines", "feed_messages", "sweep_costs", "model_registry", "cluster_centers"]
QUERIES = {
    **{name: getattr(history, name, None) for name in history_sql.ORACLES},
    **{name: getattr(feed, name, None) for name in feed_sql.ORACLES},
    "invoice_hour": history.invoice_hour_query,
    "invoice_hour_offset": history.invoice_hour_offset_query,
    "elbow_selection": training.elbow_selection,
    "sweep_curve_checks": training.sweep_curve_checks,
    "model_roundtrip": training.model_roundtrip,
    "restate_late_invoices": review.restate_late_invoices,
    "anomaly_case_report": review.anomaly_case_report,
}
SQL = {**history_sql.ORACLES, **feed_sql.ORACLES}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, 'sf0.01', t)}.parquet'")
    return con


def _same(a, b):
    """Equal values; doubles may differ in the last bits, since a sum of many
    doubles depends on the order in which the two engines add them."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, duck, data_dir, name):
    got = _rows(QUERIES[name](spark, os.path.join(data_dir, "sf0.01")).collect())
    want = _rows(duck.sql(SQL[name]).fetchall())
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, bad[:5]
