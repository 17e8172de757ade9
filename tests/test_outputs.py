"""Queries that write or publish: what is stored equals what is returned."""

import os

import pytest

from tillwatch import session
from tillwatch.plans import feed, history


@pytest.fixture
def folders(monkeypatch, tmp_path):
    """Work folders of known names, one per kind of output."""
    names = []

    def folder(_, name):
        names.append(str(tmp_path / f"{name}-{len(names)}"))
        return names[-1]

    for module in (session, feed, history):
        monkeypatch.setattr(module, "run_folder", folder)
    return names


@pytest.fixture
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_validated_lines(spark, base, folders):
    rejected = history.validate_training_lines(spark, base)
    lines = history.tables.training_lines(spark, base)
    assert rows(spark.read.parquet(f"{folders[0]}/quarantine")) == rows(rejected)
    bad = {r["line_no"] for r in rejected.collect()}
    assert rows(spark.read.parquet(f"{folders[0]}/accepted")) == rows(lines.filter(~lines.line_no.isin(list(bad))))


def test_thresholds(spark, base, folders):
    out = history.anomaly_threshold(spark, base).collect()
    for r in out:
        one = spark.read.parquet(f"{folders[0]}/model_name={r['model_name']}").collect()
        assert [(x["n"], x["threshold"]) for x in one] == [(r["n"], r["threshold"])]


def test_feed_outputs(spark, base, folders):
    rejects = feed.feed_rejects(spark, base)
    assert rejects.count() + feed.purchases(spark, base).count() == feed.records(spark, base).count()
    late = feed.late_lines_dropped(spark, base)
    messages = feed.invalid_invoice_messages(spark, base)
    assert rows(spark.read.parquet(folders[0]).select(rejects.columns)) == rows(rejects)
    assert rows(spark.read.parquet(folders[1]).select(late.columns)) == rows(late)
    stored = spark.read.parquet(f"{folders[2]}/topic=invalid_invoices").select("key", "value")
    assert rows(stored) == rows(messages.select("key", "value")) != []


def test_feed_is_read_as_a_stream_that_resumes(spark, base, tmp_path):
    every = feed.tables.feed_messages(spark, base)
    source, folder = str(tmp_path / "source"), str(tmp_path / "records")
    every.filter("offset % 2 = 0").write.mode("append").parquet(source)
    half = feed.read_records(spark, source, folder).count()
    assert feed.read_records(spark, source, folder).count() == half
    every.filter("offset % 2 = 1").write.mode("append").parquet(source)
    got = feed.read_records(spark, source, folder)
    assert half < got.count()
    assert rows(got) == rows(feed.read_feed(spark, base)) == rows(feed.records(spark, base).select(got.columns))
