"""Invoice assembly on a stream against the batch form, over invented purchases."""

import datetime as dt
import os
import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from tillwatch.operators import assembly, feed
from tillwatch.sources import tables
from tillwatch.streaming import job

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def message(number, offset, seconds, price):
    value = f"{number},A,thing,2,11/2/2026 8:00,{price},17,UK"
    return (number, value, "purchases", 0, offset, START + dt.timedelta(seconds=seconds))


def deliver(spark, rows, folder, batches):
    size = -(-len(rows) // batches)
    for i in range(batches):
        part = spark.createDataFrame(rows[i * size: (i + 1) * size], tables.FEED_MESSAGES)
        part.coalesce(1).write.mode("append").parquet(folder)


def expected(spark, rows):
    return Counter(map(tuple, assembly.assemble_invoices(
        feed.decode_purchases(spark.createDataFrame(rows, tables.FEED_MESSAGES))).collect()))


def test_records_are_written_without_the_columns_of_invoices(spark, tmp_path):
    rows = [message(str(i % 10), i, i // 10, 1.0) for i in range(200)]
    source, paths = str(tmp_path / "source"), job.Paths(str(tmp_path))
    deliver(spark, rows, source, 1)
    job.run_until_done([job.start_assembly(spark, job.read_messages(spark, source), paths, trigger={"availableNow": True})])
    written = spark.read.parquet(paths.table("assembly")).filter("kind = 'purchase'")
    assert written.filter("found is null").count() == 200


def test_running_invoices_after_every_run(spark, tmp_path):
    rnd = random.Random(12)
    times = sorted((rnd.randrange(0, 1000, 10), str(rnd.randrange(8))) for _ in range(600))
    rows = [message(number, i, s, rnd.choice([0.5, 1.25, 3.0])) for i, (s, number) in enumerate(times)]
    source, paths, open_ones = str(tmp_path / "source"), job.Paths(str(tmp_path)), 0
    for part in range(4):
        deliver(spark, rows[part * 150:(part + 1) * 150], source, 1)
        messages = job.read_messages(spark, source)
        job.run_until_done([job.start_assembly(spark, messages, paths, watermark_seconds=30, trigger={"availableNow": True})])
        # Purchases count once no earlier one can come.
        upto = times[part * 150 + 149][0] - 30
        known = [r for r, (s, _) in zip(rows, times) if s < upto]
        got = job.running_invoices(spark, paths).collect()
        assert Counter(tuple(r)[:-1] for r in got) == expected(spark, known)
        end = START.replace(tzinfo=None) + dt.timedelta(seconds=upto)
        assert all(r["closed"] == (end - r["last_updated"] > dt.timedelta(seconds=40)) for r in got)
        open_ones += sum(not r["closed"] for r in got)
    assert open_ones > 4


def test_a_long_run_is_waited_for():
    class LongRun:
        """Needs longer than any time limit."""

        isActive, stopped = True, False

        def awaitTermination(self, timeout=None):
            self.isActive = timeout is not None
            return not self.isActive

        def stop(self):
            self.isActive, self.stopped = False, True

        def exception(self):
            return None

    run = LongRun()
    job.run_until_done([run])
    assert not run.isActive and not run.stopped
