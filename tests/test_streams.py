"""Stream tables after any order of arrival, and after a run that is stopped while it writes."""

import os
import tempfile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve import queries as q
from crystalsieve.functions.text import before_last
from crystalsieve.sources.tables import read_table
from crystalsieve.streaming import monitor


def arrivals(spark, files, order):
    """The listing as three files whose times of writing, and so their arrival, follow ``order``."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    part = F.pmod(F.xxhash64("path", "length"), F.lit(3))
    for time, i in enumerate(order):
        files.where(part == i).coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            if name.endswith(".parquet") and os.path.getmtime(f"{folder}/{name}") > 1e9:
                os.utime(f"{folder}/{name}", (1000 + time, 1000 + time))
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_monitor_recovers_from_a_stop_while_writing(spark, sf001, monkeypatch):
    files = read_table(spark, sf001, "cif_files")
    folder, out = arrivals(spark, files, (2, 0, 1)), tempfile.mkdtemp(prefix="monitor-")
    write, calls = monitor.newest_versions, []

    def stops_once(versions: DataFrame) -> DataFrame:
        calls.append(1)
        if len(calls) == 2:  # leave part of a snapshot behind, as a killed run does
            spark.range(3).write.parquet(f"{out}/state/current/1")
            os.remove(f"{out}/state/current/1/_SUCCESS")
            raise RuntimeError("stopped")
        return write(versions)
    monkeypatch.setattr(monitor, "newest_versions", stops_once)
    with pytest.raises(Exception, match="stopped"):
        monitor.outcome_monitor(monitor.listing_stream(spark, folder), f"{out}/state", f"{out}/checkpoint")
    monitor.outcome_monitor(monitor.listing_stream(spark, folder), f"{out}/state", f"{out}/checkpoint")
    expected = q.split_outcomes(spark, sf001).groupBy(before_last(F.col("path")).alias("run"), F.coalesce("reason", F.lit("ok")).alias("reason")).count()
    assert rows(monitor.latest(spark, f"{out}/state/counts")) == rows(expected)
    assert "content" not in monitor.latest(spark, f"{out}/state/current").columns


def test_hourly_counts_in_any_order(spark, sf001):
    files = read_table(spark, sf001, "cif_files")
    twice = files.limit(40).select("path", "modified", F.lit(0).cast("long").alias("length"), F.lit(b"").alias("content"))  # made up: also listed empty
    listed = files.unionByName(twice)
    hour = F.date_trunc("hour", "modified").cast("timestamp_ntz")
    pairs = listed.groupBy("path", "modified").agg(F.max("length").alias("length"))
    expected = pairs.groupBy(F.substring_index("path", "/", 1), hour).agg(F.count("*"), F.count_if(F.col("length") == 0))
    for order in ((0, 1, 2), (2, 1, 0)):
        out = tempfile.mkdtemp(prefix="hourly-")
        monitor.hourly_counts(monitor.listing_stream(spark, arrivals(spark, listed, order)), f"{out}/state", f"{out}/checkpoint")
        assert rows(monitor.latest(spark, f"{out}/state/counts")) == rows(expected)
