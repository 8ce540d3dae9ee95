"""Structured Streaming over the file listing.

The listing arrives as a stream of (path, modified, length, content) rows in
any micro-batch split.  Three jobs run on it:

* ``ingest_versions`` appends each distinct file version, parsed, to a
  Parquet table; streaming deduplication state and the file sink's log are
  checkpointed, so a restart neither loses nor repeats a version.
* ``outcome_monitor`` keeps the current version of every path in a table and
  per-run counts of parse outcomes.
* ``hourly_counts`` counts distinct versions per source and hour of ``modified``; late
  rows still land in their own window.

The last two write a new snapshot of their table for every micro-batch, made from the one
before.  A run that is stopped while writing repeats that batch from the same snapshot, so
nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crystalsieve.functions.text import before_first, before_last
from crystalsieve.operators.corpus import newest_versions, version_key, with_places
from crystalsieve.operators.structures import parse_structures


def _run(query, available_now: bool = True):
    q = (query.trigger(availableNow=True) if available_now else query).start()
    q.awaitTermination()
    return q


def ingest_versions(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Append every distinct version, parsed, to ``table_dir`` exactly once."""
    versions = stream.withColumn("k", version_key(F.col("content"))).dropDuplicates(["path", "modified", "k"])
    parsed = parse_structures(versions.withColumn("size_bytes", F.col("length")))
    out = parsed.select("path", "modified", "length", "ok", "flagged", "n_sites")
    _run(out.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
         .option("path", table_dir).outputMode("append"))


def _snapshots(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the finished snapshots in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(status.getPath().getParent().getName()) for status in found or [])


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest finished snapshot of a table."""
    return spark.read.parquet(f"{folder}/{_snapshots(spark, folder)[-1]}")


def _follow(stream: DataFrame, state_dir: str, checkpoint_dir: str, table: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
            count: Callable[[DataFrame], DataFrame]) -> None:
    """After each micro-batch write snapshots of ``table``, merged from its last one and the batch, and of the counts over it."""
    made = []

    def step(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        earlier = [n for n in _snapshots(spark, f"{state_dir}/{table}") if n < number]
        before = spark.read.parquet(f"{state_dir}/{table}/{earlier[-1]}") if earlier else None
        merge(before, batch).write.mode("overwrite").parquet(f"{state_dir}/{table}/{number}")
        count(spark.read.parquet(f"{state_dir}/{table}/{number}")).write.mode("overwrite").parquet(f"{state_dir}/counts/{number}")
        made.append(number)
        for old in made[:-2]:  # the one before stays, in case this batch is repeated
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/{table}/{old}")
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            made.remove(old)

    _run(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(step))


def outcome_monitor(stream: DataFrame, state_dir: str, checkpoint_dir: str) -> None:
    """Maintain ``state_dir/current`` (a row for each path) and ``state_dir/counts`` (run, reason, n); ``latest`` reads them."""
    def merge(before: DataFrame | None, batch: DataFrame) -> DataFrame:
        found = parse_structures(batch.withColumn("k", version_key(F.col("content"))).withColumnRenamed("length", "size_bytes")).select(
            "path", "modified", "k", "place", F.when(F.col("ok"), F.lit("ok")).otherwise(F.col("reason")).alias("reason"))
        return newest_versions(found if before is None else before.unionByName(found)).drop("versions")

    def count(current: DataFrame) -> DataFrame:
        return current.groupBy(before_last(F.col("path")).alias("run"), "reason").agg(F.count(F.lit(1)).cast("bigint").alias("n"))

    _follow(stream, state_dir, checkpoint_dir, "current", merge, count)


def hourly_counts(stream: DataFrame, state_dir: str, checkpoint_dir: str) -> None:
    """Maintain ``state_dir/counts``: distinct (path, modified) pairs and empty ones per source and hour; ``latest`` reads it.

    A pair is empty if every row that arrived for it is, in whatever order they did.
    """
    def merge(before: DataFrame | None, batch: DataFrame) -> DataFrame:
        found = batch.select("path", "modified", "length")
        return (found if before is None else before.unionByName(found)).groupBy("path", "modified").agg(F.max("length").alias("length"))

    def count(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(before_first(F.col("path")).alias("source"), F.window("modified", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).cast("bigint").alias("n_versions"), F.count(F.when(F.col("length") == 0, True)).cast("bigint").alias("n_empty")).select(
            "source", F.col("w.start").alias("window_start"), "n_versions", "n_empty")

    _follow(stream, state_dir, checkpoint_dir, "pairs", merge, count)


def listing_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Read a folder of listing Parquet files as a stream, ``files_per_batch`` files per micro-batch, with the place of each row."""
    schema = "path string, modified timestamp_ntz, length bigint, content binary"
    return with_places(spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder))
