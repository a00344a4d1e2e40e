"""Change feeds for downstream readers: without repeats, or with commit times.

A feed is a folder of batches, one per micro-batch, and is itself the memory of
what was passed on: each micro-batch looks up only the positions it holds, by a
pushed range filter. Nothing is kept in stream state, so no row is dropped for
being late and the state doesn't grow. A batch is named after its stream and
number, so one that is repeated after a crash replaces itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.names import cols
from ..functions.positions import in_range
from ..operators.history import change_rows
from ..sources import store

CHANGE_ID = ["lsn", "seq", "op"]


def read_feed(spark: SparkSession, path: str, schema: StructType, without: str | None = None) -> DataFrame:
    """The committed batches of a feed, but for the one named ``without``."""
    names = [name for name in store.committed_folders(spark, path) if name != without]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(path, name) for name in names])


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """Name of a micro-batch, called while it runs; the stream's id is kept in its checkpoint location."""
    return f"stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:012d}"


def _start(rows: DataFrame, each: Callable[[DataFrame, str, tuple[bytes, bytes]], None], checkpoint_location: str,
           available_now: bool) -> StreamingQuery:
    """Start a stream that calls ``each`` with the micro-batch, its name and the positions it spans."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            oldest, newest = batch.agg(F.min("lsn"), F.max("lsn")).first()
            if oldest is not None:
                each(batch, batch_name(batch.sparkSession, batch_id), (bytes(oldest), bytes(newest)))
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_distinct_changes(changes: DataFrame, path: str, checkpoint_location: str,
                            available_now: bool = True) -> StreamingQuery:
    """Pass each row of a change stream on once, however late it or its copies arrive.

    Rows with equal ``lsn``, ``seq`` and ``op``, which are never NULL, are copies.
    """
    schema = changes.schema

    def each(batch: DataFrame, name: str, span: tuple[bytes, bytes]) -> None:
        passed = read_feed(batch.sparkSession, path, schema, without=name).where(in_range("lsn", *span, include_lower=True))
        new = batch.dropDuplicates(CHANGE_ID).join(passed.select(*CHANGE_ID), CHANGE_ID, "left_anti")
        new.select(*cols(schema.names)).write.mode("overwrite").parquet(os.path.join(path, name))

    return _start(changes, each, checkpoint_location, available_now)


def _timed_schema(changes: DataFrame, keys: list[str]) -> StructType:
    return changes.select(*CHANGE_ID, *cols(keys), F.lit(None).cast("timestamp_ntz").alias("change_datetime")).schema


def stream_commit_times(changes: DataFrame, commits: DataFrame, path: str, keys: list[str], checkpoint_location: str,
                        available_now: bool = True) -> StreamingQuery:
    """Join a stream of changes with a stream of commit times; either may run ahead.

    A change is passed on at once, with its time if that has arrived. When the
    time comes later, the change is passed on again with it.
    :func:`read_timed_changes` returns each change once.
    """
    schema = _timed_schema(changes, keys)
    times_schema = StructType([schema["lsn"], schema["change_datetime"]])
    feed, times = os.path.join(path, "changes"), os.path.join(path, "times")
    arrivals = change_rows(changes).select(*CHANGE_ID, *cols(keys)).unionByName(
        commits.select("lsn", F.col("change_datetime").cast("timestamp_ntz")), allowMissingColumns=True)

    def each(batch: DataFrame, name: str, span: tuple[bytes, bytes]) -> None:
        spark, near = batch.sparkSession, in_range("lsn", *span, include_lower=True)
        new_times = batch.where("op IS NULL").select("lsn", "change_datetime").dropDuplicates(["lsn"])
        new_times.write.mode("overwrite").parquet(os.path.join(times, name))
        known = read_feed(spark, times, times_schema).where(near).dropDuplicates(["lsn"])
        passed = read_feed(spark, feed, schema, without=name).where(near)
        new = (batch.where("op IS NOT NULL").drop("change_datetime").dropDuplicates(CHANGE_ID)
               .join(passed.select(*CHANGE_ID), CHANGE_ID, "left_anti").join(known, "lsn", "left"))
        timed_later = passed.where("change_datetime IS NULL").drop("change_datetime").join(new_times, "lsn")
        new.unionByName(timed_later).select(*cols(schema.names)).write.mode("overwrite").parquet(os.path.join(feed, name))

    return _start(arrivals, each, checkpoint_location, available_now)


def read_timed_changes(spark: SparkSession, path: str, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Each change of the feed once, with its commit time if that has arrived."""
    feed = read_feed(spark, os.path.join(path, "changes"), _timed_schema(changes, keys))
    return feed.groupBy(*CHANGE_ID, *cols(keys)).agg(F.max("change_datetime").alias("change_datetime"))
