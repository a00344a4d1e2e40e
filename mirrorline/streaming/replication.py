"""Replicating a change-log stream micro-batch by micro-batch.

A file stream does not deliver changes in position order: rows arrive late
and twice. The replica therefore stores, with every key, the position of the
change applied to it (``_lsn``, ``_seq``) and keeps deleted keys as
tombstones (``_deleted``). Each micro-batch is reduced to its last change per
key, and a change is applied only when it is newer than the stored one. That
makes the result independent of batch boundaries and makes a replayed batch
change nothing, so restarting from the checkpoint location after a crash,
even between the replica write and the batch commit, is safe. No state store
or watermark is needed: the replica table is the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.names import col, cols
from ..functions.positions import in_range
from ..operators.envelope import attach_commit_time, change_envelope
from ..operators.conform import conform_types
from ..operators.history import change_rows
from ..operators.latest import latest_by_position
from ..sources import store
from ..sources.staging import StagingTable
from .feeds import batch_name

POSITION_COLUMNS = ["_lsn", "_seq", "_deleted"]


def init_tracked_table(snapshot: DataFrame, path: str) -> None:
    """Write a snapshot as the first version of a position-tracked replica."""
    store.write_version(
        snapshot.select(
            "*", F.lit(None).cast("binary").alias("_lsn"), F.lit(None).cast("binary").alias("_seq"),
            F.lit(False).alias("_deleted"),
        ),
        path,
    )


def read_tracked(spark: SparkSession, path: str) -> DataFrame:
    """The live rows of a position-tracked table, without tracking columns."""
    t = store.read_current(spark, path)
    return t.where(~F.col("_deleted")).drop(*POSITION_COLUMNS)


def _newer(lsn, seq, old_lsn, old_seq):
    return old_lsn.isNull() | (lsn > old_lsn) | ((lsn == old_lsn) & (seq > old_seq))


def apply_batch(spark: SparkSession, batch: DataFrame, path: str, keys: list[str],
                lower: bytes | None = None, keep_deletes: bool = False) -> None:
    """Apply one micro-batch of change rows to a position-tracked table.

    ``keep_deletes=False`` (a replica): a delete removes the key, leaving a
    tombstone with its position. ``keep_deletes=True`` (last change per key):
    the delete row itself is kept as the key's row.
    """
    current = store.read_current(spark, path)
    names = [c for c in current.columns if c not in POSITION_COLUMNS]
    changes = change_rows(batch).where(in_range("lsn", lower, None))
    latest = latest_by_position(changes, keys)
    stored = current.select(*cols(keys), F.col("_lsn").alias("_old_lsn"), F.col("_seq").alias("_old_seq"))
    fresh = latest.join(stored, keys, "left").where(
        _newer(F.col("lsn"), F.col("seq"), F.col("_old_lsn"), F.col("_old_seq"))
    )
    deleted = F.lit(False) if keep_deletes else (F.col("op") == 1)
    rows = fresh.select(
        *[col(c) for c in names], F.col("lsn").alias("_lsn"), F.col("seq").alias("_seq"), deleted.alias("_deleted")
    )
    nxt = current.join(rows.select(*cols(keys)), keys, "left_anti").select(*cols(current.columns)).unionByName(rows)
    store.write_version(nxt, path)


def start_tracked_stream(changes: DataFrame, path: str, keys: list[str], checkpoint_location: str,
                         lower: bytes | None = None, keep_deletes: bool = False,
                         available_now: bool = True,
                         after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start a stream that applies each micro-batch of ``changes`` to the
    position-tracked table at ``path``. ``after_write(batch_id)`` runs after
    the table is written and before the batch is committed."""
    spark = changes.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, path, keys, lower, keep_deletes)
        if after_write is not None:
            after_write(batch_id)

    writer = changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_sync(changes: DataFrame, replica_path: str, keys: list[str], checkpoint_location: str,
                lower: bytes | None = None) -> StreamingQuery:
    """Keep the replica at ``replica_path`` current from a change stream,
    skipping changes at or below ``lower``."""
    return start_tracked_stream(changes, replica_path, keys, checkpoint_location, lower)


def stream_latest_by_position(changes: DataFrame, path: str, keys: list[str],
                              checkpoint_location: str) -> StreamingQuery:
    """Maintain the last change per key (deletes kept as rows) from a stream."""
    return start_tracked_stream(changes, path, keys, checkpoint_location, keep_deletes=True)


def stream_high_water_mark(streams: dict[str, DataFrame], path: str, checkpoint_location: str) -> StreamingQuery:
    """Track the highest position of each named change stream.

    A streaming aggregation: the running maximum per stream lives in the
    state store, and every micro-batch writes the full result table. A stream
    without rows has NULL.
    """
    tagged = None
    for name, s in streams.items():
        part = s.select(F.lit(name).alias("table_name"), "lsn")
        tagged = part if tagged is None else tagged.unionByName(part)
    marks = tagged.groupBy("table_name").agg(F.max("lsn").alias("max_lsn"))

    spark = marks.sparkSession
    names = spark.createDataFrame([(name, None) for name in streams], "table_name string, none binary")

    def each(batch: DataFrame, batch_id: int) -> None:
        store.write_version(names.join(batch, "table_name", "left").select("table_name", "max_lsn"), path)

    if not store.table_exists(spark, path):
        store.write_version(names.withColumnRenamed("none", "max_lsn"), path)
    return (
        marks.writeStream.outputMode("complete").foreachBatch(each)
        .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()
    )


def newer_than_staged(changes: DataFrame, staged: DataFrame, keys: list[str]) -> DataFrame:
    """The changes of which ``staged`` holds no newer one of the same key."""
    position = F.struct("lsn", "seq")
    newest = staged.groupBy(*cols(keys)).agg(F.max(position).alias("_staged"))
    return changes.join(newest, keys, "left").where(F.coalesce(position >= F.col("_staged"), F.lit(True))).select(
        *cols(changes.columns))


def stream_stage_changes(changes: DataFrame, commits: DataFrame, staging_path: str, keys: list[str],
                         source_types: dict[str, int], checkpoint_location: str,
                         lower: bytes | None = None) -> StreamingQuery:
    """Append the change stream to a staging table, one row per key per
    micro-batch (the batch's last change), conformed and with commit time.

    Merges apply what is staged in the order in which it was staged, so a change
    that arrives after a newer one of its key is left out. Each batch is named
    after the stream's id, which its checkpoint location keeps, and its number:
    a repeated micro-batch replaces itself, and another stream's batches never do.
    """
    spark = changes.sparkSession
    columns = [c for c in changes.columns if c in source_types]
    table = StagingTable(spark, staging_path)

    def staged_form(rows: DataFrame) -> DataFrame:
        latest = latest_by_position(rows, keys)
        return conform_types(change_envelope(attach_commit_time(latest, commits), columns), source_types)

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = change_rows(batch).where(in_range("lsn", lower, None))
        oldest = rows.agg(F.min("lsn")).first()[0]
        if oldest is not None:
            name = batch_name(spark, batch_id)
            earlier = table.read(without=name).where(in_range("lsn", oldest, None, include_lower=True))
            table.append(newer_than_staged(staged_form(rows), earlier, keys), name)

    if not table.exists():
        table.append(staged_form(spark.createDataFrame([], changes.schema)))

    return (
        changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True).start()
    )
