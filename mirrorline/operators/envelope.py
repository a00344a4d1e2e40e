"""Shaping reduced changes into staging rows, and staging-table filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import col
from ..functions.positions import position_literal
from .ordering import in_ranges, with_nearest


def attach_commit_time(changes: DataFrame, commits: DataFrame, position: str = "lsn") -> DataFrame:
    """Add each change's commit time; positions the map lacks get NULL.

    A left join on the binary position: commit-time maps grow with the log,
    so the join is left to the planner (broadcast only when small).
    """
    c = commits.select(F.col("lsn").alias(position), "change_datetime")
    return changes.join(c, position, "left")


def estimated_commit_times(logs: list[DataFrame], commits: DataFrame) -> DataFrame:
    """Time bounds of the logged positions that have no commit time.

    Each such ``lsn`` comes once, with the nearest position on either side that
    has a time: ``previous_lsn``, ``previous_time``, ``next_lsn``, ``next_time``,
    NULL where there is none. Only positions are compared; where the clock was
    set back, ``next_time`` can be earlier than ``previous_time``.
    """
    logged = reduce(DataFrame.union, [log.select("lsn") for log in logs]).where(F.col("lsn").isNotNull()).distinct()
    known = commits.where(F.col("lsn").isNotNull()).select("lsn", F.struct("lsn", "change_datetime").alias("known"))
    unknown = logged.join(known, "lsn", "left_anti").withColumn("known", F.lit(None).cast(known.schema["known"].dataType))
    ranged = in_ranges(known.unionByName(unknown), ["lsn"])
    before = with_nearest(ranged, ["lsn"], {"previous": F.col("known")})
    bounded = with_nearest(before, ["lsn"], {"next": F.col("known")}, following=True)
    return bounded.where(F.col("known").isNull()).select(
        "lsn", F.col("previous.lsn").alias("previous_lsn"), F.col("previous.change_datetime").alias("previous_time"),
        F.col("next.lsn").alias("next_lsn"), F.col("next.change_datetime").alias("next_time"))


def change_envelope(changes: DataFrame, columns: list[str], op: str = "op") -> DataFrame:
    """Staging layout: ``cdc_operation``, the source columns, ``change_datetime``,
    an empty ``normalized_time`` stamp, then the position ``lsn`` and ``seq``.

    ``changes`` must already carry ``change_datetime`` (see attach_commit_time).
    """
    return changes.select(
        F.col(op).cast("bigint").alias("cdc_operation"),
        *[col(c) for c in columns],
        F.col("change_datetime").cast("timestamp_ntz").alias("change_datetime"),
        F.lit(None).cast("timestamp_ntz").alias("normalized_time"),
        "lsn", "seq",
    )


def pending_changes(staged: DataFrame) -> DataFrame:
    """Staged rows no merge has stamped yet (repeats kept: this is a filter)."""
    return staged.where(F.col("normalized_time").isNull())


def mark_applied(staged: DataFrame, upper: bytes | None, applied_at) -> DataFrame:
    """Stamp pending rows with ``lsn <= upper`` with ``applied_at``.

    Rows above ``upper`` stay pending, so a row staged after a merge began is
    never stamped by it; rows stamped earlier keep their stamp. No row is added
    or removed.
    """
    due = F.col("normalized_time").isNull()
    if upper is not None:
        due = due & (F.col("lsn") <= position_literal(upper))
    stamp = F.when(due, F.lit(applied_at).cast("timestamp_ntz")).otherwise(F.col("normalized_time"))
    return staged.withColumn("normalized_time", stamp)
