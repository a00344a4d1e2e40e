"""Counts of a replica's rows by group, kept current from its changes alone.

Two tables lie side by side. ``members`` tells in which group each key was last
counted; ``counts`` has one row per group. A run looks up the groups of the
keys that changed, writes where these keys went, and moves the counts by the
difference. Each version of the members has its own counts, so a run that
stopped between the two writes is completed by the next one.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import cols
from ..operators.history import change_rows
from ..operators.latest import latest_by_position
from ..sources import store
from ..sources.scans import OP_DELETE

#: One version of the members in so many holds every key; the others only those that changed.
WHOLE_EVERY = 64


def _members_path(path: str) -> str:
    return os.path.join(path, "members")


def _counts_path(path: str, version: int) -> str:
    return os.path.join(path, "counts", str(version))


def _members(spark: SparkSession, path: str, versions: list[int]) -> DataFrame:
    """Every key's moves since the last version with all keys: its group (``now``, NULL if the row is gone) and position."""
    first = (len(versions) - 1) // WHOLE_EVERY * WHOLE_EVERY
    return reduce(DataFrame.unionByName, [store.read_version(spark, path, v) for v in versions[first:]])


def create_counts(snapshot: DataFrame, path: str, keys: list[str], groups: dict[str, Column]) -> None:
    """Count the snapshot's rows by ``groups``, which name an expression for each group column."""
    group = F.struct(*[value.alias(name) for name, value in groups.items()])
    rows = snapshot.select(*cols(keys), group.alias("now"))
    gone = F.lit(None).cast(rows.schema["now"].dataType)
    position = [F.lit(None).cast("binary").alias(c) for c in ("lsn", "seq")]
    store.write_version(rows.select(*cols(keys), gone.alias("was"), "now", *position), _members_path(path))
    _bring_up(snapshot.sparkSession, path)


def update_counts(changes: DataFrame, path: str, keys: list[str], groups: dict[str, Column]) -> None:
    """Take a range of changes into the counts.

    A changed row leaves the group it was last counted in, whatever the change
    says of its old values. A change that is not newer than the last one counted
    for its key does nothing, so ranges can be repeated and can overlap.
    """
    spark = changes.sparkSession
    members_path = _members_path(path)
    _bring_up(spark, path)
    versions = store.committed_versions(spark, members_path)
    whole = len(versions) % WHOLE_EVERY == 0
    group = F.struct(*[value.alias(name) for name, value in groups.items()])
    latest = latest_by_position(change_rows(changes), keys).select(
        *cols(keys), F.when(F.col("op") != OP_DELETE, group).alias("new"), F.struct("lsn", "seq").alias("at"))
    known = _members(spark, members_path, versions)
    if not whole:
        known = known.join(latest.select(*cols(keys)), keys, "left_semi")
    known = latest_by_position(known, keys).select(*cols(keys), F.col("now").alias("old"), F.struct("lsn", "seq").alias("last"))
    met = latest.join(known, keys, "full_outer" if whole else "left")
    newer = F.col("at").isNotNull() & (F.col("last.lsn").isNull() | (F.col("at") > F.col("last")))
    moves = met.where(newer | F.lit(whole)).select(
        *cols(keys), F.col("old").alias("was"), F.when(newer, F.col("new")).otherwise(F.col("old")).alias("now"),
        *[F.when(newer, F.col("at")[c]).otherwise(F.col("last")[c]).alias(c) for c in ("lsn", "seq")])
    store.write_version(moves, members_path)
    _bring_up(spark, path)


def _bring_up(spark: SparkSession, path: str) -> None:
    """Move the counts by the versions of the members that they don't include yet."""
    versions = store.committed_versions(spark, _members_path(path))
    done = len(versions)
    while done and not store.table_exists(spark, _counts_path(path, versions[done - 1])):
        done -= 1
    for i in range(done, len(versions)):
        moves = store.read_version(spark, _members_path(path), versions[i]).where(~F.col("was").eqNullSafe(F.col("now")))
        sides = F.array(F.struct(F.col("was").alias("g"), F.lit(-1).alias("n")), F.struct(F.col("now").alias("g"), F.lit(1).alias("n")))
        deltas = moves.select(F.explode(sides).alias("d")).where("d.g IS NOT NULL").select("d.g.*", F.col("d.n").cast("long").alias("n"))
        if i:
            deltas = deltas.unionByName(store.read_current(spark, _counts_path(path, versions[i - 1])))
        names = [c for c in deltas.columns if c != "n"]
        store.write_version(deltas.groupBy(*cols(names)).agg(F.sum("n").alias("n")).where("n > 0"),
                            _counts_path(path, versions[i]))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The group columns and ``n``, the number of present rows in each group that has any."""
    _bring_up(spark, path)
    return store.read_current(spark, _counts_path(path, store.current_version(spark, _members_path(path))))
