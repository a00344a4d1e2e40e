"""The replication control table.

One row per (database, table, destination) replication holds its checkpoint
(``last_lsn_synced``), an active flag and the start and end of the last run.
The table declares no key, so the same replication can appear twice, in
another case or with blanks; every operator here matches rows on the
normalized key: each part trimmed and lower-cased, and the table name
qualified with ``dbo.`` when it has no schema. Rows with a NULL part match
no key.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, StringType, StructField, StructType,
                               TimestampNTZType)

from ..functions.timestamps import seconds_between

CONTROL_SCHEMA = StructType([
    StructField("database_name", StringType()),
    StructField("table_name", StringType()),
    StructField("last_lsn_synced", BinaryType()),
    StructField("destination", StringType()),
    StructField("active", IntegerType()),
    StructField("last_sync_start", TimestampNTZType()),
    StructField("last_sync_end", TimestampNTZType()),
])
CONTROL_COLUMNS = [f.name for f in CONTROL_SCHEMA.fields]
KEY_COLUMNS = ["database_name", "table_name", "destination"]

MODES = ("full", "incremental", "busy", "disabled", "ambiguous")


def normalize_table_name(c: Column, default_schema: str = "dbo") -> Column:
    t = F.lower(F.trim(c))
    return F.when(t.contains("."), t).otherwise(F.concat(F.lit(default_schema + "."), t))


def normalized_key(prefix: str = "k_") -> list[Column]:
    """The three normalized key columns, named ``k_database_name`` etc."""
    return [
        F.lower(F.trim(F.col("database_name"))).alias(prefix + "database_name"),
        normalize_table_name(F.col("table_name")).alias(prefix + "table_name"),
        F.lower(F.trim(F.col("destination"))).alias(prefix + "destination"),
    ]


@dataclass(frozen=True)
class ReplicationKey:
    database_name: str
    table_name: str
    destination: str

    def normalized(self) -> "ReplicationKey":
        t = self.table_name.strip().lower()
        return ReplicationKey(
            self.database_name.strip().lower(),
            t if "." in t else "dbo." + t,
            self.destination.strip().lower(),
        )

    @property
    def schema_name(self) -> str:
        return self.normalized().table_name.split(".", 1)[0]

    @property
    def bare_table(self) -> str:
        return self.normalized().table_name.split(".", 1)[1]


def matches_key(key: ReplicationKey) -> Column:
    """Rows of the control table that belong to ``key`` (normalized match)."""
    n = key.normalized()
    k = normalized_key()
    return (
        (k[0] == F.lit(n.database_name)) & (k[1] == F.lit(n.table_name)) & (k[2] == F.lit(n.destination))
    )


def classify_syncs(control: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Each replication's mode and position range.

    mode: 'disabled' when no row of the key is active, 'ambiguous' when several
    are, else from the active row: 'full' without a checkpoint, 'incremental'
    with a checkpoint and a finished last run, 'busy' when the last run is
    open. ``lower_lsn`` is the checkpoint of an incremental replication.
    ``marks`` (``table_name`` normalized, ``max_lsn``) gives each table's
    high-water mark, the ``upper_lsn`` of a full or incremental run.
    """
    keyed = control.select(*normalized_key(), "active", "last_lsn_synced", "last_sync_end").where(
        F.col("k_database_name").isNotNull() & F.col("k_table_name").isNotNull() & F.col("k_destination").isNotNull()
    )
    is_active = F.col("active") == 1
    grouped = keyed.groupBy("k_database_name", "k_table_name", "k_destination").agg(
        F.sum(is_active.cast("int")).alias("n_active"),
        F.max(F.when(is_active, F.struct(
            F.col("last_lsn_synced").alias("ckpt"), F.col("last_sync_end").alias("end")))).alias("row"),
    )
    mode = (
        F.when(F.coalesce(F.col("n_active"), F.lit(0)) == 0, F.lit("disabled"))
        .when(F.col("n_active") > 1, F.lit("ambiguous"))
        .when(F.col("row.ckpt").isNull(), F.lit("full"))
        .when(F.col("row.end").isNotNull(), F.lit("incremental"))
        .otherwise(F.lit("busy"))
    )
    out = grouped.select(
        F.col("k_database_name").alias("database_name"),
        F.col("k_table_name").alias("table_name"),
        F.col("k_destination").alias("destination"),
        mode.alias("mode"),
        F.col("row.ckpt").alias("_ckpt"),
    )
    if marks is None:
        marks = out.sparkSession.createDataFrame([], "table_name string, max_lsn binary")
    out = out.join(F.broadcast(marks.select("table_name", "max_lsn")), "table_name", "left")
    return out.select(
        "database_name", "table_name", "destination", "mode",
        F.when(F.col("mode") == "incremental", F.col("_ckpt")).alias("lower_lsn"),
        F.when(F.col("mode").isin("full", "incremental"), F.col("max_lsn")).alias("upper_lsn"),
    )


RUNS_SCHEMA = ("database_name string, table_name string, destination string, event string, "
               "at timestamp_ntz, position binary")


def record_syncs(control: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply a table of run events to the control table in one pass.

    ``runs`` has one row per event: ``event`` 'start' claims the key's active,
    idle rows (start stamped, end cleared); 'finish' closes its active, open
    rows (end stamped, checkpoint moved to ``position``, never back). Keys are
    matched in normalized form. Several events of a key apply in the order of
    their times, a start before a finish of the same time.
    """
    keys = ["k_database_name", "k_table_name", "k_destination"]
    events = runs.select(*normalized_key(), F.struct("at", (F.col("event") == "finish").alias("finish"), "position")
                         .alias("e")).groupBy(*keys).agg(F.array_sort(F.collect_list("e")).alias("events"))
    joined = control.select("*", *normalized_key()).join(events, keys, "left")

    def state(position: Column, start: Column, end: Column) -> Column:
        return F.struct(position.cast("binary").alias("lsn"), start.cast("timestamp_ntz").alias("start"),
                        end.cast("timestamp_ntz").alias("end"))

    def apply(s: Column, e: Column) -> Column:
        opened = state(s["lsn"], e["at"], F.lit(None))
        closed = state(F.greatest(s["lsn"], e["position"]), s["start"], e["at"])
        return F.when(~e["finish"] & s["end"].isNotNull(), opened).when(e["finish"] & s["end"].isNull(), closed).otherwise(s)

    before = state(F.col("last_lsn_synced"), F.col("last_sync_start"), F.col("last_sync_end"))
    after = F.when((F.col("active") == 1) & F.col("events").isNotNull(), F.aggregate("events", before, apply)).otherwise(before)
    return joined.withColumn("after", after).select(
        "database_name", "table_name", F.col("after.lsn").alias("last_lsn_synced"), "destination", "active",
        F.col("after.start").alias("last_sync_start"), F.col("after.end").alias("last_sync_end"))


def _runs(spark: SparkSession, key: ReplicationKey, event: str, at: datetime, position: bytes | None) -> DataFrame:
    pos = bytearray(position) if position is not None else None
    return spark.createDataFrame([(key.database_name, key.table_name, key.destination, event, at, pos)], RUNS_SCHEMA)


def record_sync_start(control: DataFrame, key: ReplicationKey, start: datetime) -> DataFrame:
    """Claim a replication: its active, idle rows get ``last_sync_start = start``
    and an open end. Busy and inactive rows are never claimed."""
    return record_syncs(control, _runs(control.sparkSession, key, "start", start, None))


def record_sync_finish(control: DataFrame, key: ReplicationKey, end: datetime, position: bytes | None) -> DataFrame:
    """Close a run: the key's active, open rows get ``last_sync_end = end`` and
    their checkpoint moved to ``position``. Idle rows keep their checkpoint."""
    return record_syncs(control, _runs(control.sparkSession, key, "finish", end, position))


def checkpoint_of(control: DataFrame, where: Column) -> bytes | None:
    """The checkpoint of the single control row selected by ``where``.

    Exact repeats of it count once. Raises when no row or several rows match; returns None for a row
    without a checkpoint.
    """
    found = control.where(where).collect()  # the rows of one replication
    rows = [row for i, row in enumerate(found) if row not in found[:i]]
    if len(rows) != 1:
        raise ValueError(f"expected one control row, found {len(rows)}")
    v = rows[0]["last_lsn_synced"]
    return bytes(v) if v is not None else None


def active_row(table_name: str, destination: str) -> Column:
    """The active row stored with exactly this table name and destination."""
    return (F.col("table_name") == table_name) & (F.col("destination") == destination) & (F.col("active") == 1)


def stale_runs(control: DataFrame, as_of: datetime, older_than_hours: float = 6.0) -> DataFrame:
    """Active runs that started more than ``older_than_hours`` before ``as_of``
    and never finished; they block later runs until repaired."""
    asof = F.lit(as_of).cast("timestamp_ntz")
    hours = seconds_between(F.col("last_sync_start"), asof) / F.lit(3600.0)
    return (
        control.where(
            (F.col("active") == 1) & F.col("last_sync_start").isNotNull() & F.col("last_sync_end").isNull()
        )
        .withColumn("open_hours", hours)
        .where(F.col("open_hours") > older_than_hours)
        .select(*CONTROL_COLUMNS, "open_hours")
    )


def register_tables(spark: SparkSession, control: DataFrame, candidates: DataFrame, database_name: str,
                    destination_prefix: str, default_schema: str = "dbo") -> DataFrame:
    """New control rows for ``candidates`` (column ``table_name``) that have no
    row yet: active, with no checkpoint, so the first run is a full load.

    A table counts as registered when a row of ``database_name`` has the same
    bare name (trimmed, lower-cased, without a leading ``dbo.``) and the same
    destination (trimmed, lower-cased), whether or not that row is active.
    """
    dest = F.concat(F.lit(destination_prefix), F.lower(F.col("table_name")))
    cand = candidates.select("table_name").distinct().select(
        "table_name", dest.alias("destination"), F.lower(F.col("table_name")).alias("_bare"),
        F.lower(F.trim(dest)).alias("_dest"),
    )
    t = F.lower(F.trim(F.col("table_name")))
    prefix = default_schema + "."
    bare = F.when(t.startswith(prefix), F.substring(t, len(prefix) + 1, 1 << 30)).otherwise(t)
    existing = control.where(F.col("database_name") == database_name).select(
        bare.alias("_bare"), F.lower(F.trim(F.col("destination"))).alias("_dest")
    ).where(F.col("_bare").isNotNull() & F.col("_dest").isNotNull()).distinct()
    new = cand.join(existing, ["_bare", "_dest"], "left_anti")
    return new.select(
        F.lit(database_name).alias("database_name"), "table_name",
        F.lit(None).cast("binary").alias("last_lsn_synced"), "destination",
        F.lit(1).alias("active"),
        F.lit(None).cast("timestamp_ntz").alias("last_sync_start"),
        F.lit(None).cast("timestamp_ntz").alias("last_sync_end"),
    )


def rows_with_logs(control: DataFrame, logs: dict[str, str]) -> DataFrame:
    """Active control rows with a checkpoint whose table has a change log.

    ``logs`` maps a normalized table name to a log label; the label is added
    as ``log``. Repeated rows are kept.
    """
    spark = control.sparkSession
    names = spark.createDataFrame(list(logs.items()), "k_table_name string, log string")
    keyed = control.select("*", *normalized_key()).where(
        (F.col("active") == 1) & F.col("last_lsn_synced").isNotNull()
        & F.col("k_database_name").isNotNull() & F.col("k_destination").isNotNull()
    )
    return keyed.join(F.broadcast(names), "k_table_name")


__all__ = [
    "CONTROL_SCHEMA", "CONTROL_COLUMNS", "MODES", "ReplicationKey", "classify_syncs", "record_syncs",
    "RUNS_SCHEMA", "record_sync_start",
    "record_sync_finish", "checkpoint_of", "active_row", "stale_runs", "register_tables",
    "rows_with_logs", "normalized_key", "matches_key",
]
