"""Queries over the parcel and stop change logs."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..functions.positions import from_hex_text, in_range, to_hex_text
from ..functions.timestamps import format_timestamps as _format_timestamps
from ..operators import history, merge, quality
from ..operators.conform import conform_to_catalog
from ..operators.envelope import attach_commit_time as _attach, change_envelope as _envelope
from ..operators.latest import latest_by_position as _latest
from ..operators.monitoring import high_water_marks
from ..plans.jobs import ReplicationSpec, stage_changes as _stage
from ..session import new_work_dir
from ..sources import store
from ..sources.scans import change_range_scan as _range_scan, snapshot_scan as _snapshot
from . import MAIN, PARCEL_KEYS, STOP_KEYS, catalog, main_checkpoint, tables
from .sql_parts import BOUNDS, CONFORMED_PARCELS, PARCEL_COLUMNS, RANGE_AND_LATEST, conformed_columns

HIGH_WATER_MARK_SQL = """
SELECT 'parcels' AS table_name, max(lsn) AS max_lsn FROM parcel_log
UNION ALL
SELECT 'parcel_stops', max(lsn) FROM stop_log
"""

LATEST_STOP_CHANGES_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, stop_no ORDER BY lsn DESC, seq DESC) AS r
  FROM (SELECT DISTINCT * FROM stop_log WHERE op IN (1, 2, 4))
) WHERE r = 1
"""

MERGED_STOPS_SQL = """
WITH latest AS (""" + LATEST_STOP_CHANGES_SQL + """)
SELECT s.* FROM parcel_stops s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.parcel_id = s.parcel_id AND l.stop_no = s.stop_no)
UNION ALL
SELECT stop_no, parcel_id, hub_code, arrived_at, departed_at, scan_count, remark FROM latest WHERE op <> 1
"""

REPLAYED_PARCELS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY parcel_id ORDER BY lsn DESC, seq DESC) AS r
    FROM parcel_log WHERE op IN (1, 2, 4)
  ) WHERE r = 1
)
SELECT p.* FROM parcels p WHERE p.parcel_id NOT IN (SELECT parcel_id FROM latest)
UNION ALL
SELECT parcel_id, tracking_no, sender_name, dest_country, status, priority, weight_kg, declared_value,
       is_fragile, created_at, updated_at, delivered_on, pickup_time, dispatched_at, ext_ref, row_ver,
       label_png, notes
FROM latest WHERE op <> 1
"""

DISTINCT_PARCEL_LOG_SQL = "SELECT DISTINCT * FROM parcel_log"

CHECKPOINTS_AS_HEX_SQL = """
SELECT database_name, table_name, destination,
       CASE WHEN last_lsn_synced IS NULL THEN NULL ELSE '0x' || upper(hex(last_lsn_synced)) END AS last_lsn_synced
FROM sync_control
"""

FORMATTED_PARCELS_SQL = """
SELECT parcel_id, tracking_no, sender_name, dest_country, status, priority, weight_kg, declared_value, is_fragile,
       strftime(created_at, '%Y-%m-%dT%H:%M:%S.') || lpad(CAST(microsecond(created_at) // 1000 % 1000 AS VARCHAR), 3, '0') AS created_at,
       strftime(updated_at, '%Y-%m-%dT%H:%M:%S.') || lpad(CAST(microsecond(updated_at) // 1000 % 1000 AS VARCHAR), 3, '0') AS updated_at,
       delivered_on, pickup_time, dispatched_at, ext_ref, row_ver, label_png, notes
FROM parcels
"""

ROW_VERSIONS_AS_BYTES_SQL = """
SELECT parcel_id, lsn, seq, CASE WHEN row_ver IS NULL THEN NULL ELSE unhex(substr(row_ver, 3)) END AS row_ver
FROM parcel_changes
"""

_APPLY_LATEST = """
SELECT p.* FROM parcels p WHERE p.parcel_id NOT IN (SELECT parcel_id FROM latest)
UNION ALL
SELECT """ + PARCEL_COLUMNS + """ FROM latest WHERE op <> 1
"""

REPLICA_AT_CHECKPOINT_SQL = "WITH " + BOUNDS + """,
latest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY parcel_id ORDER BY lsn DESC, seq DESC) AS r
    FROM parcel_log, bounds WHERE op IN (1, 2, 4) AND lsn <= bounds.c
  ) WHERE r = 1
)""" + _APPLY_LATEST

REPLICA_AT_TIME_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT l.*, row_number() OVER (PARTITION BY parcel_id ORDER BY l.lsn DESC, seq DESC) AS r
    FROM parcel_log l JOIN commit_times c ON c.lsn = l.lsn
    WHERE op IN (1, 2, 4) AND c.change_datetime <= TIMESTAMP '2026-02-15 00:00:00'
  ) WHERE r = 1
)""" + _APPLY_LATEST

REPLICA_HISTORY_SQL = """
WITH changes AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY parcel_id, lsn ORDER BY seq DESC) AS r
    FROM parcel_log WHERE op IN (1, 2, 4)
  ) WHERE r = 1
),
spans AS (SELECT *, lead(lsn) OVER (PARTITION BY parcel_id ORDER BY lsn) AS to_lsn FROM changes),
firsts AS (SELECT parcel_id, min(lsn) AS to_lsn FROM changes GROUP BY parcel_id),
versions AS (
  SELECT p.*, CAST(NULL AS BLOB) AS from_lsn, f.to_lsn FROM parcels p LEFT JOIN firsts f USING (parcel_id)
  UNION ALL
  SELECT """ + PARCEL_COLUMNS + """, lsn, to_lsn FROM spans WHERE op <> 1
)
SELECT v.*, b.change_datetime AS valid_from, e.change_datetime AS valid_to
FROM versions v LEFT JOIN commit_times b ON b.lsn = v.from_lsn LEFT JOIN commit_times e ON e.lsn = v.to_lsn
"""

BUSIEST_PARCEL_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT parcel_id, lsn, seq, op, status, updated_at FROM parcel_log
  WHERE parcel_id = 7000000001 AND op IN (1, 2, 4)
)
SELECT v.parcel_id, CAST(row_number() OVER (ORDER BY v.lsn, v.seq) AS INTEGER) AS version_no, v.lsn, v.seq, v.op,
       c.change_datetime, v.status, v.updated_at, lag(v.status) OVER (ORDER BY v.lsn, v.seq) AS previous_status
FROM v LEFT JOIN commit_times c ON c.lsn = v.lsn
"""

NET_CHANGES_SQL = "WITH " + RANGE_AND_LATEST + """,
first AS (
  SELECT parcel_id, op AS first_op FROM (
    SELECT parcel_id, op, row_number() OVER (PARTITION BY parcel_id ORDER BY lsn, seq) AS r FROM changes
  ) WHERE r = 1
)
SELECT CAST(CASE WHEN f.first_op = 2 THEN 2 WHEN l.op = 1 THEN 1 ELSE 4 END AS INTEGER) AS net_op, l.lsn, l.seq,
       """ + ", ".join("l." + c.strip() for c in PARCEL_COLUMNS.split(",")) + """
FROM latest l JOIN first f ON f.parcel_id = l.parcel_id
WHERE NOT (f.first_op = 2 AND l.op = 1)
"""

LATEST_PARCEL_CHANGES_SQL = "WITH " + RANGE_AND_LATEST + " SELECT * FROM latest"

MERGE_DELETES_SQL = "WITH " + RANGE_AND_LATEST + """
SELECT p.* FROM parcels p JOIN latest l ON l.parcel_id = p.parcel_id WHERE l.op = 1
"""

MERGE_UPDATES_SQL = "WITH " + RANGE_AND_LATEST + """
SELECT """ + PARCEL_COLUMNS + """, op FROM latest
WHERE op <> 1 AND parcel_id IN (SELECT parcel_id FROM parcels)
"""

MERGE_INSERTS_SQL = "WITH " + RANGE_AND_LATEST + """
SELECT """ + PARCEL_COLUMNS + """, op FROM latest
WHERE op <> 1 AND parcel_id NOT IN (SELECT parcel_id FROM parcels)
"""

MERGED_PARCELS_SQL = "WITH " + RANGE_AND_LATEST + _APPLY_LATEST

MERGED_PARCELS_UNMATCHED_INSERT_SQL = MERGED_PARCELS_SQL + """
UNION ALL
SELECT """ + PARCEL_COLUMNS + """ FROM latest WHERE op = 1 AND parcel_id NOT IN (SELECT parcel_id FROM parcels)
"""

CHANGES_SINCE_CHECKPOINT_SQL = "WITH " + RANGE_AND_LATEST + " SELECT * FROM changes"

CHANGES_FROM_CHECKPOINT_INCLUSIVE_SQL = "WITH " + BOUNDS + """
SELECT DISTINCT l.* FROM parcel_log l, bounds b WHERE l.op IN (1, 2, 4) AND l.lsn >= b.c AND l.lsn <= b.u
"""

QUARANTINED_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT lsn, seq, op, parcel_id FROM parcel_log)
SELECT *, 'bad_position' AS reason FROM d
WHERE lsn IS NULL OR seq IS NULL OR octet_length(lsn) <> 10 OR octet_length(seq) <> 10
UNION ALL SELECT *, 'bad_operation' FROM d WHERE op IS NULL OR op NOT IN (1, 2, 3, 4)
UNION ALL SELECT *, 'null_key' FROM d WHERE parcel_id IS NULL
UNION ALL SELECT *, 'orphan_before_image' FROM d x WHERE op = 3 AND NOT EXISTS (
  SELECT 1 FROM d y WHERE y.op = 4 AND y.lsn = x.lsn AND y.seq = x.seq AND y.parcel_id = x.parcel_id)
UNION ALL SELECT *, 'unknown_commit' FROM d x WHERE lsn IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM commit_times c WHERE c.lsn = x.lsn)
"""

COMMIT_TIMES_OF_CHANGES_SQL = "WITH " + RANGE_AND_LATEST + """
SELECT DISTINCT ch.lsn, ch.seq, ch.op, ch.parcel_id, c.change_datetime
FROM changes ch LEFT JOIN commit_times c ON c.lsn = ch.lsn
"""

ENVELOPED_CHANGES_SQL = "WITH " + RANGE_AND_LATEST + """
SELECT CAST(l.op AS BIGINT) AS cdc_operation, """ + ", ".join("l." + c.strip() for c in PARCEL_COLUMNS.split(",")) + """,
       c.change_datetime, CAST(NULL AS TIMESTAMP) AS normalized_time, l.lsn, l.seq
FROM latest l LEFT JOIN commit_times c ON c.lsn = l.lsn
"""

SNAPSHOT_SQL = "SELECT * FROM parcels"

STAGED_CHANGES_SQL = "WITH " + RANGE_AND_LATEST + """
SELECT CAST(l.op AS BIGINT) AS cdc_operation, """ + conformed_columns("l") + """,
       c.change_datetime, CAST(NULL AS TIMESTAMP) AS normalized_time, l.lsn, l.seq
FROM latest l LEFT JOIN commit_times c ON c.lsn = l.lsn
"""

CONFORMED_PARCELS_SQL = "WITH " + CONFORMED_PARCELS + " SELECT * FROM conformed"

CONFORMED_PARCELS_DOUBLE_SQL = "WITH " + CONFORMED_PARCELS + """
SELECT * REPLACE (CAST(weight_kg AS DOUBLE) AS weight_kg, CAST(declared_value AS DOUBLE) AS declared_value)
FROM conformed
"""

_COMPAT_LATEST = BOUNDS + """,
compat_changes AS (
  SELECT DISTINCT l.* FROM parcel_log l, bounds b WHERE l.op IN (1, 2, 4) AND l.lsn >= b.c AND l.lsn <= b.u
),
compat_latest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY parcel_id ORDER BY lsn DESC, seq DESC) AS r FROM compat_changes
  ) WHERE r = 1
),
compat AS (
  SELECT p.* FROM parcels p WHERE p.parcel_id NOT IN (SELECT parcel_id FROM compat_latest)
  UNION ALL
  SELECT """ + PARCEL_COLUMNS + """ FROM compat_latest
  WHERE op <> 1 OR parcel_id NOT IN (SELECT parcel_id FROM parcels)
)"""

COMPAT_MERGE_DIFFERENCES_SQL = "WITH " + _COMPAT_LATEST + """,
dflt AS (""" + MERGED_PARCELS_SQL + """)
SELECT coalesce(d.parcel_id, c.parcel_id) AS parcel_id,
       CASE WHEN c.parcel_id IS NULL THEN 'missing' WHEN d.parcel_id IS NULL THEN 'extra' ELSE 'changed' END
         AS difference
FROM dflt d FULL OUTER JOIN compat c ON c.parcel_id = d.parcel_id
WHERE c.parcel_id IS NULL OR d.parcel_id IS NULL
   OR """ + " OR ".join(f"d.{c.strip()} IS DISTINCT FROM c.{c.strip()}" for c in PARCEL_COLUMNS.split(",")[1:]) + """
"""

REPLICA_AS_OF_TIME = datetime(2026, 2, 15, 0, 0, 0)
BUSIEST_PARCEL = 7000000001


def _log_columns(t) -> list[str]:
    return t.parcel_log.columns


def _parcel_range(t, include_lower: bool = False) -> DataFrame:
    # The upper bound is the log's own highest position, which admits every
    # row of this export, so only the checkpoint bounds the read.
    return _range_scan(t.parcel_log, main_checkpoint(t), None, include_lower=include_lower, distinct=False)


def _parcel_latest_in_range(t) -> DataFrame:
    return _latest(_parcel_range(t), PARCEL_KEYS)


def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest position of each change log: the upper bound of the next run."""
    t = tables(spark, base_dir)
    return high_water_marks({"parcels": t.parcel_log, "parcel_stops": t.stop_log})


def format_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels with every timestamp rendered as ISO text cut to milliseconds."""
    return _format_timestamps(tables(spark, base_dir).parcels)


def positions_to_hex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control-table checkpoints as '0x' hex text."""
    c = tables(spark, base_dir).sync_control
    return c.select("database_name", "table_name", "destination", to_hex_text("last_lsn_synced").alias("last_lsn_synced"))


def hex_to_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged row versions turned back from '0x' hex text into bytes."""
    s = tables(spark, base_dir).parcel_changes
    return s.select("parcel_id", "lsn", "seq", from_hex_text("row_ver", "row_ver").alias("row_ver"))


def replay_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot with the whole change log applied in one pass."""
    t = tables(spark, base_dir)
    return history.replay(t.parcels, t.parcel_log, PARCEL_KEYS)


def replica_as_of_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replica as it stood at the main replication's checkpoint."""
    t = tables(spark, base_dir)
    return history.replay(t.parcels, t.parcel_log, PARCEL_KEYS, upper=main_checkpoint(t))


def reconcile_replica(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the written parcels replica that are missing, extra or changed
    against the snapshot replayed with the log up to the replica's checkpoint."""
    t = tables(spark, base_dir)
    expected = conform_to_catalog(replica_as_of_position(spark, base_dir), catalog(t), "dbo", "parcels")
    return history.reconcile(expected, t.parcel_replica, PARCEL_KEYS)


def replica_as_of_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replica as of a wall-clock time, by commit times of the changes."""
    t = tables(spark, base_dir)
    return history.replica_as_of_time(t.parcels, t.parcel_log, t.commit_times, PARCEL_KEYS, REPLICA_AS_OF_TIME)


def replica_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every parcel with the positions and times between which
    it held, for reports as of any moment."""
    t = tables(spark, base_dir)
    return history.version_history(t.parcels, t.parcel_log, t.commit_times, PARCEL_KEYS)


def key_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit trail of the busiest parcel: every change with its commit time
    and the status before and after."""
    t = tables(spark, base_dir)
    h = history.key_change_history(t.parcel_log, t.commit_times, "parcel_id", BUSIEST_PARCEL)
    return h.select("parcel_id", "version_no", "lsn", "seq", "op", "change_datetime", "status", "updated_at",
                    "previous_status")


def net_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net insert, update or delete per parcel since the checkpoint."""
    t = tables(spark, base_dir)
    net = history.net_changes(_parcel_range(t), PARCEL_KEYS)
    return net.select("net_op", "lsn", "seq", *t.parcels.columns)


def latest_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last change per parcel between the checkpoint and the high-water mark."""
    t = tables(spark, base_dir)
    return _parcel_latest_in_range(t).select(*_log_columns(t))


def latest_by_position_composite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last change per (parcel_id, stop_no) over the whole stop log."""
    t = tables(spark, base_dir)
    return _latest(history.change_rows(t.stop_log), STOP_KEYS).select(*t.stop_log.columns)


def merge_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replica rows the changes since the checkpoint remove."""
    t = tables(spark, base_dir)
    return merge.merge_deletes(t.parcels, _parcel_latest_in_range(t), PARCEL_KEYS)


def merge_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replacement rows for parcels present in the replica."""
    t = tables(spark, base_dir)
    rows = merge.merge_updates(t.parcels, _parcel_latest_in_range(t), PARCEL_KEYS)
    return rows.select(*t.parcels.columns, "op")


def merge_inserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows to add for parcels absent from the replica."""
    t = tables(spark, base_dir)
    rows = merge.merge_inserts(t.parcels, _parcel_latest_in_range(t), PARCEL_KEYS)
    return rows.select(*t.parcels.columns, "op")


def merge_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replica after applying the changes since the checkpoint."""
    t = tables(spark, base_dir)
    return merge.merge_changes(t.parcels, _parcel_latest_in_range(t), PARCEL_KEYS)


def merge_changes_unmatched_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compatibility merge: a delete of an absent key inserts its row."""
    t = tables(spark, base_dir)
    return merge.merge_changes(t.parcels, _parcel_latest_in_range(t), PARCEL_KEYS, unmatched_delete="insert")


def merge_changes_composite(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stop table after applying the whole stop log on (parcel_id, stop_no)."""
    t = tables(spark, base_dir)
    latest = _latest(history.change_rows(t.stop_log), STOP_KEYS)
    return merge.merge_changes(t.parcel_stops, latest, STOP_KEYS)


def change_range_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct changes in (checkpoint, high-water mark], no before-images."""
    t = tables(spark, base_dir)
    return _range_scan(t.parcel_log, main_checkpoint(t), None)


def change_range_scan_inclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compatibility range read: both bounds inclusive, so changes at the
    checkpoint are read again."""
    t = tables(spark, base_dir)
    return _range_scan(t.parcel_log, main_checkpoint(t), None, include_lower=True)


def dedupe_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log without the copies an at-least-once export wrote."""
    return quality.dedupe_change_log(tables(spark, base_dir).parcel_log)


def validate_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-log rows that cannot be applied safely, with the reason.

    The accepted rows are written, unchanged, for the jobs that follow.
    """
    t = tables(spark, base_dir)
    accepted, quarantined = quality.validate_change_log(t.parcel_log, t.commit_times, PARCEL_KEYS)
    store.write_version(accepted, os.path.join(new_work_dir(spark, "accepted-changes"), "parcel_log"))
    return quarantined.select("lsn", "seq", "op", "parcel_id", "reason")


def attach_commit_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct change since the checkpoint with its commit time."""
    t = tables(spark, base_dir)
    changes = _parcel_range(t).select("lsn", "seq", "op", "parcel_id").distinct()
    return _attach(changes, t.commit_times).select("lsn", "seq", "op", "parcel_id", "change_datetime")


def change_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last change per parcel since the checkpoint in staging layout."""
    t = tables(spark, base_dir)
    latest = _attach(_parcel_latest_in_range(t), t.commit_times)
    return _envelope(latest, t.parcels.columns)


def _main_spec(t) -> ReplicationSpec:
    return ReplicationSpec(key=MAIN, log=t.parcel_log, catalog=catalog(t), replica_path="", staging_path="",
                           control_path="", commits=t.commit_times, keys=PARCEL_KEYS)


def stage_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run's staging rows: the last change per parcel since the
    checkpoint, conformed to replica types, with commit time."""
    t = tables(spark, base_dir)
    return _stage(_main_spec(t), main_checkpoint(t), None)


def snapshot_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parcels snapshot, checked against the catalog and its key."""
    t = tables(spark, base_dir)
    return _snapshot(t.parcels, catalog(t), "dbo", "parcels", PARCEL_KEYS)


def conform_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels converted to replica types, exact decimals kept."""
    t = tables(spark, base_dir)
    return conform_to_catalog(t.parcels, catalog(t), "dbo", "parcels")


def conform_types_double(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels converted to replica types with decimals as doubles."""
    t = tables(spark, base_dir)
    return conform_to_catalog(t.parcels, catalog(t), "dbo", "parcels", decimals="double")




def compat_merge_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels whose replica row would differ if the changes since the
    checkpoint were merged in compatibility mode (both bounds inclusive,
    deletes of unknown keys inserted) instead of the default way: 'extra'
    rows only the compatibility merge keeps, 'missing' and 'changed' rows."""
    t = tables(spark, base_dir)
    latest = _latest(_parcel_range(t, include_lower=True), PARCEL_KEYS)
    compat_latest = store.replace_table(latest, os.path.join(new_work_dir(spark, "compat-changes"), "latest"))
    # A key's last change after the checkpoint is also its last one from the checkpoint on.
    default_latest = compat_latest.where(in_range("lsn", main_checkpoint(t), None))
    affected = t.parcels.join(compat_latest.select(*PARCEL_KEYS), PARCEL_KEYS, "left_semi")  # no other row can differ
    default = merge.merge_changes(affected, default_latest, PARCEL_KEYS)
    compat = merge.merge_changes(affected, compat_latest, PARCEL_KEYS, unmatched_delete="insert")
    return history.reconcile(default, compat, PARCEL_KEYS).drop("changed_columns")
