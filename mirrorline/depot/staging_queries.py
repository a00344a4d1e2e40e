"""Queries over the staging table and change-log activity."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import envelope, monitoring
from ..operators.latest import latest_by_commit_time as _latest_by_time
from ..session import new_work_dir
from ..sources import store
from . import PARCEL_KEYS, main_checkpoint, tables

APPLIED_AT = datetime(2026, 4, 1, 0, 5, 0)

PENDING_CHANGES_SQL = "SELECT * FROM parcel_changes WHERE normalized_time IS NULL"

STAGING_RUN_SUMMARY_SQL = """
SELECT normalized_time, count(*) AS staged_rows, count(DISTINCT parcel_id) AS distinct_keys,
       min(lsn) AS min_lsn, max(lsn) AS max_lsn,
       min(change_datetime) AS first_change, max(change_datetime) AS last_change
FROM parcel_changes GROUP BY normalized_time
"""

TOP_CHANGED_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, parcel_id) AS INTEGER) AS top_rank, parcel_id, changes
FROM (
  SELECT parcel_id, count(*) AS changes
  FROM (SELECT DISTINCT lsn, seq, op, parcel_id FROM parcel_log WHERE op IN (1, 2, 4))
  GROUP BY parcel_id
) ORDER BY changes DESC, parcel_id LIMIT 20
"""

CHANGE_COUNTS_BY_HOUR_SQL = """
SELECT date_trunc('hour', c.change_datetime) AS commit_hour, l.op, count(*) AS changes,
       count(DISTINCT l.parcel_id) AS distinct_parcels
FROM (SELECT DISTINCT lsn, seq, op, parcel_id FROM parcel_log WHERE op IN (1, 2, 4)) l
LEFT JOIN commit_times c ON c.lsn = l.lsn
GROUP BY 1, 2
"""

COMMIT_CLOCK_REGRESSIONS_SQL = """
SELECT lsn, change_datetime, previous_lsn, previous_datetime,
       CAST(floor(date_diff('microsecond', change_datetime, previous_datetime) / 1000) AS BIGINT) AS step_back_ms
FROM (
  SELECT lsn, change_datetime, lag(lsn) OVER (ORDER BY lsn) AS previous_lsn,
         lag(change_datetime) OVER (ORDER BY lsn) AS previous_datetime
  FROM commit_times
) WHERE change_datetime < previous_datetime
"""


STAMPED_STAGING_SQL = """
SELECT * REPLACE (
  CASE WHEN normalized_time IS NULL AND lsn <= (
         SELECT last_lsn_synced FROM sync_control
         WHERE table_name = 'parcels' AND destination = 'dw-main.replica.parcels' AND active = 1)
       THEN TIMESTAMP '2026-04-01 00:05:00' ELSE normalized_time END AS normalized_time)
FROM parcel_changes
"""

NEWEST_PENDING_BY_COMMIT_TIME_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY parcel_id
                               ORDER BY change_datetime DESC NULLS LAST, lsn DESC, seq DESC) AS r
  FROM (SELECT DISTINCT * FROM parcel_changes WHERE normalized_time IS NULL)
) WHERE r = 1
"""


STALE_PENDING_CHANGES_SQL = """
SELECT parcel_id, cdc_operation, lsn, seq, change_datetime,
       date_diff('microsecond', change_datetime, (SELECT max(normalized_time) FROM parcel_changes)) / 3600000000.0
         AS waiting_hours
FROM parcel_changes
WHERE normalized_time IS NULL
  AND date_diff('microsecond', change_datetime, (SELECT max(normalized_time) FROM parcel_changes))
      > 24 * 3600000000
"""


TRANSACTION_SIZES_SQL = """
SELECT t.lsn, c.change_datetime, t.changes, t.distinct_keys
FROM (
  SELECT lsn, count(*) AS changes, count(DISTINCT parcel_id) AS distinct_keys
  FROM (SELECT DISTINCT lsn, seq, op, parcel_id FROM parcel_log WHERE op IN (1, 2, 4))
  GROUP BY lsn
) t LEFT JOIN commit_times c ON c.lsn = t.lsn
"""


def pending_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows no run has merged yet."""
    return envelope.pending_changes(tables(spark, base_dir).parcel_changes)


def mark_applied(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamp pending staged rows up to the main checkpoint; the staging table
    is written with the new stamps and read back."""
    t = tables(spark, base_dir)
    stamped = envelope.mark_applied(t.parcel_changes, main_checkpoint(t), APPLIED_AT)
    path = os.path.join(new_work_dir(spark, "mark-applied"), "parcel_changes")
    store.write_version(stamped, path)
    return store.read_current(spark, path)


def latest_by_commit_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending staged rows reduced to the newest per parcel by commit time,
    position breaking ties."""
    t = tables(spark, base_dir)
    return _latest_by_time(envelope.pending_changes(t.parcel_changes), PARCEL_KEYS)


def staging_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staging table summarized per merge stamp."""
    return monitoring.staging_run_summary(tables(spark, base_dir).parcel_changes)


def change_counts_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes per commit hour and operation, with parcels touched."""
    t = tables(spark, base_dir)
    return monitoring.change_counts_by_hour(t.parcel_log, t.commit_times)


def top_changed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 parcels with the most changes."""
    return monitoring.top_changed_keys(tables(spark, base_dir).parcel_log)


def commit_clock_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits whose time is earlier than the commit before them."""
    return monitoring.commit_clock_regressions(tables(spark, base_dir).commit_times)


def approx_changed_keys_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct parcels changed per commit day."""
    t = tables(spark, base_dir)
    return monitoring.approx_changed_keys_by_day(t.parcel_log, t.commit_times)


def apply_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 95th percentile wait between commit and merge, per day."""
    return monitoring.apply_latency_quantiles(tables(spark, base_dir).parcel_changes)


def replace_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the conformed snapshot as the replica (created or replaced as a
    whole) and read it back."""
    from .change_queries import conform_types

    path = os.path.join(new_work_dir(spark, "replace-table"), "parcels")
    return store.replace_table(conform_types(spark, base_dir), path)


def stale_pending_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending staged rows committed more than a day before the newest merge
    stamp: rows that later merges ran without."""
    return monitoring.stale_pending_changes(tables(spark, base_dir).parcel_changes, PARCEL_KEYS)


def late_change_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcel log rows that sit later in the file than a higher position:
    the reordering a stream over the log has to absorb."""
    return monitoring.late_change_rows(tables(spark, base_dir).parcel_log, PARCEL_KEYS)


def transaction_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct changes and parcels per committed transaction of the parcel
    log, with its commit time."""
    t = tables(spark, base_dir)
    return monitoring.transaction_sizes(t.parcel_log, t.commit_times, PARCEL_KEYS)
