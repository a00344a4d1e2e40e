"""A reporting table of parcels with their stops, refreshed from the change logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.positions import in_range
from ..operators.history import change_rows
from ..operators.latest import latest_by_position
from ..operators.merge import merge_changes
from ..session import new_work_dir
from ..sources import store
from ..sources.scans import OP_DELETE, OP_INSERT
from ..sources.tables import SourceTables
from . import PARCEL_KEYS, STOP_KEYS, main_checkpoint, tables
from .change_queries import MERGED_STOPS_SQL, REPLAYED_PARCELS_SQL
from .sql_parts import BOUNDS

REFRESHED_REPORT_ROWS_SQL = "WITH " + BOUNDS + """,
touched AS (
  SELECT parcel_id FROM parcel_log, bounds WHERE op IN (1, 2, 4) AND lsn > c
  UNION
  SELECT parcel_id FROM stop_log, bounds WHERE op IN (1, 2, 4) AND lsn > c
),
current_parcels AS (""" + REPLAYED_PARCELS_SQL + """),
current_stops AS (""" + MERGED_STOPS_SQL + """),
stops AS (
  SELECT parcel_id, count(*) AS n, max(stop_no) AS last_stop_no, arg_max(hub_code, stop_no) AS last_hub_code
  FROM current_stops GROUP BY parcel_id
)
SELECT t.parcel_id, p.parcel_id IS NULL AS removed, p.status, p.dest_country,
       CASE WHEN p.parcel_id IS NOT NULL THEN coalesce(s.n, 0) END AS stop_count,
       CASE WHEN p.parcel_id IS NOT NULL THEN s.last_stop_no END AS last_stop_no,
       CASE WHEN p.parcel_id IS NOT NULL THEN s.last_hub_code END AS last_hub_code
FROM touched t LEFT JOIN current_parcels p USING (parcel_id) LEFT JOIN stops s USING (parcel_id)
"""


def parcel_report(t: SourceTables, upper: bytes | None = None, only: DataFrame | None = None) -> DataFrame:
    """One row per parcel with its number of stops and its last stop, as of
    position ``upper`` (None: now). ``only`` limits it to the parcels named there."""
    def wanted(df: DataFrame) -> DataFrame:
        return df if only is None else df.join(only, PARCEL_KEYS, "left_semi")

    def current(snapshot: DataFrame, log: DataFrame, keys: list[str]) -> DataFrame:
        # The log is reduced before it is joined: a parcel with a large share of
        # all changes would otherwise bring them all to one task.
        changes = change_rows(log).where(in_range("lsn", None, upper)).select(*snapshot.columns, "lsn", "seq", "op")
        return merge_changes(wanted(snapshot), wanted(latest_by_position(changes, keys)), keys)

    parcels = current(t.parcels.select("parcel_id", "status", "dest_country"), t.parcel_log, PARCEL_KEYS)
    stops = current(t.parcel_stops.select(*STOP_KEYS, "hub_code"), t.stop_log, STOP_KEYS)
    last = stops.groupBy("parcel_id").agg(F.count("*").alias("n"), F.max(F.struct("stop_no", "hub_code")).alias("last"))
    return parcels.join(last, PARCEL_KEYS, "left").select(
        "parcel_id", "status", "dest_country", F.coalesce("n", F.lit(0)).alias("stop_count"),
        F.col("last.stop_no").alias("last_stop_no"), F.col("last.hub_code").alias("last_hub_code"))


def refresh_report(t: SourceTables, report_path: str, since: bytes | None) -> DataFrame:
    """Bring the report at ``report_path`` up to date and return the recomputed rows.

    Only parcels whose own row or stops changed after ``since`` are recomputed;
    those that no longer exist have ``removed`` set and leave the report. A
    missing report is first built as it stood at ``since``.
    """
    spark = t.parcels.sparkSession
    if not store.table_exists(spark, report_path):
        store.write_version(parcel_report(t, upper=since), report_path)
    changed = [change_rows(log).where(in_range("lsn", since, None)).select("parcel_id")
               for log in (t.parcel_log, t.stop_log)]
    touched = changed[0].union(changed[1]).distinct()
    present = parcel_report(t, only=touched).withColumn("_present", F.lit(True))
    rows = store.replace_table(
        touched.join(present, PARCEL_KEYS, "left").select(
            "parcel_id", F.col("_present").isNull().alias("removed"), *present.drop("parcel_id", "_present").columns),
        os.path.join(new_work_dir(spark, "report-rows"), "rows"))
    operation = F.when(F.col("removed"), OP_DELETE).otherwise(OP_INSERT)
    report = store.read_current(spark, report_path)
    store.write_version(merge_changes(report, rows.withColumn("op", operation), PARCEL_KEYS), report_path)
    return rows


def refresh_parcel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report rows of the parcels that changed since the main replication's
    checkpoint, after they were merged into the report."""
    t = tables(spark, base_dir)
    path = os.path.join(new_work_dir(spark, "parcel-report"), "report")
    return refresh_report(t, path, main_checkpoint(t))
