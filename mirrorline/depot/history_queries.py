"""Queries over the course of parcels, stops and hubs, and over what a replica owes its source."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.positions import in_range
from ..operators import history, intervals
from ..operators.conform import conform_to_catalog
from ..operators.digests import differing_ranges, range_digests
from ..operators.envelope import attach_commit_time, estimated_commit_times as _estimated
from ..operators.merge import merge_changes
from ..plans.maintained_counts import create_counts, read_counts, update_counts
from ..session import new_work_dir
from ..sources import store
from . import PARCEL_KEYS, STOP_KEYS, catalog, main_checkpoint, tables
from .change_queries import MERGED_STOPS_SQL, REPLAYED_PARCELS_SQL, REPLICA_AT_CHECKPOINT_SQL, merge_changes_composite
from .change_queries import replica_as_of_position
from .sql_parts import PARCEL_COLUMNS, conformed_columns

COUNTRY_COUNTS_SQL = """
SELECT upper(trim(dest_country)) AS dest_country, upper(trim(status)) AS status, count(*) AS parcels
FROM (""" + REPLAYED_PARCELS_SQL + """) GROUP BY ALL
"""


def _versions_sql(table: str, log: str, keys: str, columns: str) -> str:
    """Versions of a table's rows from ``lsn`` to ``to_lsn``; a NULL ``lsn`` is the start."""
    return f"""
  SELECT * EXCLUDE (op) FROM (
    SELECT *, lead(lsn) OVER (PARTITION BY {keys} ORDER BY lsn NULLS FIRST) AS to_lsn FROM (
      SELECT {keys}, {columns}, CAST(NULL AS BLOB) AS lsn, 0 AS op FROM {table}
      UNION ALL
      SELECT {keys}, {columns}, lsn, op FROM (
        SELECT *, row_number() OVER (PARTITION BY {keys}, lsn ORDER BY seq DESC) AS r FROM {log} WHERE op IN (1, 2, 4)
      ) WHERE r = 1
    )
  ) WHERE op <> 1"""


# Positions as text of equal length, so that '' is the start and 'g' the end of all.
PARCEL_STOP_HISTORY_SQL = """
WITH s AS (SELECT *, coalesce(hex(lsn), '') AS a, coalesce(hex(to_lsn), 'g') AS b
           FROM (""" + _versions_sql("parcel_stops", "stop_log", "parcel_id, stop_no", "hub_code, arrived_at, departed_at") + """)),
p AS (SELECT *, coalesce(hex(lsn), '') AS a, coalesce(hex(to_lsn), 'g') AS b
      FROM (""" + _versions_sql("parcels", "parcel_log", "parcel_id", "status, dest_country") + """)),
met AS (
  SELECT s.*, greatest(s.a, p.a) AS f, least(s.b, p.b) AS t, p.status, p.dest_country
  FROM s JOIN p ON p.parcel_id = s.parcel_id AND p.a < s.b AND s.a < p.b
),
edges AS (
  SELECT parcel_id, stop_no, a, f, t FROM met
  UNION ALL SELECT parcel_id, stop_no, a, a, a FROM s
  UNION ALL SELECT parcel_id, stop_no, a, b, b FROM s
),
gaps AS (
  SELECT parcel_id, stop_no, a, t AS f, lead(f) OVER (PARTITION BY parcel_id, stop_no, a ORDER BY f, t) AS t FROM edges
),
stretches AS (
  SELECT parcel_id, stop_no, f, t, hub_code, arrived_at, departed_at, status, dest_country FROM met
  UNION ALL
  SELECT s.parcel_id, s.stop_no, g.f, g.t, hub_code, arrived_at, departed_at, NULL, NULL
  FROM gaps g JOIN s USING (parcel_id, stop_no, a) WHERE g.f < g.t
)
SELECT parcel_id, stop_no, CASE WHEN f <> '' THEN unhex(f) END AS from_lsn, CASE WHEN t <> 'g' THEN unhex(t) END AS to_lsn,
       hub_code, arrived_at, departed_at, status, dest_country
FROM stretches
"""

STATUS_STAYS_SQL = """
WITH v AS (
  SELECT parcel_id, upper(trim(status)) AS status, lsn, op FROM (
    SELECT parcel_id, status, CAST(NULL AS BLOB) AS lsn, 0 AS op FROM parcels
    UNION ALL
    SELECT parcel_id, status, lsn, op FROM (
      SELECT *, row_number() OVER (PARTITION BY parcel_id, lsn ORDER BY seq DESC) AS r FROM parcel_log WHERE op IN (1, 2, 4)
    ) WHERE r = 1
  )
),
turns AS (
  SELECT *, op = 1 OR coalesce(lag(CASE WHEN op <> 1 THEN status END) OVER w, '') <> status AS turn
  FROM v WINDOW w AS (PARTITION BY parcel_id ORDER BY lsn NULLS FIRST)
),
stays AS (
  SELECT *, lead(lsn) OVER (PARTITION BY parcel_id ORDER BY lsn NULLS FIRST) AS to_lsn FROM turns WHERE turn
)
SELECT parcel_id, status, s.lsn AS from_lsn, to_lsn, f.change_datetime AS entered_at, t.change_datetime AS left_at,
       date_diff('microsecond', f.change_datetime, t.change_datetime) / 1e6 AS stay_seconds
FROM stays s LEFT JOIN commit_times f ON f.lsn = s.lsn LEFT JOIN commit_times t ON t.lsn = s.to_lsn
WHERE op <> 1
"""

HUB_PEAK_LOAD_SQL = """
WITH stops AS (
  SELECT upper(trim(hub_code)) AS hub_code, parcel_id, arrived_at AS a, coalesce(departed_at, 'infinity') AS b
  FROM (""" + MERGED_STOPS_SQL + """) WHERE departed_at IS NULL OR departed_at > arrived_at
),
moments AS (SELECT hub_code, a AS moment FROM stops UNION SELECT hub_code, b FROM stops),
loads AS (
  SELECT m.hub_code, m.moment, count(DISTINCT s.parcel_id) AS n
  FROM moments m LEFT JOIN stops s ON s.hub_code = m.hub_code AND s.a <= m.moment AND m.moment < s.b GROUP BY ALL
),
peaks AS (
  SELECT hub_code, n, min(moment) AS moment FROM loads JOIN (SELECT hub_code, max(n) AS n FROM loads GROUP BY hub_code)
  USING (hub_code, n) GROUP BY ALL
)
SELECT p.hub_code, p.n AS peak_parcels, p.moment AS peak_from, nullif(min(l.moment), 'infinity') AS peak_until
FROM peaks p LEFT JOIN loads l ON l.hub_code = p.hub_code AND l.moment > p.moment AND l.n < p.n GROUP BY ALL
"""

ESTIMATED_COMMIT_TIMES_SQL = """
WITH u AS (
  SELECT lsn FROM (SELECT lsn FROM parcel_log UNION SELECT lsn FROM stop_log) WHERE lsn NOT IN (SELECT lsn FROM commit_times)
),
bounds AS (
  SELECT u.lsn, max(c.lsn) FILTER (c.lsn < u.lsn) AS previous_lsn, min(c.lsn) FILTER (c.lsn > u.lsn) AS next_lsn
  FROM u LEFT JOIN commit_times c ON true GROUP BY u.lsn
)
SELECT b.lsn, previous_lsn, p.change_datetime AS previous_time, next_lsn, n.change_datetime AS next_time
FROM bounds b LEFT JOIN commit_times p ON p.lsn = previous_lsn LEFT JOIN commit_times n ON n.lsn = next_lsn
"""

_EXPECTED_AND_WRITTEN = """
WITH expected AS (SELECT """ + conformed_columns() + """ FROM (""" + REPLICA_AT_CHECKPOINT_SQL + """)),
differing AS (
  SELECT coalesce(e.parcel_id, w.parcel_id) AS parcel_id, e.parcel_id IS NULL AS extra, w.parcel_id IS NULL AS missing
  FROM expected e FULL OUTER JOIN parcel_replica w ON w.parcel_id = e.parcel_id
  WHERE e.parcel_id IS NULL OR w.parcel_id IS NULL
     OR """ + " OR ".join(f"e.{c.strip()} IS DISTINCT FROM w.{c.strip()}" for c in PARCEL_COLUMNS.split(",")[1:]) + """
)"""

DIFFERING_KEY_RANGES_SQL = _EXPECTED_AND_WRITTEN + """,
widths AS (SELECT CAST(unnest([65536, 4096, 256, 16]) AS BIGINT) AS width),
ranges AS (SELECT DISTINCT width, parcel_id - ((parcel_id % width) + width) % width AS range_start FROM differing, widths)
SELECT width, range_start,
       (SELECT count(*) FROM expected WHERE parcel_id BETWEEN range_start AND range_start + width - 1) AS expected_rows,
       (SELECT count(*) FROM parcel_replica WHERE parcel_id BETWEEN range_start AND range_start + width - 1) AS written_rows
FROM ranges
"""

REPLICA_CORRECTIONS_SQL = _EXPECTED_AND_WRITTEN + """
SELECT CAST(1 AS BIGINT) AS cdc_operation, w.* FROM parcel_replica w JOIN differing d USING (parcel_id) WHERE d.extra
UNION ALL
SELECT CASE WHEN d.missing THEN 2 ELSE 4 END, e.* FROM expected e JOIN differing d USING (parcel_id)
"""


def _text_sql(column: str) -> str:
    if column in ("created_at", "updated_at"):
        return f"strftime({{}}.{column}, '%Y-%m-%d %H:%M:%S.%f')"
    if column in ("row_ver", "label_png"):
        return f"'0x' || upper(hex({{}}.{column}))"
    return f"CAST({{}}.{column} AS VARCHAR)"


FIELD_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT * FROM parcel_log WHERE op = 3), n AS (SELECT DISTINCT * FROM parcel_log WHERE op = 4),
changed AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT n.lsn, n.seq, n.parcel_id, '{c}' AS column_name, {_text_sql(c).format('o')} AS old_value, "
    f"{_text_sql(c).format('n')} AS new_value FROM n JOIN o ON o.lsn = n.lsn AND o.seq = n.seq "
    f"WHERE o.{c} IS DISTINCT FROM n.{c}" for c in map(str.strip, PARCEL_COLUMNS.split(","))) + """
)
SELECT ch.*, c.change_datetime FROM changed ch LEFT JOIN commit_times c ON c.lsn = ch.lsn
"""


def _plain(name: str) -> Column:
    """A code without its outer blanks, in upper case."""
    return F.upper(F.trim(name))


def maintained_country_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels by country and status, kept current from the changes in two runs:
    up to the main replication's checkpoint, and after it."""
    t = tables(spark, base_dir)
    path = new_work_dir(spark, "country-counts")
    groups = {name: _plain(name) for name in ("dest_country", "status")}
    create_counts(t.parcels, path, PARCEL_KEYS, groups)
    checkpoint = main_checkpoint(t)
    update_counts(t.parcel_log.where(in_range("lsn", None, checkpoint)), path, PARCEL_KEYS, groups)
    update_counts(t.parcel_log.where(in_range("lsn", checkpoint, None)), path, PARCEL_KEYS, groups)
    return read_counts(spark, path).withColumnRenamed("n", "parcels")


def parcel_stop_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stop with its parcel's status and country at each time, for reports as of any moment."""
    t = tables(spark, base_dir)
    stops = t.parcel_stops.select(*STOP_KEYS, "hub_code", "arrived_at", "departed_at")
    return intervals.joined_history(stops, t.stop_log, STOP_KEYS, t.parcels, t.parcel_log, PARCEL_KEYS,
                                    ["status", "dest_country"])


def status_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each parcel stayed in each status, to see where parcels get stuck."""
    t = tables(spark, base_dir)
    return intervals.value_stays(t.parcels, t.parcel_log, t.commit_times, PARCEL_KEYS, _plain("status"), "status")


def hub_peak_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most parcels that were at each hub at once, and when, to plan hub capacity."""
    stops = merge_changes_composite(spark, base_dir).withColumn("hub_code", _plain("hub_code"))
    return intervals.peak_load(stops, "hub_code", "parcel_id", "arrived_at", "departed_at").withColumnRenamed(
        "peak", "peak_parcels")


def estimated_commit_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time bounds of the changes whose position has no commit time, so that
    reports by time needn't drop them."""
    t = tables(spark, base_dir)
    return _estimated([t.parcel_log, t.stop_log], t.commit_times)


def _expected_replica(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return conform_to_catalog(replica_as_of_position(spark, base_dir), catalog(t), "dbo", "parcels")


def replica_range_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key ranges in which the written parcels replica differs from the snapshot
    replayed to its checkpoint, found by digests of both."""
    written = tables(spark, base_dir).parcel_replica
    expected = _expected_replica(spark, base_dir).select(*written.columns)
    return differing_ranges(range_digests(expected, "parcel_id"), range_digests(written, "parcel_id"))


def field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit trail of parcel updates: each changed column with its old and new value."""
    t = tables(spark, base_dir)
    return attach_commit_time(history.field_changes(t.parcel_log, t.parcels.columns, PARCEL_KEYS), t.commit_times)


def repair_replica(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corrections that the written parcels replica needs, after they were
    merged into a copy of it. The replication's checkpoint stays as it is."""
    written = tables(spark, base_dir).parcel_replica
    folder = new_work_dir(spark, "repaired-replica")
    wrong = store.replace_table(history.corrections(_expected_replica(spark, base_dir), written, PARCEL_KEYS),
                                os.path.join(folder, "corrections"))
    store.write_version(merge_changes(written, wrong, PARCEL_KEYS, op="cdc_operation"), os.path.join(folder, "parcels"))
    return wrong
