"""Shared pieces of the DuckDB SQL that states what the queries return.

The SQL is a second, independent statement of each query's result, used to
test the Spark plans; it runs over the tables registered as views.
"""

PARCEL_COLUMNS = (
    "parcel_id, tracking_no, sender_name, dest_country, status, priority, weight_kg, declared_value, "
    "is_fragile, created_at, updated_at, delivered_on, pickup_time, dispatched_at, ext_ref, row_ver, "
    "label_png, notes"
)

# (C, U]: the main replication's checkpoint and the parcel log's highest position.
BOUNDS = """
bounds AS (
  SELECT (SELECT last_lsn_synced FROM sync_control
          WHERE table_name = 'parcels' AND destination = 'dw-main.replica.parcels' AND active = 1) AS c,
         (SELECT max(lsn) FROM parcel_log) AS u
)"""

# Distinct applicable changes in (C, U] and the last one per parcel.
RANGE_AND_LATEST = BOUNDS + """,
changes AS (
  SELECT DISTINCT l.* FROM parcel_log l, bounds b
  WHERE l.op IN (1, 2, 4) AND l.lsn > b.c AND l.lsn <= b.u
),
latest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY parcel_id ORDER BY lsn DESC, seq DESC) AS r FROM changes
  ) WHERE r = 1
)"""


def conformed_columns(rel: str = "", decimals: str = "exact") -> str:
    """The parcel columns of ``rel`` in replica form: bigint integers, UTC
    offsets, six-digit times, '0x' hex row versions."""
    p = (rel + ".") if rel else ""
    dec = (lambda c: f"CAST({p}{c} AS DOUBLE) AS {c}") if decimals == "double" else (lambda c: f"{p}{c}")
    dispatched = f"{p}dispatched_at"
    pickup = f"{p}pickup_time"
    return f"""{p}parcel_id, {p}tracking_no, {p}sender_name, {p}dest_country, {p}status,
         CAST({p}priority AS BIGINT) AS priority, {dec("weight_kg")}, {dec("declared_value")}, {p}is_fragile,
         {p}created_at, {p}updated_at, {p}delivered_on,
         CASE WHEN {pickup} IS NULL THEN NULL
              ELSE regexp_extract({pickup}, '^(\\d{{2}}:\\d{{2}}:\\d{{2}})', 1) || '.' ||
                   rpad(substr(coalesce(regexp_extract({pickup}, '\\.(\\d+)$', 1), ''), 1, 6), 6, '0') END
           AS pickup_time,
         CAST(CAST(regexp_extract({dispatched}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}})', 1) AS TIMESTAMP)
              + to_microseconds(CAST(rpad(substr(coalesce(
                  regexp_extract({dispatched}, ':\\d{{2}}\\.(\\d+)', 1), ''), 1, 6), 6, '0') AS BIGINT))
              - to_seconds((CASE WHEN regexp_extract({dispatched}, '([+-])\\d{{2}}:\\d{{2}}$', 1) = '-' THEN -1 ELSE 1 END)
                * (CAST(regexp_extract({dispatched}, '([+-])(\\d{{2}}):(\\d{{2}})$', 2) AS BIGINT) * 3600
                   + CAST(regexp_extract({dispatched}, '([+-])(\\d{{2}}):(\\d{{2}})$', 3) AS BIGINT) * 60))
              AS TIMESTAMP) AS dispatched_at,
         {p}ext_ref, CASE WHEN {p}row_ver IS NULL THEN NULL ELSE '0x' || upper(hex({p}row_ver)) END AS row_ver,
         {p}label_png, {p}notes"""


# Parcels in replica form.
CONFORMED_PARCELS = """
conformed AS (
  SELECT """ + conformed_columns() + """
  FROM parcels
)"""
