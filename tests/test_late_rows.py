"""Late rows in file order, compared with DuckDB's own file row numbers."""

import os

import duckdb

from mirrorline.depot import staging_queries
from mirrorline.operators import monitoring

from .compare import rows_of

LATE_ROWS_SQL = """
SELECT lsn, seq, op, parcel_id, file_row_number AS row_index, m AS max_lsn_before FROM (
  SELECT *, max(lsn) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM read_parquet('{path}', file_row_number = true)
) WHERE lsn < m
"""


def test_late_rows_match_file_order(spark, sf001):
    path = os.path.join(sf001, "parcel_log.parquet")
    expected = rows_of(duckdb.sql(LATE_ROWS_SQL.format(path=path)).fetchall())
    got = staging_queries.late_change_rows(spark, sf001)
    assert rows_of(got.collect()) == expected and sum(expected.values()) > 0


def test_block_size_does_not_change_the_result(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "parcel_log.parquet"))
    small = monitoring.late_change_rows(log, ["parcel_id"], block_rows=97)
    large = monitoring.late_change_rows(log, ["parcel_id"], block_rows=1_000_000)
    assert rows_of(small.collect()) == rows_of(large.collect())
