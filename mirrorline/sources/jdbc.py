"""Reading the source database directly over JDBC.

The same scans that run on Parquet exports run on these DataFrames. Pass the
caller's JDBC options (driver, user, password, encryption) through
``options``; nothing is pasted into SQL except the quoted table name.
Timestamps are read as ``timestamp_ntz`` so that wall-clock values are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from ..functions.positions import HEX_PREFIX


def _quoted(schema: str, table: str) -> str:
    return ".".join("[" + part.replace("]", "]]") + "]" for part in (schema, table))


def jdbc_snapshot(spark: SparkSession, url: str, schema: str, table: str, options: dict[str, str],
                  partition_column: str | None = None, lower_bound: int | None = None,
                  upper_bound: int | None = None, num_partitions: int | None = None,
                  fetch_size: int = 10_000) -> DataFrame:
    """A whole source table, read in ``num_partitions`` parallel ranges of a
    numeric ``partition_column`` when one is given."""
    reader = (
        spark.read.format("jdbc").options(**options).option("url", url)
        .option("dbtable", _quoted(schema, table)).option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
    )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions))
        )
    return reader.load()


def change_range_query(capture_instance: str, lower: bytes, upper: bytes, include_lower: bool = False) -> str:
    """Source query for the changes in ``(lower, upper]``, without before-images.

    The change function includes both bounds, so ``lower`` is cut off after it.
    """
    fn = "cdc.[fn_cdc_get_all_changes_" + capture_instance.replace("]", "]]") + "]"
    lo, hi = (HEX_PREFIX + position.hex().upper() for position in (lower, upper))
    above = "" if include_lower else f" WHERE [__$start_lsn] > {lo}"
    return (f"SELECT [__$start_lsn] AS lsn, [__$seqval] AS seq, [__$operation] AS op, * "
            f"FROM {fn}({lo}, {hi}, N'all'){above}")


#: Newest position that the source's change capture has recorded.
HIGH_WATER_MARK_QUERY = "SELECT sys.fn_cdc_get_max_lsn() AS max_lsn"


def commit_times_query(lower: bytes | None, upper: bytes | None) -> str:
    """Source query for the commit times of the positions from ``lower`` to ``upper`` (None is open).

    The source keeps one row per transaction with its position and the time it ended.
    """
    bounds = [f"[start_lsn] {sign} {HEX_PREFIX}{position.hex().upper()}"
              for sign, position in ((">=", lower), ("<=", upper)) if position is not None]
    where = " WHERE " + " AND ".join(bounds) if bounds else ""
    return f"SELECT [start_lsn] AS lsn, [tran_end_time] AS change_datetime FROM cdc.[lsn_time_mapping]{where}"


def _query_reader(spark: SparkSession, url: str, options: dict[str, str], query: str) -> DataFrameReader:
    return (spark.read.format("jdbc").options(**options).option("url", url).option("query", query)
            .option("preferTimestampNTZ", "true"))


def jdbc_high_water_mark(spark: SparkSession, url: str, options: dict[str, str]) -> bytes | None:
    """The newest position of the source's change capture; None before its first change."""
    newest = _query_reader(spark, url, options, HIGH_WATER_MARK_QUERY).load().first()["max_lsn"]
    return None if newest is None else bytes(newest)


def jdbc_commit_times(spark: SparkSession, url: str, options: dict[str, str], lower: bytes | None = None,
                      upper: bytes | None = None, fetch_size: int = 10_000) -> DataFrame:
    """``lsn`` and ``change_datetime`` of the transactions between two positions, both included."""
    reader = _query_reader(spark, url, options, commit_times_query(lower, upper))
    return reader.option("fetchsize", str(fetch_size)).load()


def jdbc_change_range(spark: SparkSession, url: str, capture_instance: str, options: dict[str, str],
                      lower: bytes, upper: bytes, include_lower: bool = False,
                      fetch_size: int = 10_000, cuts: Sequence[bytes] = ()) -> DataFrame:
    """Changes of a capture instance in ``(lower, upper]``, read through the
    source's change function with the 'all' row filter (no before-images).

    Binary bounds do not reach a JDBC source as pushed filters, so they are
    part of the source query, rendered as hex literals. ``cuts`` are ascending
    positions between the bounds; each range between them is read over a
    connection of its own.
    """
    def read(start: bytes, end: bytes, closed: bool) -> DataFrame:
        query = change_range_query(capture_instance, start, end, closed)
        return _query_reader(spark, url, options, query).option("fetchsize", str(fetch_size)).load()

    starts, ends = [lower, *cuts], [*cuts, upper]
    parts = [read(a, b, include_lower and i == 0) for i, (a, b) in enumerate(zip(starts, ends, strict=True))]
    return reduce(DataFrame.unionByName, parts)
