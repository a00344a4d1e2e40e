"""Source scans: whole snapshots and change-log position ranges.

Both read Parquet exports here, and work the same over ``spark.read.jdbc``
DataFrames: the position filter is a plain comparison that Catalyst pushes to
the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import col, cols
from ..functions.positions import in_range
from ..functions.types import CONVERSIONS, SOURCE_SPARK_TYPES
from .catalog import Catalog, table_columns

# Operation codes of a change row.
OP_DELETE = 1
OP_INSERT = 2
OP_BEFORE_IMAGE = 3
OP_AFTER_IMAGE = 4
CHANGE_OPS = (OP_DELETE, OP_INSERT, OP_AFTER_IMAGE)

# What a direct read of the database may return where an export holds int or
# text, by type id: tinyint, smallint, time and datetimeoffset.
DIRECT_READ_TYPES = {
    48: ("tinyint", "smallint"), 52: ("smallint",),
    41: ("timestamp", "timestamp_ntz"), 43: ("timestamp", "timestamp_ntz"),
}


def expected_source_types(catalog: Catalog, schema_name: str, table_name: str,
                          actual: dict[str, str] | None = None) -> list[tuple[str, str]]:
    """(name, Spark type) of each column as a snapshot read returns it.

    An ``actual`` type is expected as it is if a direct read may return it.
    """
    out = []
    for c in table_columns(catalog, schema_name, table_name):
        kind = CONVERSIONS.get(c.system_type_id)
        if kind is None:
            raise ValueError(f"column {c.name!r} has unmapped type id {c.system_type_id}")
        if kind == "long":
            spark_type = "bigint" if c.system_type_id == 127 else "int"
        elif kind == "decimal":
            if c.system_type_id == 60:
                spark_type = "decimal(19,4)"
            elif c.system_type_id == 122:
                spark_type = "decimal(10,4)"
            else:
                spark_type = f"decimal({c.precision},{c.scale})"
        elif kind == "double":
            spark_type = "float" if c.system_type_id == 59 else "double"
        else:
            spark_type = SOURCE_SPARK_TYPES[kind]
        found = (actual or {}).get(c.name)
        out.append((c.name, found if found in DIRECT_READ_TYPES.get(c.system_type_id, ()) else spark_type))
    return out


def check_schema(df: DataFrame, expected: list[tuple[str, str]]) -> None:
    """Raise unless ``df`` has exactly the expected columns and types, in order."""
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if actual != expected:
        missing = [e for e in expected if e not in actual]
        extra = [a for a in actual if a not in expected]
        raise ValueError(f"snapshot schema differs from the catalog: missing {missing}, unexpected {extra}")


def check_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise when a key column is NULL or a key occurs twice.

    Runs as one aggregation over the key columns only.
    """
    if not keys:
        raise ValueError("a primary key is required")
    null_key = F.greatest(*[col(k).isNull().cast("int") for k in keys]) if len(keys) > 1 else col(keys[0]).isNull().cast("int")
    bad = (
        df.select(*cols(keys), null_key.alias("_null"))
        .groupBy(*cols(keys)).agg(F.count(F.lit(1)).alias("_n"), F.max("_null").alias("_null"))
        .where((F.col("_n") > 1) | (F.col("_null") == 1))
        .limit(1).collect()
    )
    if bad:
        raise ValueError(f"snapshot key {keys} is NULL or repeated, e.g. {bad[0].asDict()}")


def snapshot_scan(source: DataFrame, catalog: Catalog | None = None, schema_name: str = "dbo",
                  table_name: str | None = None, keys: list[str] | None = None) -> DataFrame:
    """Read a whole source table for a full load.

    With a catalog, the columns and types must match the catalog entry in
    column order; with keys, no key may be NULL or repeated. Either check
    fails before anything is written.
    """
    if catalog is not None and table_name is not None:
        check_schema(source, expected_source_types(catalog, schema_name, table_name, dict(source.dtypes)))
    if keys is not None:
        check_keys(source, keys)
    return source


def change_range_scan(log: DataFrame, lower: bytes | None, upper: bytes | None,
                      include_lower: bool = False, distinct: bool = True,
                      position: str = "lsn", op: str = "op") -> DataFrame:
    """Changes with ``lower < position <= upper``, without update before-images.

    ``include_lower=True`` also reads changes at ``lower`` (the inclusive read).
    ``distinct`` drops exact repeats written by an at-least-once export.
    """
    out = log.where(in_range(position, lower, upper, include_lower) & F.col(op).isin(*CHANGE_OPS))
    return out.distinct() if distinct else out


def high_water_mark(log: DataFrame, by: list[str] | tuple[str, ...] = (), position: str = "lsn") -> DataFrame:
    """Highest position of the log, overall or per ``by`` group (NULL when empty)."""
    return log.groupBy(*by).agg(F.max(position).alias("max_lsn"))


def max_position(log: DataFrame, position: str = "lsn") -> bytes | None:
    """The log's highest position as bytes, or None for an empty log."""
    row = log.agg(F.max(position)).collect()[0][0]
    return bytes(row) if row is not None else None
