"""Replica, staging and control tables kept as versioned Parquet folders.

Parquet cannot be updated in place, and overwriting a path that the same plan
reads destroys it. Each write therefore goes to a new numbered folder
``<table>/v000001``, ``v000002``, ... and readers take the highest one that
has Spark's ``_SUCCESS`` marker. A failed write leaves no marker, so the
previous version stays current. One writer per table is assumed. Old versions
are kept for time travel; pruning them is left to the operator of the store.

With a table format that supports row-level operations, the same operators
feed ``MERGE INTO`` instead.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ..functions.names import cols

_VERSION = re.compile(r"^v(\d{6,})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _versions(spark: SparkSession, table_path: str) -> list[tuple[int, bool]]:
    """(version, committed) pairs under ``table_path``, ascending."""
    fs, jpath, jvm = _fs(spark, table_path)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            ok = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(m.group(1)), ok))
    return sorted(found)


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` that a Spark write has finished."""
    fs, jpath, jvm = _fs(spark, path)
    found = [s.getPath() for s in fs.listStatus(jpath) if s.isDirectory()] if fs.exists(jpath) else []
    return sorted(p.getName() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never a table or a given path)."""
    fs, jpath, _ = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def current_version(spark: SparkSession, table_path: str) -> int | None:
    committed = [v for v, ok in _versions(spark, table_path) if ok]
    return committed[-1] if committed else None


def version_path(table_path: str, version: int) -> str:
    return os.path.join(table_path, f"v{version:06d}")


def table_exists(spark: SparkSession, table_path: str) -> bool:
    return current_version(spark, table_path) is not None


# Schemas of committed versions. A version is never rewritten, so its schema
# can be remembered instead of being inferred from file footers on each read.
_SCHEMAS: dict[str, StructType] = {}


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def read_current(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame:
    """The latest committed version; an empty frame of ``schema`` when none."""
    v = current_version(spark, table_path)
    if v is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version of {table_path}")
        return spark.createDataFrame([], schema)
    path = version_path(table_path, v)
    known = schema or _SCHEMAS.get(path)
    if known is None:
        df = spark.read.parquet(path)
        _SCHEMAS[path] = df.schema
        return df
    return spark.read.schema(known).parquet(path)


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """The committed version numbers of a table, oldest first."""
    return [v for v, ok in _versions(spark, table_path) if ok]


def read_version(spark: SparkSession, table_path: str, version: int) -> DataFrame:
    """One committed version of a table, for audits and rolling back."""
    if version not in committed_versions(spark, table_path):
        raise FileNotFoundError(f"version {version} of {table_path} is not committed")
    path = version_path(table_path, version)
    known = _SCHEMAS.get(path)
    return spark.read.schema(known).parquet(path) if known is not None else spark.read.parquet(path)


def _next_version(spark: SparkSession, table_path: str) -> int:
    versions = _versions(spark, table_path)
    return (versions[-1][0] + 1) if versions else 1


def write_version(df: DataFrame, table_path: str) -> int:
    """Write ``df`` as the next version of the table; returns its number."""
    spark = df.sparkSession
    v = _next_version(spark, table_path)
    df.write.mode("errorifexists").parquet(version_path(table_path, v))
    _SCHEMAS[version_path(table_path, v)] = _nullable(df.schema)
    return v


def replace_table(df: DataFrame, table_path: str) -> DataFrame:
    """Create the table if missing and replace its whole contents with ``df``.

    Returns the table read back. The previous version stays readable until
    the new one is committed.
    """
    write_version(df, table_path)
    return read_current(df.sparkSession, table_path)


def append_changes(df: DataFrame, table_path: str) -> DataFrame:
    """Append a batch to the table, creating it if missing; earlier rows stay.

    The new version holds the earlier rows plus the batch. Returns the table
    read back.
    """
    spark = df.sparkSession
    if table_exists(spark, table_path):
        before = read_current(spark, table_path)
        combined = before.unionByName(df.select(*cols(before.columns)))
    else:
        combined = df
    write_version(combined, table_path)
    return read_current(spark, table_path)
