"""Reading the source-side tables of one operational database export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Schemas of single-file tables, keyed by path, length and modification
# time, so that reading an unchanged export again skips footer inference.
_FILE_SCHEMAS: dict[tuple[str, int, int], StructType] = {}


def _file_identity(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    status = fs.getFileStatus(jpath)
    if status.isDirectory():
        return None
    return path, int(status.getLen()), int(status.getModificationTime())


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of files)."""
    path = os.path.join(base_dir, f"{name}.parquet")
    ident = _file_identity(spark, path)
    if ident is not None and ident in _FILE_SCHEMAS:
        return spark.read.schema(_FILE_SCHEMAS[ident]).parquet(path)
    df = spark.read.parquet(path)
    if ident is not None:
        _FILE_SCHEMAS[ident] = df.schema
    return df


class SourceTables:
    """Lazy access to the tables of a folder, one Parquet dataset per table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]
