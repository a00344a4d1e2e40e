"""Queries over the ``depot_ops`` export: a parcel table, its stops, their
change logs, the commit-time map, the control and staging tables, and the
catalog. Each query takes ``(spark, base_dir)`` where ``base_dir`` holds one
Parquet dataset per table, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..operators.control import ReplicationKey, active_row, checkpoint_of
from ..session import prepare
from ..sources.catalog import Catalog
from ..sources.tables import SourceTables

DATABASE = "depot_ops"
PARCEL_KEYS = ["parcel_id"]
STOP_KEYS = ["parcel_id", "stop_no"]
MAIN = ReplicationKey(DATABASE, "dbo.parcels", "dw-main.replica.parcels")
TEST = ReplicationKey(DATABASE, "parcels", "dw-test.replica.parcels")
STOPS = ReplicationKey(DATABASE, "dbo.parcel_stops", "dw-main.replica.parcel_stops")


def tables(spark: SparkSession, base_dir: str) -> SourceTables:
    prepare(spark)
    return SourceTables(spark, base_dir)


def catalog(t: SourceTables) -> Catalog:
    """The export's catalog; one instance per table set, so lookups are shared."""
    if "_catalog" not in t.__dict__:
        t.__dict__["_catalog"] = Catalog(t.cat_tables, t.cat_columns, t.cat_types, t.cat_indexes,
                                         t.cat_index_columns)
    return t.__dict__["_catalog"]


def main_checkpoint(t: SourceTables) -> bytes | None:
    """Checkpoint of the main parcels replication's active control row."""
    return checkpoint_of(t.sync_control, active_row("parcels", "dw-main.replica.parcels"))
