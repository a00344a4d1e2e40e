"""A small source table with its catalog, log and control table, built in
the test: six rows, then an insert, a delete and two updates of one key."""

from __future__ import annotations

import datetime as dt

from mirrorline.operators.control import CONTROL_SCHEMA, ReplicationKey
from mirrorline.sources import store
from mirrorline.sources.catalog import Catalog

CREATED = dt.datetime(2024, 1, 1, 0, 0, 0)
KEY = ReplicationKey("test_db", "test_table", "demo.replica.test_table")
SOURCE_SCHEMA = "Id int, time_created timestamp_ntz, str_field string, float_field double"
LOG_SCHEMA = "lsn binary, seq binary, op int, " + SOURCE_SCHEMA


def pos(n: int) -> bytearray:
    return bytearray(n.to_bytes(10, "big"))


def source(spark):
    rows = [(i, CREATED, f"record{i}", float(f"{i}.{i}")) for i in range(1, 7)]
    return spark.createDataFrame(rows, SOURCE_SCHEMA)


def change_log(spark):
    rows = [
        (pos(1), pos(1), 2, 7, CREATED, "record7", 7.7),
        (pos(2), pos(1), 1, 1, CREATED, "record1", 1.1),
        (pos(3), pos(1), 3, 2, CREATED, "record2", 2.2),
        (pos(3), pos(1), 4, 2, CREATED, "update", 2.2),
        (pos(4), pos(1), 3, 2, CREATED, "update", 2.2),
        (pos(4), pos(1), 4, 2, CREATED, "update 2", 2.2),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def commits(spark):
    return spark.createDataFrame([(pos(i), CREATED + dt.timedelta(minutes=i)) for i in range(1, 5)],
                                 "lsn binary, change_datetime timestamp_ntz")


def catalog(spark):
    tables = spark.createDataFrame([(1, "test_table", "dbo")], "object_id bigint, name string, schema_name string")
    columns = spark.createDataFrame(
        [(1, 1, "Id", 56, 56, 4, 10, 0, False), (1, 2, "time_created", 61, 61, 8, 23, 3, True),
         (1, 3, "str_field", 167, 167, 500, 0, 0, True), (1, 4, "float_field", 62, 62, 8, 53, 0, True)],
        "object_id bigint, column_id int, name string, system_type_id int, user_type_id int, max_length int, "
        "precision int, scale int, is_nullable boolean")
    types = spark.createDataFrame(
        [(56, 56, "int", False), (61, 61, "datetime", False), (167, 167, "varchar", False), (62, 62, "float", False)],
        "system_type_id int, user_type_id int, name string, is_user_defined boolean")
    indexes = spark.createDataFrame([(1, 1, "PK_test", "CLUSTERED", True, True)],
                                    "object_id bigint, index_id int, name string, type_desc string, "
                                    "is_primary_key boolean, is_unique boolean")
    index_columns = spark.createDataFrame([(1, 1, 1, 1, 1, False)],
                                          "object_id bigint, index_id int, index_column_id int, column_id int, "
                                          "key_ordinal int, is_included_column boolean")
    return Catalog(tables, columns, types, indexes, index_columns)


def control(spark, checkpoint=None, end=None, active=1):
    return spark.createDataFrame(
        [("test_db", "test_table", checkpoint, "demo.replica.test_table", active, None, end)], CONTROL_SCHEMA)
