"""Jobs over a source that is read by range, and values as a direct read returns them."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mirrorline.depot import change_queries
from mirrorline.operators.conform import conform_types
from mirrorline.sources import jdbc, store
from mirrorline.sources.scans import expected_source_types

from . import scenario as sc

START, END = dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 1, 0, 5)
TIME, OFFSET = {"v": 41}, {"v": 43}


def test_change_range_query_text():
    low, high = bytes(sc.pos(1)), bytes(sc.pos(255))
    text = jdbc.change_range_query("dbo_a]b", low, high)
    assert text == ("SELECT [__$start_lsn] AS lsn, [__$seqval] AS seq, [__$operation] AS op, * FROM "
                    "cdc.[fn_cdc_get_all_changes_dbo_a]]b](0x00000000000000000001, 0x000000000000000000FF, N'all') "
                    "WHERE [__$start_lsn] > 0x00000000000000000001")
    assert "WHERE" not in jdbc.change_range_query("dbo_a", low, high, include_lower=True)


def test_commit_time_and_newest_position_query_text():
    assert jdbc.HIGH_WATER_MARK_QUERY == "SELECT sys.fn_cdc_get_max_lsn() AS max_lsn"
    every = "SELECT [start_lsn] AS lsn, [tran_end_time] AS change_datetime FROM cdc.[lsn_time_mapping]"
    assert jdbc.commit_times_query(None, None) == every
    assert jdbc.commit_times_query(bytes(sc.pos(1)), bytes(sc.pos(255))) == (
        every + " WHERE [start_lsn] >= 0x00000000000000000001 AND [start_lsn] <= 0x000000000000000000FF")


@pytest.mark.parametrize("types,literal,expected", [
    (TIME, "'08:09:10.1234567'", "08:09:10.123456"),
    (TIME, "timestamp_ntz'1970-01-01 08:09:10.5'", "08:09:10.500000"),
    (TIME, "timestamp'1970-01-01 08:09:10'", "08:09:10.000000"),
    (TIME, "time'08:09:10.25'", "08:09:10.250000"),
    (TIME, "cast(null as string)", None),
    (OFFSET, "'2026-01-01 01:00:00.5 +02:00'", dt.datetime(2025, 12, 31, 23, 0, 0, 500000)),
    (OFFSET, "timestamp'2026-01-01 01:00:00'", dt.datetime(2026, 1, 1, 1)),
    (OFFSET, "cast(null as string)", None),
])
def test_times_convert_from_each_input_type(spark, types, literal, expected):
    assert conform_types(spark.range(1).select(F.expr(literal).alias("v")), types).first()["v"] == expected


@pytest.mark.parametrize("types", [TIME, OFFSET])
def test_text_that_is_no_time_fails_and_names_the_column(spark, types):
    with pytest.raises(Exception, match="column 'v' cannot be converted: noon"):
        conform_types(spark.createDataFrame([("noon",)], "v string"), types).collect()


def test_direct_reads_may_return_narrower_and_timestamp_types(spark):
    catalog = sc.catalog(spark)
    catalog.columns = catalog.columns.withColumn(
        "system_type_id", F.when(F.col("name") == "Id", 52).otherwise(F.col("system_type_id")))
    for found, expected in (("smallint", "smallint"), ("int", "int"), ("string", "int")):
        assert expected_source_types(catalog, "dbo", "test_table", {"Id": found})[0] == ("Id", expected)


def test_validation_passes_accepted_changes_on(spark, tmp_path, monkeypatch):
    log = sc.change_log(spark).withColumnRenamed("Id", "parcel_id")
    given = SimpleNamespace(parcel_log=log, commit_times=sc.commits(spark).where(F.col("lsn") != F.lit(bytes(sc.pos(4)))))
    monkeypatch.setattr(change_queries, "tables", lambda spark, base_dir: given)
    monkeypatch.setattr(change_queries, "new_work_dir", lambda spark, label: str(tmp_path))
    assert {r["reason"] for r in change_queries.validate_change_log(spark, "").collect()} == {"unknown_commit"}
    accepted = store.read_current(spark, str(tmp_path / "parcel_log"))
    assert sorted(accepted.collect()) == sorted(log.where(F.col("lsn") != F.lit(bytes(sc.pos(4)))).collect())
