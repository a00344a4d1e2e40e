"""Versioned tables: whole replacement, appends, and failed writes."""

import pytest
from pyspark.sql import functions as F

from mirrorline.sources import store


def test_replace_is_whole_and_a_failed_write_keeps_the_previous_version(spark, tmp_path):
    path = str(tmp_path / "replica")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert sorted(store.replace_table(first, path).collect()) == sorted(first.collect())
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    assert store.replace_table(second, path).collect() == second.collect()

    failing = second.withColumn("v", F.when(F.col("k") == 3, F.raise_error(F.lit("boom"))).cast("string"))
    with pytest.raises(Exception):
        store.replace_table(failing, path)
    assert store.read_current(spark, path).collect() == second.collect()

    third = spark.createDataFrame([(4, "d")], "k int, v string")
    assert store.replace_table(third, path).collect() == third.collect()


def test_append_keeps_earlier_rows_and_repeats(spark, tmp_path):
    path = str(tmp_path / "staging")
    batch = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    store.append_changes(batch, path)
    out = store.append_changes(spark.createDataFrame([(2, "b")], "k int, v string"), path)
    assert sorted(out.collect()) == [(1, "a"), (1, "a"), (2, "b")]


def test_reading_a_missing_table_needs_a_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.read_current(spark, str(tmp_path / "none"))
    assert store.read_current(spark, str(tmp_path / "none"), spark.createDataFrame([], "k int").schema).count() == 0


def test_earlier_versions_stay_readable(spark, tmp_path):
    path = str(tmp_path / "control")
    for i in range(3):
        store.replace_table(spark.createDataFrame([(i,)], "v int"), path)
    assert store.committed_versions(spark, path) == [1, 2, 3]
    assert [store.read_version(spark, path, n).first()[0] for n in (1, 2, 3)] == [0, 1, 2]
    with pytest.raises(FileNotFoundError):
        store.read_version(spark, path, 4)
