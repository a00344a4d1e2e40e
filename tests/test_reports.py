"""A refreshed report equals one built from nothing, and versions cover the replica at any position."""

from pyspark.sql import functions as F

from mirrorline.depot import main_checkpoint, tables
from mirrorline.depot.change_queries import compat_merge_differences
from mirrorline.depot.report_queries import parcel_report, refresh_report
from mirrorline.operators.history import replay, version_history
from mirrorline.sources import store

from . import scenario as sc
from .compare import rows_of


def test_refreshed_report_equals_a_rebuilt_one(spark, sf001, tmp_path):
    t = tables(spark, sf001)
    path = str(tmp_path / "report")
    rows = refresh_report(t, path, main_checkpoint(t))
    assert 0 < rows.count() < t.parcels.count()
    refreshed = store.read_current(spark, path)
    assert rows_of(refreshed.collect()) == rows_of(parcel_report(t).select(refreshed.columns).collect())
    assert refresh_report(t, path, bytes(b"\xff" * 10)).count() == 0
    assert store.read_current(spark, path).count() == refreshed.count()


def test_versions_give_the_replica_at_every_position(spark):
    source, log = sc.source(spark), sc.change_log(spark)
    versions = version_history(source, log, sc.commits(spark), ["Id"]).cache()
    for n in range(6):
        at = F.lit(sc.pos(n))
        held = versions.where((F.col("from_lsn").isNull() | (F.col("from_lsn") <= at))
                              & (F.col("to_lsn").isNull() | (F.col("to_lsn") > at)))
        expected = replay(source, log, ["Id"], upper=bytes(sc.pos(n)))
        assert sorted(held.select(source.columns).collect()) == sorted(expected.collect())
    versions.unpersist()


def test_change_logs_are_reduced_before_they_are_joined(spark, sf001):
    t = tables(spark, sf001)
    plan = parcel_report(t, only=t.parcel_log.select("parcel_id").distinct())._jdf.queryExecution().optimizedPlan()
    above: list[tuple[int, str]] = []  # the steps that the present line feeds, with their depths
    joins = 0
    for line in plan.toString().splitlines():
        step = line.lstrip(" :+-")
        depth = len(line) - len(step)
        above = [(d, s) for d, s in above if d < depth]
        if "LeftSemi" in step:
            joins += 1
            assert not any(s.startswith("Window") for _, s in above)
        above.append((depth, step))
    assert joins


def test_merge_comparison_reads_the_change_log_once(spark, sf001):
    found = compat_merge_differences(spark, sf001)
    assert found.count() and not [f for f in found.inputFiles() if "parcel_log" in f]
