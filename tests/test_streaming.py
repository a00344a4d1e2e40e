"""Streaming replication: late and repeated rows, and restarts after a crash."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mirrorline.operators.latest import latest_by_position
from mirrorline.operators.merge import merge_changes
from mirrorline.sources import store
from mirrorline.streaming import feeds
from mirrorline.streaming import replication as streams

SCHEMA = "k int, v string"
LOG_SCHEMA = "lsn binary, seq binary, op int, k int, v string"


def pos(n):
    return bytearray(n.to_bytes(10, "big"))


# Arrival order differs from position order: position 5 arrives first, a
# delete arrives before the older insert of the same key, and one row twice.
ARRIVALS = [
    [(pos(5), pos(1), 4, 1, "late-but-newest")],
    [(pos(2), pos(1), 2, 9, "new"), (pos(3), pos(1), 1, 2, None), (pos(1), pos(1), 4, 1, "old")],
    [(pos(1), pos(1), 2, 2, "resurrect?"), (pos(4), pos(1), 4, 3, None), (pos(4), pos(1), 3, 3, "before")],
    [(pos(2), pos(1), 2, 9, "new"), (pos(6), pos(1), 4, 4, "after")],
]
BASE = [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def _write_arrivals(spark, folder):
    for rows in ARRIVALS:
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _expected(spark, lower=None):
    rows = [r for batch in ARRIVALS for r in batch if lower is None or bytes(r[0]) > bytes(lower)]
    log = spark.createDataFrame(rows, LOG_SCHEMA).where(F.col("op") != 3)
    return sorted(merge_changes(spark.createDataFrame(BASE, SCHEMA), latest_by_position(log, ["k"]).select(
        "k", "v", "op"), ["k"]).collect())


def _stream(spark, folder):
    return spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_equals_one_merge_whatever_the_arrival_order(spark, tmp_path):
    _write_arrivals(spark, str(tmp_path / "log"))
    streams.init_tracked_table(spark.createDataFrame(BASE, SCHEMA), str(tmp_path / "replica"))
    streams.stream_sync(_stream(spark, str(tmp_path / "log")), str(tmp_path / "replica"), ["k"],
                        str(tmp_path / "ckpt")).awaitTermination()
    assert sorted(streams.read_tracked(spark, str(tmp_path / "replica")).collect()) == _expected(spark)


def test_changes_at_or_below_the_checkpoint_are_skipped(spark, tmp_path):
    _write_arrivals(spark, str(tmp_path / "log"))
    streams.init_tracked_table(spark.createDataFrame(BASE, SCHEMA), str(tmp_path / "replica"))
    streams.stream_sync(_stream(spark, str(tmp_path / "log")), str(tmp_path / "replica"), ["k"],
                        str(tmp_path / "ckpt"), lower=bytes(pos(3))).awaitTermination()
    got = sorted(streams.read_tracked(spark, str(tmp_path / "replica")).collect())
    assert got == _expected(spark, lower=pos(3))


def test_restart_after_a_crash_between_write_and_commit(spark, tmp_path):
    _write_arrivals(spark, str(tmp_path / "log"))
    replica, ckpt = str(tmp_path / "replica"), str(tmp_path / "ckpt")
    streams.init_tracked_table(spark.createDataFrame(BASE, SCHEMA), replica)
    for crash_at in (0, 2):
        def crash(batch_id, crash_at=crash_at):
            if batch_id == crash_at:
                raise RuntimeError("stopped after the replica write")
        q = streams.start_tracked_stream(_stream(spark, str(tmp_path / "log")), replica, ["k"], ckpt,
                                         after_write=crash)
        try:
            q.awaitTermination()
        except Exception:
            pass
    streams.stream_sync(_stream(spark, str(tmp_path / "log")), replica, ["k"], ckpt).awaitTermination()
    assert sorted(streams.read_tracked(spark, replica).collect()) == _expected(spark)
    assert store.current_version(spark, replica) >= len(ARRIVALS)


def test_high_water_mark_stream(spark, tmp_path):
    _write_arrivals(spark, str(tmp_path / "log"))
    streams.stream_high_water_mark({"t": _stream(spark, str(tmp_path / "log"))}, str(tmp_path / "marks"),
                                   str(tmp_path / "ckpt")).awaitTermination()
    assert [(r[0], bytes(r[1])) for r in store.read_current(spark, str(tmp_path / "marks")).collect()] == [
        ("t", bytes(pos(6)))]


STAGED_TYPES = {"k": 56, "v": 167}


def _pending(table):
    return sorted((r["k"], r["v"]) for r in table.pending().collect())


COMMITS = "lsn binary, change_datetime timestamp_ntz"


@pytest.mark.parametrize("files", [1, 3])
def test_distinct_changes_survive_a_crash(spark, tmp_path, monkeypatch, files):
    _write_arrivals(spark, str(tmp_path / "log"))
    changes = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files).parquet(str(tmp_path / "log"))
    feed, folders = str(tmp_path / "feed"), feeds.store.committed_folders
    calls = []

    def stop_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return folders(*args)

    monkeypatch.setattr(feeds.store, "committed_folders", stop_once)
    with pytest.raises(Exception, match="stopped"):
        feeds.stream_distinct_changes(changes, feed, str(tmp_path / "ckpt")).awaitTermination()
    feeds.stream_distinct_changes(changes, feed, str(tmp_path / "ckpt")).awaitTermination()
    got = [tuple(r) for r in feeds.read_feed(spark, feed, changes.schema).collect()]
    assert sorted(got, key=str) == sorted({(bytes(r[0]), bytes(r[1]), *r[2:]): r for b in ARRIVALS for r in b}.values(), key=str)


def test_commit_times_before_with_and_after_their_changes(spark, tmp_path):
    log, commits, feed = (str(tmp_path / name) for name in ("log", "commits", "feed"))
    times = {i: datetime(2026, 1, i) for i in range(1, 6)}
    steps = [([], [3, 5]), ([0, 1], [2]), ([2, 3], []), ([], [1, 4, 3])]  # position 6 never gets a time
    for batches, arriving in steps:
        for i in batches:
            spark.createDataFrame(ARRIVALS[i], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        spark.createDataFrame([(pos(i), times[i]) for i in arriving], COMMITS).coalesce(1).write.mode("append").parquet(commits)
        spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        changes = spark.readStream.schema(LOG_SCHEMA).parquet(log)
        feeds.stream_commit_times(changes, spark.readStream.schema(COMMITS).parquet(commits), feed, ["k"],
                                  str(tmp_path / "ckpt")).awaitTermination()
    got = [(bytes(r["lsn"]), bytes(r["seq"]), r["op"], r["k"], r["change_datetime"])
           for r in feeds.read_timed_changes(spark, feed, changes, ["k"]).collect()]
    expected = {(bytes(r[0]), bytes(r[1]), r[2], r[3], times.get(int.from_bytes(r[0], "big")))
                for b in ARRIVALS for r in b if r[2] != 3}
    assert sorted(got, key=str) == sorted(expected, key=str)
