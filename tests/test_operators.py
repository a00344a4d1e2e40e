"""Operators on small tables built here, including deliberately bad rows."""

import datetime as dt


from mirrorline.operators import control as ctl
from mirrorline.operators import monitoring
from mirrorline.operators.history import replay
from mirrorline.operators.quality import validate_change_log
from mirrorline.sources import store

from . import scenario as sc

T0 = dt.datetime(2026, 1, 1)


def test_run_events_start_and_finish_in_one_pass(spark):
    control = spark.createDataFrame([
        ("db", "a", bytearray(sc.pos(1)), "d.a", 1, T0, T0),      # idle: claimed by 'start'
        ("DB ", "dbo.A", bytearray(sc.pos(1)), "d.a", 0, T0, T0),  # inactive copy: untouched
        ("db", "b", bytearray(sc.pos(1)), "d.b", 1, T0, None),     # open: closed by 'finish'
        ("db", "c", bytearray(sc.pos(1)), "d.c", 1, T0, T0),       # both: claimed, then closed
        (None, "a", None, "d.a", 1, None, None),                  # NULL part: matches no key
    ], ctl.CONTROL_SCHEMA)
    at = dt.datetime(2026, 4, 1)
    runs = spark.createDataFrame([
        ("db", "a", "d.a", "start", at, None), ("db", "b", "d.b", "finish", at, bytearray(sc.pos(9))),
        ("db", "c", "d.c", "start", at, None), ("db", "c", "d.c", "finish", at, bytearray(sc.pos(9))),
        (None, "a", "d.a", "start", at, None),
    ], ctl.RUNS_SCHEMA)
    out = {(r["database_name"], r["table_name"]): r for r in ctl.record_syncs(control, runs).collect()}
    assert out[("db", "a")]["last_sync_start"] == at and out[("db", "a")]["last_sync_end"] is None
    assert out[("DB ", "dbo.A")]["last_sync_start"] == T0
    assert out[("db", "b")]["last_sync_end"] == at and bytes(out[("db", "b")]["last_lsn_synced"]) == bytes(sc.pos(9))
    assert out[("db", "c")]["last_sync_start"] == out[("db", "c")]["last_sync_end"] == at
    assert bytes(out[("db", "c")]["last_lsn_synced"]) == bytes(sc.pos(9))
    assert out[(None, "a")]["last_sync_start"] is None


def test_validation_quarantines_bad_rows_and_passes_the_rest(spark):
    # Made-up change rows, deliberately broken for the test.
    rows = [
        (bytearray(sc.pos(1)), bytearray(sc.pos(1)), 2, 1, "ok"),
        (bytearray(b"\x01\x02"), bytearray(sc.pos(1)), 2, 2, "short position"),
        (bytearray(sc.pos(2)), bytearray(sc.pos(1)), 7, 3, "bad op"),
        (bytearray(sc.pos(2)), bytearray(sc.pos(2)), 4, None, "no key"),
        (bytearray(sc.pos(3)), bytearray(sc.pos(1)), 3, 4, "orphan before-image"),
        (bytearray(sc.pos(8)), bytearray(sc.pos(1)), 4, 5, "no commit time"),
        (bytearray(sc.pos(1)), bytearray(sc.pos(1)), 2, 1, "ok"),
    ]
    log = spark.createDataFrame(rows, "lsn binary, seq binary, op int, k int, v string")
    commits = spark.createDataFrame([(bytearray(sc.pos(i)), T0) for i in (1, 2, 3)],
                                    "lsn binary, change_datetime timestamp_ntz")
    accepted, quarantined = validate_change_log(log, commits, ["k"])
    reasons = sorted(((r["k"], r["reason"]) for r in quarantined.collect()),
                     key=lambda t: (t[0] is None, t[0] or 0, t[1]))
    assert reasons == [(2, "bad_position"), (2, "unknown_commit"), (3, "bad_operation"), (4, "orphan_before_image"),
                       (5, "unknown_commit"), (None, "null_key")]
    assert sorted(r["v"] for r in accepted.collect()) == ["ok", "ok"]


def test_backlog_counts_changes_and_keys_after_each_checkpoint(spark):
    log = sc.change_log(spark).withColumnRenamed("Id", "k")
    control = spark.createDataFrame(
        [("db", "t", bytearray(sc.pos(i)), "d.t", 1, T0, T0) for i in range(0, 6)]
        + [("db", "t", bytearray(sc.pos(2)), "d.t2", 1, T0, T0)],
        ctl.CONTROL_SCHEMA)
    found = monitoring.sync_backlog(control, {"dbo.t": (log, ["k"])}).collect()
    assert len(found) == 7
    waiting = {bytes(r["last_lsn_synced"]): (r["pending_changes"], r["pending_keys"]) for r in found}
    # Keys 7 and 1 change once, at 1 and 2; key 2 changes at 3 and 4.
    expected = {0: (4, 3), 1: (3, 2), 2: (2, 1), 3: (1, 1), 4: (0, 0), 5: (0, 0)}
    assert waiting == {bytes(sc.pos(i)): n for i, n in expected.items()}


def test_registering_twice_adds_nothing(spark):
    control = spark.createDataFrame([
        ("depot", "dbo.A", None, "w.r.a", 0, None, None),   # inactive, still counts as registered
        ("DEPOT", "b", None, "w.r.b", 1, None, None),      # another database spelling: does not count
    ], ctl.CONTROL_SCHEMA)
    candidates = spark.createDataFrame([("A",), ("b",), ("C",)], "table_name string")
    first = ctl.register_tables(spark, control, candidates, "depot", "w.r.")
    assert sorted((r["table_name"], r["destination"], r["active"]) for r in first.collect()) == [
        ("C", "w.r.c", 1), ("b", "w.r.b", 1)]
    again = ctl.register_tables(spark, control.unionByName(first), candidates, "depot", "w.r.")
    assert again.count() == 0


def test_reconcile_reports_missing_extra_and_changed_rows(spark):
    from mirrorline.operators.history import reconcile

    expected = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, None, None), (4, "d", 4)],
                                     "k int, v string, w int")
    actual = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, None, None), (5, "e", 5)],
                                   "k int, v string, w int")
    got = sorted((r["k"], r["difference"]) for r in reconcile(expected, actual, ["k"]).collect())
    assert got == [(2, "changed"), (4, "missing"), (5, "extra")]


def test_case_insensitive_keys_match_like_the_source(spark):
    from mirrorline.operators.latest import latest_by_position
    from mirrorline.operators.merge import merge_changes

    target = spark.createDataFrame([("ABC", 1), ("xyz", 2)], "code string, n int")
    log = spark.createDataFrame([
        (sc.pos(1), sc.pos(1), 4, "abc ", 10), (sc.pos(2), sc.pos(1), 4, "Abc", 11),
        (sc.pos(3), sc.pos(1), 1, "XYZ", 2), (sc.pos(4), sc.pos(1), 2, "new", 5),
    ], "lsn binary, seq binary, op int, code string, n int")
    latest = latest_by_position(log, ["code"], collation="case_insensitive")
    assert latest.count() == 3
    merged = merge_changes(target, latest.select("code", "n", "op"), ["code"], collation="case_insensitive")
    assert sorted(merged.collect()) == [("Abc", 11), ("new", 5)]
    binary = merge_changes(target, latest_by_position(log, ["code"]).select("code", "n", "op"), ["code"])
    assert sorted(binary.collect()) == [("ABC", 1), ("Abc", 11), ("abc ", 10), ("new", 5), ("xyz", 2)]
