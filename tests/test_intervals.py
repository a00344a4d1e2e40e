"""Histories, stays, peaks, digests and maintained counts against plain Python versions, on small random logs."""

import random

import pytest
from pyspark.sql import functions as F

from mirrorline.operators import digests, history, intervals, ordering
from mirrorline.operators.envelope import estimated_commit_times
from mirrorline.operators.merge import merge_changes
from mirrorline.plans import maintained_counts as counts
from mirrorline.sources import store

ROW = "k int, v string"
STOP = "k int, n int, hub string"
LOG = "lsn binary, seq binary, op int, "


def pos(n):
    return bytearray(n.to_bytes(10, "big"))


def as_number(position):
    return None if position is None else int.from_bytes(position, "big")


def random_log(pick, size, keys, value):
    """Made-up changes: several of one key at one position, deletes of absent rows, repeated rows."""
    rows = [(pos(pick.randint(1, 40)), pos(i), pick.choice([1, 2, 4, 4, 3]), *keys(), value()) for i in range(size)]
    return rows + pick.sample(rows, 3)


def versions(snapshot, log, width):
    """(key, from, to, value) of each version, from the log alone; from and to are numbers, 0 and 99 at the open ends."""
    found = []
    for key in {r[:width] for r in snapshot} | {r[3:3 + width] for r in log}:
        states = {0: r[width:] for r in snapshot if r[:width] == key}
        for row in sorted((r for r in log if r[3:3 + width] == key and r[2] != 3), key=lambda r: (r[0], r[1])):
            states[as_number(row[0])] = None if row[2] == 1 else row[3 + width:]
        times = sorted(states)
        found += [(key, a, b, states[a]) for a, b in zip(times, [*times[1:], 99]) if states[a] is not None]
    return found


@pytest.fixture(scope="module", params=[1, 2])
def case(spark, request):
    pick = random.Random(request.param)
    parcels = [(k, pick.choice("ab ")) for k in range(4)]
    stops = [(k, n, f"h{n}") for k in range(6) for n in range(2)]
    parcel_log = random_log(pick, 60, lambda: (pick.randint(0, 7),), lambda: pick.choice(["a", "b", "A "]))
    stop_log = random_log(pick, 30, lambda: (pick.randint(0, 8), pick.randint(0, 2)), lambda: pick.choice("xyz"))
    frames = [spark.createDataFrame(rows, schema) for rows, schema in (
        (parcels, ROW), (parcel_log, LOG + ROW), (stops, STOP), (stop_log, LOG + STOP))]
    return (parcels, parcel_log, stops, stop_log), frames


def test_joined_history(case):
    (parcels, parcel_log, stops, stop_log), (p, pl, s, sl) = case
    rows = intervals.joined_history(s, sl, ["k", "n"], p, pl, ["k"], ["v"]).collect()
    got = [(r["k"], r["n"], as_number(r["from_lsn"]) or 0, 99 if r["to_lsn"] is None else as_number(r["to_lsn"]), r["hub"], r["v"])
           for r in rows]
    parcel_versions, expected = versions(parcels, parcel_log, 1), []
    for (k, n), a, b, (hub,) in versions(stops, stop_log, 2):
        held = [next(((f, v[0]) for key, f, t, v in parcel_versions if key == (k,) and f <= at < t), (None, None))
                for at in range(a, b)]
        turns = [i for i, state in enumerate(held) if i == 0 or state != held[i - 1]]
        expected += [(k, n, a + i, a + j, hub, held[i][1]) for i, j in zip(turns, [*turns[1:], b - a], strict=True)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_stays_merge_equal_values(spark, case):
    (parcels, parcel_log, _, _), (p, pl, _, _) = case
    commits = spark.createDataFrame([], "lsn binary, change_datetime timestamp_ntz")
    rows = intervals.value_stays(p, pl, commits, ["k"], F.upper(F.trim("v")), "v").collect()
    got = sorted((r["k"], as_number(r["from_lsn"]) or 0, 99 if r["to_lsn"] is None else as_number(r["to_lsn"]), r["v"]) for r in rows)
    expected = []
    for (k,), a, b, (v,) in sorted(versions(parcels, parcel_log, 1)):
        v = v.strip().upper()
        if expected and expected[-1][0] == k and expected[-1][2] == a and expected[-1][3] == v:
            expected[-1] = (k, expected[-1][1], b, v)
        else:
            expected.append((k, a, b, v))
    assert got == expected


def test_counts_follow_the_changes(spark, case, tmp_path, monkeypatch):
    (parcels, parcel_log, _, _), (p, pl, _, _) = case
    monkeypatch.setattr(counts, "WHOLE_EVERY", 3)
    path, groups = str(tmp_path), {"v": F.upper(F.trim("v"))}
    counts.create_counts(p, path, ["k"], groups)
    for low, high in ((0, 9), (9, 20), (5, 12), (20, 33), (33, 50), (0, 50)):  # ranges that overlap and repeat
        counts.update_counts(pl.where((F.col("lsn") > F.lit(pos(low))) & (F.col("lsn") <= F.lit(pos(high)))), path, ["k"], groups)
    expected = {}
    for _, _, b, (v,) in versions(parcels, parcel_log, 1):
        if b == 99:
            expected[v.strip().upper()] = expected.get(v.strip().upper(), 0) + 1
    assert {r["v"]: r["n"] for r in counts.read_counts(spark, path).collect()} == expected


def test_counts_catch_up_after_a_stop_between_the_writes(spark, tmp_path, monkeypatch):
    path, groups = str(tmp_path), {"v": F.col("v")}
    counts.create_counts(spark.createDataFrame([(1, "a"), (2, "a")], ROW), path, ["k"], groups)
    log = spark.createDataFrame([(pos(1), pos(1), 4, 1, "b")], LOG + ROW)
    bring_up, calls = counts._bring_up, []
    monkeypatch.setattr(counts, "_bring_up", lambda *a: calls.append(a) or (bring_up(*a) if len(calls) == 1 else None))
    counts.update_counts(log, path, ["k"], groups)
    monkeypatch.setattr(counts, "_bring_up", bring_up)
    counts.update_counts(log, path, ["k"], groups)
    assert {r["v"]: r["n"] for r in counts.read_counts(spark, path).collect()} == {"a": 1, "b": 1}


def test_peak_load(spark):
    pick = random.Random(3)
    rows = [(pick.choice("ab"), pick.randint(0, 9), a, pick.choice([None, a, a + pick.randint(-2, 9)]))
            for a in (pick.randint(0, 30) for _ in range(60))] + [("c", 1, 5, 5)]
    rows = [(*r[:3], r[3] if pick.random() < .9 or r[3] is not None else r[2] + 4) for r in rows]
    got = {r["hub"]: (r["peak"], r["peak_from"], r["peak_until"]) for r in intervals.peak_load(
        spark.createDataFrame(rows, "hub string, who int, a int, d int"), "hub", "who", "a", "d").collect()}
    expected = {}
    for hub in "ab":
        load = [len({w for h, w, a, d in rows if h == hub and a <= at and (d is None or at < d)}) for at in range(45)]
        first = load.index(max(load))
        expected[hub] = max(load), first, next((i for i in range(first, 45) if load[i] < max(load)), None)
    assert got == expected


def test_nearest_known_times_across_ranges(spark):
    commits = spark.createDataFrame([(pos(i), None) for i in range(10, 60, 7)], "lsn binary, change_datetime timestamp_ntz")
    log = spark.createDataFrame([(pos(i),) for i in (1, 10, 12, 13, 13, 30, 59, 70)], "lsn binary")
    got = {as_number(r["lsn"]): (as_number(r["previous_lsn"]), as_number(r["next_lsn"]))
           for r in estimated_commit_times([log, log], commits).collect()}
    assert got == {1: (None, 10), 12: (10, 17), 13: (10, 17), 30: (24, 31), 70: (59, None)}
    assert estimated_commit_times([log.limit(0)], commits.limit(0)).count() == 0


def test_digests_find_the_ranges_that_differ(spark):
    rows = [(k, None if k % 5 else "x", "y") for k in range(-300, 3000, 7)]
    changed = [r for r in rows if r[0] != 57] + [(5, "new", None)]
    changed[3] = (changed[3][0], "y", "x") if changed[3][1] else (changed[3][0], "y", None)
    a, b = (spark.createDataFrame(r, "k long, v string, w string") for r in (rows, changed[::-1]))
    got = {tuple(r) for r in digests.differing_ranges(digests.range_digests(a, "k"), digests.range_digests(b, "k")).collect()}
    expected = set()
    for width in digests.RANGE_WIDTHS:
        for start in {k // width * width for k in (57, 5, changed[3][0])}:
            expected.add((width, start, *[sum(start <= r[0] < start + width for r in side) for side in (rows, changed)]))
    assert got == expected
    assert digests.differing_ranges(digests.range_digests(a, "k"), digests.range_digests(a, "k")).count() == 0


def test_corrections_repair(spark):
    expected = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], ROW)
    written = spark.createDataFrame([(1, "a"), (2, ""), (4, "d")], ROW)
    wrong = history.corrections(expected, written, ["k"])
    assert sorted(tuple(r) for r in wrong.collect()) == [(1, 4, "d"), (2, 3, "c"), (4, 2, None)]
    repaired = merge_changes(written, wrong, ["k"], op="cdc_operation")
    assert history.corrections(expected, repaired, ["k"]).count() == 0


def test_running_searches_pass_over_empty_ranges(spark):
    rows = spark.createDataFrame([(i, i if i % 9 == 0 else None) for i in range(40)], "i int, v int")
    ranged = ordering.in_ranges(rows, ["i"], partitions=7)
    found = ordering.with_nearest(ordering.with_nearest(ranged, ["i"], {"a": F.col("v")}), ["i"], {"b": F.col("v")}, following=True)
    for r in found.collect():
        assert r["a"] == (None if r["i"] == 0 else (r["i"] - 1) // 9 * 9)
        assert r["b"] == (r["i"] // 9 * 9 + 9 if r["i"] < 36 else None)
