"""Control-table and history operators against plain-Python versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mirrorline.operators.control import CONTROL_SCHEMA, classify_syncs
from mirrorline.operators.history import net_changes

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2026, 1, 1)

# Spellings of the same replication key, with case, blanks and schema variants.
names = st.sampled_from(["db", "DB", " db "])
tables = st.sampled_from(["t", "T ", "dbo.t", "x.t", "u"])
dests = st.sampled_from(["d.r", "D.R", "d.q", None])
rows_st = st.lists(
    st.tuples(names, tables, st.sampled_from([None, 1, 2]), dests, st.sampled_from([0, 1]),
              st.sampled_from([None, T0])),
    max_size=10,
)


def norm(db, table, dest):
    if db is None or table is None or dest is None:
        return None
    t = table.strip().lower()
    return db.strip().lower(), t if "." in t else "dbo." + t, dest.strip().lower()


def classify(rows, marks):
    groups = {}
    for db, table, ck, dest, active, end in rows:
        key = norm(db, table, dest)
        if key is not None:
            groups.setdefault(key, []).append((ck, active, end))
    out = {}
    for key, members in groups.items():
        act = [m for m in members if m[1] == 1]
        if not act:
            mode = "disabled"
        elif len(act) > 1:
            mode = "ambiguous"
        elif act[0][0] is None:
            mode = "full"
        elif act[0][2] is not None:
            mode = "incremental"
        else:
            mode = "busy"
        lower = act[0][0] if mode == "incremental" else None
        upper = marks.get(key[1]) if mode in ("full", "incremental") else None
        out[key] = (mode, lower, upper)
    return out


def pos(n):
    return None if n is None else bytearray(n.to_bytes(10, "big"))


@SETTINGS
@given(rows=rows_st)
def test_classify_matches_python(spark, rows):
    control = spark.createDataFrame([(db, t, pos(ck), d, a, None, e) for db, t, ck, d, a, e in rows], CONTROL_SCHEMA)
    marks = spark.createDataFrame([("dbo.t", pos(9))], "table_name string, max_lsn binary")
    got = {
        (r["database_name"], r["table_name"], r["destination"]): (
            r["mode"], None if r["lower_lsn"] is None else int.from_bytes(r["lower_lsn"], "big"),
            None if r["upper_lsn"] is None else int.from_bytes(r["upper_lsn"], "big"))
        for r in classify_syncs(control, marks).collect()
    }
    assert got == classify(rows, {"dbo.t": 9})


changes_st = st.lists(
    st.tuples(st.integers(1, 30), st.sampled_from([1, 2, 4]), st.integers(0, 4)),
    max_size=25, unique_by=lambda c: c[0],
)


def python_net(changes):
    by_key = {}
    for p, op, k in sorted(changes):
        by_key.setdefault(k, []).append((p, op))
    out = {}
    for k, seq in by_key.items():
        first, last = seq[0][1], seq[-1][1]
        if first == 2 and last == 1:
            continue
        out[k] = (2 if first == 2 else 1 if last == 1 else 4, seq[-1][0])
    return out


@SETTINGS
@given(changes=changes_st)
def test_net_changes_match_python(spark, changes):
    log = spark.createDataFrame([(pos(p), pos(1), op, k) for p, op, k in changes],
                                "lsn binary, seq binary, op int, k int")
    got = {r["k"]: (r["net_op"], int.from_bytes(r["lsn"], "big")) for r in net_changes(log, ["k"]).collect()}
    assert got == python_net(changes)
