"""Merge laws, checked against a plain-Python replay of the same changes."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mirrorline.operators.latest import latest_by_position
from mirrorline.operators.merge import merge_changes

SCHEMA = "k int, v string"
LOG_SCHEMA = "lsn binary, seq binary, op int, k int, v string"


def pos(n: int) -> bytearray:
    return bytearray(n.to_bytes(10, "big"))


# Positions straddle the 0x7F/0x80 byte boundary and 2**64, where signed
# comparison would go wrong.
POSITIONS = [0x7E, 0x7F, 0x80, 0x81, 0xFF, 0x100, 2**64 - 1, 2**64, 2**64 + 1, 2**72]

changes_st = st.lists(
    st.tuples(st.sampled_from(range(len(POSITIONS))), st.integers(0, 3), st.sampled_from([1, 2, 4]),
              st.integers(0, 5), st.one_of(st.none(), st.text("abc", max_size=3))),
    max_size=25,
    unique_by=lambda t: (t[0], t[1]),
)
base_st = st.dictionaries(st.integers(0, 5), st.one_of(st.none(), st.text("xyz", max_size=3)), max_size=6)


def replay(base: dict, changes: list) -> dict:
    out = dict(base)
    for p, s, op, k, v in sorted(changes, key=lambda c: (POSITIONS[c[0]], c[1])):
        if op == 1:
            out.pop(k, None)
        else:
            out[k] = v
    return out


def merged(spark, base: dict, changes: list, target=None):
    t = target if target is not None else spark.createDataFrame(sorted(base.items()), SCHEMA)
    log = spark.createDataFrame([(pos(POSITIONS[p]), pos(s), op, k, v) for p, s, op, k, v in changes], LOG_SCHEMA)
    latest = latest_by_position(log, ["k"])
    return merge_changes(t, latest.select("k", "v", "op"), ["k"])


def as_dict(df) -> dict:
    rows = df.collect()
    keys = [r["k"] for r in rows]
    assert len(keys) == len(set(keys)), "keys must stay unique"
    return {r["k"]: r["v"] for r in rows}


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(base=base_st, changes=changes_st)
def test_merge_equals_replay(spark, base, changes):
    assert as_dict(merged(spark, base, changes)) == replay(base, changes)


@SETTINGS
@given(base=base_st, changes=changes_st, cut=st.integers(0, len(POSITIONS)))
def test_consecutive_batches_equal_one_merge(spark, base, changes, cut):
    first = [c for c in changes if c[0] < cut]
    second = [c for c in changes if c[0] >= cut]
    after_first = merged(spark, base, first)
    assert as_dict(merged(spark, base, second, target=after_first)) == replay(base, changes)


@SETTINGS
@given(base=base_st, changes=changes_st)
def test_merging_twice_changes_nothing(spark, base, changes):
    once = merged(spark, base, changes)
    assert as_dict(merged(spark, base, changes, target=once)) == as_dict(once)


@SETTINGS
@given(base=base_st, changes=changes_st.flatmap(lambda c: st.permutations(c)))
def test_input_order_does_not_matter(spark, base, changes):
    assert as_dict(merged(spark, base, list(changes))) == replay(base, list(changes))
