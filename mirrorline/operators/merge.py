"""Merging a reduced change set into a replica.

The merge is an anti-join and a union: replica rows whose key changed are
dropped, and the surviving upserts are added whole (so an update to NULL is
kept, which ``coalesce(new, old)`` would lose). Rows whose key did not change
pass through without being shuffled when the changed keys are broadcast.

Preconditions: keys are non-NULL and unique on both sides; ``changes`` holds
one row per key (use ``latest_by_position`` first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import cols, key_expressions
from ..sources.scans import OP_DELETE

UNMATCHED_DELETE_MODES = ("ignore", "insert")


def _keys_of(df: DataFrame, keys: list[str], broadcast: bool | None) -> DataFrame:
    k = df.select(*cols(keys))
    return F.broadcast(k) if broadcast else k


def _check(keys: list[str]) -> None:
    if not keys:
        raise ValueError("a merge needs a primary key; tables without one cannot be merged")


def merge_deletes(target: DataFrame, changes: DataFrame, keys: list[str], op: str = "op",
                  broadcast: bool | None = None) -> DataFrame:
    """Replica rows removed by the changes: key present, last change a delete."""
    _check(keys)
    deletes = changes.where(F.col(op) == OP_DELETE)
    return target.join(_keys_of(deletes, keys, broadcast), keys, "left_semi").select(*cols(target.columns))


def merge_updates(target: DataFrame, changes: DataFrame, keys: list[str], op: str = "op",
                  broadcast: bool | None = None) -> DataFrame:
    """Replacement rows: key present in the replica, last change an upsert."""
    _check(keys)
    upserts = changes.where(F.col(op) != OP_DELETE)
    return upserts.join(_keys_of(target, keys, False), keys, "left_semi").select(*cols(changes.columns))


def merge_inserts(target: DataFrame, changes: DataFrame, keys: list[str], op: str = "op",
                  unmatched_delete: str = "ignore") -> DataFrame:
    """Rows to add: key absent from the replica, last change an upsert.

    With ``unmatched_delete="insert"`` a delete of an absent key is inserted
    too (compatibility with merges that do not check the operation).
    """
    _check(keys)
    rows = changes if unmatched_delete == "insert" else changes.where(F.col(op) != OP_DELETE)
    return rows.join(target.select(*cols(keys)), keys, "left_anti").select(*cols(changes.columns))


def merge_changes(target: DataFrame, changes: DataFrame, keys: list[str], op: str = "op",
                  unmatched_delete: str = "ignore", broadcast: bool | None = None,
                  collation: str = "binary") -> DataFrame:
    """The replica after applying ``changes``: deletes remove, upserts replace
    every column or insert; keys without changes keep their row.

    ``unmatched_delete="ignore"`` (default) makes a delete of an absent key a
    no-op, which keeps the merge idempotent; ``"insert"`` inserts the deleted
    row, for compatibility with merges that do not check the operation. ``broadcast=True`` sends the
    changed keys to every task so the replica is never shuffled; use it when
    the change set's size is known to be small. ``None`` leaves the choice to
    adaptive execution, which measures the change set at run time.
    ``collation="case_insensitive"`` matches text keys that differ only in
    case or trailing blanks (reduce the changes with the same collation).
    """
    _check(keys)
    if unmatched_delete not in UNMATCHED_DELETE_MODES:
        raise ValueError(f"unmatched_delete must be one of {UNMATCHED_DELETE_MODES}")
    if collation != "binary":
        return _merge_collated(target, changes, keys, op, unmatched_delete, broadcast, collation)
    names = target.columns
    kept = target.join(_keys_of(changes, keys, broadcast), keys, "left_anti").select(*cols(names))
    upserts = changes.where(F.col(op) != OP_DELETE).select(*cols(names))
    out = kept.unionByName(upserts)
    if unmatched_delete == "insert":
        revived = (
            changes.where(F.col(op) == OP_DELETE)
            .join(target.select(*cols(keys)), keys, "left_anti")
            .select(*cols(names))
        )
        out = out.unionByName(revived)
    return out


def _merge_collated(target: DataFrame, changes: DataFrame, keys: list[str], op: str, unmatched_delete: str,
                    broadcast: bool | None, collation: str) -> DataFrame:
    """``merge_changes`` with keys compared under ``collation``: the matching
    key values are computed once on each side and joined on."""
    names = target.columns
    match = [f"_match{i}" for i in range(len(keys))]
    t = target.select("*", *[e.alias(m) for e, m in zip(key_expressions(target, keys, collation), match)])
    c = changes.select("*", *[e.alias(m) for e, m in zip(key_expressions(changes, keys, collation), match)])
    kept = t.join(_keys_of(c, match, broadcast), match, "left_anti").select(*cols(names))
    out = kept.unionByName(c.where(F.col(op) != OP_DELETE).select(*cols(names)))
    if unmatched_delete == "insert":
        revived = c.where(F.col(op) == OP_DELETE).join(t.select(*match), match, "left_anti").select(*cols(names))
        out = out.unionByName(revived)
    return out
