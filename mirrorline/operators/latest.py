"""Top-1 per key: the last change of each key.

Both reductions are ``row_number() == 1`` over a per-key window. Catalyst
turns this into a ``WindowGroupLimit`` on both sides of the shuffle, so every
map task keeps only its last change per key before anything is exchanged: a
hot key that holds a third of the log reaches the reducer as one row per map
task, never as one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import key_expressions


def top_per_key(df: DataFrame, keys: list[str], order: list[Column], collation: str = "binary") -> DataFrame:
    """The first row of each key under ``order``; the rank column is dropped.

    ``collation="case_insensitive"`` treats text keys that differ only in case
    or trailing blanks as one key.
    """
    if not keys:
        raise ValueError("keys must name at least one column")
    w = Window.partitionBy(*key_expressions(df, keys, collation)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_by_position(changes: DataFrame, keys: list[str], position: str = "lsn", seq: str = "seq",
                       extra_order: list[Column] | None = None, collation: str = "binary") -> DataFrame:
    """The change with the greatest (position, seq) per key, deletes included.

    Positions compare as unsigned bytes. ``extra_order`` breaks remaining ties.
    Exact repeated rows need no dedupe first: any copy is the same row.
    """
    order = [F.col(position).desc_nulls_last(), F.col(seq).desc_nulls_last()] + list(extra_order or [])
    return top_per_key(changes, keys, order, collation)


def latest_by_commit_time(pending: DataFrame, keys: list[str], tie_break: list[str] | tuple[str, ...] = ("lsn", "seq"),
                          time_col: str = "change_datetime") -> DataFrame:
    """The newest staged row per key by commit time; ``tie_break`` columns
    (greatest wins) order rows with equal times; a NULL time ranks lowest.

    For change tables that carry no position; prefer ``latest_by_position``
    when they do, since commit clocks can tie or step back.
    """
    order = [F.col(time_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]
    return top_per_key(pending, keys, order)


def first_by_position(changes: DataFrame, keys: list[str], position: str = "lsn", seq: str = "seq") -> DataFrame:
    """The change with the smallest (position, seq) per key."""
    return top_per_key(changes, keys, [F.col(position).asc_nulls_last(), F.col(seq).asc_nulls_last()])
