"""Checks on change-log rows before they are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import col, cols, quoted

POSITION_BYTES = 10
VALID_OPS = (1, 2, 3, 4)


def dedupe_change_log(log: DataFrame) -> DataFrame:
    """Each distinct row once: drops copies written by an at-least-once export.

    A hash aggregation with map-side combine, so repeats are removed before
    the shuffle.
    """
    return log.distinct()


def validate_change_log(log: DataFrame, commits: DataFrame, keys: list[str],
                        position_bytes: int = POSITION_BYTES) -> tuple[DataFrame, DataFrame]:
    """Split change rows into (accepted, quarantined).

    Reasons: 'bad_position' (lsn or seq NULL or not ``position_bytes`` long),
    'bad_operation' (op NULL or not 1-4), 'null_key', 'orphan_before_image'
    (an op 3 row without its op 4 row at the same lsn, seq and key) and
    'unknown_commit' (no commit time for the lsn). Quarantined rows have the
    columns lsn, seq, op, the keys and reason, one row per distinct row and
    reason. Accepted rows pass unchanged.

    One pass: rows are grouped by (lsn, seq, key) with the set of their
    operations, which both removes repeats and shows whether a before-image
    has its after-image; commit positions are joined once.
    """
    ident = ["lsn", "seq", "op", *keys]
    group = ["lsn", "seq", *keys]
    grouped = log.groupBy(*cols(group)).agg(F.collect_set(F.struct(F.col("op").alias("op"))).alias("_ops"))
    rows = grouped.select(
        *cols(group), F.explode("_ops").alias("_o"),
        F.exists("_ops", lambda o: o["op"] == 4).alias("_has_after"),
    ).select(*cols(group), F.col("_o.op").alias("op"), "_has_after")
    known = commits.select(F.col("lsn").alias("_clsn")).distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, rows["lsn"] == known["_clsn"], "left")

    bad_pos = (
        F.col("lsn").isNull() | F.col("seq").isNull()
        | (F.length("lsn") != position_bytes) | (F.length("seq") != position_bytes)
    )
    bad_op = F.col("op").isNull() | ~F.col("op").isin(*VALID_OPS)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | col(k).isNull()
    orphan = (F.col("op") == 3) & ~F.col("_has_after")
    unknown = F.col("lsn").isNotNull() & F.col("_known").isNull()
    checks = [(bad_pos, "bad_position"), (bad_op, "bad_operation"), (null_key, "null_key"),
              (orphan, "orphan_before_image"), (unknown, "unknown_commit")]
    reasons = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for c, name in checks]),
                       lambda r: r.isNotNull())
    quarantined = rows.select(*cols(ident), F.explode(reasons).alias("reason"))
    offending = quarantined.select(*cols(ident)).distinct()
    accepted = _anti_null_safe(log, offending, ident)
    return accepted, quarantined


def _anti_null_safe(left: DataFrame, right: DataFrame, names: list[str]) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal on ``names``, NULLs equal."""
    r = right.select(*[col(c).alias(f"_r{i}") for i, c in enumerate(names)])
    cond = None
    for i, c in enumerate(names):
        e = left[quoted(c)].eqNullSafe(r[f"_r{i}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left_anti")
