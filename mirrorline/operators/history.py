"""Reconstructing and auditing a table's history from its change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, TimestampNTZType, TimestampType

from ..functions.names import cols
from ..functions.positions import in_range, to_hex_text
from ..sources.scans import CHANGE_OPS, OP_AFTER_IMAGE, OP_BEFORE_IMAGE, OP_DELETE, OP_INSERT
from .envelope import attach_commit_time
from .latest import first_by_position, latest_by_position
from .merge import merge_changes
from .ordering import number_in_order, with_previous


def change_rows(log: DataFrame, op: str = "op") -> DataFrame:
    """Applicable changes: deletes, inserts and update after-images."""
    return log.where(F.col(op).isin(*CHANGE_OPS))


def replay(snapshot: DataFrame, log: DataFrame, keys: list[str], lower: bytes | None = None,
           upper: bytes | None = None, include_lower: bool = False) -> DataFrame:
    """The snapshot after applying the last change per key in the range.

    Deletes of absent keys do nothing; the image replaces every column.
    """
    changes = change_rows(log).where(in_range("lsn", lower, upper, include_lower))
    latest = latest_by_position(changes, keys)
    return merge_changes(snapshot, latest.select(*cols(snapshot.columns), "op"), keys)


def replica_as_of_time(snapshot: DataFrame, log: DataFrame, commits: DataFrame, keys: list[str],
                       as_of) -> DataFrame:
    """The replica as of a wall-clock time: changes whose commit time is at
    or before ``as_of`` (those without a commit time are left out), the last
    one per key by position."""
    committed = commits.where(F.col("change_datetime") <= F.lit(as_of).cast("timestamp_ntz")).select("lsn")
    changes = change_rows(log).join(committed, "lsn", "left_semi")
    latest = latest_by_position(changes, keys)
    return merge_changes(snapshot, latest.select(*cols(snapshot.columns), "op"), keys)


def net_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Net effect per key of a range of changes.

    With F the first change's operation and L the last's: no row when F is an
    insert and L a delete (the row came and went); otherwise ``net_op`` is 2
    when F is an insert, 1 when L is a delete, else 4. The last change's row
    image and position come along. Both ends are top-1 reductions, so a hot
    key never forms one group.
    """
    last = latest_by_position(changes, keys)
    first = first_by_position(changes.select(*cols(keys), "lsn", "seq", "op"), keys).select(
        *cols(keys), F.col("op").alias("_first_op")
    )
    joined = last.join(first, keys)
    net = (
        F.when(F.col("_first_op") == OP_INSERT, F.lit(OP_INSERT))
        .when(F.col("op") == OP_DELETE, F.lit(OP_DELETE))
        .otherwise(F.lit(4))
    )
    return (
        joined.where(~((F.col("_first_op") == OP_INSERT) & (F.col("op") == OP_DELETE)))
        .withColumn("net_op", net.cast("int"))
        .drop("_first_op")
    )


def key_change_history(log: DataFrame, commits: DataFrame, key_col: str, key_value,
                       columns: list[str] = ("status", "updated_at"), tracked: str = "status") -> DataFrame:
    """Every distinct change of one key in position order with its commit time.

    ``version_no`` numbers the changes 1, 2, ... by (lsn, seq); ``previous_<tracked>``
    is the tracked column of the version before. Numbering is distributed
    (see ``ordering``), since one hot key can hold a large share of the log.
    """
    cols = list(columns)
    changes = (
        change_rows(log).where(F.col(key_col) == F.lit(key_value))
        .select(key_col, "lsn", "seq", "op", *cols).distinct()
    )
    numbered = number_in_order(changes, [F.col("lsn").asc(), F.col("seq").asc()], name="version_no")
    with_prev = with_previous(numbered, [tracked], row_no="version_no")
    timed = attach_commit_time(with_prev, commits)
    return timed.withColumn("version_no", F.col("version_no").cast("int"))


def version_history(snapshot: DataFrame, log: DataFrame, commits: DataFrame | None, keys: list[str]) -> DataFrame:
    """Every version of every row, with the positions and times between which it held.

    A snapshot row holds from NULL until its key's first change; the image of an
    insert or update holds from its position (``from_lsn``) until the key's next
    change (``to_lsn``), which is NULL for the current version. A delete ends a
    version without beginning one. Of a key's changes at one position only the
    last counts. ``valid_from`` and ``valid_to`` are the commit times, NULL where
    the map lacks the position or there is no map; they never decide the order.

    Only keys, positions and times are put in order, in ranges, so a key that
    holds much of the log is spread over tasks; the row images join afterwards.
    """
    if commits is None:
        commits = log.sparkSession.createDataFrame([], "lsn binary, change_datetime timestamp_ntz")
    changes = change_rows(log)
    positions = attach_commit_time(changes.select(*cols(keys), "lsn").distinct(), commits)
    newest_first = number_in_order(positions, [*[F.col(k).asc() for k in keys], F.col("lsn").desc()])
    ended = with_previous(newest_first, [*keys, "lsn", "change_datetime"])
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & (F.col(k) == F.col(f"previous_{k}"))
    spans = ended.select(*cols(keys), "lsn", F.when(same_key, F.col("previous_lsn")).alias("to_lsn"),
                         F.col("change_datetime").alias("valid_from"),
                         F.when(same_key, F.col("previous_change_datetime")).alias("valid_to"))
    bounds = ["from_lsn", "to_lsn", "valid_from", "valid_to"]
    changed = (latest_by_position(changes, [*keys, "lsn"]).where(F.col("op") != OP_DELETE)
               .join(spans, [*keys, "lsn"]).withColumnRenamed("lsn", "from_lsn")
               .select(*cols(snapshot.columns), *bounds))
    first = newest_first.groupBy(*keys).agg(F.min(F.struct("lsn", "change_datetime")).alias("_first"))
    original = snapshot.join(first, keys, "left").select(
        *cols(snapshot.columns), F.lit(None).cast("binary").alias("from_lsn"), F.col("_first.lsn").alias("to_lsn"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.col("_first.change_datetime").alias("valid_to"))
    return original.unionByName(changed)


def _value_text(c: Column, kind: DataType) -> Column:
    """A value as text that keeps every digit: microseconds, decimals to their scale, bytes as '0x' hex."""
    if isinstance(kind, BinaryType):
        return to_hex_text(c)
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def field_changes(log: DataFrame, columns: list[str], id_columns: list[str]) -> DataFrame:
    """One row per column that an update changed: ``column_name``, ``old_value`` and ``new_value`` as text.

    An update's before-image and after-image have one (``lsn``, ``seq``); one
    without the other gives nothing, and copies of a row count once. Values
    compare exactly, and NULL equals only NULL. ``id_columns`` are the after-image's.
    """
    image = F.struct(*cols(dict.fromkeys([*id_columns, *columns])))
    sides = {"old": OP_BEFORE_IMAGE, "new": OP_AFTER_IMAGE}
    pairs = log.where(F.col("op").isin(*sides.values())).groupBy("lsn", "seq").agg(
        *[F.first(F.when(F.col("op") == op, image), ignorenulls=True).alias(side) for side, op in sides.items()])
    changed = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.struct(
        F.lit(c).alias("column_name"), _value_text(F.col("old")[c], log.schema[c].dataType).alias("old_value"),
        _value_text(F.col("new")[c], log.schema[c].dataType).alias("new_value"))) for c in columns]
    return (pairs.where("old IS NOT NULL AND new IS NOT NULL")
            .select("lsn", "seq", *[F.col("new")[c].alias(c) for c in id_columns], F.explode(F.array_compact(F.array(*changed))).alias("c"))
            .select("lsn", "seq", *cols(id_columns), "c.*"))


def corrections(expected: DataFrame, actual: DataFrame, keys: list[str], op: str = "cdc_operation") -> DataFrame:
    """The changes that turn ``actual`` into ``expected``: deletes of rows that only
    it has, inserts of those it lacks, and updates of those where any column differs."""
    names = expected.columns
    joined = expected.select(*cols(keys), F.struct(*cols(names)).alias("_expected")).join(
        actual.select(*cols(keys), F.struct(*cols(names)).alias("_actual")), keys, "full_outer")
    kind = (F.when(F.col("_expected").isNull(), OP_DELETE).when(F.col("_actual").isNull(), OP_INSERT)
            .when(~F.col("_expected").eqNullSafe(F.col("_actual")), OP_AFTER_IMAGE))
    return joined.select(kind.cast("bigint").alias(op), F.coalesce("_expected", "_actual").alias("_row")).where(
        F.col(op).isNotNull()).select(op, "_row.*")


def reconcile(expected: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose rows differ between two versions of a table.

    ``difference`` is 'missing' (only in ``expected``), 'extra' (only in
    ``actual``) or 'changed' (in both, some column differs, NULLs compared as
    values). ``changed_columns`` names those columns, joined by commas, for
    'changed' rows. A full outer join on the key: both sides are shuffled once.
    """
    values = [c for c in expected.columns if c not in keys]
    left = expected.select(*cols(keys), F.struct(*cols(values)).alias("_expected"), F.lit(True).alias("_in_e"))
    right = actual.select(*cols(keys), F.struct(*cols(values)).alias("_actual"), F.lit(True).alias("_in_a"))
    joined = left.join(right, keys, "full_outer")
    difference = (
        F.when(F.col("_in_a").isNull(), F.lit("missing"))
        .when(F.col("_in_e").isNull(), F.lit("extra"))
        .when(~F.col("_expected").eqNullSafe(F.col("_actual")), F.lit("changed"))
    )
    changed = F.concat_ws(",", *[F.when(~F.col("_expected")[c].eqNullSafe(F.col("_actual")[c]), F.lit(c)) for c in values])
    return joined.select(
        *cols(keys), difference.alias("difference"),
        F.when(difference == "changed", changed).alias("changed_columns"),
    ).where(F.col("difference").isNotNull())
