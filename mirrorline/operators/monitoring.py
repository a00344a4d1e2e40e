"""Monitoring the replication: backlog, lag, load and staging history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import cols
from ..functions.positions import position_literal
from ..functions.timestamps import seconds_between, truncate_ntz
from .control import normalized_key, rows_with_logs
from .history import change_rows
from .ordering import number_in_order, running_totals, with_previous


def high_water_marks(logs: dict[str, DataFrame], position: str = "lsn") -> DataFrame:
    """(table_name, max_lsn): the highest position of each named log."""
    parts = [log.agg(F.max(position).alias("max_lsn")).select(F.lit(name).alias("table_name"), "max_lsn")
             for name, log in logs.items()]
    return reduce(DataFrame.unionByName, parts)


def _distinct_changes(log: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct applicable changes, narrowed to position, operation and key."""
    return change_rows(log).select("lsn", "seq", "op", *keys).distinct()


def sync_backlog(control: DataFrame, logs: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per active control row with a checkpoint and a logged table: the number
    of distinct changes after the checkpoint and of distinct keys among them.

    ``logs`` maps a normalized table name ('dbo.parcels') to (log, keys). Only
    the log's tail above the lowest checkpoint is read (the bound reaches the
    scan). Changes are counted per position, and keys at their highest one.
    Running totals from the newest position back give, at each checkpoint,
    what lies after it, so the work does not depend on how many there are.
    """
    rows = rows_with_logs(control, {t: t for t in logs})
    lowest = {r[0]: bytes(r[1]) for r in rows.groupBy("log").agg(F.min("last_lsn_synced")).collect()}
    spark = control.sparkSession
    parts = []
    for table, (log, keys) in logs.items():
        if table not in lowest:
            continue
        tail = _distinct_changes(log.where(F.col("lsn") > position_literal(lowest[table])), keys)
        newest = tail.groupBy(*cols(keys)).agg(F.max("lsn").alias("at"))
        zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
        marks = rows.where(F.col("log") == table).select(F.col("last_lsn_synced").alias("at")).distinct()
        counted = (
            tail.select(F.col("lsn").alias("at"), one.alias("changes"), zero.alias("keys"), F.lit(False).alias("mark"))
            .unionByName(newest.select("at", zero.alias("changes"), one.alias("keys"), F.lit(False).alias("mark")))
            .unionByName(marks.select("at", zero.alias("changes"), zero.alias("keys"), F.lit(True).alias("mark")))
            .groupBy("at").agg(F.sum("changes").alias("changes"), F.sum("keys").alias("keys"), F.max("mark").alias("mark"))
            .select("at", "mark", "changes", "keys", F.col("changes").alias("own_changes"), F.col("keys").alias("own_keys"))
        )
        totals = running_totals(counted, [F.col("at").desc()], ["changes", "keys"])
        parts.append(totals.where("mark").select(
            F.lit(table).alias("log"), F.col("at").alias("_ckpt"),
            (F.col("changes") - F.col("own_changes")).alias("pending_changes"),
            (F.col("keys") - F.col("own_keys")).alias("pending_keys")))
    if not parts:
        parts = [spark.createDataFrame([], "log string, _ckpt binary, pending_changes bigint, pending_keys bigint")]
    metrics = reduce(DataFrame.unionByName, parts)
    return (
        rows.join(metrics, (rows["log"] == metrics["log"]) & (rows["last_lsn_synced"] == metrics["_ckpt"]), "left")
        .select(
            "database_name", "table_name", "destination", "last_lsn_synced",
            F.coalesce(F.col("pending_changes"), F.lit(0)).cast("bigint").alias("pending_changes"),
            F.coalesce(F.col("pending_keys"), F.lit(0)).cast("bigint").alias("pending_keys"),
        )
    )


def sync_run_history(versions: DataFrame, logs: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Every recorded run of each replication, from the writes to its control row.

    ``versions`` has the control table's columns and ``version``, the order of
    the writes. Rows of a replication that share a start are one run, which ends
    with the first of them that has an end. ``changes_merged`` counts the
    distinct changes between the checkpoints before and after a run, by running
    totals over the log's positions. ``continuity`` says how the run's first
    checkpoint follows on the last one that an earlier run reached: 'adjoins',
    'gap' or 'overlap'. Rows with a NULL part in their key are left out.
    """
    keys = ["database_name", "table_name", "destination"]
    writes = (
        versions.select("version", *[k.alias(name) for k, name in zip(normalized_key(), keys, strict=True)],
                        "last_lsn_synced", "last_sync_start", "last_sync_end")
        .dropna(subset=keys).distinct()
        .withColumn("before", F.lag("last_lsn_synced").over(Window.partitionBy(*keys).orderBy("version")))
    )
    ended = F.when(F.col("last_sync_end").isNotNull(), F.col("version"))
    runs = (
        writes.where(F.col("last_sync_start").isNotNull())
        .groupBy(*keys, F.col("last_sync_start").alias("run_start")).agg(
            F.min(F.struct("version", "before")).alias("first"),
            F.min(F.when(ended.isNotNull(), F.struct("version", "last_sync_end", "last_lsn_synced"))).alias("end"))
        .select(*keys, "run_start", F.col("end.last_sync_end").alias("run_end"),
                F.col("first.before").alias("checkpoint_before"),
                F.col("end.last_lsn_synced").alias("checkpoint_after"), F.col("first.version").alias("first_version"))
    )
    earlier = Window.partitionBy(*keys).orderBy("first_version").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.last("checkpoint_after", ignorenulls=True).over(earlier)
    runs = runs.withColumn("reached", reached).withColumn("continuity", (
        F.when(F.col("checkpoint_before") > F.col("reached"), "gap")
        .when(F.col("checkpoint_before") < F.col("reached"), "overlap")
        .when(F.col("checkpoint_before") == F.col("reached"), "adjoins")))

    parts = []
    for table, (log, log_keys) in logs.items():
        of_table = runs.where(F.col("table_name") == table)
        marks = of_table.select(F.explode(F.array("checkpoint_before", "checkpoint_after")).alias("at")).dropna()
        counted = (
            _distinct_changes(log, log_keys).groupBy(F.col("lsn").alias("at"))
            .agg(F.count("*").alias("changes")).withColumn("mark", F.lit(False))
            .unionByName(marks.select("at", F.lit(0).cast("bigint").alias("changes"), F.lit(True).alias("mark")))
            .groupBy("at").agg(F.sum("changes").alias("changes"), F.max("mark").alias("mark"))
        )
        parts.append(running_totals(counted, [F.col("at").asc()], ["changes"]).where("mark")
                     .select(F.lit(table).alias("table_name"), "at", "changes"))
    totals = reduce(DataFrame.unionByName, parts)
    for side in ("before", "after"):
        at = totals.select("table_name", F.col("at").alias(f"checkpoint_{side}"), F.col("changes").alias(side))
        runs = runs.join(at, ["table_name", f"checkpoint_{side}"], "left")
    merged = F.when(F.col("before").isNotNull() & F.col("after").isNotNull(),
                    F.greatest(F.col("after") - F.col("before"), F.lit(0)))
    return runs.select(*keys, "run_start", "run_end", "checkpoint_before", "checkpoint_after",
                       merged.cast("bigint").alias("changes_merged"), "continuity")


def replication_lag(control: DataFrame, logs: dict[str, DataFrame], commits: DataFrame) -> DataFrame:
    """Per active control row with a checkpoint and a logged table: the commit
    time of its checkpoint, the latest commit time among its log's positions,
    and the difference in seconds (negative only if the clock stepped back)."""
    labels = {t: t for t in logs}
    rows = rows_with_logs(control, labels)
    heads = reduce(DataFrame.unionByName, [
        commits.join(log.select("lsn").distinct(), "lsn", "left_semi")
        .agg(F.max("change_datetime").alias("head_time")).select(F.lit(t).alias("log"), "head_time")
        for t, log in logs.items()
    ])
    ckpt_time = commits.select(F.col("lsn").alias("_ck"), F.col("change_datetime").alias("checkpoint_time"))
    out = (
        rows.join(ckpt_time, rows["last_lsn_synced"] == ckpt_time["_ck"], "left")
        .join(F.broadcast(heads), "log", "left")
    )
    return out.select(
        "database_name", "table_name", "destination", "checkpoint_time", "head_time",
        seconds_between("checkpoint_time", "head_time").alias("lag_seconds"),
    )


def change_counts_by_hour(log: DataFrame, commits: DataFrame, key: str = "parcel_id") -> DataFrame:
    """Distinct changes per commit hour and operation, with distinct keys
    touched; changes without a commit time form the NULL hour."""
    changes = _distinct_changes(log, [key])
    timed = changes.join(commits.select("lsn", "change_datetime"), "lsn", "left")
    return timed.groupBy(truncate_ntz("hour", "change_datetime").alias("commit_hour"), "op").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct(key).alias("distinct_parcels")
    )


def top_changed_keys(log: DataFrame, key: str = "parcel_id", n: int = 20) -> DataFrame:
    """The ``n`` keys with the most distinct changes; ties by key ascending.

    Counting is a hash aggregation with map-side combine; the top ``n`` is a
    distributed take-ordered, never a global sort.
    """
    counts = _distinct_changes(log, [key]).groupBy(key).agg(F.count(F.lit(1)).alias("changes"))
    order = [F.col("changes").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("top_rank"), key, "changes")


def commit_clock_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose time is earlier than the commit just before them in
    position order, with the step back in whole milliseconds."""
    numbered = number_in_order(commits.select("lsn", "change_datetime"), [F.col("lsn").asc()])
    paired = with_previous(numbered, ["lsn", "change_datetime"])
    step = F.floor(F.timestamp_diff("MICROSECOND", F.col("change_datetime"), F.col("previous_change_datetime")) / 1000)
    return paired.where(F.col("change_datetime") < F.col("previous_change_datetime")).select(
        "lsn", "change_datetime", "previous_lsn",
        F.col("previous_change_datetime").alias("previous_datetime"),
        step.cast("bigint").alias("step_back_ms"),
    )


def staging_run_summary(staged: DataFrame, key: str = "parcel_id") -> DataFrame:
    """Per merge stamp (NULL: still pending): rows, distinct keys, position
    range and commit-time range."""
    return staged.groupBy("normalized_time").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.countDistinct(key).alias("distinct_keys"),
        F.min("lsn").alias("min_lsn"),
        F.max("lsn").alias("max_lsn"),
        F.min("change_datetime").alias("first_change"),
        F.max("change_datetime").alias("last_change"),
    )


def approx_changed_keys_by_day(log: DataFrame, commits: DataFrame, key: str = "parcel_id",
                               rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys changed per commit day (HyperLogLog++, relative
    standard deviation ``rsd``); changes without a commit time are left out."""
    changes = change_rows(log).select("lsn", key)
    timed = changes.join(commits.select("lsn", "change_datetime"), "lsn")
    return timed.groupBy(F.to_date("change_datetime").alias("commit_day")).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_keys")
    )


def apply_latency_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per merge day: stamped rows, and approximate median and 95th percentile
    of the wait between commit and merge, in seconds."""
    rows = staged.distinct().where(F.col("normalized_time").isNotNull() & F.col("change_datetime").isNotNull())
    lat = rows.select(
        F.to_date("normalized_time").alias("applied_day"),
        seconds_between("change_datetime", "normalized_time").alias("latency"),
    )
    q = F.percentile_approx("latency", [0.5, 0.95], accuracy)
    return lat.groupBy("applied_day").agg(F.count(F.lit(1)).alias("applied_rows"), q.alias("_q")).select(
        "applied_day", "applied_rows",
        F.col("_q")[0].cast("double").alias("p50_seconds"), F.col("_q")[1].cast("double").alias("p95_seconds"),
    )


def stale_pending_changes(staged: DataFrame, keys: list[str], older_than_hours: float = 24.0) -> DataFrame:
    """Pending staged rows committed more than ``older_than_hours`` before the
    newest merge stamp: later merges ran without them, so they wait for a
    merge that will not come unless someone looks.

    The newest stamp is one value, read first; the rows are then a filter.
    """
    stamp = staged.agg(F.max("normalized_time")).collect()[0][0]
    if stamp is None:
        return staged.where(F.lit(False)).select(
            *cols(keys), "cdc_operation", "lsn", "seq", "change_datetime", F.lit(None).cast("double").alias("waiting_hours"))
    waiting = seconds_between("change_datetime", F.lit(stamp).cast("timestamp_ntz")) / F.lit(3600.0)
    return (
        staged.where(F.col("normalized_time").isNull())
        .select(*cols(keys), "cdc_operation", "lsn", "seq", "change_datetime", waiting.alias("waiting_hours"))
        .where(F.col("waiting_hours") > older_than_hours)
    )


def late_change_rows(log: DataFrame, keys: list[str], block_rows: int = 1_000_000) -> DataFrame:
    """Log rows that arrive after a row with a higher position.

    ``log`` must be read straight from its files: file order is (file path,
    row index within the file), taken from the reader's ``_metadata``. Each
    row gets the highest position of all rows before it in file order
    (``max_lsn_before``); the row is late when its own position is lower.
    The running maximum is computed per block of ``block_rows`` consecutive
    rows plus a prefix maximum over the blocks, so no window holds more than
    one block.
    """
    rows = log.select(
        "lsn", "seq", "op", *cols(keys),
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("row_index"),
    )
    numbered = number_in_order(rows, [F.col("_file").asc(), F.col("row_index").asc()])
    blocked = numbered.withColumn("_block", F.floor((F.col("row_no") - 1) / F.lit(block_rows)))
    before_block = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_max = (
        blocked.groupBy("_block").agg(F.max("lsn").alias("_bmax"))
        .select("_block", F.max("_bmax").over(before_block).alias("_prefix"))
    )
    in_block = Window.partitionBy("_block").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    with_max = blocked.withColumn("_inner", F.max("lsn").over(in_block)).join(block_max, "_block")
    before = F.greatest(F.col("_prefix"), F.col("_inner"))
    return (
        with_max.withColumn("max_lsn_before", before)
        .where(F.col("lsn") < F.col("max_lsn_before"))
        .select("lsn", "seq", "op", *cols(keys), "row_index", "max_lsn_before")
    )


def checkpoint_retention(control: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Per active control row with a checkpoint and a logged table: the oldest
    position its log still holds, and whether the checkpoint is within it.

    A checkpoint below the oldest retained position means changes were purged
    before they were read; that replication needs a full refresh.
    """
    rows = rows_with_logs(control, {t: t for t in logs})
    oldest = reduce(DataFrame.unionByName, [
        log.agg(F.min("lsn").alias("oldest_lsn")).select(F.lit(t).alias("log"), "oldest_lsn")
        for t, log in logs.items()
    ])
    return rows.join(F.broadcast(oldest), "log", "left").select(
        "database_name", "table_name", "destination", "last_lsn_synced", "oldest_lsn",
        (F.col("last_lsn_synced") >= F.col("oldest_lsn")).alias("within_retention"),
    )


def transaction_sizes(log: DataFrame, commits: DataFrame, keys: list[str]) -> DataFrame:
    """Per transaction (log position): its distinct changes, the distinct keys
    they touch, and its commit time (NULL when the map lacks it). Large
    transactions arrive as one unit and size micro-batches and merges."""
    per_lsn = _distinct_changes(log, keys).groupBy("lsn").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct(*cols(keys)).alias("distinct_keys")
    )
    return per_lsn.join(commits.select("lsn", "change_datetime"), "lsn", "left").select(
        "lsn", "change_datetime", "changes", "distinct_keys"
    )
