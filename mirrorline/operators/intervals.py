"""Operators over the intervals in which rows held.

A key's states follow one another in its change log, so an interval ends where
the next state begins. All orders are found by ranges of (key, position), which
spread a key with very many changes over tasks, and intervals are matched by
the numbers of the states they overlap, never by comparing all of a key's
intervals with each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import cols
from ..functions.timestamps import seconds_between
from ..sources.scans import OP_DELETE
from .envelope import attach_commit_time
from .history import change_rows, version_history
from .latest import latest_by_position
from .ordering import in_ranges, running_totals, with_nearest


def _same_key(keys: list[str], other: str) -> Column:
    """Whether the struct ``other`` has this row's keys; false where it is NULL."""
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(other)[k]) for k in keys])
    return F.col(other).isNotNull() & same


def row_states(snapshot: DataFrame, log: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """Every state of every key: the keys, ``lsn``, ``present`` and ``values``.

    The snapshot's rows hold from the start (``lsn`` is NULL). Of a key's changes
    at one position only the last counts; a delete is a state that is not present.
    """
    named = [v.alias(name) for name, v in values.items()]
    changes = change_rows(log).select(*cols(keys), "lsn", "seq", "op", *named)
    changed = latest_by_position(changes, [*keys, "lsn"]).select(
        *cols(keys), "lsn", (F.col("op") != OP_DELETE).alias("present"), *values)
    return changed.unionByName(snapshot.select(
        *cols(keys), F.lit(None).cast("binary").alias("lsn"), F.lit(True).alias("present"), *named))


def value_stays(snapshot: DataFrame, log: DataFrame, commits: DataFrame, keys: list[str], value: Column,
                name: str) -> DataFrame:
    """How long each row kept one ``value``: the longest runs of its versions with equal values.

    A stay lasts from ``from_lsn`` (NULL: from the snapshot) to ``to_lsn``, where
    the value changes or the row is deleted (NULL: it lasts). ``entered_at`` and
    ``left_at`` are the commit times of the two, NULL where unknown, and
    ``stay_seconds`` is their difference. Positions alone decide the order.
    """
    states = row_states(snapshot, log, keys, {name: value})
    changed = attach_commit_time(states.where(F.col("lsn").isNotNull()), commits)
    original = states.where(F.col("lsn").isNull()).withColumn("change_datetime", F.lit(None).cast("timestamp_ntz"))
    order = [*keys, "lsn"]
    ranged = in_ranges(changed.unionByName(original), order)
    before = with_nearest(ranged, order, {"before": F.struct(*cols(keys), "present", name)})
    goes_on = _same_key(keys, "before") & F.col("before.present") & F.col("before")[name].eqNullSafe(F.col(name))
    turns = before.withColumn("turn", ~F.col("present") | ~goes_on)
    spans = with_nearest(turns, order, {"next": F.when(F.col("turn"), F.struct(*order, "change_datetime"))}, following=True)
    ends = _same_key(keys, "next")
    return spans.where(F.col("present") & F.col("turn")).select(
        *cols(keys), name, F.col("lsn").alias("from_lsn"), F.when(ends, F.col("next.lsn")).alias("to_lsn"),
        F.col("change_datetime").alias("entered_at"), F.when(ends, F.col("next.change_datetime")).alias("left_at"),
    ).withColumn("stay_seconds", seconds_between("entered_at", "left_at"))


def join_histories(versions: DataFrame, version_keys: list[str], states: DataFrame, keys: list[str]) -> DataFrame:
    """Each version with the states that its ``keys`` had while it held.

    ``versions`` hold from ``from_lsn`` to ``to_lsn`` (NULL: open) and are told
    apart by ``version_keys`` and ``from_lsn``; ``states`` come from
    :func:`row_states`. The result has one row for each stretch in which both
    stay as they are, and one for each stretch without a present state, whose
    values are NULL. Its ``from_lsn`` and ``to_lsn`` bound the stretch.

    States are numbered in order. A version overlaps the states from the last one
    before it begins to the last one before it ends, and meets them by number, so
    the work follows the rows that come out.
    """
    values = [c for c in states.columns if c not in (*keys, "lsn", "present")]
    order = [*keys, "lsn"]
    # A key without a row at the start is absent from then on; absences in a row are one.
    started = states.where(F.col("lsn").isNull())
    absent = versions.select(*cols(keys)).distinct().join(started, keys, "left_anti").select(
        *cols(keys), *[F.lit(None).cast(states.schema[c].dataType).alias(c) for c in ("lsn", *values)],
        F.lit(False).alias("present"))
    before = with_nearest(in_ranges(states.unionByName(absent), order), order, {"before": F.struct(*cols(keys), "present")})
    distinct = before.where(F.col("present") | ~_same_key(keys, "before") | F.col("before.present"))

    # An end comes before the states at its position, and a beginning after them.
    own = [c for c in version_keys if c not in keys]
    payload = F.struct(*cols([c for c in versions.columns if c not in (*version_keys, "from_lsn")]))
    begin = F.struct(F.lit(False).alias("open"), F.col("from_lsn").alias("at"), F.lit(1).alias("kind"))
    end = F.struct(F.col("to_lsn").isNull().alias("open"), F.col("to_lsn").alias("at"), F.lit(-1).alias("kind"))
    bounds = versions.withColumn("version", payload).withColumn("bound", F.explode(F.array(begin, end))).select(
        *cols(version_keys), "from_lsn", "version", "bound.*", F.lit(0).cast("long").alias("number"))
    state = F.struct(*[F.when(F.col("present"), F.col(c)).alias(c) for c in values])
    marks = distinct.select(*cols(keys), F.lit(False).alias("open"), F.col("lsn").alias("at"), F.lit(0).alias("kind"),
                            F.lit(1).cast("long").alias("number"), state.alias("state"))
    order = [F.col(c) for c in (*keys, "open", "at", "kind", *own, "from_lsn")]
    numbered = running_totals(marks.unionByName(bounds, allowMissingColumns=True), order, ["number"])

    spans = numbered.where("kind <> 0").groupBy(*cols(version_keys), "from_lsn").agg(
        F.min("number").alias("first"), F.max("number").alias("last"),
        F.first("version", ignorenulls=True).alias("version"))
    met = numbered.where("kind = 0").select("number", F.col("at").alias("begins"), "state")
    ends = met.select((F.col("number") - 1).alias("number"), F.col("begins").alias("ends"))
    joined = (spans.withColumn("number", F.explode(F.sequence("first", "last"))).join(met, "number")
              .join(ends, "number", "left"))
    return joined.select(
        *cols(version_keys),
        F.when(F.col("number") == F.col("first"), F.col("from_lsn")).otherwise(F.col("begins")).alias("from_lsn"),
        F.when(F.col("number") == F.col("last"), F.col("version.to_lsn")).otherwise(F.col("ends")).alias("to_lsn"),
        *[F.col("version")[c].alias(c) for c in versions.columns if c not in (*version_keys, "from_lsn", "to_lsn")],
        *[F.col("state")[c].alias(c) for c in values])


def peak_load(visits: DataFrame, place: str, visitor: str, arrived: str, departed: str) -> DataFrame:
    """The most visitors at each place at once: ``peak``, ``peak_from`` and ``peak_until``.

    A visit lasts from ``arrived`` to before ``departed`` (NULL: without end), and
    one that ends before it begins counts for nothing. Visits of one visitor that
    overlap count once. ``peak_from`` is the first moment with the greatest
    number, and ``peak_until`` the next one with fewer, NULL if there is none.

    Arrivals add one to a running total and departures take one away. Visits
    without end leave after all moments, so that each place's total ends at zero
    and one running total serves all places.
    """
    stays = visits.where(F.col(departed).isNull() | (F.col(departed) > F.col(arrived)))

    def turns(df: DataFrame, by: list[str], delta: str) -> DataFrame:
        """Changes of the total at each moment, with ``total`` after it."""
        summed = df.groupBy(*by, "open", "at").agg(F.sum(delta).alias("delta")).where("delta <> 0")
        order = [F.col(c) for c in (*by, "open", "at")]
        return running_totals(summed.withColumn("total", F.col("delta")), order, ["total"])

    arrivals = stays.select(place, visitor, F.lit(False).alias("open"), F.col(arrived).alias("at"), F.lit(1).alias("delta"))
    departures = stays.select(place, visitor, F.col(departed).isNull().alias("open"), F.col(departed).alias("at"),
                              F.lit(-1).alias("delta"))
    present = turns(arrivals.unionByName(departures), [place, visitor], "delta").withColumn(
        "change", (F.col("total") > 0).cast("int") - (F.col("total") > F.col("delta")).cast("int"))
    load = turns(present.where("change <> 0"), [place], "change")
    order = [place, "open", "at"]
    until = with_nearest(in_ranges(load, order), order, {"next": F.struct(F.col("at").alias("until"))}, following=True)
    peak = F.min_by(F.struct("total", "at", "next.until"), F.struct(-F.col("total"), F.col("at")))
    return until.where(~F.col("open")).groupBy(place).agg(peak.alias("p")).select(
        place, F.col("p.total").alias("peak"), F.col("p.at").alias("peak_from"), F.col("p.until").alias("peak_until"))


def joined_history(snapshot: DataFrame, log: DataFrame, keys: list[str], parent: DataFrame, parent_log: DataFrame,
                   parent_keys: list[str], values: list[str]) -> DataFrame:
    """Every version of a table's rows with the ``values`` that its parent's row had at each time."""
    versions = version_history(snapshot, log, None, keys).drop("valid_from", "valid_to")
    states = row_states(parent, parent_log, parent_keys, {v: F.col(v) for v in values})
    return join_histories(versions, keys, states, parent_keys)
