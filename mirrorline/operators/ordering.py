"""Global order without a single-task window.

A window with no partition (or one partition key that holds most rows) runs
in one task. ``number_in_order`` instead range-partitions the rows, numbers
them inside each partition, and adds each partition's offset from a table of
per-partition counts (one row per partition, so its size is bounded by the
partition count). The ranged data is checkpointed first, so that a row's
partition is fixed for both passes and lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def number_in_order(df: DataFrame, order: list[Column], name: str = "row_no",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` over the whole frame (ties in an
    arbitrary but fixed order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_mid", "_offset")
    )


def running_totals(df: DataFrame, order: list[Column], columns: list[str], partitions: int | None = None) -> DataFrame:
    """Replace each of ``columns`` by its running total in ``order``, which must be unique."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        "_part", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy("_part").orderBy(*order)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumns({c: F.sum(c).over(within) + F.col(f"_{c}") for c in columns})
            .drop("_part", *[f"_{c}" for c in columns]))


def in_ranges(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """The rows dealt into ranges of the ``order`` columns (ascending, NULL first), numbered by ``_part``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def with_nearest(ranged: DataFrame, order: list[str], values: dict[str, Column], following: bool = False) -> DataFrame:
    """Add each of ``values`` as the nearest earlier row has it, or the nearest
    later one if ``following``. Rows where the value is NULL are passed over.

    ``ranged`` comes from :func:`in_ranges` with the same ``order``, which must
    be unique. Each range is searched by a window of its own; what the ranges
    before it leave is one row per range.
    """
    ends = F.min_by if following else F.max_by
    place = F.struct(*order)
    last = ranged.groupBy("_part").agg(*[ends(v, F.when(v.isNotNull(), place)).alias(f"_{n}") for n, v in values.items()])
    parts = Window.orderBy(F.desc("_part") if following else F.asc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("_part", *[F.last(f"_{n}", ignorenulls=True).over(parts).alias(f"_{n}") for n in values])
    rows = [F.col(c).desc_nulls_last() if following else F.col(c).asc_nulls_first() for c in order]
    within = Window.partitionBy("_part").orderBy(*rows).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(carried), "_part")
            .withColumns({n: F.coalesce(F.last(v, ignorenulls=True).over(within), F.col(f"_{n}"))
                          for n, v in values.items()})
            .drop(*[f"_{n}" for n in values]))


def with_previous(numbered: DataFrame, columns: list[str], row_no: str = "row_no",
                  prefix: str = "previous_") -> DataFrame:
    """Add the previous row's ``columns`` (by ``row_no``) as ``previous_<c>``;
    NULL for the first row. An equi-join on the row number, so no single task
    sees every row."""
    prev = numbered.select(
        (F.col(row_no) + F.lit(1)).alias(row_no), *[F.col(c).alias(prefix + c) for c in columns]
    )
    return numbered.join(prev, row_no, "left")
