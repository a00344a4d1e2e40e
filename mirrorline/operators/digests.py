"""Comparing two versions of a table by digests of key ranges.

Each side is digested on its own, near its data, and only the digests meet. A
digest is the exclusive-or of its rows' hashes, so the order of rows doesn't
matter and a wide range's digest follows from those of the ranges within it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import col

#: Widths of the key ranges; each is a multiple of the next.
RANGE_WIDTHS = (65536, 4096, 256, 16)
DIGEST_COLUMNS = ("digest_a", "digest_b")


def row_hashes(df: DataFrame, names: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of the columns, in which a NULL differs from every value."""
    values = [part for c in names for part in (col(c).isNull(), col(c))]
    return [F.xxhash64(F.lit(seed), *values) for seed in range(len(DIGEST_COLUMNS))]


def range_digests(df: DataFrame, key: str, widths: Sequence[int] = RANGE_WIDTHS) -> DataFrame:
    """``width``, ``range_start``, ``n_rows`` and a 128-bit digest of every key range that holds rows.

    A range of width w holds the integer keys from n * w to n * w + w - 1. Rows
    are read once, for the narrowest ranges, and combined before the shuffle.
    """
    def start(c: str, width: int) -> Column:
        return col(c) - F.pmod(col(c), F.lit(width).cast("long"))

    narrow = min(widths)
    hashes = [h.alias(name) for name, h in zip(DIGEST_COLUMNS, row_hashes(df, df.columns), strict=True)]
    combined = [F.bit_xor(name).alias(name) for name in DIGEST_COLUMNS]
    leaves = (df.select(col(key).cast("long").alias("_key"), *hashes)
              .select(start("_key", narrow).alias("range_start"), *DIGEST_COLUMNS)
              .groupBy("range_start").agg(F.count("*").alias("n_rows"), *combined))
    every = F.explode(F.array(*[F.struct(F.lit(w).cast("long").alias("width"), start("range_start", w).alias("range_start"))
                                for w in widths]))
    return leaves.select(every.alias("r"), "n_rows", *DIGEST_COLUMNS).groupBy("r.width", "r.range_start").agg(
        F.sum("n_rows").alias("n_rows"), *combined)


def differing_ranges(expected: DataFrame, written: DataFrame) -> DataFrame:
    """The ranges whose digests differ, with the rows that each side has in them."""
    by = ["width", "range_start"]
    sides = [side.withColumnsRenamed({c: f"{name}_{c}" for c in ("n_rows", *DIGEST_COLUMNS)})
             for name, side in (("expected", expected), ("written", written))]
    equal = reduce(Column.__and__, [F.col(f"expected_{c}").eqNullSafe(F.col(f"written_{c}"))
                                    for c in ("n_rows", *DIGEST_COLUMNS)])
    return sides[0].join(sides[1], by, "full_outer").where(~equal).select(
        *by, *[F.coalesce(f"{name}_n_rows", F.lit(0)).cast("long").alias(f"{name}_rows") for name in ("expected", "written")])
