"""Comparing a stated set of query vectors with all vectors, block by block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4096  # candidates that are scored at once
QUERY_BLOCK = 512
SLICES = 8  # tasks that share the candidates of one block of queries


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, **more: Column) -> DataFrame:
    """``id`` and ``v`` (doubles) of the vectors that can be compared, and the columns ``more``.

    Left out are null ids, null and empty vectors, those holding a null or
    non-finite component, and those whose length is not the most frequent one
    (the longer of two equally frequent).
    """
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"), v.alias("v"),
                        *[value.alias(name) for name, value in more.items()]).where(
        F.col(id_col).isNotNull() & (F.size(v) > 0) & finite)
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("v") == (common["n"] if common else 0))


def packed(rows: DataFrame, *keys: str) -> DataFrame:
    """One row for each value of ``keys`` with the members' ``ids``, rising, and their vectors end to end."""
    members = F.array_sort(F.collect_list(F.struct("id", "v")))
    return rows.groupBy(*keys).agg(members.alias("m")).select(*keys, F.col("m.id").alias("ids"),
                                                             F.flatten("m.v").alias("vectors"))


def dealt(count: int, size: int, key: str = "id") -> Column:
    """Number of a random block, so that ``count`` rows make blocks of about ``size``."""
    return F.pmod(F.xxhash64(key), F.lit(max(1, -(-count // size)))).cast("int")


def matrix(values, ids) -> np.ndarray:
    return np.asarray(values).reshape(len(ids), -1)


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Each row's ``k``-th highest score, or the lowest there is if there are fewer."""
    k = min(k, scores.shape[1])
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def first_k(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best of each row number: high scores first, then small ids."""
    order = np.lexsort((ids, -scores, rows))
    ranked = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
