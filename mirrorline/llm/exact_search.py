"""Exact top-k search by integer inner product, selected by histograms."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import written
from .vectors import BLOCK, QUERY_BLOCK, SLICES, dealt, first_k, highest, matrix, usable_vectors

BINS = 1 << 14
QUERY_GROUP = 1 << 15  # queries that meet a part of the table in one task
PART = 1 << 16
NOWHERE = np.iinfo(np.int64).min


def _scored(asked: pa.Table, rows: pa.Table, query_block: int, block: int
            ) -> Iterator[tuple[slice, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """For each block of the queries, the ids and scores of each block of rows; a query's own row scores lowest."""
    queries, ids = asked.column("query_id").to_numpy(), rows.column("id").to_numpy()
    a, b = (matrix(t.column("v").combine_chunks().flatten(), t) for t in (asked, rows))
    # Products of doubles are exact, and quick, while every sum stays below 2**53.
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2 ** 53:
        a, b = a.astype(np.int64), b.astype(np.int64)

    def against(own: slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(ids), block):
            part = slice(start, start + block)
            scores = (a[own] @ b[part].T).astype(np.int64)
            scores[queries[own, None] == ids[part]] = NOWHERE
            yield ids[part], scores

    for start in range(0, len(queries), query_block):
        own = slice(start, start + query_block)
        yield own, against(own)


def exact_top_k(table: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of each query's ``k`` best rows.

    Components are turned into floor(scale * x), and the score is the inner
    product of these integers. Everything is scored. Histograms of the scores,
    summed over the whole table and refined around each query's k-th value until
    a bin holds one score, give the value that a result must reach; only such
    rows leave their task. Ties go to the smaller id.

    A query finds all rows but those with its own id, and all of them if there
    are fewer than ``k``. Vectors that :func:`usable_vectors` leaves out take no
    part. Repeated rows are candidates of their own, but one query.
    """
    rows = usable_vectors(table, id_col, vector_col).select(
        "id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"))
    count, reach = rows.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()
    parts = max(SLICES, -(-count // PART))
    candidates = written(rows.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).cast("int")), "candidates")
    queries = written(candidates.join(table.where(is_query).select(F.col(id_col).cast("long").alias("id")).distinct(), "id",
                                      "left_semi").dropDuplicates(["id"]).select(F.col("id").alias("query_id"), "v"), "queries")
    asking = queries.count()
    groups = max(1, -(-asking // QUERY_GROUP))

    def every(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    # Each group of queries meets each part of the table in a task of its own. Both are
    # large, so few copies of the rows are sent: one for each QUERY_GROUP queries.
    met = candidates.select("id", "v", "part", every("group", groups)).groupBy("group", "part")

    def meet(state: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        asked = queries.join(state, "query_id").withColumn("group", dealt(asking, QUERY_GROUP, "query_id"))
        return asked.select("*", every("part", parts)).groupBy("group", "part").cogroup(met).applyInArrow(
            lambda a, b: task(a, b) if len(a) and len(b) else pa.table({c.split()[0]: pa.array([], pa.int64())
                                                                         for c in schema.split(", ")}), schema)

    limit = int(reach or 0) + 1  # no inner product exceeds the largest squared length
    span = 2 * limit + 1
    # low: where each query's bins begin; wanted: how many results lie in them.
    state = queries.select("query_id", F.lit(-limit).cast("long").alias("low"), F.lit(k).cast("long").alias("wanted"))
    while span > 1:
        width = -(-span // BINS)

        def count_bins(asked: pa.Table, rows: pa.Table, span: int = span, width: int = width) -> pa.Table:
            own, lows, wanted = (asked.column(c).to_numpy() for c in ("query_id", "low", "wanted"))
            most, found = int(wanted.max()), []
            for block, scored in _scored(asked, rows, QUERY_BLOCK, BLOCK):
                low, least, keys = lows[block, None], np.zeros(len(own[block]), np.int64), []
                for _, scores in scored:
                    inside = (scores >= low) & (scores < low + span)
                    bins = np.where(inside, (scores - low) // width, -1)
                    if bins.shape[1] >= most:  # a bin below the k-th value here can't hold the k-th of all
                        least = np.maximum(least, highest(bins, most))
                    at, which = np.nonzero(bins >= least[:, None])
                    keys.append(np.unique(at * BINS + bins[at, which], return_counts=True))
                key, n = (np.concatenate(x) for x in zip(*keys, strict=True))
                high = key % BINS >= least[key // BINS]
                found.append((own[block][key[high] // BINS], key[high] % BINS, n[high]))
            return pa.table(dict(zip(("query_id", "bin", "n"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

        counts = meet(state, count_bins, "query_id long, bin long, n long").groupBy("query_id", "bin").agg(
            F.sum("n").alias("n"))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = (counts.join(state, "query_id").withColumn("above", F.sum("n").over(down) - F.col("n"))
                   .where("above < wanted").groupBy("query_id").agg(F.min_by(F.struct("bin", "above"), "bin").alias("b")))
        state = written(state.join(reached, "query_id", "left").select(
            "query_id", (F.col("low") + F.coalesce("b.bin", F.lit(0)) * width).alias("low"),
            (F.col("wanted") - F.coalesce("b.above", F.lit(0))).alias("wanted")), "thresholds")
        span = width

    def select(asked: pa.Table, rows: pa.Table) -> pa.Table:
        own, low, found = asked.column("query_id").to_numpy(), asked.column("low").to_numpy(), []
        for block, scored in _scored(asked, rows, QUERY_BLOCK, BLOCK):
            best = [np.zeros(0, np.int64)] * 3
            for ids, scores in scored:
                at, which = np.nonzero(scores >= low[block, None])
                best = [np.concatenate(x) for x in zip(best, (at, ids[which], scores[at, which]), strict=True)]
                first = first_k(best[0], best[2], best[1], k)  # of many ties only the smallest ids
                best = [x[first] for x in best]
            found.append((own[block][best[0]], *best[1:]))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    found = meet(state, select, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
