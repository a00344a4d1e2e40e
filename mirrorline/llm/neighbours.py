"""Approximate nearest neighbours by a hierarchical k-means tree."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import written
from .vectors import BLOCK, QUERY_BLOCK, dealt, first_k, highest, matrix, packed, usable_vectors

MATCH_SCHEMA = "query_id long, id long, score double"


@dataclass
class Node:
    """A cluster of the tree: its centre, and either its parts or its leaf number."""

    centre: np.ndarray
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def fit_tree(sample: np.ndarray, branches: int = 8, leaf_size: int = 128, seed: int = 3) -> tuple[Node, int]:
    """Split the sample by k-means again and again down to ``leaf_size``; also the number of leaves."""
    random = np.random.default_rng(seed)
    leaves = 0

    def split(points: np.ndarray) -> Node:
        nonlocal leaves
        node = Node(points.mean(0))
        if len(points) > leaf_size:
            centres = points[random.choice(len(points), branches, replace=False)]
            for _ in range(10):
                nearest = _nearest(points, centres)
                centres = np.stack([points[nearest == c].mean(0) if (nearest == c).any() else centres[c]
                                    for c in range(branches)])
            parts = [points[nearest == c] for c in range(branches) if (nearest == c).any()]
            if len(parts) > 1:
                node.children = [split(part) for part in parts]
                return node
        node.leaf, leaves = leaves, leaves + 1
        return node

    return split(sample), leaves


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def leaf_numbers(root: Node, points: np.ndarray) -> np.ndarray:
    """The leaf that each point falls into, going to the nearest centre at each level."""
    if not root.children:
        return np.full(len(points), root.leaf)
    nearest, found = _nearest(points, np.stack([c.centre for c in root.children])), np.empty(len(points), np.int64)
    for number, child in enumerate(root.children):
        found[nearest == number] = leaf_numbers(child, points[nearest == number])
    return found


def best_bins(root: Node, query: np.ndarray, visits: int, sizes: Mapping[int, int] | None = None,
              rows: int = 0) -> list[int]:
    """The first ``visits`` leaves by best-bin-first search: the most promising open cluster comes next.

    The search goes on until the leaves, of the given ``sizes``, hold at least ``rows``.
    """
    queue, order, found, held = [(0.0, 0, root)], 0, [], 0
    while queue and (len(found) < visits or held < rows):
        node = heapq.heappop(queue)[2]
        if not node.children:
            found.append(node.leaf)
            held += (sizes or {}).get(node.leaf, 0)
        for child in node.children:
            order += 1
            heapq.heappush(queue, (-float(child.centre @ query), order, child))
    return found


def _compare(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best candidates of each query in each row, a block of queries and one of candidates."""
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i].values for name in batch.schema.names if name.endswith(("ids", "vectors"))}
            queries, ids = row["query_ids"].to_numpy(), row["ids"].to_numpy()
            a, b = matrix(row["query_vectors"], queries), matrix(row["vectors"], ids)
            for start in range(0, len(queries), QUERY_BLOCK):
                yield _scored(queries[start:start + QUERY_BLOCK], a[start:start + QUERY_BLOCK], ids, b, k)


def _scored(queries: np.ndarray, a: np.ndarray, ids: np.ndarray, b: np.ndarray, k: int) -> pa.RecordBatch:
    scores = a @ b.T
    scores[queries[:, None] == ids] = -np.inf
    # The quick product rounds by position; what is near the k-th value is
    # multiplied again in one fixed order, so equal vectors tie exactly.
    slack = 1e-9 * (1 + np.abs(a).max() * np.abs(b).max() * a.shape[1])
    at, which = np.nonzero((scores >= highest(scores, k)[:, None] - slack) & (scores > -np.inf))
    exact = np.concatenate([(a[at[s:s + BLOCK]] * b[which[s:s + BLOCK]]).sum(1)
                            for s in range(0, len(at), BLOCK)] or [np.zeros(0)])
    best = first_k(at, exact, ids[which], k)
    return pa.RecordBatch.from_arrays(
        [pa.array(queries[at[best]]), pa.array(ids[which[best]]), pa.array(exact[best])],
        ["query_id", "id", "score"])


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _sampled(rows: DataFrame, table_rows: int, size: int) -> list[np.ndarray]:
    """The vectors of the ``size`` rows whose ids have the lowest hashes (all, if fewer).

    Every task sends its own lowest rows to the driver, so rows that are hardly
    among them stay behind, and what is sent does not grow with the table.
    """
    place = F.xxhash64("id")

    def first(some: DataFrame) -> list[np.ndarray]:
        return some.orderBy(place, "id").limit(size).select("v").toPandas()["v"].to_list()

    share = 2 * size / max(1, table_rows)
    found = first(rows.where(place < int((share - 0.5) * 2 ** 64))) if share < 1 else []
    return found if len(found) == size else first(rows)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95,
                       sample_size: int = 20_000, calibration_queries: int = 200, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of each query's ``k`` nearest found.

    Nearest is the largest inner product. The tree is fitted to at most
    ``sample_size`` vectors, and every vector is indexed by it. The exact
    neighbours of at most ``calibration_queries`` queries among all vectors show
    how many leaves must be visited, best bin first, until ``recall`` of them are
    found; all queries visit as many, and more if these hold fewer than ``k``
    candidates. Scores are exact, and ties go to the smaller id.

    A query finds all rows but those with its own id, and all of them if there
    are fewer than ``k`` in the table. Vectors that
    :func:`usable_vectors` leaves out and zero vectors take no part. Repeated
    rows are candidates of their own, but one query.
    """
    rows = usable_vectors(table, id_col, vector_col).where(F.exists("v", lambda x: x != 0))
    sample = _sampled(rows, table.count(), sample_size)
    if not sample:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col),
                           F.lit(0.0).alias("score")).limit(0)
    root, leaves = fit_tree(np.stack(sample))

    @F.arrow_udf("int")
    def leaf_of(vectors: pa.Array) -> pa.Array:
        return pa.array(leaf_numbers(root, matrix(vectors.flatten(), vectors)), pa.int32())

    indexed = written(rows.withColumn("leaf", leaf_of("v")), "indexed")
    sizes = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}

    def pieces(most: int) -> Column:
        """How many pieces of ``most`` rows the leaf makes."""
        return F.element_at(F.create_map(*[F.lit(x) for leaf, n in sizes.items() for x in (leaf, -(-n // most))]), F.col("leaf"))

    # A crowded leaf is several blocks of candidates.
    part = F.pmod(F.xxhash64("id"), pieces(BLOCK)).cast("int")
    candidates = written(packed(indexed.withColumn("part", part), "leaf", "part"), "candidates")
    chosen = table.where(is_query).select(F.col(id_col).cast("long").alias("id")).distinct()
    queries = written(indexed.join(chosen, "id", "left_semi").groupBy("id").agg(
        F.first("v").alias("v"), F.count("*").alias("copies")), "queries")

    trial = queries.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(calibration_queries)
    block = packed(trial.select("id", "v", F.lit(0).alias("all")), "all").select(F.col("ids").alias("query_ids"),
                                                                  F.col("vectors").alias("query_vectors"))
    against = candidates.withColumn("all", F.lit(0)).join(F.broadcast(block.withColumn("all", F.lit(0))), "all").drop("all")
    truth = _top(against.mapInArrow(lambda b: _compare(b, k), MATCH_SCHEMA), k).join(
        indexed.select("id", "leaf").dropDuplicates(["id"]), "id").select("query_id", "leaf").toPandas()
    order = {r["id"]: np.argsort(best_bins(root, np.array(r["v"]), leaves)) for r in trial.collect()}
    needed = np.sort([order[q][leaf] + 1 for q, leaf in zip(truth["query_id"], truth["leaf"], strict=True)])
    visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else leaves

    @F.arrow_udf("array<int>")
    def visited(vectors: pa.Array, copies: pa.Array) -> pa.Array:
        return pa.array([best_bins(root, q, visits, sizes, k + own) for q, own in
                         zip(matrix(vectors.flatten(), vectors), copies.to_pylist(), strict=True)], pa.list_(pa.int32()))

    # Queries go to the leaves they visit, where they meet the candidates in blocks, so
    # that what is moved grows as the table does. A leaf far above the average size is
    # shared by several tasks. Both sides are larger than Spark estimates, so neither
    # may be sent through the driver.
    shares = pieces(max(BLOCK, 2 * sum(sizes.values()) // len(sizes)))
    visiting = queries.select("id", "v", F.explode(visited("v", "copies")).alias("leaf")).select(
        "*", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    blocks = packed(visiting.withColumn("query_block", dealt(queries.count() * visits // leaves, QUERY_BLOCK))
                    .repartition("leaf", "share"), "leaf", "share", "query_block").withColumnsRenamed(
        {"ids": "query_ids", "vectors": "query_vectors"})
    meetings = candidates.withColumn("share", F.pmod("part", shares)).join(blocks.hint("merge"), ["leaf", "share"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep only each query's best of all blocks that the task has seen."""
        kept: pa.Table | None = None
        for batch in _compare(batches, k):
            kept = pa.concat_tables([x for x in (kept, pa.Table.from_batches([batch])) if x is not None])
            if len(kept) > 500_000:
                kept = _best(kept, k)
                if len(kept) > 250_000:
                    yield from kept.combine_chunks().to_batches()
                    kept = None
        if kept is not None:
            yield from _best(kept, k).combine_chunks().to_batches()

    return _top(meetings.mapInArrow(merge, MATCH_SCHEMA), k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _best(found: pa.Table, k: int) -> pa.Table:
    queries, ids, scores = (found.column(c).to_numpy() for c in ("query_id", "id", "score"))
    return found.take(pa.array(first_k(queries, scores, ids, k)))
