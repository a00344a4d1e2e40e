"""Mining hard negatives by exact integer scores from float32 matrix products.

Scores are inner products of integers, which float32 can't hold. They are
computed in a residue number system instead: the components are reduced modulo
several small primes, float32 multiplies the residues without rounding, and
Chinese remaindering puts the signed score together again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import written
from .vectors import first_k, highest, matrix, usable_vectors

#: Float32 is exact below 2**24. So many products of residues of the primes below 512 stay under it.
TERMS = 256
PRIMES = [n for n in range(511, 2, -1) if all(n % d for d in range(2, 23))]
PART = 32_768  # candidates that a task holds at once
CELLS = 1 << 21  # scores that are computed at once
FOUND = "anchor long, positive long, id long, score long"


def primes_for(limit: int) -> list[int]:
    """The fewest primes whose product tells all numbers from ``-limit`` to ``limit`` apart."""
    if limit >= 1 << 62:
        raise ValueError("the vectors are too long for scores of 64 bits")
    smaller = takewhile(lambda product: product <= 2 * limit, accumulate(PRIMES, int.__mul__))
    return PRIMES[:sum(1 for _ in smaller) + 1]


def balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """``x`` modulo ``prime``, as the number nearest to zero; twice, since a large quotient can round the wrong way."""
    for _ in range(2):
        x = x - prime * np.rint(x / prime)
    return x


def residues(whole: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Whole numbers (as doubles) modulo each prime, in float32."""
    return [balanced(np.fmod(whole, p), p).astype(np.float32) for p in primes]


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """The inner products of all rows of ``a`` with all rows of ``b``, given by their residues.

    The product's residues become digits of a mixed radix number (one prime after
    another), whose digits lie around zero and so carry the sign.
    """
    digits: list[np.ndarray] = []
    total, radix = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for i, prime in enumerate(primes):
        digit = np.zeros(total.shape, np.float32)
        for start in range(0, a[i].shape[1], TERMS):
            digit = balanced(digit + a[i][:, start:start + TERMS] @ b[i][:, start:start + TERMS].T, prime)
        for other, known in zip(primes, digits, strict=False):
            digit = balanced((digit - known) * np.float32(pow(other, -1, prime)), prime)
        digits.append(digit)
        total += digit.astype(np.int64) * radix
        radix *= prime
    return total


def _meet(rows: DataFrame, anchors: DataFrame, parts: int, scale: float, primes: list[int],
          pick: Callable[[np.ndarray, dict, dict], Iterator[tuple[np.ndarray, ...]]]) -> DataFrame:
    """Score all ``rows`` for all ``anchors`` and return what ``pick`` selects.

    Each task holds one part of the rows, and the anchors pass by. ``pick`` gets a
    matrix of scores and the columns of its anchors and rows.
    """
    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).cast("int")
    passing = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("anchor"), "*")
    table = (rows.select(dealt.alias("part"), F.lit(False).alias("anchor"), "*")
             .unionByName(passing, allowMissingColumns=True).repartition(parts, "part").sortWithinPartitions("part", "anchor"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, own, own_residues = None, [], {}, []
        for batch in batches:
            edges = np.flatnonzero(np.diff(batch.column("part").to_numpy(), prepend=-1))
            for start, end in zip(edges, [*edges[1:], len(batch)], strict=True):
                piece = batch.slice(start, end - start)
                if piece.column("part")[0].as_py() != part:
                    part, held, own = piece.column("part")[0].as_py(), [], {}
                is_anchor = piece.column("anchor").to_numpy(zero_copy_only=False)
                split = int(np.searchsorted(is_anchor, True))
                if split:
                    held.append(piece.slice(0, split))
                if split == len(piece) or not held:
                    continue
                if not own:
                    own = _columns(pa.Table.from_batches(held))
                    own_residues = residues(np.floor(scale * own.pop("v")), primes)
                step = max(1, CELLS // len(own["id"]))
                for at in range(split, len(piece), step):
                    now = _columns(pa.Table.from_batches([piece.slice(at, step)]))
                    scores = exact_products(residues(np.floor(scale * now.pop("v")), primes), own_residues, primes)
                    for columns in pick(scores, now, own):
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                         ["anchor", "positive", "id", "score"])

    return table.mapInArrow(score, FOUND)


def _columns(table: pa.Table) -> dict:
    """The columns that a part or some anchors have, as arrays; ``v`` as a matrix."""
    found = {name: table.column(name).combine_chunks() for name in table.column_names if name not in ("part", "anchor")}
    return {name: matrix(c.flatten(), c) if name == "v" else c.to_pylist() if pa.types.is_list(c.type) else
            c.to_numpy(zero_copy_only=False) for name, c in found.items()}


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest allowed scores; ties go to small ids."""
    lowest = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, lowest)
    at, which = np.nonzero((masked >= highest(masked, k)[:, None]) & allowed)
    best = first_k(at, masked[at, which], ids[which], k)
    return at[best], which[best]


def mine_hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        percent: tuple[int, int] = (80, 100), scale: float = 256.0, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and positive, the differently labelled rows that score nearly as high.

    Components become floor(scale * x), and a row's score is its integer inner
    product with the anchor. An anchor's positives are the ``positives`` highest
    other rows of its label. Its negatives for a positive are the ``negatives``
    highest rows of other labels whose score is between the two ``percent`` of the
    positive's. Higher scores come first, then smaller ids. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without id or label and vectors that :func:`usable_vectors` leaves out
    take no part. Repeated rows are candidates of their own, but one anchor. An
    anchor without positives, and a positive without negatives, gives no row.
    """
    rows = written(usable_vectors(table, id_col, vector_col, label=F.col(label_col).cast("long"),
                                  chosen=F.coalesce(is_anchor, F.lit(False))).where("label IS NOT NULL"), "vectors")
    count, longest, size = rows.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)),
                                    F.max(F.size("v"))).first()
    if not count:
        longest, size = 0.0, 1
    primes = primes_for(int((scale * longest ** 0.5 + size ** 0.5 + 1) ** 2))  # no score exceeds the largest squared length
    parts = -(-count // PART) or 1
    anchors = written(rows.where("chosen").groupBy("id").agg(F.min(F.struct("label", "v")).alias("a")).select("id", "a.*"),
                      "anchors")
    candidates = rows.drop("chosen")

    def same_label(scores: np.ndarray, now: dict, own: dict) -> Iterator[tuple[np.ndarray, ...]]:
        allowed = (now["label"][:, None] == own["label"]) & (now["id"][:, None] != own["id"])
        at, which = _best(scores, allowed, own["id"], positives)
        yield now["id"][at], own["id"][which], own["id"][which], scores[at, which]

    def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    best = written(ranked(_meet(candidates, anchors, parts, scale, primes, same_label), ["anchor"], positives), "positives")
    wanted = best.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("p"))
    low, high = percent

    def other_labels(scores: np.ndarray, now: dict, own: dict) -> Iterator[tuple[np.ndarray, ...]]:
        differs = now["label"][:, None] != own["label"]
        for number in range(positives):
            rows = np.array([i for i, p in enumerate(now["positive_ids"]) if len(p) > number], np.int64)
            if not len(rows):
                break
            ids = np.array([now["positive_ids"][i][number] for i in rows])
            values = [now["positive_scores"][i][number] for i in rows]
            least, most = (np.array(x)[:, None] for x in ([-(-low * v // 100) for v in values], [high * v // 100 for v in values]))
            near = scores[rows]
            at, which = _best(near, differs[rows] & (near >= least) & (near <= most), own["id"], negatives)
            yield now["id"][rows[at]], ids[at], own["id"][which], near[at, which]

    asking = anchors.join(wanted, anchors["id"] == wanted["anchor"]).select(
        "id", "label", "v", F.col("p.id").alias("positive_ids"), F.col("p.score").alias("positive_scores"))
    found = ranked(_meet(candidates, asking, parts, scale, primes, other_labels), ["anchor", "positive"], negatives)
    scores = best.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")).distinct()
    return found.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
