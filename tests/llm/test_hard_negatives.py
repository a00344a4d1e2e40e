"""Hard negatives against a plain version, and exact products against integer ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorline.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, id string, part int, anchor string"


@pytest.mark.parametrize(("largest", "size"), [(1, 1), (300, 64), (10 ** 6, 700), (2 ** 27, 64)])
def test_products_are_exact(largest, size):
    random = np.random.default_rng(size)
    a, b = (random.integers(-largest, largest + 1, (n, size)) for n in (20, 30))
    a[0] = b[0] = largest
    b[1] = -largest
    primes = hn.primes_for(largest * largest * size)
    got = hn.exact_products(hn.residues(a.astype(float), primes), hn.residues(b.astype(float), primes), primes)
    assert (got == a @ b.T).all()


def plain(rows, k=5):
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 2))
    whole = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    found = set()
    for i in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if ids[j] != ids[i] and labels[j] == labels[i]][:k]:
            near = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:k]
            found |= {tuple(map(int, (ids[i], ids[p], n + 1, ids[j], scores[p], scores[j]))) for n, j in enumerate(near)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with many ties, and anchors without positives or near negatives."""
    random = np.random.default_rng(6)
    points = np.round(random.normal(size=(420, 6)) + 1, 1)
    points[30:80] = points[100]
    labels = random.integers(0, 3, 420)
    labels[200] = 7
    points[300] *= -50
    return [(i, p.tolist(), int(n), "x", 3, "y") for i, (p, n) in enumerate(zip(points, labels, strict=True))]


@pytest.mark.parametrize("part", [hn.PART, 64])
def test_hard_negatives(spark, rows, part, monkeypatch):
    monkeypatch.setattr(hn, "PART", part)
    odd = [(500, None, 1), (600, [1.0] * 6, None), (700, [1.0, None] * 3, 1), (800, [float("inf")] * 6, 1), (900, [], 1),
           (None, [1.0] * 6, 1)]
    table = spark.createDataFrame(rows + [(*r, None, None, None) for r in odd], SCHEMA)
    found = hn.mine_hard_negatives(table, F.col("vec_id") % 100 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)


def test_repeated_rows_and_empty_tables(spark, rows):
    repeated = rows + [rows[0], rows[100], rows[35]]
    table = spark.createDataFrame(repeated, SCHEMA)
    got = {tuple(r) for r in hn.mine_hard_negatives(table, F.col("vec_id") % 100 == 0).collect()}
    assert got == plain(repeated)
    assert hn.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hn.mine_hard_negatives(table, F.lit(False)).count() == 0
