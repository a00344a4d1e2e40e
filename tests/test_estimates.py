"""Approximate queries stay within their stated error of exact answers."""

from mirrorline.depot import staging_queries

from .compare import duck

EXACT_KEYS_BY_DAY = """
SELECT CAST(c.change_datetime AS DATE) AS commit_day, count(DISTINCT l.parcel_id) AS n
FROM parcel_log l JOIN commit_times c ON c.lsn = l.lsn WHERE l.op IN (1, 2, 4) GROUP BY 1
"""

LATENCIES = """
SELECT CAST(normalized_time AS DATE) AS d,
       date_diff('microsecond', change_datetime, normalized_time) / 1e6 AS s
FROM (SELECT DISTINCT * FROM parcel_changes)
WHERE normalized_time IS NOT NULL AND change_datetime IS NOT NULL
"""


def test_changed_keys_by_day_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).sql(EXACT_KEYS_BY_DAY).fetchall())
    got = {r["commit_day"]: r["approx_keys"] for r in staging_queries.approx_changed_keys_by_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, n, got[day])


def _nearest_rank(values, q):
    import math
    k = max(1, math.ceil(q * len(values)))
    return values[min(k, len(values)) - 1]


def test_latency_quantiles_within_one_percent_rank(spark, sf001):
    by_day = {}
    for d, s in duck(sf001).sql(LATENCIES).fetchall():
        by_day.setdefault(d, []).append(s)
    got = staging_queries.apply_latency_quantiles(spark, sf001).collect()
    assert {r["applied_day"] for r in got} == set(by_day)
    for r in got:
        values = sorted(by_day[r["applied_day"]])
        assert r["applied_rows"] == len(values)
        for q, v in ((0.5, r["p50_seconds"]), (0.95, r["p95_seconds"])):
            lo, hi = _nearest_rank(values, max(q - 0.01, 0)), _nearest_rank(values, min(q + 0.01, 1))
            assert lo - 1e-6 <= v <= hi + 1e-6, (r["applied_day"], q, v, lo, hi)
