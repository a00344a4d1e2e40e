"""Distributed numbering in a global order, against Python's sort."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mirrorline.operators.ordering import number_in_order, with_previous

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(st.integers(-1000, 1000), unique=True, max_size=200), parts=st.integers(1, 7))
def test_numbers_follow_the_global_order(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    numbered = with_previous(number_in_order(df, [F.col("v").asc()], partitions=parts), ["v"])
    got = sorted((r["row_no"], r["v"], r["previous_v"]) for r in numbered.collect())
    ordered = sorted(values)
    assert got == [(i + 1, v, ordered[i - 1] if i else None) for i, v in enumerate(ordered)]
