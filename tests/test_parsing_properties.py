"""Text-to-time conversions checked against Python's own datetime arithmetic."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mirrorline.functions.timestamps import format_timestamps, offset_text_to_utc, time_text_micros

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

moments = st.datetimes(min_value=dt.datetime(1900, 1, 2), max_value=dt.datetime(2200, 12, 30))
offsets = st.integers(-14 * 60, 14 * 60).map(lambda m: m - m % 15)
sevenths = st.integers(0, 9)


def offset_text(local: dt.datetime, extra_digit: int, minutes: int) -> str:
    sign = "-" if minutes < 0 else "+"
    h, m = divmod(abs(minutes), 60)
    return f"{local:%Y-%m-%d %H:%M:%S}.{local.microsecond:06d}{extra_digit} {sign}{h:02d}:{m:02d}"


@SETTINGS
@given(st.lists(st.tuples(moments, sevenths, offsets), min_size=1, max_size=20))
def test_offset_text_is_the_same_instant_in_utc(spark, cases):
    df = spark.createDataFrame([(offset_text(*c),) for c in cases], "s string")
    got = [r[0] for r in df.select(offset_text_to_utc("s")).collect()]
    expected = [local - dt.timedelta(minutes=minutes) for local, _, minutes in cases]
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.times(), sevenths), min_size=1, max_size=20))
def test_time_text_keeps_six_digits(spark, cases):
    df = spark.createDataFrame([(f"{t:%H:%M:%S}.{t.microsecond:06d}{d}",) for t, d in cases], "s string")
    got = [r[0] for r in df.select(time_text_micros("s")).collect()]
    assert got == [f"{t:%H:%M:%S}.{t.microsecond:06d}" for t, _ in cases]


@SETTINGS
@given(st.lists(moments, min_size=1, max_size=20))
def test_iso_text_is_cut_to_milliseconds(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    got = [r[0] for r in format_timestamps(df).collect()]
    assert got == [f"{v:%Y-%m-%dT%H:%M:%S}.{v.microsecond // 1000:03d}" for v in values]
