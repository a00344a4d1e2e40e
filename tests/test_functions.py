import datetime as dt
from decimal import Decimal

import pytest

from mirrorline.functions.positions import from_hex_text, in_range, to_hex_text
from mirrorline.functions.timestamps import format_timestamps, offset_text_to_utc, time_text_micros
from mirrorline.functions.types import DESTINATION_TYPES
from mirrorline.operators.conform import conform_types


def test_hex_round_trip_keeps_leading_zero_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\x00\x0a\xff"),), (None,)], "b binary")
    out = df.select(to_hex_text("b").alias("h")).select("h", from_hex_text("h").alias("back")).collect()
    assert out[0]["h"] == "0x00000AFF" and bytes(out[0]["back"]) == b"\x00\x00\x0a\xff"
    assert out[1]["h"] is None and out[1]["back"] is None


def test_hex_accepts_lower_case(spark):
    df = spark.createDataFrame([("0x0aBc",)], "h string")
    assert bytes(df.select(from_hex_text("h")).first()[0]) == b"\x0a\xbc"


@pytest.mark.parametrize("bad", ["0x0", "0xZZ", "ABCD", "0x 12", "0X12"])
def test_hex_rejects_malformed_text(spark, bad):
    df = spark.createDataFrame([(bad,)], "h string")
    with pytest.raises(Exception, match="malformed hex"):
        df.select(from_hex_text("h", "h")).collect()


def test_positions_order_as_unsigned_bytes(spark):
    lo = bytes.fromhex("0000000000000000007F")
    hi = bytes.fromhex("00000000000000000080")
    big = bytes.fromhex("01000000000000000000")
    df = spark.createDataFrame([(bytearray(x),) for x in (big, hi, lo)], "lsn binary")
    assert [bytes(r[0]) for r in df.orderBy("lsn").collect()] == [lo, hi, big]
    assert [bytes(r[0]) for r in df.where(in_range("lsn", lo, hi)).collect()] == [hi]
    assert len(df.where(in_range("lsn", lo, hi, include_lower=True)).collect()) == 2


def test_timestamps_are_cut_not_rounded(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 12, 0, 59, 999999), dt.date(2026, 1, 1), "x")],
                               "t timestamp_ntz, d date, s string")
    row = format_timestamps(df).first()
    assert row["t"] == "2026-01-01T12:00:59.999" and row["d"] == dt.date(2026, 1, 1) and row["s"] == "x"


def test_offset_text_becomes_utc(spark):
    df = spark.createDataFrame([("2025-06-15 20:21:38.1893469 +02:00",), ("2025-06-15 00:21:38.1000000 -05:30",),
                                (None,)], "s string")
    out = [r[0] for r in df.select(offset_text_to_utc("s")).collect()]
    assert out == [dt.datetime(2025, 6, 15, 18, 21, 38, 189346), dt.datetime(2025, 6, 15, 5, 51, 38, 100000), None]


def test_time_text_cut_to_six_digits(spark):
    df = spark.createDataFrame([("13:44:49.4984227",), ("01:02:03",)], "s string")
    assert [r[0] for r in df.select(time_text_micros("s")).collect()] == ["13:44:49.498422", "01:02:03.000000"]


def test_decimals_exact_or_double(spark):
    df = spark.createDataFrame([(Decimal("9007199254740993"),)], "v decimal(20,0)")
    assert conform_types(df, {"v": 106}).first()[0] == Decimal("9007199254740993")
    assert conform_types(df, {"v": 106}, decimals="double").first()[0] == 9007199254740992.0


def test_unknown_type_names_the_column(spark):
    df = spark.createDataFrame([("{}",)], "doc string")
    with pytest.raises(ValueError, match="'doc'"):
        conform_types(df, {"doc": 244})


def test_mapping_covers_the_31_source_types():
    assert len(DESTINATION_TYPES) == 31
    assert set(DESTINATION_TYPES.values()) == {"BYTES", "STRING", "DATE", "TIME", "DATETIME", "INT64", "FLOAT64", "BOOL"}


def test_odd_column_names_survive(spark):
    df = spark.createDataFrame([(1, "a")], "`id$` int, `a b.c` string")
    out = conform_types(df, {"id$": 56, "a b.c": 167})
    assert out.columns == ["id$", "a b.c"] and out.first()[0] == 1
