"""Timestamp and time-of-day conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

# ISO text with a 'T' and exactly three fractional digits.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# 'YYYY-MM-DD HH:MM:SS[.fffffff] +hh:mm' (SQL Server datetimeoffset text).
_OFFSET_TEXT = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?\s*([+-])(\d{2}):?(\d{2})\s*$"
# 'HH:MM:SS[.fffffff]' (SQL Server time text).
_TIME_TEXT = r"^\s*(\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_millis(c: str | Column) -> Column:
    """A timestamp as 'YYYY-MM-DDTHH:MM:SS.mmm', truncated (never rounded)."""
    return F.date_format(_col(c), ISO_MILLIS)


def format_timestamps(df: DataFrame) -> DataFrame:
    """Render every timestamp column as ISO text cut to milliseconds.

    Dates, text and every other type pass through unchanged, NULLs included.
    The session time zone must be UTC (see ``session.prepare``).
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
            cols.append(iso_millis(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def _micros(frac: Column) -> Column:
    """Fraction digits cut (not rounded) to six and right-padded with zeros."""
    return F.rpad(F.coalesce(F.substring(frac, 1, 6), F.lit("")), 6, "0")


def offset_text_to_utc(c: str | Column) -> Column:
    """Datetime-with-offset text to the same instant in UTC as ``timestamp_ntz``.

    The fraction is cut to microseconds. Text that does not parse gives NULL.
    """
    s = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _OFFSET_TEXT, i)

    matched = s.rlike(_OFFSET_TEXT)
    local = F.to_timestamp_ntz(
        F.concat(part(1), F.lit(" "), part(2), F.lit("."), _micros(part(3))),
        F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"),
    )
    sign = F.when(part(4) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = sign * (part(5).cast("int") * 3600 + part(6).cast("int") * 60)
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), offset_seconds.cast("decimal(18,6)"))
    return F.when(matched, utc)


def time_text_micros(c: str | Column) -> Column:
    """Time-of-day text to 'HH:MM:SS.ffffff', cut to six fractional digits."""
    s = _col(c)
    return F.when(
        s.rlike(_TIME_TEXT),
        F.concat(F.regexp_extract(s, _TIME_TEXT, 1), F.lit("."), _micros(F.regexp_extract(s, _TIME_TEXT, 2))),
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double, to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def truncate_ntz(unit: str, c: str | Column) -> Column:
    """``date_trunc`` that keeps the ``timestamp_ntz`` type."""
    return F.date_trunc(unit, _col(c)).cast("timestamp_ntz")
