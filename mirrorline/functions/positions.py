"""Log positions.

A position is a fixed-width binary value (10 bytes for a SQL Server LSN).
Spark orders ``BinaryType`` as unsigned bytes, so positions above 2**64 and
bytes above 0x7F compare correctly without any conversion; they stay binary
end to end, because 80 bits fit neither a long nor ``conv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_PREFIX = "0x"
_HEX_TEXT = r"^0x([0-9A-Fa-f]{2})*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_hex_text(c: str | Column) -> Column:
    """Binary to '0x' + upper-case hex, two digits per byte; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.lit(HEX_PREFIX), F.hex(c)))


def from_hex_text(c: str | Column, name: str = "value") -> Column:
    """'0x' + hex text to binary; fails the job on malformed text.

    Digits may be upper or lower case; leading zero bytes are kept.
    """
    c = _col(c)
    ok = c.rlike(_HEX_TEXT)
    return (
        F.when(c.isNull(), F.lit(None).cast("binary"))
        .when(ok, F.unhex(F.substring(c, 3, 1 << 30)))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed hex text in {name}: "), c)).cast("binary"))
    )


def convert_positions(df: DataFrame, columns: list[str], to: str = "hex") -> DataFrame:
    """Convert whole position columns to hex text (``to="hex"``) or back (``to="binary"``)."""
    if to not in ("hex", "binary"):
        raise ValueError("to must be 'hex' or 'binary'")
    conv = to_hex_text if to == "hex" else from_hex_text
    out = df
    for name in columns:
        out = out.withColumn(name, conv(name) if to == "hex" else conv(name, name))
    return out


def position_literal(value: bytes | bytearray | None) -> Column:
    """A binary literal usable in filters that reach the Parquet scan."""
    if value is None:
        return F.lit(None).cast("binary")
    return F.lit(bytearray(value))


def in_range(position: str | Column, lower: bytes | None, upper: bytes | None,
             include_lower: bool = False) -> Column:
    """``lower < position <= upper`` as unsigned bytes; a None bound is open.

    ``include_lower=True`` gives ``lower <= position``, the inclusive read that
    replays changes at the previous checkpoint.
    """
    p = _col(position)
    cond = p.isNotNull()
    if lower is not None:
        lo = position_literal(lower)
        cond = cond & ((p >= lo) if include_lower else (p > lo))
    if upper is not None:
        cond = cond & (p <= position_literal(upper))
    return cond
