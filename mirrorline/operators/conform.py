"""Converting source columns to their replica types, as the catalog declares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import col
from ..functions.positions import to_hex_text
from ..functions.timestamps import offset_text_to_utc, time_text_micros
from ..functions.types import CONVERSIONS
from ..sources.catalog import Catalog, table_columns

DECIMAL_MODES = ("exact", "double")


def _parsed(name: str, text: Column, value: Column) -> Column:
    """``value``, or an error that names the column where text gave no value."""
    message = F.concat(F.lit(f"column '{name}' cannot be converted: "), text)
    return F.coalesce(value, F.when(text.isNotNull(), F.raise_error(message)))


def _convert(name: str, kind: str, decimals: str, data_type: str) -> Column:
    c = col(name)
    if kind == "long":
        return c.cast("bigint")
    if kind == "double":
        return c.cast("double")
    if kind == "decimal":
        return c.cast("double") if decimals == "double" else c
    if kind == "bool":
        return c.cast("boolean")
    if kind == "date":
        return c.cast("date")
    if kind == "time":
        if data_type.startswith("timestamp"):
            return F.date_format(c, "HH:mm:ss.SSSSSS")
        return _parsed(name, c.cast("string"), time_text_micros(c.cast("string")))
    if kind == "timestamp":
        return c.cast("timestamp_ntz")
    if kind == "offset":
        return _parsed(name, c, offset_text_to_utc(c)) if data_type == "string" else c.cast("timestamp_ntz")
    if kind == "hex":
        return to_hex_text(c) if data_type == "binary" else c.cast("string")
    return c


def conform_types(df: DataFrame, source_types: dict[str, int], decimals: str = "exact") -> DataFrame:
    """Convert each column by its source system type id (one ``select``).

    Integers widen to bigint, decimals stay exact (or become the nearest
    double with ``decimals="double"``), datetime-with-offset text becomes the
    same instant in UTC, time text is cut to microseconds, row versions become
    '0x' hex text, text and bytes pass unchanged. Columns not in
    ``source_types`` (positions, operation, stamps) pass unchanged. A column
    whose type has no mapping fails, naming the column, and so does time or
    offset text that cannot be parsed. Both may also arrive as timestamps.
    """
    if decimals not in DECIMAL_MODES:
        raise ValueError(f"decimals must be one of {DECIMAL_MODES}")
    types = dict(df.dtypes)
    out = []
    for name in df.columns:
        if name not in source_types:
            out.append(col(name))
            continue
        kind = CONVERSIONS.get(source_types[name])
        if kind is None:
            raise ValueError(f"column {name!r} has type id {source_types[name]}, which has no replica type")
        out.append(_convert(name, kind, decimals, types[name]).alias(name))
    return df.select(*out)


def catalog_types(catalog: Catalog, schema_name: str, table_name: str) -> dict[str, int]:
    """Column name to system type id for one catalog table."""
    return {c.name: c.system_type_id for c in table_columns(catalog, schema_name, table_name)}


def conform_to_catalog(df: DataFrame, catalog: Catalog, schema_name: str, table_name: str,
                       decimals: str = "exact") -> DataFrame:
    """``conform_types`` with the types of ``schema.table`` in the catalog."""
    return conform_types(df, catalog_types(catalog, schema_name, table_name), decimals)
