"""Column references that keep source names exactly.

Source column names can contain '$', spaces and dots; an unquoted dot would
be read as a struct field, so every name taken from data is quoted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """The column called exactly ``name``."""
    return F.col(quoted(name))


def cols(names) -> list[Column]:
    return [col(n) for n in names]


COLLATIONS = ("binary", "case_insensitive")


def key_expressions(df, keys, collation: str = "binary") -> list[Column]:
    """Expressions that decide key equality under a source collation.

    ``binary`` compares values as stored. ``case_insensitive`` compares text
    keys without regard to case or trailing blanks, as a case-insensitive
    source database does; other key types compare as stored.
    """
    if collation not in COLLATIONS:
        raise ValueError(f"collation must be one of {COLLATIONS}")
    types = dict(df.dtypes)
    out = []
    for k in keys:
        c = col(k)
        if collation == "case_insensitive" and types.get(k) == "string":
            c = F.upper(F.rtrim(c))
        out.append(c)
    return out
