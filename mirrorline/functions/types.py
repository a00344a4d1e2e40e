"""Source-to-destination type mapping.

The destination type of a column depends only on its source
``system_type_id``; alias types map through that id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Destination type for each SQL Server system type id. Ids not listed are
# unmapped. 240 is shared by hierarchyid, geometry and geography; 231 by
# nvarchar and sysname.
DESTINATION_TYPES: dict[int, str] = {
    34: "BYTES",      # image
    35: "STRING",     # text
    36: "STRING",     # uniqueidentifier
    40: "DATE",       # date
    41: "TIME",       # time
    42: "DATETIME",   # datetime2
    43: "DATETIME",   # datetimeoffset
    48: "INT64",      # tinyint
    52: "INT64",      # smallint
    56: "INT64",      # int
    58: "DATETIME",   # smalldatetime
    59: "FLOAT64",    # real
    60: "FLOAT64",    # money
    61: "DATETIME",   # datetime
    62: "FLOAT64",    # float
    98: "STRING",     # sql_variant
    99: "STRING",     # ntext
    104: "BOOL",      # bit
    106: "FLOAT64",   # decimal
    108: "FLOAT64",   # numeric
    122: "FLOAT64",   # smallmoney
    127: "INT64",     # bigint
    165: "BYTES",     # varbinary
    167: "STRING",    # varchar
    173: "BYTES",     # binary
    175: "STRING",    # char
    189: "STRING",    # timestamp (rowversion)
    231: "STRING",    # nvarchar, sysname
    239: "STRING",    # nchar
    240: "STRING",    # hierarchyid, geometry, geography
    241: "STRING",    # xml
}

# How a value of each system type is converted for the replica.
#   long      integer types widened to bigint
#   double    floating types
#   decimal   exact numbers, kept exact unless doubles are asked for
#   bool      bit
#   date      date, unchanged
#   time      time-of-day text cut to microseconds
#   timestamp datetime types, unchanged timestamp_ntz
#   offset    datetimeoffset text converted to UTC timestamp_ntz
#   text      character types, passed unchanged
#   hex       row versions and spatial types: binary shown as '0x' hex text
#   bytes     binary types, unchanged
CONVERSIONS: dict[int, str] = {
    34: "bytes", 165: "bytes", 173: "bytes",
    35: "text", 36: "text", 98: "text", 99: "text", 167: "text", 175: "text",
    231: "text", 239: "text", 241: "text",
    189: "hex", 240: "hex",
    40: "date",
    41: "time",
    42: "timestamp", 58: "timestamp", 61: "timestamp",
    43: "offset",
    48: "long", 52: "long", 56: "long", 127: "long",
    59: "double", 62: "double",
    60: "decimal", 106: "decimal", 108: "decimal", 122: "decimal",
    104: "bool",
}

# Spark type a source column has when read from the source (snapshot or log).
SOURCE_SPARK_TYPES: dict[str, str] = {
    "long": "bigint", "double": "double", "bool": "boolean", "date": "date",
    "time": "string", "timestamp": "timestamp_ntz", "offset": "string",
    "text": "string", "hex": "binary", "bytes": "binary",
}


def destination_type(system_type_id: str | Column) -> Column:
    """Destination type name for a system type id column; NULL when unmapped."""
    c = F.col(system_type_id) if isinstance(system_type_id, str) else system_type_id
    mapping = F.create_map(*[x for k, v in sorted(DESTINATION_TYPES.items()) for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, c.cast("int"))


def is_mapped(system_type_id: str | Column) -> Column:
    c = F.col(system_type_id) if isinstance(system_type_id, str) else system_type_id
    return c.isin(list(DESTINATION_TYPES))
