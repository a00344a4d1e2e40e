"""Catalog reports: columns, keys, type mapping and load schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import catalog as cat
from . import tables

DESCRIBE_COLUMNS_SQL = """
SELECT t.object_id, t.schema_name, t.name AS table_name, c.column_id, c.name AS column_name,
       ty.name AS type_name, c.system_type_id, c.user_type_id, c.max_length, c.precision, c.scale,
       c.is_nullable
FROM cat_tables t
JOIN cat_columns c ON c.object_id = t.object_id
JOIN cat_types ty ON ty.system_type_id = c.system_type_id AND ty.user_type_id = c.user_type_id
"""

PRIMARY_KEYS_SQL = """
SELECT t.object_id, t.schema_name, t.name AS table_name, ic.key_ordinal, ic.column_id, c.name AS column_name
FROM cat_index_columns ic
JOIN cat_indexes i ON i.object_id = ic.object_id AND i.index_id = ic.index_id AND i.is_primary_key
JOIN cat_tables t ON t.object_id = ic.object_id
JOIN cat_columns c ON c.object_id = ic.object_id AND c.column_id = ic.column_id
"""


TYPE_MAPPING_SQL = """
SELECT system_type_id, user_type_id, name AS type_name,
       CASE WHEN system_type_id IN (34, 165, 173) THEN 'BYTES'
            WHEN system_type_id IN (35, 36, 98, 99, 167, 175, 189, 231, 239, 240, 241) THEN 'STRING'
            WHEN system_type_id = 40 THEN 'DATE'
            WHEN system_type_id = 41 THEN 'TIME'
            WHEN system_type_id IN (42, 43, 58, 61) THEN 'DATETIME'
            WHEN system_type_id IN (48, 52, 56, 127) THEN 'INT64'
            WHEN system_type_id IN (59, 60, 62, 106, 108, 122) THEN 'FLOAT64'
            WHEN system_type_id = 104 THEN 'BOOL' END AS destination_type
FROM cat_types
"""

_MAPPED_COLUMNS = """
described AS (""" + DESCRIBE_COLUMNS_SQL + """),
mapped AS (
  SELECT d.*, m.destination_type AS dest FROM described d
  LEFT JOIN (""" + TYPE_MAPPING_SQL + """) m ON m.user_type_id = d.user_type_id AND m.system_type_id = d.system_type_id
)"""

DESTINATION_SCHEMA_SQL = """
WITH """ + _MAPPED_COLUMNS + """,
folded AS (
  SELECT object_id,
         string_agg(column_name || ':' || dest, ',' ORDER BY column_id) AS txt,
         arg_min(column_name, column_id) FILTER (WHERE dest IS NULL) AS first_unmapped
  FROM mapped GROUP BY object_id
)
SELECT t.object_id, t.schema_name, t.name AS table_name,
       CASE WHEN f.first_unmapped IS NOT NULL THEN NULL ELSE coalesce(f.txt, '') END AS schema_text,
       f.first_unmapped AS unmapped_column
FROM cat_tables t LEFT JOIN folded f ON f.object_id = t.object_id
"""

STAGING_SCHEMA_SQL = """
SELECT object_id, schema_name, table_name,
       CASE WHEN schema_text IS NULL THEN NULL
            WHEN schema_text = '' THEN 'cdc_operation:INT64,change_datetime:DATETIME,normalized_time:DATETIME,lsn:BYTES,seq:BYTES'
            ELSE 'cdc_operation:INT64,' || schema_text || ',change_datetime:DATETIME,normalized_time:DATETIME,lsn:BYTES,seq:BYTES'
       END AS staging_schema
FROM (""" + DESTINATION_SCHEMA_SQL + """)
"""

UNMAPPED_COLUMNS_SQL = """
WITH c AS (
  SELECT t.object_id, t.schema_name, t.name AS table_name, c.column_id, c.name AS column_name,
         c.system_type_id, c.user_type_id
  FROM cat_columns c JOIN cat_tables t ON t.object_id = c.object_id
)
SELECT *, 'unknown_type' AS reason FROM c
WHERE system_type_id NOT IN (34, 35, 36, 40, 41, 42, 43, 48, 52, 56, 58, 59, 60, 61, 62, 98, 99, 104, 106,
                             108, 122, 127, 165, 167, 173, 175, 189, 231, 239, 240, 241)
UNION ALL
SELECT *, 'missing_type_row' FROM c
WHERE NOT EXISTS (SELECT 1 FROM cat_types ty
                  WHERE ty.system_type_id = c.system_type_id AND ty.user_type_id = c.user_type_id)
"""

KEYLESS_TABLES_SQL = """
WITH pk AS (SELECT DISTINCT object_id, index_id FROM cat_indexes WHERE is_primary_key),
pk_cols AS (
  SELECT DISTINCT ic.object_id, ic.column_id FROM cat_index_columns ic
  JOIN pk ON pk.object_id = ic.object_id AND pk.index_id = ic.index_id
)
SELECT t.object_id, t.schema_name, t.name AS table_name,
       CASE WHEN NOT EXISTS (SELECT 1 FROM pk WHERE pk.object_id = t.object_id) THEN 'no_primary_key'
            ELSE 'only_key_columns' END AS problem
FROM cat_tables t
WHERE NOT EXISTS (SELECT 1 FROM pk WHERE pk.object_id = t.object_id)
   OR NOT EXISTS (SELECT 1 FROM cat_columns c WHERE c.object_id = t.object_id
                  AND NOT EXISTS (SELECT 1 FROM pk_cols k WHERE k.object_id = c.object_id AND k.column_id = c.column_id))
"""


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of every catalog table with its type name."""
    t = tables(spark, base_dir)
    return cat.describe_columns(t.cat_tables, t.cat_columns, t.cat_types)


def primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key columns of every catalog table in key order."""
    t = tables(spark, base_dir)
    return cat.primary_keys(t.cat_tables, t.cat_columns, t.cat_indexes, t.cat_index_columns)


def type_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalog type with its destination type."""
    return cat.type_mapping(tables(spark, base_dir).cat_types)


def destination_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each table's 'name:TYPE,...' load schema, or the first unmapped column."""
    t = tables(spark, base_dir)
    return cat.destination_schema(t.cat_tables, t.cat_columns, t.cat_types)


def staging_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each table's staging-table load schema."""
    t = tables(spark, base_dir)
    return cat.staging_schema(t.cat_tables, t.cat_columns, t.cat_types)


def unmapped_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns a replica cannot carry, with the reason."""
    t = tables(spark, base_dir)
    return cat.unmapped_columns(t.cat_tables, t.cat_columns, t.cat_types)


def keyless_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables without a primary key, or with nothing but key columns."""
    t = tables(spark, base_dir)
    return cat.keyless_tables(t.cat_tables, t.cat_columns, t.cat_indexes, t.cat_index_columns)
