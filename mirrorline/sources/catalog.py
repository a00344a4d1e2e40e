"""The source database catalog, read as DataFrames over all tables at once.

Tables are identified by ``object_id`` (so one name in two schemas is two
tables), columns are ordered by ``column_id`` and key columns by
``key_ordinal``. Names are carried as data, never pasted into SQL, so ``$``,
spaces and dots survive.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.types import destination_type, is_mapped


@dataclass(eq=False)
class Catalog:
    """The five catalog relations. Lookups of one table's columns and key
    are remembered, since a run asks for them several times."""

    tables: DataFrame
    columns: DataFrame
    types: DataFrame
    indexes: DataFrame | None = None
    index_columns: DataFrame | None = None
    _memo: dict = field(default_factory=dict, repr=False)


def _tables(tables: DataFrame) -> DataFrame:
    return tables.select("object_id", "schema_name", F.col("name").alias("table_name"))


def describe_columns(tables: DataFrame, columns: DataFrame, types: DataFrame) -> DataFrame:
    """Every column of every table with its type name.

    Columns whose (system_type_id, user_type_id) pair has no type row are left
    out, as an inner join on both ids does.
    """
    t = _tables(tables)
    c = columns.select(
        "object_id", "column_id", F.col("name").alias("column_name"), "system_type_id",
        "user_type_id", "max_length", "precision", "scale", "is_nullable",
    )
    ty = types.select("system_type_id", "user_type_id", F.col("name").alias("type_name")).dropDuplicates(
        ["system_type_id", "user_type_id"]
    )
    return (
        t.join(c, "object_id")
        .join(ty, ["system_type_id", "user_type_id"])
        .select(
            "object_id", "schema_name", "table_name", "column_id", "column_name", "type_name",
            "system_type_id", "user_type_id", "max_length", "precision", "scale", "is_nullable",
        )
    )


def primary_keys(tables: DataFrame, columns: DataFrame, indexes: DataFrame, index_columns: DataFrame) -> DataFrame:
    """Primary-key columns of every table with their key order."""
    pk = indexes.where(F.col("is_primary_key")).select("object_id", "index_id").dropDuplicates()
    ic = index_columns.select("object_id", "index_id", "column_id", "key_ordinal")
    c = columns.select("object_id", "column_id", F.col("name").alias("column_name")).dropDuplicates(
        ["object_id", "column_id"]
    )
    return (
        ic.join(pk, ["object_id", "index_id"])
        .join(_tables(tables), "object_id")
        .join(c, ["object_id", "column_id"])
        .select("object_id", "schema_name", "table_name", "key_ordinal", "column_id", "column_name")
    )


def type_mapping(types: DataFrame) -> DataFrame:
    """Each catalog type with its destination type (NULL when unmapped)."""
    return types.select(
        "system_type_id", "user_type_id", F.col("name").alias("type_name"),
        destination_type("system_type_id").alias("destination_type"),
    )


def destination_schema(tables: DataFrame, columns: DataFrame, types: DataFrame) -> DataFrame:
    """Fold each table's described columns into 'name:TYPE,...' in column order.

    A table with an unmapped column gets a NULL schema and the first such
    column (by ``column_id``) in ``unmapped_column``; a table with no described
    columns gets ''.
    """
    described = describe_columns(tables, columns, types).select(
        "object_id", "column_id", "column_name", destination_type("system_type_id").alias("dest")
    )
    folded = described.groupBy("object_id").agg(
        F.sort_array(F.collect_list(F.struct("column_id", F.concat_ws(":", "column_name", "dest").alias("entry"))))
        .alias("entries"),
        F.min(F.when(F.col("dest").isNull(), F.struct("column_id", "column_name"))).alias("first_unmapped"),
    )
    return (
        _tables(tables)
        .join(folded, "object_id", "left")
        .select(
            "object_id", "schema_name", "table_name",
            F.when(F.col("first_unmapped").isNotNull(), F.lit(None).cast("string"))
            .otherwise(F.coalesce(F.array_join(F.transform("entries", lambda e: e["entry"]), ","), F.lit("")))
            .alias("schema_text"),
            F.col("first_unmapped.column_name").alias("unmapped_column"),
        )
    )


# Columns every staging table adds around the source columns.
STAGING_PREFIX = "cdc_operation:INT64"
STAGING_SUFFIX = "change_datetime:DATETIME,normalized_time:DATETIME,lsn:BYTES,seq:BYTES"


def staging_schema(tables: DataFrame, columns: DataFrame, types: DataFrame) -> DataFrame:
    """Load schema of each table's staging table: operation, source columns,
    commit time, merge stamp and position; NULL when the source schema is."""
    s = destination_schema(tables, columns, types)
    text = F.concat_ws(
        ",", F.lit(STAGING_PREFIX), F.when(F.col("schema_text") != "", F.col("schema_text")), F.lit(STAGING_SUFFIX)
    )
    return s.select(
        "object_id", "schema_name", "table_name",
        F.when(F.col("schema_text").isNotNull(), text).alias("staging_schema"),
    )


def unmapped_columns(tables: DataFrame, columns: DataFrame, types: DataFrame) -> DataFrame:
    """Columns a replica cannot carry, one row per column and problem.

    'unknown_type': the system type has no mapping; 'missing_type_row': no
    type row has the column's (system_type_id, user_type_id) pair.
    """
    c = columns.select(
        "object_id", "column_id", F.col("name").alias("column_name"), "system_type_id", "user_type_id"
    ).join(_tables(tables), "object_id")
    pairs = types.select("system_type_id", "user_type_id").dropDuplicates()
    cols = ["object_id", "schema_name", "table_name", "column_id", "column_name", "system_type_id", "user_type_id"]
    unknown = c.where(~is_mapped("system_type_id")).select(*cols, F.lit("unknown_type").alias("reason"))
    missing = c.join(pairs, ["system_type_id", "user_type_id"], "left_anti").select(
        *cols, F.lit("missing_type_row").alias("reason")
    )
    return unknown.unionByName(missing)


def keyless_tables(tables: DataFrame, columns: DataFrame, indexes: DataFrame, index_columns: DataFrame) -> DataFrame:
    """Tables incremental replication cannot merge as they stand.

    'no_primary_key': no primary-key index; 'only_key_columns': every column
    belongs to the primary key, so there is nothing to update.
    """
    pk_index = indexes.where(F.col("is_primary_key")).select("object_id", "index_id").dropDuplicates()
    pk_cols = (
        index_columns.join(pk_index, ["object_id", "index_id"]).select("object_id", "column_id").dropDuplicates()
    )
    non_key = (
        columns.select("object_id", "column_id").dropDuplicates()
        .join(pk_cols, ["object_id", "column_id"], "left_anti")
        .select("object_id").distinct().withColumn("has_non_key", F.lit(True))
    )
    has_pk = pk_index.select("object_id").distinct().withColumn("has_pk", F.lit(True))
    t = _tables(tables).join(has_pk, "object_id", "left").join(non_key, "object_id", "left")
    problem = (
        F.when(F.col("has_pk").isNull(), F.lit("no_primary_key"))
        .when(F.col("has_non_key").isNull(), F.lit("only_key_columns"))
    )
    return t.select("object_id", "schema_name", "table_name", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def find_table(tables: DataFrame, schema_name: str, table_name: str) -> int:
    """The object_id of ``schema.table``; raises when absent or ambiguous."""
    rows = (
        tables.where((F.col("schema_name") == schema_name) & (F.col("name") == table_name))
        .select("object_id").distinct().limit(2).collect()
    )
    if len(rows) != 1:
        raise ValueError(f"table {schema_name}.{table_name} found {len(rows)} times in the catalog")
    return int(rows[0][0])


@dataclass
class TableColumn:
    column_id: int
    name: str
    system_type_id: int
    user_type_id: int
    precision: int
    scale: int


def table_columns(catalog: Catalog, schema_name: str, table_name: str) -> list[TableColumn]:
    """One table's columns in column order (one table's metadata, small)."""
    key = ("columns", schema_name, table_name)
    if key not in catalog._memo:
        catalog._memo[key] = _table_columns(catalog, schema_name, table_name)
    return catalog._memo[key]


def _table_columns(catalog: Catalog, schema_name: str, table_name: str) -> list[TableColumn]:
    t = catalog.tables.where((F.col("schema_name") == schema_name) & (F.col("name") == table_name)).select("object_id")
    rows = (
        catalog.columns.join(t, "object_id")
        .select("object_id", "column_id", "name", "system_type_id", "user_type_id", "precision", "scale")
        .dropDuplicates(["object_id", "column_id"]).collect()
    )
    if len({r[0] for r in rows}) != 1:
        raise ValueError(f"table {schema_name}.{table_name} is not in the catalog once with columns")
    rows = sorted(rows, key=lambda r: r[1])
    return [TableColumn(int(r[1]), r[2], int(r[3]), int(r[4]), int(r[5] or 0), int(r[6] or 0)) for r in rows]


def table_keys(catalog: Catalog, schema_name: str, table_name: str) -> list[str]:
    """One table's primary-key column names in key order; [] without a key."""
    if catalog.indexes is None or catalog.index_columns is None:
        raise ValueError("catalog has no index relations")
    key = ("keys", schema_name, table_name)
    if key in catalog._memo:
        return catalog._memo[key]
    oid = find_table(catalog.tables, schema_name, table_name)
    rows = (
        primary_keys(catalog.tables, catalog.columns, catalog.indexes, catalog.index_columns)
        .where(F.col("object_id") == oid).select("key_ordinal", "column_name").orderBy("key_ordinal").collect()
    )
    catalog._memo[key] = [r[1] for r in rows]
    return catalog._memo[key]
