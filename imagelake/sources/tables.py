"""Saving and reading tables.

``save_table`` creates the schema if missing, writes a managed table and sets
table properties, so a saved embedding table is readable by name.  Formats
other than Parquet (for example Delta, whose change feed the property names)
pass through when installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHANGE_FEED_PROPERTY = "delta.enableChangeDataFeed"


def read_parquet(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    sql = f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)}"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def save_table(df: DataFrame, name: str, mode: str = "errorifexists", format: str = "parquet",
               properties: dict[str, str] | None = None, schema_location: str | None = None,
               partition_by: list[str] | None = None) -> str:
    """Save ``df`` as a managed table ``schema.table``.

    The default mode fails when the table exists, so a rerun never silently
    replaces saved embeddings; ``overwrite`` and ``append`` are allowed."""
    spark = df.sparkSession
    if "." in name:
        create_schema(spark, name.rsplit(".", 1)[0], schema_location)
    writer = df.write.format(format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({props})")
    return name


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()
    return {r["key"]: r["value"] for r in rows}
