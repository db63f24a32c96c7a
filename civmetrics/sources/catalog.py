"""Typed catalog tables for the curated star schema and the data mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def point_table(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Let the typed table ``name`` hold the Parquet files at ``location``; it is declared if missing.

    Readers see the earlier files or the new ones. The files belong to their
    writer: dropping the table leaves them.
    """
    place = location.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
        spark.catalog.refreshTable(name)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{place}'")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a catalog table."""
    return spark.table(name)
