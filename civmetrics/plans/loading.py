"""Jobs that build, write and refresh the warehouse tables.

Every job takes ``(spark, source_dir)``: ``source_dir`` holds the raw inputs
as Parquet tables. Written tables go to the session's warehouse (see
:mod:`civmetrics.sources.warehouse`), which replaces each table atomically,
so a rerun or a restart after a stop leaves the result of one clean run.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civmetrics.plans import star
from civmetrics.plans.star import with_star
from civmetrics.plans.study import Study, source_state
from civmetrics.sources.catalog import point_table, scan_table
from civmetrics.sources.files import read_csv
from civmetrics.sources.jdbc import write_jdbc
from civmetrics.sources.schemas import CURATED_SCHEMAS, RAW_SCHEMAS
from civmetrics.sources.tables import SourceTables, read_source
from civmetrics.sources.warehouse import Warehouse

STAGED_SOURCES = ("education_indicators", "income_per_head", "education_spending", "homicide_records")
STAR_TABLES = ("dim_country", "fact_education", "fact_gdp", "fact_homicide")

_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
_STAGE_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("staged_columns", T.IntegerType()),
    T.StructField("staged_rows", T.LongType()),
])


def staged_name(source: str) -> str:
    return f"staged_{source}"


def stage_sources(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Land the four raw sources unchanged (declared schemas, every row) as Parquet."""
    counts = warehouse.replace_all({staged_name(n): read_source(spark, source_dir, n) for n in STAGED_SOURCES})
    out = [(n, len(RAW_SCHEMAS[n].fields), counts[staged_name(n)]) for n in STAGED_SOURCES]
    return spark.createDataFrame(out, _STAGE_SCHEMA)


def stage_csv_sources(
    spark: SparkSession,
    sources: dict[str, tuple[str, str]],
    warehouse: Warehouse | None = None,
    multiline: bool = False,
    null_value: str = "",
) -> DataFrame:
    """Land raw CSV exports (name -> (path, separator)) as staged Parquet tables.

    Each file is read with the declared schema of its input (columns by
    position, header line skipped), so exports whose headers are spelled
    differently ("Countries and areas", "Unit of measurement") land under the
    staged column names. ``multiline`` is only needed for quoted values with
    line breaks; such files are read by one task each.
    """
    warehouse = warehouse or Warehouse(spark)
    frames = {
        staged_name(name): read_csv(spark, path, schema=RAW_SCHEMAS[name], sep=sep, multiline=multiline,
                                    null_value=null_value)
        for name, (path, sep) in sources.items()
    }
    counts = warehouse.replace_all(frames)
    out = [(n, len(RAW_SCHEMAS[n].fields), counts[staged_name(n)]) for n in sources]
    return spark.createDataFrame(out, _STAGE_SCHEMA)


def stage_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw sources; one row per source with column and row counts."""
    return stage_sources(spark, source_dir, Warehouse(spark))


def _write_star(study: Study, warehouse: Warehouse, key: str | None = None) -> dict[str, dict]:
    """Write the star tables, then the mart from the written star; nothing is published yet."""
    written = warehouse.write_all(study.star_tables(), key)
    tables = {name: warehouse.version(name, version) for name, version in written.items()}
    mart = star.datamart(tables["fact_education"], tables["dim_country"], tables["fact_gdp"], tables["fact_homicide"], study.year)
    return written | warehouse.write_all({"datamart": mart}, key)


def _row_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), _COUNT_SCHEMA)


def build_income_status_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income per head melted to (name, year) with each year's income status."""
    return Study(spark, source_dir).income_panel()


def _build_and_write(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse(spark)
    warehouse.replace(name, getattr(Study(spark, source_dir), name)())
    return warehouse.table(name)


def build_dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the country dimension."""
    return _build_and_write(spark, source_dir, "dim_country")


def build_fact_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the education fact of the snapshot year."""
    return _build_and_write(spark, source_dir, "fact_education")


def build_fact_gdp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the yearly education-spending fact."""
    return _build_and_write(spark, source_dir, "fact_gdp")


def build_fact_homicide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the yearly conviction fact."""
    return _build_and_write(spark, source_dir, "fact_homicide")


def build_datamart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the reporting data mart."""
    warehouse = Warehouse(spark)
    warehouse.replace("datamart", Study(spark, source_dir).datamart())
    return warehouse.table("datamart")


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the four star tables, replace them in the warehouse, report row counts."""
    return _row_counts(spark, Warehouse(spark).replace_all(Study(spark, source_dir).star_tables()))


def publish_named_tables(spark: SparkSession, source_dir: str, database: str = "default") -> DataFrame:
    """Publish the star tables and the mart as typed tables of ``database``; describe them as read back by name.

    Returns type, rows and non-NULL values of every column.
    """
    warehouse = Warehouse(spark)
    warehouse.publish(_write_star(Study(spark, source_dir), warehouse))
    described = []
    for name, schema in CURATED_SCHEMAS.items():
        point_table(spark, f"{database}.{name}", schema, warehouse.location(name))
        rows = scan_table(spark, f"{database}.{name}")
        counts = rows.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(c) for c in rows.columns])
        described.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.col("row_count"),
                     F.col(c).alias("non_null_count")) for c, kind in rows.dtypes]))))
    return reduce(DataFrame.unionByName, described)


def load_to_database(
    spark: SparkSession,
    source_dir: str,
    url: str,
    properties: dict[str, str] | None = None,
    truncate: bool = True,
    with_mart: bool = True,
) -> DataFrame:
    """Copy the star tables (and the mart) to a relational database over JDBC.

    Keys are checked in Spark beforehand (see ``checks.star_primary_keys``);
    ``truncate`` keeps the database's own table definitions and constraints.
    Row counts are observed while writing. The caller supplies the URL and
    credentials; nothing here holds a host or login.
    """
    study = Study(spark, source_dir)
    tables = study.star_tables()
    if with_mart:
        tables["datamart"] = study.datamart()
    counts = []
    for name, df in tables.items():
        observed = Observation(f"jdbc_rows_{name}_{uuid.uuid4().hex[:8]}")
        write_jdbc(df.observe(observed, F.count(F.lit(1)).alias("rows")), url, name, properties, truncate)
        counts.append((name, int(observed.get["rows"])))
    return spark.createDataFrame(counts, _COUNT_SCHEMA)


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage, build and load the star tables, then the mart, as one rerunnable job.

    The star is built from the staged copies and the mart from the written star.
    Every finished table is noted under the state of the input files, so a job
    started again after a stop goes on where it was; all tables are published
    together at the end.
    """
    warehouse = Warehouse(spark)
    key = hashlib.md5(repr((source_dir, source_state(spark, source_dir))).encode()).hexdigest()
    staged = warehouse.write_all({staged_name(n): read_source(spark, source_dir, n) for n in STAGED_SOURCES}, key)
    frames = {name: warehouse.version(staged_name(name), staged[staged_name(name)]) for name in STAGED_SOURCES}
    written = _write_star(Study(spark, source_dir, sources=SourceTables(spark, source_dir, frames)), warehouse, key)
    warehouse.publish(staged | written)
    return _row_counts(spark, {name: version["row_count"] for name, version in written.items()})


# ----------------------------------------------------------------------------
# SQL statements (DuckDB dialect) of the row counts the loading jobs report.

STAGE_RAW_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source_table, CAST({len(RAW_SCHEMAS[name].fields)} AS INTEGER) AS staged_columns, "
    f"CAST(count(*) AS BIGINT) AS staged_rows FROM {name}" for name in STAGED_SOURCES)

LOAD_WAREHOUSE_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in STAR_TABLES))

DAILY_REFRESH_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in (*STAR_TABLES, "datamart")))
