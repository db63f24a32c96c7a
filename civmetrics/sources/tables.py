"""Access to the raw input tables of a source folder.

A source folder holds one Parquet table per input, named after the input
(``education_indicators.parquet`` and so on). Every read uses the declared
schema, so no inference pass runs and types never drift between runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from civmetrics.sources.schemas import RAW_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    """Location of raw input ``name`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw input ``name`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(source_path(source_dir, name))


class SourceTables:
    """Lazily opened raw inputs of one source folder.

    ``frames`` replaces chosen inputs with given DataFrames (for example the
    staged copies in the warehouse).
    """

    def __init__(self, spark: SparkSession, source_dir: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.frames = dict(frames or {})

    def read(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def education(self) -> DataFrame:
        return self.read("education_indicators")

    @cached_property
    def income(self) -> DataFrame:
        return self.read("income_per_head")

    @cached_property
    def spending(self) -> DataFrame:
        return self.read("education_spending")

    @cached_property
    def homicide(self) -> DataFrame:
        return self.read("homicide_records")

    @cached_property
    def history(self) -> DataFrame:
        return self.read("education_history")

    @cached_property
    def overrides(self) -> DataFrame:
        return self.read("status_overrides")
