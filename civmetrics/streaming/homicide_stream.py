"""The conviction fact maintained from homicide records arriving as a stream.

Records may arrive in any order: a rate can come before its count and rows
for earlier years can come at any time, so no watermark can ever close a
key. The stream therefore keeps a compact state table, the multiset of
conviction measures as (country, region, subregion, year, unit, value,
copies). State and fact are stored by year, and each micro-batch rewrites only
the years it has rows for.

Exactly-once: each micro-batch publishes its years of the state and of the fact
in one atomic step tagged with the batch id. A batch replayed after a restart
finds its id already folded in and is skipped. Progress itself lives in the
streaming checkpoint.

The checkpoint knows files by their path only. A list of the files with size
and modification time is therefore kept beside it: added files go on from the
state, but if a file was replaced or removed, a new state is built from all files.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civmetrics.functions.columns import composite_key, whole_number
from civmetrics.operators.reshape import replicate
from civmetrics.plans.star import CONVICTED_INDICATOR, COUNT_UNIT, HOMICIDE_KEYS, RATE_UNIT, TOTAL
from civmetrics.sources.schemas import HOMICIDE_RECORDS
from civmetrics.sources.warehouse import Warehouse

STATE_TABLE = "homicide_measure_state"
FACT_TABLE = "fact_homicide_stream"
FILES_TABLE = "homicide_stream_files"
_STATE_COLS = (*HOMICIDE_KEYS, "unit_of_measurement", "value")


def _stream_id(path: str) -> str:
    return hashlib.md5(path.encode("utf-8")).hexdigest()[:16]


def _files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Size and modification time of every file that matches ``path``."""
    try:
        found = spark.read.format("binaryFile").load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    return {r[0]: (r[1], r[2]) for r in found.select("path", "length", F.unix_micros("modificationTime")).collect()}


class _StreamFiles:
    """The recorded input files of a path, tagged with the id of the state built from them."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, path: str):
        self.spark, self.warehouse, self.path = spark, warehouse, path
        self.name = f"{FILES_TABLE}_{_stream_id(path)}"
        self.stream = warehouse.tag(self.name)
        known = {r[0]: (r[1], r[2]) for r in warehouse.table(self.name).collect()} if self.stream else {}
        self.files = _files(spark, path)
        fresh = not self.stream or not known.items() <= self.files.items()
        if fresh:
            self.stream = uuid.uuid4().hex[:16]
        if fresh or known != self.files:
            self._record()

    def _record(self) -> None:
        rows = [(path, *state) for path, state in self.files.items()]
        self.warehouse.replace(self.name, self.spark.createDataFrame(rows, "path string, length long, modified long"),
                               tag=self.stream)

    def add_arrived(self) -> None:
        """Record files that came while the stream ran; it may have read them already."""
        now = _files(self.spark, self.path)
        if now.keys() - self.files.keys():
            self.files = now | self.files
            self._record()


def measures(records: DataFrame) -> DataFrame:
    """Total-by-total conviction rows of either unit, reduced to the state columns."""
    return records.where(
        (F.col("indicator") == CONVICTED_INDICATOR) & (F.col("category") == TOTAL) & (F.col("sex") == TOTAL)
        & F.col("unit_of_measurement").isin(COUNT_UNIT, RATE_UNIT)
    ).select(*_STATE_COLS)


def fact_from_state(state: DataFrame) -> DataFrame:
    """Pair counts with rates from a measure multiset (same rows as the batch build)."""
    counts = state.where(F.col("unit_of_measurement") == COUNT_UNIT).select(
        *HOMICIDE_KEYS, F.col("value").alias("_count"), F.col("copies").alias("_nl"))
    rates = state.where(F.col("unit_of_measurement") == RATE_UNIT).select(
        *HOMICIDE_KEYS, F.col("value").alias("_rate"), F.col("copies").alias("_nr"))
    joined = counts.join(rates, list(HOMICIDE_KEYS), "left")
    rows = replicate(joined, F.col("_nl") * F.coalesce(F.col("_nr"), F.lit(1)))
    return rows.select(
        "country", "year",
        whole_number(F.col("_count")).alias("number_convicted_for_intentional_homicide"),
        F.col("_rate").alias("rate_per_100k_population"),
        composite_key(F.col("country"), F.col("year")).alias("country_year"),
    )


class HomicideFactMaintainer:
    """Folds micro-batches of homicide records into the state and the fact."""

    def __init__(self, warehouse: Warehouse, suffix: str):
        self.warehouse = warehouse
        self.state_name = f"{STATE_TABLE}_{suffix}"
        self.fact_name = f"{FACT_TABLE}_{suffix}"

    def _applied(self) -> int:
        tag = self.warehouse.tag(self.state_name)
        return int(tag) if tag is not None else -1

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self._applied():
            return
        incoming = measures(batch).groupBy(*_STATE_COLS).agg(F.count(F.lit(1)).alias("copies")).persist()
        years = [r["year"] for r in incoming.select("year").distinct().collect()]
        versions = {self.state_name: {"slot": None, "row_count": len(years)}}  # carries the batch id
        if years:
            known = self.warehouse.parts(self.state_name, years)
            rows = incoming if known is None else known.drop("part").unionByName(incoming)
            state = rows.groupBy(*_STATE_COLS).agg(F.sum("copies").cast("long").alias("copies"))
            versions |= self.warehouse.write_parts(self.state_name, state, "year", years)
            fact = fact_from_state(self.warehouse.parts(self.state_name, among=versions))
            versions |= self.warehouse.write_parts(self.fact_name, fact, "year", years)
        self.warehouse.publish(versions, tag=str(batch_id))
        incoming.unpersist()

    def fact(self) -> DataFrame:
        """The maintained fact over all years."""
        rows = self.warehouse.parts(self.fact_name)
        if rows is None:
            spark = self.warehouse.spark
            none = measures(spark.createDataFrame([], HOMICIDE_RECORDS)).withColumn("copies", F.lit(1).cast("long"))
            rows = fact_from_state(none)
        return rows.select("country", "year", "number_convicted_for_intentional_homicide", "rate_per_100k_population", "country_year")


def maintain_fact_homicide(
    spark: SparkSession,
    records_path: str,
    warehouse: Warehouse | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every available homicide file matching ``records_path`` and return the fact.

    ``records_path`` is a folder or a glob of Parquet files. Files are read in
    arrival order; the query runs with an available-now trigger, so it stops
    once caught up, and a later call resumes from its checkpoint with only the
    new files. After a file was replaced or removed, all files are read again.
    """
    warehouse = warehouse or Warehouse(spark)
    inputs = _StreamFiles(spark, warehouse, records_path.rstrip("/"))
    suffix = inputs.stream
    maintainer = HomicideFactMaintainer(warehouse, suffix)
    reader = spark.readStream.schema(HOMICIDE_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(records_path)
    query = (
        stream.writeStream.foreachBatch(maintainer)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{suffix}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    inputs.add_arrived()
    return maintainer.fact()


def fact_homicide_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The conviction fact maintained from ``homicide_records`` read as a stream.

    The glob matches the table whether it is one Parquet file or a folder of
    part files.
    """
    return maintain_fact_homicide(spark, f"{source_dir.rstrip('/')}/homicide_records{{.parquet}}")
