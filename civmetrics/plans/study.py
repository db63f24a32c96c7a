"""One study over one source folder: the star tables, the mart and the frames.

Reports share the star build and the analysis frames. A ``Study`` builds each
of them lazily. With ``share=True`` (the study returned by :func:`study_for`)
each star table, the mart and both analysis frames are computed once per
Spark application and source folder and kept with
:func:`~civmetrics.operators.materialize.store`, so the reports that read
them do not rescan and rejoin the raw files.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civmetrics.plans import star
from civmetrics.sources.schemas import RAW_SCHEMAS, YEARS
from civmetrics.sources.tables import SourceTables


class Study:
    def __init__(self, spark: SparkSession, source_dir: str, year: int = star.SNAPSHOT_YEAR,
                 sources: SourceTables | None = None, share: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.year = year
        self.src = sources or SourceTables(spark, source_dir)
        self.share = share
        self._lock = threading.RLock()
        self._frames: dict[str, DataFrame] = {}
        self.state: tuple = ()

    def _shared(self, key: str, build) -> DataFrame:
        if not self.share:
            return build()
        with self._lock:
            if key not in self._frames:
                from civmetrics.operators.materialize import store
                self._frames[key] = store(build())
            return self._frames[key]

    # ------------------------------------------------------------- star tables
    def income_panel(self, years: Iterable[int] = YEARS) -> DataFrame:
        years = tuple(years)

        def build() -> DataFrame:
            return star.income_status_panel(self.src.income, self.src.overrides, years)

        return self._shared("income_panel", build) if years == YEARS else build()

    def dim_country(self) -> DataFrame:
        return self._shared("dim_country", lambda: star.dim_country(
            self.src.education, self.src.homicide, self.src.income, self.src.overrides, self.year))

    def fact_education(self) -> DataFrame:
        return self._shared("fact_education", lambda: star.fact_education(self.src.education, self.year))

    def fact_gdp(self, years: Iterable[int] = YEARS) -> DataFrame:
        years = tuple(years)

        def build() -> DataFrame:
            return star.fact_gdp(self.src.spending, years)

        return self._shared("fact_gdp", build) if years == YEARS else build()

    def fact_homicide(self) -> DataFrame:
        return self._shared("fact_homicide", lambda: star.fact_homicide(self.src.homicide))

    def snapshot_homicide(self) -> DataFrame:
        """The homicide facts of the study's year; the other years are paired only if the whole table is at hand."""
        this_year = F.col("year") == self.year
        if not self.share or "fact_homicide" in self._frames:
            return self.fact_homicide().where(this_year)
        return self._shared("snapshot_homicide", lambda: star.fact_homicide(self.src.homicide.where(this_year)))

    def star_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_country": self.dim_country(),
            "fact_education": self.fact_education(),
            "fact_gdp": self.fact_gdp(),
            "fact_homicide": self.fact_homicide(),
        }

    def datamart(self) -> DataFrame:
        return self._shared("datamart", lambda: star.datamart(
            self.fact_education(), self.dim_country(), self.fact_gdp([self.year]), self.snapshot_homicide(), self.year))

    # --------------------------------------------------------- analysis frames
    @cached_property
    def analysis_frame_zero(self) -> DataFrame:
        from civmetrics.plans.analysis import build_analysis_frame
        from civmetrics.operators.materialize import store
        return store(build_analysis_frame(self, impute="zero"))

    @cached_property
    def analysis_frame_knn(self) -> DataFrame:
        from civmetrics.plans.analysis import build_analysis_frame
        from civmetrics.operators.materialize import store
        return store(build_analysis_frame(self, impute="knn"))


_STUDIES: dict[tuple[str, str, int], Study] = {}
_STUDIES_LOCK = threading.Lock()


def source_state(spark: SparkSession, source_dir: str) -> tuple:
    """Path, size and modification time of every input file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in RAW_SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{name}.parquet")
        files = path.getFileSystem(conf)
        if files.exists(path):
            found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files.listStatus(path)]
    return tuple(sorted(found))


def study_for(spark: SparkSession, source_dir: str, year: int = star.SNAPSHOT_YEAR) -> Study:
    """The shared study of this Spark application for ``source_dir``; a new one when the input files have changed."""
    state = source_state(spark, source_dir)
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), year)
    with _STUDIES_LOCK:
        found = _STUDIES.get(key)
        if found is None or found.spark is not spark or found.state != state:
            found = Study(spark, source_dir, year, share=True)
            found.state = state
            _STUDIES[key] = found
        return found
