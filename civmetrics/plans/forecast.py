"""Forecasts of each area's yearly figures from their own level and trend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civmetrics.plans.yearly import filled_series, yearly_panel
from civmetrics.sources.tables import SourceTables
from civmetrics.sources.warehouse import Warehouse

WEIGHTS = np.arange(1, 10) / 10
YEARS_AHEAD = 5


def _smoothed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Last level, last trend and root mean square error of series of one length, one series a row.

    Every pair of weights is tried for every series at once. Pairs whose squared
    errors are within a billionth of the smallest count as equal; the first wins.
    """
    level_weight, trend_weight = (w.ravel() for w in np.meshgrid(WEIGHTS, WEIGHTS, indexing="ij"))
    level = np.repeat(values[:, 1:2], len(level_weight), axis=1)
    trend = np.repeat(values[:, 1:2] - values[:, :1], len(level_weight), axis=1)
    squares = np.zeros_like(level)
    for now in values.T[2:]:
        expected = level + trend
        squares += (now[:, None] - expected) ** 2
        new = level_weight * now[:, None] + (1 - level_weight) * expected
        trend = trend_weight * (new - level) + (1 - trend_weight) * trend
        level = new
    best = (squares <= squares.min(axis=1, keepdims=True) * (1 + 1e-9)).argmax(axis=1)
    rows = np.arange(len(values))
    return level[rows, best], trend[rows, best], np.sqrt(squares[rows, best] / (values.shape[1] - 2))


def _project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, same in batch.groupby(batch["series"].str.len()):
            level, trend, error = _smoothed(np.stack(same["series"].to_numpy()).astype(float))
            yield pd.concat([pd.DataFrame({
                "country": same["country"].to_numpy(), "measure": same["measure"].to_numpy(),
                "year": same["last"].to_numpy() + ahead, "forecast": level + ahead * trend, "error": error,
            }) for ahead in range(1, YEARS_AHEAD + 1)])


def forecasts(series: DataFrame) -> DataFrame:
    """Five years after the end of each series of at least three years, with the error of one-year forecasts.

    Takes country, measure, year and value without gaps. Level and trend follow
    the series by double exponential smoothing. A series holds at most one value
    for each year covered, so it fits in a row.
    """
    whole = series.groupBy("country", "measure").agg(
        F.max("year").alias("last"), F.array_sort(F.collect_list(F.struct("year", "value"))).alias("cells"))
    known = whole.where(F.size("cells") >= 3).select("country", "measure", "last", F.col("cells.value").alias("series"))
    found = known.mapInPandas(_project, "country string, measure string, year int, forecast double, error double")
    return found.select("country", "measure", "year", F.round("forecast", 6).alias("forecast"), F.round("error", 6).alias("error"))


def forecast_yearly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return each area's yearly figures projected five years ahead."""
    warehouse = Warehouse(spark)
    panel = yearly_panel(SourceTables(spark, source_dir), together=True)
    warehouse.replace("yearly_forecast", forecasts(filled_series(panel)))
    return warehouse.table("yearly_forecast")
