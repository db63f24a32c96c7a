"""A profile of all homicide figures delivered so far, kept up to date from one stored summary per delivery."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civmetrics.operators.reshape import with_scalars
from civmetrics.sources.tables import read_source
from civmetrics.sources.warehouse import Warehouse

#: Sketch sizes: distinct areas within about 1 %, ranks within about 0.2 % of the rows.
HLL_BITS, KLL_SIZE = 14, 2000


def summarise(rows: DataFrame) -> DataFrame:
    """One mergeable summary for each year and unit of ``rows``: exact counts and bounds, sketches of areas and values."""
    value = F.col("value").cast("double")
    return rows.groupBy("year", "unit_of_measurement").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(value.isNull()).alias("missing_values"), F.min(value).alias("min_value"),
        F.max(value).alias("max_value"), F.hll_sketch_agg("country", F.lit(HLL_BITS)).alias("areas"),
        F.kll_sketch_agg_double(value, F.lit(KLL_SIZE)).alias("ranks"))


class DeliveryProfile:
    """Summaries of deliveries in the warehouse; each delivery holds all rows of its years."""

    def __init__(self, warehouse: Warehouse, name: str = "homicide_delivery_profile"):
        self.warehouse, self.name = warehouse, name

    def add(self, rows: DataFrame) -> None:
        """Store the summaries of a delivery. Only its own rows are read; a year delivered again replaces its summary."""
        summaries = summarise(rows)
        written = self.warehouse.write_outcomes(self.name, summaries.withColumn("outcome", F.col("year").cast("string")))
        if written:
            self.warehouse.publish(written)

    def profile(self) -> DataFrame | None:
        """For every delivered year and unit seen by then, the profile of all rows up to that year; None before the first delivery.

        Reads summaries only. Counts and extremes are exact; ``areas`` is an
        estimate, and quartiles are values of nearly the right rank.
        """
        known = self.warehouse.parts(self.name)
        if known is None:
            return None
        known = known.drop("part")
        first = known.groupBy("unit_of_measurement").agg(F.min("year").alias("first"))
        years = known.groupBy().agg(F.sort_array(F.collect_set("year")).alias("years"))  # one number for each year
        grid = with_scalars(first, years).select("unit_of_measurement", F.explode(F.filter("years", lambda y: y >= F.col("first"))).alias("year"))
        so_far = Window.partitionBy("unit_of_measurement").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
        merged = grid.join(known, ["unit_of_measurement", "year"], "left").select(
            "year", "unit_of_measurement", *[F.sum(c).over(so_far).alias(c) for c in ("row_count", "missing_values")],
            F.hll_sketch_estimate(F.hll_union_agg("areas").over(so_far)).alias("areas"), F.min("min_value").over(so_far).alias("min_value"),
            F.max("max_value").over(so_far).alias("max_value"), F.kll_merge_agg_double("ranks").over(so_far).alias("ranks"))
        filled = F.col("row_count") > F.col("missing_values")
        quartile = lambda p, name: F.when(filled, F.kll_sketch_get_quantile_double("ranks", F.lit(p))).alias(name)
        return merged.select("year", "unit_of_measurement", "row_count", "missing_values", "areas", "min_value", quartile(0.25, "q25"),
                             quartile(0.5, "median"), quartile(0.75, "q75"), "max_value")


def profile_after_each_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the homicide records year by year and return the profile after each year's delivery."""
    name = f"homicide_delivery_profile_{hashlib.md5(source_dir.encode()).hexdigest()[:16]}"
    deliveries = DeliveryProfile(Warehouse(spark), name)
    deliveries.add(read_source(spark, source_dir, "homicide_records"))
    return deliveries.profile()
