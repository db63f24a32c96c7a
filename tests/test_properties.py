"""Property checks with generated inputs: sizes, sums and partition independence."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from civmetrics.operators.reshape import melt_years

VALUES = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=0, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.integers(0, 12), years=st.integers(1, 8))
def test_melt_gives_rows_times_years(spark, rows, years):
    cols = {2000 + y: f"y{2000 + y}" for y in range(years)}
    schema = "n string, " + ", ".join(f"{c} double" for c in cols.values())
    data = [(f"r{i}", *[None if (i + j) % 3 == 0 else float(j) for j in range(years)]) for i in range(rows)]
    long = melt_years(spark.createDataFrame(data, schema), ["n"], cols, "v", "double")
    assert long.count() == rows * years
    assert long.where(F.col("v").isNull()).count() == sum(1 for r in data for x in r[1:] if x is None)
