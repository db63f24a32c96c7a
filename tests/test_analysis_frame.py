"""The analysis frames agree with their SQL statements (brute-force nearest rows)."""

import pytest

from civmetrics.plans import analysis, reports
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sample_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zero_frame_matches_sql(spark, folder):
    src = sample_dir(folder)
    assert_same_rows(reports.analysis_frame_zero(spark, src), duck_for(src).sql(analysis.ANALYSIS_FRAME_ZERO_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_knn_frame_matches_brute_force_sql(spark, folder):
    src = sample_dir(folder)
    assert_same_rows(reports.analysis_frame_knn(spark, src), duck_for(src).sql(analysis.ANALYSIS_FRAME_KNN_SQL))


def test_knn_answer_does_not_depend_on_block_size(spark):
    from civmetrics.operators.impute import knn_impute
    from civmetrics.plans.study import Study
    merged = analysis.merged_snapshot(Study(spark, sample_dir("odd")))
    small = knn_impute(merged, analysis.KNN_MEASURES, block_rows=150)
    whole = knn_impute(merged, analysis.KNN_MEASURES, block_rows=100_000)
    assert small.count() == whole.count()
    assert small.exceptAll(whole).count() == 0 and whole.exceptAll(small).count() == 0
