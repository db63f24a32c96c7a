"""The star tables and the data mart agree with their SQL statements."""

import pytest

from civmetrics.plans import loading, star
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sample_dir

CASES = [
    ("build_income_status_panel", loading.build_income_status_panel, star.INCOME_STATUS_PANEL_SQL),
    ("build_dim_country", loading.build_dim_country, star.DIM_COUNTRY_SQL),
    ("build_fact_education", loading.build_fact_education, star.FACT_EDUCATION_SQL),
    ("build_fact_gdp", loading.build_fact_gdp, star.FACT_GDP_SQL),
    ("build_fact_homicide", loading.build_fact_homicide, star.FACT_HOMICIDE_SQL),
    ("build_datamart", loading.build_datamart, star.DATAMART_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_star_table_matches_sql(spark, folder, name, job, sql):
    src = sample_dir(folder)
    assert_same_rows(job(spark, src), duck_for(src).sql(sql))
