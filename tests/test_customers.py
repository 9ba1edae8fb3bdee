"""Cohort and basket jobs against DuckDB SQL, on ordinary and on odd tables."""

import pytest

from salesloom.plans import customers
from tests.conftest import assert_same_rows, duck_for, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["customer_cohorts", "sub_category_baskets"])
def test_job_matches_sql(spark, name, scale):
    folder = scale_dir(scale)
    assert_same_rows(getattr(customers, name)(spark, folder), duck_for(folder), getattr(customers, name.upper() + "_SQL"))
