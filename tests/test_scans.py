"""Reports that read the facts only once."""

import pytest

from salesloom.plans import dashboard as D
from tests.test_plans import plan_text


@pytest.mark.parametrize("report", [D.dependent_options, D.monthly_sales_filled, D.format_kpi_strings])
def test_one_scan_of_the_facts(spark, mid_dir, report):
    physical = plan_text(report(spark, mid_dir), mode="simple")
    assert physical.count("fact_sales.parquet") == 1
