"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import re

from salesloom.operators.keys import number_rows
from salesloom.plans import dashboard as D


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_filters_and_columns_reach_the_scans(spark, mid_dir):
    text = plan_text(D.sales_by_category(spark, mid_dir, years=[2020], regions=["Coastal"]))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(year,2020\)", text)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(region,Coastal\)", text)
    fact_schema = re.search(r"fact_sales\.parquet\]\nPushedFilters: .*\nReadSchema: (struct<[^>]*>)", text)
    assert fact_schema, text
    assert "customer_id" not in fact_schema.group(1) and "profit" not in fact_schema.group(1)


def test_numbering_never_uses_a_single_partition(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/order_lines.parquet").select("line_no")
    text = plan_text(number_rows(lines, "line_no"), mode="extended")
    assert "SinglePartition" not in text
    assert "Window" not in text


def test_dashboard_cube_keeps_partial_aggregation(spark, mid_dir):
    from salesloom.operators import reports
    view = D.filtered_view(spark, mid_dir, extra_columns=("month",))
    text = plan_text(reports.dashboard_rollup(view))
    assert text.count("HashAggregate") >= 2
