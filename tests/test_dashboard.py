"""Dashboard reports against independent DuckDB SQL over the same tables."""

import pytest

from salesloom.plans import dashboard as D
from tests.conftest import assert_same_rows

REPORTS = [
    "sales_summary_view", "sales_by_category", "profit_by_category",
    "sales_by_region", "quantity_by_sub_category", "weighted_margin_by_category",
    "avg_margin_by_category", "monthly_summary", "monthly_sales_trend",
    "default_year", "monthly_sales_filled", "loss_share", "loss_by_category",
    "loss_by_region", "loss_lines", "profit_by_discount", "dashboard_kpis",
    "top_cities", "filter_options", "dependent_options", "empty_filter_check", "format_kpi_strings",
    "category_scorecard", "region_scorecard",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, mid_dir, duck_mid, name):
    df = getattr(D, name)(spark, mid_dir)
    assert_same_rows(df, duck_mid, getattr(D, name.upper() + "_SQL"))


def test_filters_and_empty_choice(spark, mid_dir):
    view = D.filtered_view(spark, mid_dir, years=[2020], regions=["Coastal"])
    rows = view.select("year", "region").distinct().collect()
    assert rows and all(r.year == 2020 and r.region == "Coastal" for r in rows)
    assert D.empty_filter_check(spark, mid_dir, years=[1900]).first().is_empty is True
    share = D.loss_share(spark, mid_dir, years=[1900]).first()
    assert share.total_rows == 0 and share.loss_pct is None
    assert D.default_year(spark, mid_dir, years=[1900]).first().year == 1900


def test_monthly_filled_has_twelve_calendar_months(spark, mid_dir):
    rows = D.monthly_sales_filled(spark, mid_dir, years=[2019]).collect()
    assert [r.month for r in rows] == list(range(1, 13))
    assert rows[1].month_name == "February" and rows[1].sales == 0.0


def test_kpi_text(spark, mid_dir, duck_mid):
    row = D.format_kpi_strings(spark, mid_dir).first()
    kpi = D.dashboard_kpis(spark, mid_dir).first()
    assert row.sales_text == "$" + f"{round(kpi.total_sales):,}"
    assert row.margin_text == f"{kpi.avg_profit_margin:.2f}%"
    loss = D.loss_share(spark, mid_dir).first()
    assert row.loss_text == f"{loss.loss_rows} of {loss.total_rows}"
    assert row.loss_pct_text == f"{loss.loss_pct:.2f}%"


def test_dashboard_panels_cover_every_panel(spark, mid_dir):
    panels = {r.panel for r in D.dashboard_panels(spark, mid_dir).select("panel").distinct().collect()}
    assert panels == {
        "kpis", "loss_share", "monthly_sales", "sales_by_category", "top_cities",
        "avg_margin_by_category", "loss_by_category", "loss_by_region", "profit_by_discount",
    }


@pytest.mark.parametrize("years", [(), (2020,)])
def test_refresh_panels_equal_single_reports(spark, mid_dir, years):
    import math
    from salesloom.operators import reports as R
    panels = D.dashboard_refresh(spark, mid_dir, years=years)
    view = D.filtered_view(spark, mid_dir, years=years, extra_columns=("month",))
    direct = {
        "kpis": R.dashboard_kpis(view), "sales_by_category": R.sales_by_category(view),
        "monthly_sales": R.monthly_sales_filled(view, years), "top_cities": R.top_cities(view),
        "avg_margin_by_category": R.avg_margin_by_category(view), "loss_share": R.loss_share(view),
        "loss_by_category": R.loss_by_category(view), "loss_by_region": R.loss_by_region(view),
        "profit_by_discount": R.profit_by_discount(view),
        "kpi_text": R.format_kpi_strings(R.headline_figures(view)),
    }
    for name, df in direct.items():
        a = sorted((tuple(r) for r in panels[name].collect()), key=str)
        b = sorted((tuple(r) for r in df.collect()), key=str)
        assert len(a) == len(b), name
        for ra, rb in zip(a, b):
            for x, y in zip(ra, rb):
                assert (math.isclose(x, y, rel_tol=1e-9) if isinstance(x, float) else x == y), (name, ra, rb)


def test_odd_tables_match_sql(spark):
    import os
    from tests.conftest import data_root, duck_for
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    con = duck_for(odd)
    for name in REPORTS + ["format_kpi_strings"]:
        assert_same_rows(getattr(D, name)(spark, odd), con, getattr(D, name.upper() + "_SQL"))


def test_hand_made_edge_rows(spark):
    from salesloom.functions import is_loss, profit_label, row_margin
    from salesloom.operators.cleansing import validate_ranges
    from salesloom.operators.reports import top_cities
    # Rows made up for the test.
    rows = [(0.0, 5.0, 0.0), (None, 5.0, 1.0), (10.0, 0.0, -0.01), (10.0, None, 1.01),
            (float("nan"), 1.0, None), (10.0, -1.0, 0.5)]
    df = spark.createDataFrame(rows, "sales double, profit double, discount double")
    got = df.select(row_margin().alias("m"), profit_label().alias("l"), is_loss().alias("x")).collect()
    assert [r.m for r in got[:2]] == [0.0, 0.0]
    assert [r.l for r in got[2:4]] == [1, 0] and [r.x for r in got[2:4]] == [False, False]
    assert got[5].x is True and got[5].m == -10.0
    kept = validate_ranges(spark.createDataFrame(
        [(1.0, 0.0), (1.0, 1.0), (1.0, -0.01), (1.0, 1.01), (1.0, None), (float("nan"), 0.5)],
        "sales double, discount double")).collect()
    assert sorted(r.discount for r in kept) == [0.0, 1.0]
    cities = spark.createDataFrame(
        [("B", "S", 5.0), ("A", "T", 5.0), ("A", "S", 5.0), ("C", "S", 9.0), ("D", "S", 8.0),
         ("E", "S", 7.0), ("F", "S", None)], "city string, state string, sales double")
    top = [(r.city, r.state) for r in top_cities(cities).collect()]
    assert top == [("C", "S"), ("D", "S"), ("E", "S"), ("A", "S"), ("A", "T")]


def test_distinct_rows_are_counted_in_the_pass_that_fills_the_cube(spark, mid_dir):
    from salesloom.operators import reports as R
    view = D.filtered_view(spark, mid_dir, extra_columns=("month",))
    # Ids made up for the test: alike numbers, other prefixes, none and very long numbers.
    odd = ["ROW_7", "ROW_07", "row_7", "7", "", "ROW_", "ROW_-7", "x" * 40, "9" * 30, "8" * 12 + "9" * 18, "ROW_64", "ROW_64 ", None, "a\n1"]
    ids = spark.createDataFrame([(i, v) for i, v in enumerate(odd * 2)], "n int, odd_id string")
    rows = view.limit(1).drop("row_id").join(ids).withColumnRenamed("odd_id", "row_id").select(view.columns)
    for df in (view, view.unionByName(rows), view.limit(0)):
        rollup = R.dashboard_rollup(df)
        assert R.distinct_row_ids(rollup).first().total_orders == df.select("row_id").dropna().distinct().count()
    text = R.dashboard_rollup(view)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Join Inner") == 4
