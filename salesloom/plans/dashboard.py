"""Dashboard jobs: every panel of the sales dashboard for one filter choice.

Each job reads the star tables of ``data_dir``, builds the sales view,
applies the filter (years, categories, regions; an empty list keeps all) and
returns one report. Only aggregated rows ever leave the executors.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their own names; the tests compare each job with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.operators import reports, views
from salesloom.session import cut_lineage
from salesloom.sources.tables import read_star, read_table

Years = Sequence[int]
Names = Sequence[str]


def filtered_view(
    spark: SparkSession,
    data_dir: str,
    years: Years = (),
    categories: Names = (),
    regions: Names = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """The sales view of ``data_dir`` restricted to a filter choice."""
    view = views.sales_view_from_star(read_star(spark, data_dir), extra_columns)
    return views.filter_view(view, years, categories, regions)


def sales_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat sales view, also registered as ``v_sales_summary``."""
    view = views.sales_view_from_star(read_star(spark, data_dir))
    view.createOrReplaceTempView("v_sales_summary")
    return view


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summary, also registered as ``v_monthly_summary``."""
    star = read_star(spark, data_dir)
    out = views.monthly_summary(
        star["fact_sales"], star["dimension_date"], star["dimension_product"],
        star["dimension_location"],
    )
    out.createOrReplaceTempView("v_monthly_summary")
    return out


def sales_by_category(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.sales_by_category(filtered_view(spark, data_dir, years, categories, regions))


def profit_by_category(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.profit_by_category(filtered_view(spark, data_dir, years, categories, regions))


def sales_by_region(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.sales_by_region(filtered_view(spark, data_dir, years, categories, regions))


def quantity_by_sub_category(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.quantity_by_sub_category(filtered_view(spark, data_dir, years, categories, regions))


def weighted_margin_by_category(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.weighted_margin_by_category(filtered_view(spark, data_dir, years, categories, regions))


def avg_margin_by_category(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.avg_margin_by_category(filtered_view(spark, data_dir, years, categories, regions))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sales_trend(monthly_summary(spark, data_dir))


def monthly_sales_filled(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    view = filtered_view(spark, data_dir, years, categories, regions, extra_columns=("month",))
    return reports.monthly_sales_filled(view, years)


def loss_share(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.loss_share(filtered_view(spark, data_dir, years, categories, regions))


def loss_by_category(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.loss_by_category(filtered_view(spark, data_dir, years, categories, regions))


def loss_by_region(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.loss_by_region(filtered_view(spark, data_dir, years, categories, regions))


def loss_lines(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.loss_lines(filtered_view(spark, data_dir, years, categories, regions))


def profit_by_discount(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.profit_by_discount(filtered_view(spark, data_dir, years, categories, regions))


def dashboard_kpis(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.dashboard_kpis(filtered_view(spark, data_dir, years, categories, regions))


def format_kpi_strings(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    view = filtered_view(spark, data_dir, years, categories, regions)
    return reports.format_kpi_strings(reports.headline_figures(view))


def top_cities(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = (), k: int = 5):
    return reports.top_cities(filtered_view(spark, data_dir, years, categories, regions), k)


def default_year(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.default_year(filtered_view(spark, data_dir, years, categories, regions), years)


def dependent_options(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = (),
                      category: str | None = None):
    view = filtered_view(spark, data_dir, years, categories, regions)
    return reports.dependent_options(view, category)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_options(
        read_table(spark, data_dir, "dimension_date"),
        read_table(spark, data_dir, "dimension_product"),
        read_table(spark, data_dir, "dimension_location"),
    )


def empty_filter_check(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.empty_filter_check(filtered_view(spark, data_dir, years, categories, regions))


def category_scorecard(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.category_scorecard(filtered_view(spark, data_dir, years, categories, regions))


def region_scorecard(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    return reports.region_scorecard(filtered_view(spark, data_dir, years, categories, regions))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    years: Years = (),
    categories: Names = (),
    regions: Names = (),
) -> dict[str, DataFrame]:
    """Every dashboard panel for one filter choice, keyed by panel name.

    The filtered view is joined and read once (see
    :func:`salesloom.operators.reports.dashboard_rollup`), and every panel
    aggregates the small cube made of it. The cube is checkpointed, so panels
    fetched one by one do not recompute it and nothing stays pinned in
    executor memory between refreshes.
    """
    view = filtered_view(spark, data_dir, years, categories, regions, extra_columns=("month",))
    rollup = cut_lineage(reports.dashboard_rollup(view))
    cube, rows = cut_lineage(reports.dashboard_cube(rollup)), cut_lineage(reports.distinct_row_ids(rollup))
    return reports.panels_from_cube(cube, rows, years)


def dashboard_panels(spark, data_dir, years: Years = (), categories: Names = (), regions: Names = ()):
    """All dashboard panels as one long table of (panel, item, label, value).

    Each panel is computed from the shared filtered view and flattened to a
    text label and a numeric value per entry; ``item`` is the entry's rank in
    the panel's display order. Every panel is an aggregate, so the ranking
    windows run over a handful of rows.
    """
    panels = dashboard_refresh(spark, data_dir, years, categories, regions)

    def rows(panel: str, df: DataFrame, label, value, order) -> DataFrame:
        w = Window.partitionBy(F.lit(panel)).orderBy(*order)
        return df.select(
            F.lit(panel).alias("panel"),
            F.row_number().over(w).cast("int").alias("item"),
            label.cast("string").alias("label"),
            value.cast("double").alias("value"),
        )

    def metrics(panel: str, df: DataFrame, names: list[str]) -> DataFrame:
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("item"), F.lit(n).alias("label"),
                     F.col(n).cast("double").alias("value"))
            for i, n in enumerate(names)
        ])).alias("m"))
        return stacked.select(F.lit(panel).alias("panel"), "m.item", "m.label", "m.value")

    desc, asc = (lambda c: F.col(c).desc_nulls_last()), (lambda c: F.col(c).asc_nulls_last())
    parts = [
        metrics("kpis", panels["kpis"], ["total_sales", "total_profit", "total_orders", "avg_profit_margin"]),
        metrics("loss_share", panels["loss_share"], ["loss_rows", "total_rows", "loss_pct"]),
        rows("monthly_sales", panels["monthly_sales"], F.col("month_name"), F.col("sales"), [asc("month")]),
        rows("sales_by_category", panels["sales_by_category"], F.col("category"), F.col("total_sales"),
             [desc("total_sales"), asc("category")]),
        rows("top_cities", panels["top_cities"], F.col("city_state"), F.col("total_sales"),
             [desc("total_sales"), asc("city"), asc("state")]),
        rows("avg_margin_by_category", panels["avg_margin_by_category"], F.col("category"),
             F.col("avg_profit_margin"), [desc("avg_profit_margin"), asc("category")]),
        rows("loss_by_category", panels["loss_by_category"], F.col("category"), F.col("profit"),
             [asc("profit"), asc("category")]),
        rows("loss_by_region", panels["loss_by_region"], F.col("region"), F.col("profit"),
             [asc("profit"), asc("region")]),
        rows("profit_by_discount", panels["profit_by_discount"], F.col("discount"), F.col("profit"),
             [asc("discount")]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) over the five star tables, unfiltered.

SALES_VIEW_SQL = """
WITH v AS (
  SELECT f.row_id, f.customer_id, o.order_id, o.ship_mode, p.product_id, p.category,
         p.sub_category, d.order_date, d.year, d.month_name, d.quarter, d.month,
         l.country, l.city, l.state, l.region, f.sales, f.quantity, f.discount, f.profit,
         CASE WHEN f.sales > 0 THEN f.profit / f.sales * 100 ELSE 0 END AS profit_margin_pct
  FROM fact_sales f
  JOIN dimension_order o ON f.order_id = o.order_id
  JOIN dimension_product p ON f.product_id = p.product_id
  JOIN dimension_date d ON f.date_id = d.date_id
  JOIN dimension_location l ON f.location_id = l.location_id)
"""

SALES_SUMMARY_VIEW_SQL = SALES_VIEW_SQL + """
SELECT row_id, customer_id, order_id, ship_mode, product_id, category, sub_category,
       order_date, year, month_name, quarter, country, city, state, region,
       sales, quantity, discount, profit, profit_margin_pct FROM v
"""

SALES_BY_CATEGORY_SQL = SALES_VIEW_SQL + """
SELECT category, sum(sales) AS total_sales FROM v GROUP BY category
"""

PROFIT_BY_CATEGORY_SQL = SALES_VIEW_SQL + """
SELECT category, sum(profit) AS total_profit FROM v GROUP BY category
"""

SALES_BY_REGION_SQL = SALES_VIEW_SQL + """
SELECT region, sum(sales) AS total_sales FROM v GROUP BY region
"""

QUANTITY_BY_SUB_CATEGORY_SQL = SALES_VIEW_SQL + """
SELECT sub_category, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM v GROUP BY sub_category
"""

WEIGHTED_MARGIN_BY_CATEGORY_SQL = SALES_VIEW_SQL + """
SELECT category,
       CASE WHEN sum(sales) = 0 THEN NULL ELSE sum(profit) / sum(sales) * 100 END AS profit_margin
FROM v GROUP BY category
"""

AVG_MARGIN_BY_CATEGORY_SQL = SALES_VIEW_SQL + """
SELECT category, avg(profit_margin_pct) AS avg_profit_margin FROM v GROUP BY category
"""

MONTHLY_SUMMARY_SQL = """
SELECT d.year, d.month, d.month_name, p.category, l.region,
       CAST(count(f.row_id) AS BIGINT) AS total_orders, sum(f.sales) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, sum(f.profit) AS total_profit,
       avg(f.profit) AS avg_profit,
       avg(CASE WHEN f.sales > 0 THEN f.profit / f.sales * 100 ELSE 0 END) AS avg_profit_margin
FROM fact_sales f
JOIN dimension_date d ON f.date_id = d.date_id
JOIN dimension_product p ON f.product_id = p.product_id
JOIN dimension_location l ON f.location_id = l.location_id
GROUP BY d.year, d.month, d.month_name, p.category, l.region
"""

MONTHLY_SALES_TREND_SQL = """
SELECT d.year, d.month, d.month_name, sum(f.sales) AS monthly_sales
FROM fact_sales f
JOIN dimension_date d ON f.date_id = d.date_id
JOIN dimension_product p ON f.product_id = p.product_id
JOIN dimension_location l ON f.location_id = l.location_id
GROUP BY d.year, d.month, d.month_name
"""

DEFAULT_YEAR_SQL = SALES_VIEW_SQL + """
SELECT CAST(arg_min(year, (TRY_CAST(substr(row_id, 5) AS BIGINT), year)) AS INTEGER) AS year
FROM v HAVING count(*) > 0
"""

MONTHLY_SALES_FILLED_SQL = SALES_VIEW_SQL + """,
y AS (SELECT arg_min(year, (TRY_CAST(substr(row_id, 5) AS BIGINT), year)) AS year FROM v HAVING count(*) > 0),
m AS (SELECT y.year, g.month FROM y, range(1, 13) g(month)),
s AS (SELECT v.year, v.month, sum(v.sales) AS sales FROM v JOIN y ON v.year = y.year GROUP BY 1, 2)
SELECT CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month,
       strftime(make_date(m.year, m.month, 1), '%B') AS month_name,
       make_date(m.year, m.month, 1) AS month_start,
       CAST(coalesce(s.sales, 0) AS DOUBLE) AS sales
FROM m LEFT JOIN s ON m.year = s.year AND m.month = s.month
"""

LOSS_SHARE_SQL = SALES_VIEW_SQL + """
SELECT CAST(count(*) FILTER (WHERE profit < 0) AS BIGINT) AS loss_rows,
       CAST(count(*) AS BIGINT) AS total_rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE round_even(count(*) FILTER (WHERE profit < 0) * 100.0 / count(*), 2) END AS loss_pct
FROM v
"""

LOSS_BY_CATEGORY_SQL = SALES_VIEW_SQL + """
SELECT category, sum(profit) AS profit FROM v WHERE profit < 0 GROUP BY category
"""

LOSS_BY_REGION_SQL = SALES_VIEW_SQL + """
SELECT region, sum(profit) AS profit FROM v WHERE profit < 0 GROUP BY region
"""

LOSS_LINES_SQL = SALES_VIEW_SQL + """
SELECT row_id, category, sub_category, region, discount, sales, profit FROM v WHERE profit < 0
"""

PROFIT_BY_DISCOUNT_SQL = SALES_VIEW_SQL + """
SELECT discount, avg(profit) AS profit FROM v GROUP BY discount
"""

DASHBOARD_KPIS_SQL = SALES_VIEW_SQL + """
SELECT sum(sales) AS total_sales, sum(profit) AS total_profit,
       CAST(count(DISTINCT row_id) AS BIGINT) AS total_orders,
       avg(profit_margin_pct) AS avg_profit_margin
FROM v
"""

TOP_CITIES_SQL = SALES_VIEW_SQL + """
SELECT city, state, sum(sales) AS total_sales, city || ', ' || state AS city_state
FROM v GROUP BY city, state
ORDER BY total_sales DESC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST
LIMIT 5
"""

FILTER_OPTIONS_SQL = """
SELECT 'year' AS option, CAST(row_number() OVER (ORDER BY year NULLS LAST) AS INTEGER) AS position,
       CAST(year AS VARCHAR) AS value
FROM (SELECT DISTINCT year FROM dimension_date)
UNION ALL
SELECT 'category', CAST(row_number() OVER (ORDER BY category COLLATE "C" NULLS LAST) AS INTEGER), category
FROM (SELECT DISTINCT category FROM dimension_product)
UNION ALL
SELECT 'region', CAST(row_number() OVER (ORDER BY region COLLATE "C" NULLS LAST) AS INTEGER), region
FROM (SELECT DISTINCT region FROM dimension_location)
"""

DEPENDENT_OPTIONS_SQL = SALES_VIEW_SQL + """,
pv AS (SELECT *, TRY_CAST(substr(row_id, 5) AS BIGINT) AS position FROM v),
c AS (SELECT arg_min(category, (position, category)) AS cat FROM pv),
firsts AS (
  SELECT 'category' AS option, category AS value, min(position) AS first FROM pv GROUP BY category
  UNION ALL SELECT 'ship_mode', ship_mode, min(position) FROM pv GROUP BY ship_mode
  UNION ALL SELECT 'region', region, min(position) FROM pv GROUP BY region
  UNION ALL SELECT 'sub_category', sub_category, min(position)
            FROM pv JOIN c ON pv.category IS NOT DISTINCT FROM c.cat GROUP BY sub_category)
SELECT option,
       CAST(row_number() OVER (PARTITION BY option ORDER BY first NULLS LAST,
                                value COLLATE "C" NULLS FIRST) AS INTEGER) AS position,
       value
FROM firsts
"""

EMPTY_FILTER_CHECK_SQL = SALES_VIEW_SQL + """
SELECT count(*) = 0 AS is_empty FROM v
"""

CATEGORY_SCORECARD_SQL = SALES_VIEW_SQL + """
SELECT category, sum(sales) AS total_sales, sum(profit) AS total_profit,
       CASE WHEN sum(sales) = 0 THEN NULL ELSE sum(profit) / sum(sales) * 100 END AS weighted_margin,
       avg(profit_margin_pct) AS avg_margin,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE profit < 0) AS BIGINT) AS loss_lines,
       sum(profit) FILTER (WHERE profit < 0) AS loss_profit
FROM v GROUP BY category
"""

REGION_SCORECARD_SQL = SALES_VIEW_SQL + """
SELECT region, sum(sales) AS total_sales, sum(profit) AS total_profit,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE profit < 0) AS BIGINT) AS loss_lines,
       count(*) FILTER (WHERE profit < 0) * 100.0 / count(*) AS loss_share,
       sum(profit) FILTER (WHERE profit < 0) AS loss_profit
FROM v GROUP BY region
"""

FORMAT_KPI_STRINGS_SQL = SALES_VIEW_SQL + """,
k AS (SELECT sum(sales) AS s, sum(profit) AS p, count(DISTINCT row_id) AS n, avg(profit_margin_pct) AS m,
             count(*) FILTER (WHERE profit < 0) AS lr, count(*) AS tr FROM v)
SELECT CASE WHEN s IS NULL THEN NULL ELSE '$' || format('{:,}', CAST(round_even(s, 0) AS BIGINT)) END AS sales_text,
       CASE WHEN p IS NULL THEN NULL ELSE '$' || format('{:,}', CAST(round_even(p, 0) AS BIGINT)) END AS profit_text,
       format('{:,}', n) AS orders_text,
       CASE WHEN m IS NULL THEN NULL ELSE printf('%.2f%%', round_even(m, 2)) END AS margin_text,
       lr || ' of ' || tr AS loss_text,
       CASE WHEN tr = 0 THEN NULL ELSE printf('%.2f%%', round_even(lr * 100.0 / tr, 2)) END AS loss_pct_text
FROM k
"""
