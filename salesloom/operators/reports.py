"""Dashboard and warehouse reports over the sales view.

Every report is a grouped aggregation (partial aggregation before the
shuffle, so a hot key costs one partial row per task) followed by an
ordering of the small result. Null group keys form their own group, sums
skip nulls and an all-null sum stays null, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions import (
    city_label,
    count_text,
    fill_zero,
    id_number,
    is_loss,
    money_text,
    month_name_of_number,
    month_start,
    ratio_margin,
)


def _total_by(view: DataFrame, key: str, measure: str, alias: str, ascending: bool = False) -> DataFrame:
    out = view.groupBy(key).agg(F.sum(measure).alias(alias))
    order = F.col(alias).asc_nulls_last() if ascending else F.col(alias).desc_nulls_last()
    return out.orderBy(order, F.col(key).asc_nulls_last())


def sales_by_category(view: DataFrame) -> DataFrame:
    """Total sales per category, largest first."""
    return _total_by(view, "category", "sales", "total_sales")


def profit_by_category(view: DataFrame) -> DataFrame:
    """Total profit per category, largest first."""
    return _total_by(view, "category", "profit", "total_profit")


def sales_by_region(view: DataFrame) -> DataFrame:
    """Total sales per region, largest first."""
    return _total_by(view, "region", "sales", "total_sales")


def quantity_by_sub_category(view: DataFrame) -> DataFrame:
    """Total quantity per sub-category, every sub-category listed."""
    out = view.groupBy("sub_category").agg(F.sum("quantity").cast("long").alias("total_quantity"))
    return out.orderBy(F.col("total_quantity").desc_nulls_last(), F.col("sub_category").asc_nulls_last())


def weighted_margin_by_category(view: DataFrame) -> DataFrame:
    """Total profit over total sales in percent, per category (a ratio of
    sums, unlike :func:`avg_margin_by_category`)."""
    out = view.groupBy("category").agg(
        ratio_margin(F.sum("profit"), F.sum("sales")).alias("profit_margin")
    )
    return out.orderBy(F.col("profit_margin").desc_nulls_last(), F.col("category").asc_nulls_last())


def avg_margin_by_category(view: DataFrame) -> DataFrame:
    """Mean of the row margins per category."""
    out = view.groupBy("category").agg(F.avg("profit_margin_pct").alias("avg_profit_margin"))
    return out.orderBy(F.col("avg_profit_margin").desc_nulls_last(), F.col("category").asc_nulls_last())


def monthly_sales_trend(monthly: DataFrame) -> DataFrame:
    """Sales per calendar month, re-aggregated from the monthly summary, in
    calendar order; months without rows are absent."""
    out = monthly.groupBy("year", "month", "month_name").agg(
        F.sum("total_sales").alias("monthly_sales")
    )
    return out.orderBy("year", "month")


def loss_rows(view: DataFrame) -> DataFrame:
    """Rows with a negative profit."""
    return view.filter(F.col("profit") < 0)


def loss_lines(view: DataFrame) -> DataFrame:
    """The loss-making transactions, repeats included."""
    return loss_rows(view).select(
        "row_id", "category", "sub_category", "region", "discount", "sales", "profit"
    )


def _loss_counts() -> list[Column]:
    return [F.count_if(is_loss("profit")).alias("loss_rows"), F.count(F.lit(1)).alias("total_rows")]


def _loss_pct() -> Column:
    return F.bround(F.try_divide(F.col("loss_rows") * 100.0, F.col("total_rows")), 2).alias("loss_pct")


def loss_share(view: DataFrame) -> DataFrame:
    """Loss rows, all rows and the loss percentage (2 places, half to even)."""
    return view.agg(*_loss_counts()).select("loss_rows", "total_rows", _loss_pct())


def loss_by_category(view: DataFrame) -> DataFrame:
    """Sum of negative profits per category, worst first."""
    return _total_by(loss_rows(view), "category", "profit", "profit", ascending=True)


def loss_by_region(view: DataFrame) -> DataFrame:
    """Sum of negative profits per region, worst first; regions without
    losses are absent."""
    return _total_by(loss_rows(view), "region", "profit", "profit", ascending=True)


def profit_by_discount(view: DataFrame) -> DataFrame:
    """Mean profit at each exact discount value, ascending."""
    out = view.groupBy("discount").agg(F.avg("profit").alias("profit"))
    return out.orderBy(F.col("discount").asc_nulls_last())


def _kpis() -> list[Column]:
    return [
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count_distinct("row_id").alias("total_orders"),
        F.avg("profit_margin_pct").alias("avg_profit_margin"),
    ]


def dashboard_kpis(view: DataFrame) -> DataFrame:
    """Total sales, total profit, distinct row ids (lines, not orders) and
    the mean row margin."""
    return view.agg(*_kpis())


def headline_figures(view: DataFrame) -> DataFrame:
    """The KPIs and the loss share as one row, in one pass over the view."""
    return view.agg(*_kpis(), *_loss_counts()).select("*", _loss_pct())


def format_kpi_strings(figures: DataFrame) -> DataFrame:
    """Display text for the row of :func:`headline_figures`."""
    return figures.select(
        money_text("total_sales").alias("sales_text"),
        money_text("total_profit").alias("profit_text"),
        count_text("total_orders").alias("orders_text"),
        F.when(F.col("avg_profit_margin").isNotNull(),
               F.format_string("%.2f%%", F.bround("avg_profit_margin", 2))).alias("margin_text"),
        F.when(F.col("total_rows").isNotNull(),
               F.format_string("%d of %d", "loss_rows", "total_rows")).alias("loss_text"),
        F.when(F.col("loss_pct").isNotNull(),
               F.format_string("%.2f%%", "loss_pct")).alias("loss_pct_text"),
    )


def top_cities(view: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (city, state) pairs with the most sales; ties by city then
    state. Grouped by name, so one city in two regions is one group."""
    out = view.groupBy("city", "state").agg(F.sum("sales").alias("total_sales"))
    top = out.orderBy(
        F.col("total_sales").desc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
    ).limit(k)
    return top.select("city", "state", "total_sales", city_label("city", "state").alias("city_state"))


def with_position(view: DataFrame) -> DataFrame:
    """Adds ``position``, the number inside the row id."""
    return view.withColumn("position", id_number("row_id"))


def default_year(view: DataFrame, years: Sequence[int] = ()) -> DataFrame:
    """The first chosen year, or else the year of the lowest-position row
    (ties: the smallest year); no rows give no row."""
    spark = view.sparkSession
    if years:
        return spark.createDataFrame([(int(years[0]),)], "year int")
    ranked = with_position(view).agg(
        F.min_by("year", F.struct(F.col("position"), F.col("year"))).alias("year"),
        F.count(F.lit(1)).alias("_n"),
    )
    return ranked.filter(F.col("_n") > 0).select(F.col("year").cast("int").alias("year"))


def monthly_sales_filled(view_with_month: DataFrame, years: Sequence[int] = ()) -> DataFrame:
    """Sales of one year for all twelve months in calendar order, 0 where a
    month has no sales. The year is the first chosen one, else
    :func:`default_year`. ``view_with_month`` must carry the date
    dimension's ``month``.

    The view is read once: its totals, one per month of any year, become a
    single row that the twelve months look into."""
    monthly = with_position(view_with_month).groupBy("year", "month").agg(
        F.sum("sales").alias("sales"), F.min(F.struct("position", "year")).alias("lowest"))
    year = F.lit(int(years[0])) if years else F.min("lowest")["year"]
    totals = monthly.agg(
        year.cast("int").alias("year"), F.count(F.lit(1)).alias("n"),
        F.collect_list(F.struct("year", "month", "sales")).alias("totals"))
    if not years:
        totals = totals.filter(F.col("n") > 0)
    months = totals.select("year", "totals", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    total = F.get(F.filter("totals", lambda t: (t["year"] == F.col("year")) & (t["month"] == F.col("month"))), F.lit(0))
    return months.select(
        "year", "month", month_name_of_number("month").alias("month_name"),
        month_start("year", "month").alias("month_start"),
        F.coalesce(total["sales"], F.lit(0.0)).alias("sales"),
    )


def filter_options(dates: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Values a user can filter on, from the whole dimensions: years
    ascending numerically, categories and regions by code point, nulls last."""
    def ranked(df: DataFrame, option: str, col: str) -> DataFrame:
        values = df.select(F.col(col).alias("v")).distinct()
        w = Window.partitionBy(F.lit(option)).orderBy(F.col("v").asc_nulls_last())
        return values.select(
            F.lit(option).alias("option"),
            F.row_number().over(w).cast("int").alias("position"),
            F.col("v").cast("string").alias("value"),
        )

    return (
        ranked(dates, "year", "year")
        .unionByName(ranked(products, "category", "category"))
        .unionByName(ranked(locations, "region", "region"))
    )


def dependent_options(view: DataFrame, category: str | None = None) -> DataFrame:
    """Categories, ship modes and regions of the view, and the sub-categories
    of one category, each in order of first appearance (lowest row position;
    ties by value). The category defaults to that of the lowest-position row.

    The view is read once and grouped by all four attributes; what follows
    sees one row per combination of their levels."""
    combinations = with_position(view).groupBy("category", "sub_category", "ship_mode", "region").agg(
        F.min("position").alias("first"), F.min(F.struct("position", "category")).alias("lowest"))
    everything = Window.partitionBy(F.lit(0))
    chosen = F.min("lowest").over(everything)["category"] if category is None else F.lit(category)

    def entry(option: str) -> Column:
        return F.struct(F.lit(option).alias("option"), F.col(option).cast("string").alias("value"))

    entries = combinations.withColumn("chosen", chosen).select("first", F.explode(F.array(
        entry("category"), entry("ship_mode"), entry("region"),
        F.when(F.col("category").eqNullSafe(F.col("chosen")), entry("sub_category")),
    )).alias("entry")).filter(F.col("entry").isNotNull())
    firsts = entries.groupBy("entry.option", "entry.value").agg(F.min("first").alias("first"))
    by_appearance = Window.partitionBy("option").orderBy(
        F.col("first").asc_nulls_last(), F.col("value").asc_nulls_first())
    return firsts.select("option", F.row_number().over(by_appearance).cast("int").alias("position"), "value")


def empty_filter_check(view: DataFrame) -> DataFrame:
    """One row: whether the view holds no rows. Reads at most one row."""
    probe = view.select(F.lit(1).alias("_x")).limit(1)
    return probe.agg(F.count(F.lit(1)).alias("_n")).select((F.col("_n") == 0).alias("is_empty"))


def category_scorecard(view: DataFrame) -> DataFrame:
    """Per category: totals, both margin measures and losses."""
    out = view.groupBy("category").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        ratio_margin(F.sum("profit"), F.sum("sales")).alias("weighted_margin"),
        F.avg("profit_margin_pct").alias("avg_margin"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_loss("profit")).alias("loss_lines"),
        F.sum(F.when(is_loss("profit"), F.col("profit"))).alias("loss_profit"),
    )
    return out.orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_last())


def region_scorecard(view: DataFrame) -> DataFrame:
    """Per region: totals, line counts and losses."""
    out = view.groupBy("region").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_loss("profit")).alias("loss_lines"),
        F.sum(F.when(is_loss("profit"), F.col("profit"))).alias("loss_profit"),
    )
    return out.select(
        "region", "total_sales", "total_profit", "lines", "loss_lines",
        (F.col("loss_lines") * 100.0 / F.col("lines")).alias("loss_share"),
        "loss_profit",
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("region").asc_nulls_last())


# One-pass dashboard ------------------------------------------------------------

#: Grain of the dashboard cube: every panel groups by a subset of these.
CUBE_KEYS = ["year", "month", "month_name", "category", "region", "city", "state", "discount"]


#: Groups of row ids that differ only in the number at their end, 64 numbers each.
ROW_GROUPS = ["row_prefix", "row_digits", "row_word"]


def dashboard_rollup(view_with_month: DataFrame) -> DataFrame:
    """All that the dashboard needs from the filtered view, in one pass over it:
    the rows of :func:`dashboard_cube` and those that :func:`distinct_row_ids`
    counts.

    The cube has additive measures per :data:`CUBE_KEYS`. Distinct row ids don't
    add up, so they are kept as bitmaps, one word for 64 consecutive numbers."""
    parts = r"(?s)^(.*?)([0-9]{0,18})$"
    digits = F.regexp_extract("row_id", parts, 2)
    number = F.coalesce(digits.try_cast("long"), F.lit(0))
    v = with_position(view_with_month).withColumns({
        "row_prefix": F.regexp_extract("row_id", parts, 1), "row_digits": F.length(digits),
        "row_word": F.shiftright(number, 6),
        "row_bit": F.when(F.col("row_id").isNotNull(), F.call_function(
            "shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int")))})
    loss = is_loss("profit")
    return v.groupingSets([CUBE_KEYS, ROW_GROUPS], *CUBE_KEYS, *ROW_GROUPS).agg(
        (F.grouping("row_word") == 1).alias("in_cube"),
        F.bit_or("row_bit").alias("row_bits"),
        F.sum("sales").alias("sum_sales"),
        F.sum("profit").alias("sum_profit"),
        F.count("profit").alias("n_profit"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(loss).alias("n_loss"),
        F.sum(F.when(loss, F.col("profit"))).alias("sum_loss"),
        F.sum("profit_margin_pct").alias("sum_margin"),
        F.count("profit_margin_pct").alias("n_margin"),
        F.min("position").alias("first_position"),
    )


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.sum(total), F.sum(count).cast("double"))


def dashboard_cube(rollup: DataFrame) -> DataFrame:
    """The view's measures per :data:`CUBE_KEYS`. Every panel is an aggregation of
    this much smaller table."""
    return rollup.filter("in_cube").drop("in_cube", "row_bits", *ROW_GROUPS)


def distinct_row_ids(rollup: DataFrame) -> DataFrame:
    """One row: the number of distinct non-null row ids."""
    return rollup.filter("NOT in_cube").agg(
        F.coalesce(F.sum(F.bit_count("row_bits")), F.lit(0)).cast("long").alias("total_orders"))


def panels_from_cube(cube: DataFrame, distinct_rows: DataFrame, years: Sequence[int] = ()) -> dict[str, DataFrame]:
    """Every dashboard panel from the cube; ``distinct_rows`` is the one-row
    count of distinct row ids, the only measure the cube cannot add up.

    Panels are left unsorted (each is a handful of rows; a global sort per
    panel would add a sampling job and a shuffle each), except the top-k,
    which is a take-ordered."""
    spark = cube.sparkSession
    totals = cube.agg(
        F.sum("sum_sales").alias("total_sales"),
        F.sum("sum_profit").alias("total_profit"),
        _mean("sum_margin", "n_margin").alias("avg_profit_margin"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("n_loss"), F.lit(0)).cast("long").alias("loss_rows"),
    )
    # Both sides are single rows; a constant key joins them.
    figures = totals.withColumn("_one", F.lit(1)).join(
        F.broadcast(distinct_rows.withColumn("_one", F.lit(1))), "_one"
    ).select("*", _loss_pct())
    kpis = figures.select("total_sales", "total_profit", "total_orders", "avg_profit_margin")
    losses = totals.select("loss_rows", "total_rows", _loss_pct())
    desc, asc = (lambda c: F.col(c).desc_nulls_last()), (lambda c: F.col(c).asc_nulls_last())
    if years:
        year = spark.createDataFrame([(int(years[0]),)], "year int")
    else:
        year = cube.agg(
            F.min_by("year", F.struct(F.col("first_position"), F.col("year"))).alias("year"),
            F.sum("n_rows").alias("_n"),
        ).filter(F.col("_n") > 0).select(F.col("year").cast("int").alias("year"))
    spine = year.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    monthly = cube.join(F.broadcast(year), "year").groupBy("year", "month").agg(F.sum("sum_sales").alias("sales"))
    monthly_sales = spine.join(monthly, ["year", "month"], "left").select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        month_name_of_number("month").alias("month_name"), month_start("year", "month").alias("month_start"),
        fill_zero("sales").cast("double").alias("sales"),
    )
    cities = cube.groupBy("city", "state").agg(F.sum("sum_sales").alias("total_sales"))
    top = cities.orderBy(desc("total_sales"), asc("city"), asc("state")).limit(5).select(
        "city", "state", "total_sales", city_label("city", "state").alias("city_state"))
    lossy = cube.filter(F.col("n_loss") > 0)
    return {
        "kpis": kpis,
        "kpi_text": format_kpi_strings(figures),
        "sales_by_category": cube.groupBy("category").agg(F.sum("sum_sales").alias("total_sales")),
        "monthly_sales": monthly_sales,
        "top_cities": top,
        "avg_margin_by_category": cube.groupBy("category").agg(
            _mean("sum_margin", "n_margin").alias("avg_profit_margin")),
        "loss_share": losses,
        "loss_by_category": lossy.groupBy("category").agg(F.sum("sum_loss").alias("profit")),
        "loss_by_region": lossy.groupBy("region").agg(F.sum("sum_loss").alias("profit")),
        "profit_by_discount": cube.groupBy("discount").agg(_mean("sum_profit", "n_profit").alias("profit")),
    }
