"""The flat sales view and the monthly summary over the star schema.

Joins are declared plainly and left to Catalyst and adaptive execution: a
dimension is broadcast only when its size (estimated from the files, then
measured at run time) is under ``spark.sql.autoBroadcastJoinThreshold``;
otherwise the join is a sort-merge join whose skewed partitions (a hot
product such as the gift card) adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions import row_margin

#: Columns of the sales view, in order.
SALES_VIEW_COLUMNS = [
    "row_id", "customer_id", "order_id", "ship_mode", "product_id", "category",
    "sub_category", "order_date", "year", "month_name", "quarter", "country",
    "city", "state", "region", "sales", "quantity", "discount", "profit",
    "profit_margin_pct",
]


def sales_view(
    fact: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    locations: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Each fact row inner-joined to all four dimensions, one row per match.

    Facts with a null or unknown key drop out; a parent key that repeats
    repeats the fact. ``extra_columns`` adds date-dimension columns such as
    ``month`` for reports that need them.
    """
    f = fact.select(
        "row_id", "customer_id", "order_id", "product_id", "date_id",
        "location_id", "sales", "quantity", "discount", "profit",
    )
    o = orders.select("order_id", "ship_mode")
    p = products.select("product_id", "category", "sub_category")
    d = dates.select(
        "date_id", "order_date", "year", "month_name", "quarter",
        *[c for c in extra_columns if c in dates.columns],
    )
    loc = locations.select("location_id", "country", "city", "state", "region")
    # Fixed-size dimensions first: they are broadcast and their filters
    # (year, region) cut facts before the joins that may need a shuffle.
    joined = (
        f.join(d, "date_id")
        .join(loc, "location_id")
        .join(p, "product_id")
        .join(o, "order_id")
    )
    return joined.select(
        *SALES_VIEW_COLUMNS[:-1],
        row_margin("profit", "sales").alias("profit_margin_pct"),
        *[c for c in extra_columns if c in dates.columns],
    )


def sales_view_from_star(star: dict[str, DataFrame], extra_columns: Sequence[str] = ()) -> DataFrame:
    return sales_view(
        star["fact_sales"], star["dimension_order"], star["dimension_product"],
        star["dimension_date"], star["dimension_location"], extra_columns,
    )


def filter_view(
    view: DataFrame,
    years: Sequence[int] = (),
    categories: Sequence[str] = (),
    regions: Sequence[str] = (),
) -> DataFrame:
    """AND of IN-lists on year, category and region; an empty list keeps all."""
    cond = F.lit(True)
    if years:
        cond = cond & F.col("year").isin([int(y) for y in years])
    if categories:
        cond = cond & F.col("category").isin(list(categories))
    if regions:
        cond = cond & F.col("region").isin(list(regions))
    return view.filter(cond) if (years or categories or regions) else view


def monthly_rows(
    fact: DataFrame, dates: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Fact joined to date, product and location only; the order dimension
    is left out because nothing monthly needs it."""
    return (
        fact.select("row_id", "product_id", "date_id", "location_id", "sales",
                    "quantity", "profit")
        .join(dates.select("date_id", "year", "month", "month_name"), "date_id")
        .join(products.select("product_id", "category"), "product_id")
        .join(locations.select("location_id", "region"), "location_id")
    )


def monthly_summary(
    fact: DataFrame, dates: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Totals per (year, month, month_name, category, region).

    total_orders counts lines (non-null row ids), not distinct orders.
    """
    rows = monthly_rows(fact, dates, products, locations)
    return rows.groupBy("year", "month", "month_name", "category", "region").agg(
        F.count("row_id").alias("total_orders"),
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("profit").alias("total_profit"),
        F.avg("profit").alias("avg_profit"),
        F.avg(row_margin("profit", "sales")).alias("avg_profit_margin"),
    )


#: Tables that the monthly summary reads, in the order of its arguments.
MONTHLY_TABLES = ["fact_sales", "dimension_date", "dimension_product", "dimension_location"]
MONTH_KEYS = ["year", "month", "month_name", "category", "region"]


def monthly_sums(fact: DataFrame, dates: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """What :func:`monthly_summary` is made of, in parts that add up: those of
    further facts can be stored beside them."""
    margin = row_margin("profit", "sales")
    return monthly_rows(fact, dates, products, locations).groupBy(*MONTH_KEYS).agg(
        F.count("row_id").alias("orders"), F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
        F.sum("profit").alias("profit"), F.count("profit").alias("profits"),
        F.sum(margin).alias("margin"), F.count(margin).alias("margins"))


def summary_of_sums(sums: DataFrame) -> DataFrame:
    """The monthly summary of all facts whose :func:`monthly_sums` are given."""
    return sums.groupBy(*MONTH_KEYS).agg(
        F.sum("orders").alias("total_orders"), F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"), F.sum("profit").alias("total_profit"),
        F.try_divide(F.sum("profit"), F.sum("profits")).alias("avg_profit"),
        F.try_divide(F.sum("margin"), F.sum("margins")).alias("avg_profit_margin"))


def left_out_of_months(fact: DataFrame, dates: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """The facts that :func:`monthly_rows` leaves out, since a dimension lacks their key."""
    found = fact
    for df, key in ((dates, "date_id"), (products, "product_id"), (locations, "location_id")):
        found = found.join(df.select(key, F.lit(True).alias(f"has_{key}")).distinct(), key, "left")
    return found.filter("has_date_id IS NULL OR has_product_id IS NULL OR has_location_id IS NULL").select(fact.columns)


_MARGIN = "CASE WHEN sales > 0 THEN profit / sales * 100 ELSE 0 END"

_VIEWS = {
    "v_sales_summary": f"""
        SELECT row_id, customer_id, order_id, ship_mode, product_id, category, sub_category,
               d.order_date, year, month_name, quarter, country, city, state, region,
               sales, quantity, discount, profit, {_MARGIN} AS profit_margin_pct
        FROM fact_sales JOIN dimension_date d USING (date_id) JOIN dimension_location USING (location_id)
        JOIN dimension_product USING (product_id) JOIN dimension_order USING (order_id)""",
    "v_monthly_summary": """
        SELECT year, month, month_name, category, region, sum(orders) AS total_orders, sum(sales) AS total_sales,
               sum(quantity) AS total_quantity, sum(profit) AS total_profit,
               try_divide(sum(profit), sum(profits)) AS avg_profit, try_divide(sum(margin), sum(margins)) AS avg_profit_margin
        FROM monthly_sums GROUP BY year, month, month_name, category, region""",
}


def drop_views(spark: SparkSession) -> None:
    """Drop the two views and the sums behind them, as far as they exist."""
    # With the schema's name, a session's temporary view can't stand in for one.
    schema = spark.catalog.currentDatabase()
    for name in _VIEWS:
        spark.sql(f"DROP VIEW IF EXISTS {schema}.{name}")
    spark.sql(f"DROP TABLE IF EXISTS {schema}.monthly_sums")


def register_views(spark: SparkSession) -> None:
    """Create ``v_sales_summary`` and ``v_monthly_summary`` over the star tables and
    their monthly sums in the catalog, for this and every later session."""
    for name, query in _VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
