"""Jobs on buying behaviour: customers who come back and goods bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.plans.dashboard import SALES_VIEW_SQL, sales_summary_view
from salesloom.session import cut_lineage


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase and months since then: the cohort's
    customers, those who bought in that month, and what they spent.

    Sales are summed per customer and month first, so the window over a
    customer sees one row per month however many lines an account has.
    """
    monthly = (
        sales_summary_view(spark, data_dir).where("customer_id IS NOT NULL")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales").alias("sales")))
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        monthly.withColumn("cohort_month", cohort_month).groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales"))
        # Every customer is active in the first month.
        .withColumn("cohort_customers", F.max("active_customers").over(Window.partitionBy("cohort_month")))
        .select("cohort_month", "months_since", "cohort_customers", "active_customers", "total_sales"))


def sub_category_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of sub-categories bought in one order, and their lift: how much
    more often than if orders chose sub-categories independently.

    An order's set is no longer than the list of sub-categories, which bounds
    the pairs it gives.
    """
    baskets = cut_lineage(
        sales_summary_view(spark, data_dir).where("sub_category IS NOT NULL")
        .groupBy("order_id").agg(F.sort_array(F.collect_set("sub_category")).alias("goods")))
    orders = baskets.count()
    single = baskets.select(F.explode("goods").alias("good")).groupBy("good").agg(F.count("*").alias("n"))
    pairs = baskets.select(F.posexplode("goods").alias("i", "first_sub_category"), "goods").select(
        "first_sub_category", F.explode(F.slice("goods", F.col("i") + 2, F.size("goods"))).alias("second_sub_category"))
    both = pairs.groupBy("first_sub_category", "second_sub_category").agg(F.count("*").alias("orders_both"))
    lift = F.col("orders_both") * float(orders) / (F.col("orders_first") * F.col("orders_second"))
    return (
        both.join(single.toDF("first_sub_category", "orders_first"), "first_sub_category")
        .join(single.toDF("second_sub_category", "orders_second"), "second_sub_category")
        .select("first_sub_category", "second_sub_category", "orders_both", "orders_first", "orders_second",
                lift.alias("lift")))


# Reference SQL (DuckDB) over the tables registered under their names.

CUSTOMER_COHORTS_SQL = SALES_VIEW_SQL + """
, c AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort_month FROM v
        WHERE customer_id IS NOT NULL GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY cohort_month)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, v.order_date) AS INTEGER) AS months_since,
       any_value(n.cohort_customers) AS cohort_customers,
       count(DISTINCT v.customer_id) AS active_customers, sum(v.sales) AS total_sales
FROM v JOIN c USING (customer_id) JOIN n ON n.cohort_month = c.cohort_month GROUP BY 1, 2
"""

SUB_CATEGORY_BASKETS_SQL = SALES_VIEW_SQL + """
, b AS (SELECT DISTINCT order_id, sub_category FROM v WHERE sub_category IS NOT NULL),
s AS (SELECT sub_category, count(*) AS n FROM b GROUP BY sub_category),
p AS (SELECT x.sub_category AS first_sub_category, y.sub_category AS second_sub_category, count(*) AS orders_both
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.sub_category < y.sub_category GROUP BY 1, 2)
SELECT p.*, s1.n AS orders_first, s2.n AS orders_second,
       orders_both * (SELECT count(DISTINCT order_id) FROM b) / (s1.n * s2.n) AS lift
FROM p JOIN s s1 ON s1.sub_category = first_sub_category JOIN s s2 ON s2.sub_category = second_sub_category
"""
