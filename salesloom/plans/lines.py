"""Jobs over raw order lines and raw CSV text: parsing, cleansing, keys,
dimension builds, profiling, and the two star-schema loads.

Jobs that must leave tables behind write them under a fresh run folder of
the session's warehouse (see :func:`salesloom.session.output_root`) and
register them in the catalog; the DataFrame they return is read back from
what was written.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions import calendar_parts, parse_order_date, unpadded_text
from salesloom.operators import cleansing, profiling, reports, star
from salesloom.session import cut_lineage, output_root
from salesloom.sources import csv_text, warehouse
from salesloom.sources.tables import read_table

log = logging.getLogger(__name__)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def parse_csv_lines(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed sales lines from the raw CSV text lines; malformed lines are
    written to a quarantine table with their file, line number and text."""
    parsed = csv_text.parse_csv_lines(read_table(spark, data_dir, "csv_lines"))
    path = quarantine_path or f"{output_root(spark, 'parse_csv_lines')}/quarantine"
    warehouse.write_table(parsed.quarantine, path)
    return parsed.rows


def cleanse_order_lines(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Order lines that have their keys and valid ranges, unchanged; the
    rest are written to a quarantine table with their first failed rule."""
    result = cleansing.cleanse(order_lines(spark, data_dir))
    path = quarantine_path or f"{output_root(spark, 'cleanse_order_lines')}/quarantine"
    warehouse.write_table(result.quarantine, path)
    return result.valid


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's parsed order date and its calendar parts."""
    lines = order_lines(spark, data_dir).select("line_no", parse_order_date("order_date").alias("order_date"))
    return lines.select("line_no", "order_date", *calendar_parts("order_date"))


def number_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free positions in line_no order and their ROW_ identifiers."""
    lines = order_lines(spark, data_dir).select("line_no")
    return star.number_lines(lines, "line_no").select("line_no", "position", "row_id")


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five lines with the smallest line_no."""
    return profiling.preview(order_lines(spark, data_dir), "line_no", 5)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = star.with_order_date(order_lines(spark, data_dir).select("line_no", "order_date"))
    return star.dim_date(dated, "line_no")


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_product(order_lines(spark, data_dir))


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_location(order_lines(spark, data_dir), "line_no")


def build_dim_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_order(star.with_order_date(order_lines(spark, data_dir)))


# Profiles of the raw lines ---------------------------------------------------

def profile_shape(spark, data_dir):
    return profiling.profile_shape(order_lines(spark, data_dir))


def profile_schema(spark, data_dir):
    return profiling.profile_schema(order_lines(spark, data_dir))


def profile_describe(spark, data_dir):
    return profiling.profile_describe(order_lines(spark, data_dir))


def profile_nulls(spark, data_dir):
    return profiling.profile_nulls(order_lines(spark, data_dir))


def profile_duplicates(spark, data_dir):
    return profiling.profile_duplicates(order_lines(spark, data_dir))


def profile_cardinality(spark, data_dir):
    return profiling.profile_cardinality(order_lines(spark, data_dir))


def iqr_outliers(spark, data_dir):
    return profiling.iqr_outliers(order_lines(spark, data_dir))


def approx_profile_quantiles(spark, data_dir):
    return profiling.approx_profile_quantiles(order_lines(spark, data_dir))


def approx_distinct_counts(spark, data_dir):
    return profiling.approx_distinct_counts(order_lines(spark, data_dir))


def approx_iqr_outliers(spark, data_dir):
    return profiling.iqr_outliers(order_lines(spark, data_dir), approx_accuracy=10000)


# Star preparation -------------------------------------------------------------

@dataclass
class StarRun:
    """What a star preparation wrote: table paths, profiles and reports."""

    paths: dict[str, str]
    profiles: dict[str, DataFrame]
    reports: dict[str, DataFrame]


def prepare_star(spark: SparkSession, lines: DataFrame, run_root: str) -> StarRun:
    """Profile raw lines, build the star schema and write it.

    The five tables are written under ``run_root`` (dimensions first) and
    registered in the catalog schema ``prepared_star``; the input profiles and
    the category and region reports of the lines are written beside them.
    """
    profiles = {
        "profile_shape": profiling.profile_shape(lines),
        "profile_schema": profiling.profile_schema(lines),
        "profile_nulls": profiling.profile_nulls(lines),
        "profile_duplicates": profiling.profile_duplicates(lines),
        "profile_cardinality": profiling.profile_cardinality(lines),
        "iqr_outliers": profiling.iqr_outliers(lines),
    }
    built = star.build_star(lines, "line_no", width=5)
    paths = warehouse.publish_tables(spark, built.tables(), run_root, schema="prepared_star")
    # Over the lines themselves: joining the star again would repeat lines
    # whose keys repeat and lose those without a date.
    sold = lines.withColumn("sales", F.when(~F.isnan("sales"), F.col("sales")))
    summaries = {
        "sales_by_category": reports.sales_by_category(sold),
        "profit_by_category": reports.profit_by_category(sold),
        "weighted_margin_by_category": reports.weighted_margin_by_category(sold),
        "sales_by_region": reports.sales_by_region(sold),
        "quantity_by_sub_category": reports.quantity_by_sub_category(sold),
    }
    warehouse.write_tables({f"{run_root}/reports/{name}": df.coalesce(1)
                            for name, df in {**profiles, **summaries}.items()})
    return StarRun(paths=paths, profiles=profiles, reports=summaries)


def prepare_star_tables(spark: SparkSession, data_dir: str, run_root: str | None = None) -> DataFrame:
    """Raw order lines to a written star schema; returns the fact table."""
    root = run_root or output_root(spark, "prepare_star_tables")
    run = prepare_star(spark, order_lines(spark, data_dir), root)
    return spark.read.parquet(run.paths["fact_sales"])


# Legacy load from CSV text --------------------------------------------------------

def legacy_star(parsed_rows: DataFrame) -> star.Star:
    """The strict star of parsed CSV rows: rows missing keys or out of range
    are dropped, kept rows are numbered by (file_name, line_no) with six-digit
    ids, and facts whose date or place is unresolved are dropped."""
    kept = cleansing.validate_ranges(cleansing.drop_missing_keys(parsed_rows))
    built = star.build_star(kept, ["file_name", "line_no"], width=6, strict=True)
    dates = built.dimension_date.select(
        "order_date", "date_id",
        *[unpadded_text(c).alias(c) for c in ["day", "month"]], "month_name",
        *[unpadded_text(c).alias(c) for c in ["quarter", "year"]],
    )
    return star.Star(dates, built.dimension_product, built.dimension_location,
                     built.dimension_order, built.fact_sales)


def legacy_clean_load(spark: SparkSession, data_dir: str, run_root: str | None = None) -> DataFrame:
    """Parse raw CSV text, cleanse it and append dimensions, then facts.

    Malformed lines are quarantined; row counts before and after cleansing
    are logged. Returns the loaded facts.
    """
    root = run_root or output_root(spark, "legacy_clean_load")
    parsed = csv_text.parse_csv_lines(read_table(spark, data_dir, "csv_lines"))
    warehouse.write_table(parsed.quarantine, f"{root}/quarantine")
    rows = cut_lineage(parsed.rows)
    built = legacy_star(rows)
    paths = {}
    for name, df in built.tables().items():
        path = f"{root}/{name}"
        df.write.mode("append").parquet(path)
        paths[name] = path
    fact = spark.read.parquet(paths["fact_sales"])
    cleansed = cleansing.validate_ranges(cleansing.drop_missing_keys(rows))
    log.info("legacy load: %d parsed rows before cleansing, %d after, %d facts with a date and a place",
             rows.count(), cleansed.count(), fact.count())
    for name, path in paths.items():
        warehouse.register_table(spark, name, path, schema="legacy_load")
    return fact


# Reference SQL (DuckDB) over the raw tables registered under their names.

def _sql_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


def _sql_parts(col: str) -> str:
    return (
        f"CAST(day({col}) AS INTEGER) AS day, CAST(month({col}) AS INTEGER) AS month, "
        f"strftime({col}, '%B') AS month_name, CAST(quarter({col}) AS INTEGER) AS quarter, "
        f"CAST(year({col}) AS INTEGER) AS year"
    )


_SQL_SOURCE = ", ".join(
    ["order_id", "order_date", "ship_mode", "customer_id", "country", "city", "state", "region",
     "product_id", "category", "sub_category", "sales", "quantity", "discount", "profit"]
)
_SQL_MEASURES = {
    "sales": "CASE WHEN isnan(sales) THEN NULL ELSE sales END",
    "quantity": "CAST(quantity AS DOUBLE)",
    "discount": "CASE WHEN isnan(discount) THEN NULL ELSE discount END",
    "profit": "CASE WHEN isnan(profit) THEN NULL ELSE profit END",
}
_SQL_TEXT = ["order_id", "order_date", "ship_mode", "customer_id", "country", "city", "state",
             "region", "product_id", "category", "sub_category"]
_SQL_ALL = [("line_no", "bigint")] + [(c, "string") for c in _SQL_TEXT] + [
    ("sales", "double"), ("quantity", "int"), ("discount", "double"), ("profit", "double"),
    ("received_at", "timestamp")]

PARSE_ORDER_DATES_SQL = f"""
WITH p AS (SELECT line_no, {_sql_date('order_date')} AS order_date FROM order_lines)
SELECT line_no, order_date, {_sql_parts('order_date')} FROM p
"""

NUMBER_ORDER_LINES_SQL = """
SELECT line_no, CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS position,
       printf('ROW_%05d', row_number() OVER (ORDER BY line_no)) AS row_id
FROM order_lines
"""

PREVIEW_LINES_SQL = "SELECT * FROM order_lines ORDER BY line_no LIMIT 5"

CLEANSE_ORDER_LINES_SQL = """
SELECT * FROM order_lines
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
  AND sales IS NOT NULL AND NOT isnan(sales) AND sales >= 0
  AND discount IS NOT NULL AND NOT isnan(discount) AND discount BETWEEN 0 AND 1
"""

BUILD_DIM_DATE_SQL = f"""
WITH p AS (SELECT line_no, {_sql_date('order_date')} AS d FROM order_lines),
f AS (SELECT d, min(line_no) AS first FROM p WHERE d IS NOT NULL GROUP BY d)
SELECT d AS order_date, CAST(row_number() OVER (ORDER BY first) AS BIGINT) AS date_id, {_sql_parts('d')}
FROM f
"""

BUILD_DIM_PRODUCT_SQL = "SELECT DISTINCT product_id, category, sub_category FROM order_lines"

BUILD_DIM_LOCATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY min(line_no)) AS BIGINT) AS location_id,
       country, city, state, region
FROM order_lines GROUP BY country, city, state, region
"""

BUILD_DIM_ORDER_SQL = f"""
SELECT DISTINCT order_id, ship_mode, {_sql_date('order_date')} AS order_date FROM order_lines
"""

PREPARE_STAR_TABLES_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (ORDER BY line_no) AS pos, {_sql_date('order_date')} AS d
           FROM order_lines),
dd AS (SELECT d, row_number() OVER (ORDER BY min(pos)) AS date_id FROM p WHERE d IS NOT NULL GROUP BY d),
ll AS (SELECT country, city, state, region, row_number() OVER (ORDER BY min(pos)) AS location_id
       FROM p GROUP BY country, city, state, region)
SELECT printf('ROW_%05d', p.pos) AS row_id, p.customer_id, p.order_id, p.product_id,
       CAST(dd.date_id AS BIGINT) AS date_id, CAST(ll.location_id AS BIGINT) AS location_id,
       CASE WHEN isnan(p.sales) THEN NULL ELSE p.sales END AS sales, p.quantity, p.discount, p.profit
FROM p
LEFT JOIN dd ON p.d = dd.d
LEFT JOIN ll ON p.country IS NOT DISTINCT FROM ll.country AND p.city IS NOT DISTINCT FROM ll.city
            AND p.state IS NOT DISTINCT FROM ll.state AND p.region IS NOT DISTINCT FROM ll.region
"""

PROFILE_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(17 AS INTEGER) AS column_count FROM order_lines"

PROFILE_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS ordinal, '{t}' AS data_type, "
    f"CAST(count({c}) AS BIGINT) AS non_null FROM order_lines"
    for i, (c, t) in enumerate(_SQL_ALL)
)

PROFILE_NULLS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "")
    + ") AS BIGINT) AS missing FROM order_lines"
    for c, t in _SQL_ALL
) + "\n) WHERE missing > 0"

PROFILE_DUPLICATES_SQL = f"""
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_SQL_SOURCE} FROM order_lines)) AS BIGINT)
       AS duplicate_rows
FROM order_lines
"""

PROFILE_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM order_lines"
    for c in _SQL_TEXT
)

PROFILE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, "
    f"stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q1, "
    f"quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max "
    f"FROM (SELECT {e} AS x FROM order_lines)"
    for c, e in _SQL_MEASURES.items()
)

IQR_OUTLIERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT {e} AS x FROM order_lines)
        WHERE x < b.q1 - 1.5 * (b.q3 - b.q1) OR x > b.q3 + 1.5 * (b.q3 - b.q1)) AS outliers
FROM (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
      FROM (SELECT {e} AS x FROM order_lines)) b"""
    for c, e in _SQL_MEASURES.items()
)
