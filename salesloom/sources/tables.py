"""Table schemas and readers for the retail data set.

Every reader takes the folder that holds the tables, reads Parquet (so
filters and column selections reach the scan) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The fifteen source columns of a sales line, in the order the landed
#: export and the CSV header carry them.
SOURCE_COLUMNS = [
    "order_id", "order_date", "ship_mode", "customer_id", "country", "city",
    "state", "region", "product_id", "category", "sub_category", "sales",
    "quantity", "discount", "profit",
]

#: Source columns holding text.
TEXT_COLUMNS = SOURCE_COLUMNS[:11]
#: Source columns holding measures.
MEASURE_COLUMNS = ["sales", "quantity", "discount", "profit"]
#: Place attributes that identify a location, in dimension order.
LOCATION_COLUMNS = ["country", "city", "state", "region"]

ORDER_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FACT_SALES_SCHEMA = T.StructType([
    T.StructField("row_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
])

DIMENSION_DATE_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])

DIMENSION_PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
])

DIMENSION_LOCATION_SCHEMA = T.StructType(
    [T.StructField("location_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in LOCATION_COLUMNS]
)

DIMENSION_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("order_date", T.DateType()),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

WHAT_IF_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

#: The five star tables, dimensions first (the order they must be loaded in).
STAR_TABLES = [
    "dimension_date", "dimension_product", "dimension_location",
    "dimension_order", "fact_sales",
]

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "fact_sales": FACT_SALES_SCHEMA,
    "dimension_date": DIMENSION_DATE_SCHEMA,
    "dimension_product": DIMENSION_PRODUCT_SCHEMA,
    "dimension_location": DIMENSION_LOCATION_SCHEMA,
    "dimension_order": DIMENSION_ORDER_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "what_if_inputs": WHAT_IF_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five star tables of ``data_dir`` keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in STAR_TABLES}
