"""Star-schema construction from raw order lines.

Dimensions are distinct values of the lines; the date and location
dimensions get surrogate ids numbered by first appearance, and the fact
resolves those ids with left lookups so no line drops out. Text is never
trimmed or recased: ``Norland`` and ``Norland `` are two places.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions import calendar_parts, nan_to_null, padded_id, parse_order_date
from salesloom.operators.keys import attach_ids, first_seen_ids, number_rows
from salesloom.sources.tables import LOCATION_COLUMNS

FACT_COLUMNS = [
    "row_id", "customer_id", "order_id", "product_id", "date_id", "location_id",
    "sales", "quantity", "discount", "profit",
]


def with_order_date(lines: DataFrame, text_col: str = "order_date") -> DataFrame:
    """Replaces the order-date text with a parsed date (null when invalid)."""
    return lines.withColumn(text_col, parse_order_date(text_col))


def number_lines(
    lines: DataFrame,
    order_by: str | list[str] = "line_no",
    width: int = 5,
    prefix: str = "ROW_",
) -> DataFrame:
    """Adds ``position`` (gap-free 1..n in ``order_by`` order) and ``row_id``
    (``prefix`` plus the position padded to at least ``width`` digits)."""
    numbered = number_rows(lines, order_by, "position")
    return numbered.withColumn("row_id", padded_id(prefix, "position", width))


def dim_date(dated_lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Each distinct non-null order date with its first-seen ``date_id`` and
    calendar parts. ``dated_lines`` carries a parsed ``order_date``."""
    dates = dated_lines.filter(F.col("order_date").isNotNull())
    ids = first_seen_ids(dates, ["order_date"], order_col, "date_id")
    return ids.select("order_date", "date_id", *calendar_parts("order_date"))


def dim_product(lines: DataFrame) -> DataFrame:
    """Distinct (product_id, category, sub_category); a product filed under
    two categories gives two rows (the key check reports it)."""
    return lines.select("product_id", "category", "sub_category").distinct()


def dim_location(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Distinct places with ``location_id`` numbered by first appearance."""
    ids = first_seen_ids(lines, LOCATION_COLUMNS, order_col, "location_id")
    return ids.select("location_id", *LOCATION_COLUMNS)


def dim_order(dated_lines: DataFrame) -> DataFrame:
    """Distinct (order_id, ship_mode, order_date); an order shipped two ways
    gives two rows."""
    return dated_lines.select("order_id", "ship_mode", "order_date").distinct()


def fact_sales(
    numbered_lines: DataFrame,
    dates: DataFrame,
    locations: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """One fact per numbered, dated line with its date and location ids.

    Lookups are left joins: a null date gets a null ``date_id`` and a null
    place attribute matches the place holding that null. With ``strict``,
    facts whose date or location did not resolve are dropped (row ids keep
    their gaps).
    """
    with_dates = numbered_lines.join(
        dates.select("order_date", "date_id"), "order_date", "left"
    )
    with_places = attach_ids(with_dates, locations, LOCATION_COLUMNS, "location_id")
    fact = with_places.select(
        "row_id", "customer_id", "order_id", "product_id", "date_id", "location_id",
        nan_to_null("sales").alias("sales"), "quantity", "discount", "profit",
        "position",
    )
    if strict:
        fact = drop_unresolved(fact)
    return fact


def drop_unresolved(fact: DataFrame) -> DataFrame:
    """Facts whose date and location ids are both present."""
    return fact.filter(F.col("date_id").isNotNull() & F.col("location_id").isNotNull())


def resolved_facts(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Facts whose date_id and location_id each name some dimension row;
    semi joins, so a fact appears once however many parent rows match."""
    return (
        fact.join(dates.select("date_id"), "date_id", "left_semi")
        .join(locations.select("location_id"), "location_id", "left_semi")
        .select(*FACT_COLUMNS)
    )


@dataclass
class Star:
    """The four dimensions and the fact of one build."""

    dimension_date: DataFrame
    dimension_product: DataFrame
    dimension_location: DataFrame
    dimension_order: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Tables in load order: dimensions before the fact."""
        return {
            "dimension_date": self.dimension_date,
            "dimension_product": self.dimension_product,
            "dimension_location": self.dimension_location,
            "dimension_order": self.dimension_order,
            "fact_sales": self.fact_sales,
        }


def build_star(
    lines: DataFrame,
    order_by: str | list[str] = "line_no",
    width: int = 5,
    strict: bool = False,
) -> Star:
    """The star schema of ``lines``: positions by ``order_by``, first-seen
    date and location ids, distinct product and order rows, one fact per line.

    The numbering materialises the range-partitioned lines once (see
    :func:`salesloom.operators.keys.number_rows`); every table is derived
    from that materialisation without repeating the shuffle.
    """
    dated = with_order_date(lines)
    numbered = number_lines(dated, order_by, width)
    dated = numbered.drop("position", "row_id")
    dates = dim_date(numbered, "position")
    locations = dim_location(numbered, "position")
    fact = fact_sales(numbered, dates, locations, strict=strict).drop("position")
    return Star(
        dimension_date=dates,
        dimension_product=dim_product(dated),
        dimension_location=locations,
        dimension_order=dim_order(dated),
        fact_sales=fact,
    )
