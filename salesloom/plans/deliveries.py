"""Appending further deliveries of CSV lines to a warehouse that holds data.

A delivery is written to a folder of its own, dimensions before the facts, and
then entered in a ledger. Readers see the loaded star and the deliveries in the
ledger, so one that stops half-way never shows, and one that is sent again is
recognised by its content and appends nothing. Of two deliveries at once, the later
one is written again, with numbers that follow those of the first.

Each entry also holds the monthly sums of the facts it adds, so the monthly summary
is read without the facts. Facts without a date, product or place in the warehouse
wait in the latest entry until a delivery brings it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions import calendar_parts, id_number, padded_id
from salesloom.operators import cleansing, star, views
from salesloom.operators.keys import attach_ids, first_seen_ids, number_rows
from salesloom.session import cut_lineage, output_root
from salesloom.sources import csv_text, ledger, warehouse
from salesloom.sources.tables import LOCATION_COLUMNS, SCHEMAS, read_star, read_table

log = logging.getLogger(__name__)


#: Name of the first entry, which has the monthly sums of the star as loaded.
LOADED_STAR = "loaded star"


def _appended(entries: list[dict[str, str]]) -> list[str]:
    """Folders of the deliveries among a ledger's entries."""
    return [entry["folder"] for entry in entries if entry["delivery"] != LOADED_STAR]


def _tables(spark: SparkSession, data_dir: str, entries: list[dict[str, str]]) -> dict[str, DataFrame]:
    tables = read_star(spark, data_dir)
    if runs := _appended(entries):
        tables = {name: df.unionByName(spark.read.schema(SCHEMAS[name]).parquet(*[f"{run}/{name}" for run in runs]))
                  for name, df in tables.items()}
    return tables


def warehouse_tables(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """The star tables in ``data_dir`` with every delivery appended under ``root``."""
    return _tables(spark, data_dir, ledger.entries(spark, f"{root}/ledger"))


def warehouse_months(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The monthly summary of :func:`warehouse_tables`, from the sums stored with
    the loaded star and with each delivery."""
    entries = ledger.entries(spark, f"{root}/ledger")
    if not entries:
        return views.monthly_summary(*[read_table(spark, data_dir, name) for name in views.MONTHLY_TABLES])
    return views.summary_of_sums(spark.read.parquet(*[f"{entry['folder']}/monthly_sums" for entry in entries]))


def _write_sums(tables: dict[str, DataFrame], facts: DataFrame, run: str) -> None:
    """The monthly sums of ``facts``, and those of them that have to wait."""
    dimensions = [tables[name] for name in views.MONTHLY_TABLES[1:]]
    warehouse.write_table(views.monthly_sums(facts, *dimensions), f"{run}/monthly_sums")
    warehouse.write_table(views.left_out_of_months(facts, *dimensions), f"{run}/waiting_facts")


def _with_new_ids(known: DataFrame, lines: DataFrame, keys: list[str], id_col: str) -> tuple[DataFrame, DataFrame]:
    """The smallest id of every known key and, numbered on from the highest by
    first appearance, ids for the keys that only ``lines`` hold."""
    smallest = known.groupBy(*keys).agg(F.min(id_col).alias(id_col))
    highest = known.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    unknown = attach_ids(lines.select("position", *keys), smallest, keys, id_col).filter(F.col(id_col).isNull())
    new = first_seen_ids(unknown.drop(id_col), keys, "position", id_col).select(
        *keys, (F.col(id_col) + highest).alias(id_col))
    new = cut_lineage(new)
    return smallest.unionByName(new), new


def append_lines(spark: SparkSession, tables: dict[str, DataFrame], lines: DataFrame, run: str) -> None:
    """Write what the CSV ``lines`` add to ``tables`` under the folder ``run``.

    Valid lines are numbered on from the highest row id. Known dates and
    places keep their smallest id. A line without a date takes a number but
    gives no fact. Malformed lines go to ``quarantine``.
    """
    parsed = csv_text.parse_csv_lines(lines)
    warehouse.write_table(parsed.quarantine, f"{run}/quarantine")
    rows = cut_lineage(parsed.rows)
    kept = star.with_order_date(cleansing.validate_ranges(cleansing.drop_missing_keys(rows)))
    numbered = cut_lineage(number_rows(kept, ["file_name", "line_no"], "position"))
    log.info("delivery: %d parsed rows before cleansing, %d after", rows.count(), numbered.count())

    dated = numbered.filter(F.col("order_date").isNotNull())
    dates, new_dates = _with_new_ids(tables["dimension_date"], dated, ["order_date"], "date_id")
    places, new_places = _with_new_ids(tables["dimension_location"], numbered, LOCATION_COLUMNS, "location_id")
    highest = tables["fact_sales"].agg(F.coalesce(F.max(id_number("row_id")), F.lit(0))).first()[0]
    facts = star.fact_sales(
        numbered.withColumn("row_id", padded_id("ROW_", F.col("position") + highest, 6)), dates, places, strict=True)
    new = {
        "dimension_date": new_dates.select("order_date", "date_id", *calendar_parts("order_date")),
        "dimension_product": star.dim_product(numbered).join(tables["dimension_product"], "product_id", "left_anti"),
        "dimension_location": new_places,
        "dimension_order": star.dim_order(numbered).join(tables["dimension_order"], "order_id", "left_anti"),
        "fact_sales": facts,
    }
    for name, df in new.items():
        warehouse.write_table(df.select(*SCHEMAS[name].names), f"{run}/{name}")


def append_csv_delivery(
    spark: SparkSession, data_dir: str, root: str | None = None, csv_folder: str | None = None,
) -> DataFrame:
    """Append a delivery to the star in ``data_dir`` and return its facts.

    The delivery is the folder of headed CSV files, or else the ``csv_lines``
    table. Give the same ``root`` for every delivery to one warehouse.
    """
    root = root or output_root(spark, "append_csv_delivery")
    lines = csv_text.csv_text_lines(spark, csv_folder) if csv_folder else read_table(spark, data_dir, "csv_lines")
    # The same files are the same delivery, wherever they lie.
    line = F.xxhash64(F.substring_index("file_name", "/", -1), "line_no", "line").cast("decimal(38,0)")
    delivery = "-".join(map(str, lines.agg(F.count(F.lit(1)), F.sum(line)).first()))
    book = f"{root}/ledger"
    while True:
        entries = ledger.entries(spark, book)
        known = [entry["folder"] for entry in entries if entry["delivery"] == delivery]
        if known:
            return spark.read.schema(SCHEMAS["fact_sales"]).parquet(f"{known[0]}/fact_sales")
        run = f"{root}/delivery-{uuid.uuid4().hex[:12]}"
        tables = _tables(spark, data_dir, entries)
        if not entries:
            _write_sums(tables, tables["fact_sales"], run)
            ledger.try_append(spark, book, entries, {"delivery": LOADED_STAR, "folder": run})
            continue
        append_lines(spark, tables, lines, run)
        waiting = spark.read.schema(SCHEMAS["fact_sales"]).parquet(f"{run}/fact_sales", f"{entries[-1]['folder']}/waiting_facts")
        entry = {"delivery": delivery, "folder": run}
        _write_sums(_tables(spark, data_dir, [*entries, entry]), waiting, run)
        if not ledger.try_append(spark, book, entries, entry):
            log.info("another delivery came first; this one is numbered again")
