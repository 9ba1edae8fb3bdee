"""Integrity checks, the guarded load, layout and export."""

import tempfile

import pytest
from pyspark.sql import functions as F

from salesloom.operators import integrity
from salesloom.plans import lines


def clean_star(spark):
    # A small star made up for the test; keys are consistent.
    dates = spark.createDataFrame([("2020-01-02", 1, 2, 1, "January", 1, 2020)],
                                  "d string, date_id long, day int, month int, month_name string, quarter int, year int") \
        .select(F.to_date("d").alias("order_date"), "date_id", "day", "month", "month_name", "quarter", "year")
    products = spark.createDataFrame([("P1", "Cat", "Sub")], "product_id string, category string, sub_category string")
    places = spark.createDataFrame([(1, "N", "City", "S", "R")],
                                   "location_id long, country string, city string, state string, region string")
    orders = spark.createDataFrame([("O1", "Std")], "order_id string, ship_mode string") \
        .withColumn("order_date", F.to_date(F.lit("2020-01-02")))
    facts = spark.createDataFrame([("ROW_00001", "C1", "O1", "P1", 1, 1, 10.0, 1, 0.0, 2.0),
                                   ("ROW_00002", "C1", "O1", None, 1, 1, 10.0, 1, 0.0, 2.0)],
                                  "row_id string, customer_id string, order_id string, product_id string, "
                                  "date_id long, location_id long, sales double, quantity int, discount double, profit double")
    return {"dimension_date": dates, "dimension_product": products, "dimension_location": places,
            "dimension_order": orders, "fact_sales": facts}


def test_broken_rules_are_counted(spark):
    star = clean_star(spark)
    products, facts = star["dimension_product"], star["fact_sales"]
    assert integrity.constraint_violations(star, include_orphans=True).count() == 0
    bad_products = products.unionByName(spark.createDataFrame(
        [("P1", "Other", "Sub"), ("P" * 21, "Cat", "Sub")], products.schema))
    bad_facts = facts.unionByName(spark.createDataFrame(
        [("ROW_00003", "C1", "O9", "P1", 1, 1, 1.0, 1, 0.0, 1.0)], facts.schema))
    bad = dict(star, dimension_product=bad_products, fact_sales=bad_facts)
    found = {(r.table_name, r.rule, r.column_name): r.violations
             for r in integrity.constraint_violations(bad, include_orphans=True).collect()}
    assert found == {
        ("dimension_product", "pk_repeated", "product_id"): 2,
        ("dimension_product", "too_long", "product_id"): 1,
        ("fact_sales", "fk_orphan", "order_id"): 1,
    }


def test_export_round_trip_keeps_spaces_commas_quotes(spark, scratch_dir):
    from salesloom.sources.csv_text import read_csv_files, write_csv
    # Values made up for the test.
    df = spark.createDataFrame([(" lead", "trail ", 'a, "b"', None, ""), ("x", "y", "z", "w", "v"),
                                ("two\nlines", "a\r\nb", "back\\slash\\", '\\"', '"'), ("c\rd", "\n", ",", "'", "#")],
                               "a string, b string, c string, d string, e string")
    path = write_csv(df, f"{scratch_dir}/roundtrip.csv")
    back = read_csv_files(spark, path, schema=df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
