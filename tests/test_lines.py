"""Raw-line jobs (parsing, numbering, dimensions, profiles, the star build)
against DuckDB SQL, and the CSV parser against Python's csv module."""

import csv
import math

import pytest
from pyspark.sql import functions as F

from salesloom.plans import lines as L
from salesloom.sources.csv_text import parse_csv_lines
from salesloom.sources.tables import SOURCE_COLUMNS
from tests.conftest import assert_same_rows

JOBS = [
    "parse_order_dates", "number_order_lines", "preview_lines", "cleanse_order_lines",
    "build_dim_date", "build_dim_product", "build_dim_location", "build_dim_order",
    "prepare_star_tables", "profile_shape", "profile_schema", "profile_nulls",
    "profile_duplicates", "profile_cardinality", "profile_describe", "iqr_outliers",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, mid_dir, duck_mid, name):
    df = getattr(L, name)(spark, mid_dir)
    if name == "preview_lines":
        df = df.drop("received_at")
        sql = "SELECT * EXCLUDE (received_at) FROM (" + L.PREVIEW_LINES_SQL + ")"
    else:
        sql = getattr(L, name.upper() + "_SQL")
    assert_same_rows(df, duck_mid, sql)


def _python_parse(line: str):
    """Brute-force reading of one line with the csv module."""
    fields = next(csv.reader([line]))
    if len(fields) != 15:
        return None
    out = {}
    for name, value in zip(SOURCE_COLUMNS, fields):
        out[name] = value if value != "" else None
    for name in ("sales", "discount", "profit", "quantity"):
        text = (out[name] or "").strip()
        if text in ("", "NaN"):
            out[name] = None
            continue
        try:
            out[name] = int(text) if name == "quantity" else float(text)
        except ValueError:
            return None
    return out


def test_csv_parser_matches_python_csv(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/csv_lines.parquet")
    parsed = parse_csv_lines(raw)
    got = {(r.file_name, r.line_no): r.asDict() for r in parsed.rows.collect()}
    bad = {(r.file_name, r.line_no) for r in parsed.quarantine.collect()}
    want = {}
    for r in raw.collect():
        if r.line_no == 1 or r.line.strip() == "":
            continue
        row = _python_parse(r.line)
        if row is None:
            assert (r.file_name, r.line_no) in bad
        else:
            want[(r.file_name, r.line_no)] = row
    assert set(got) == set(want)
    for key, row in want.items():
        for name, value in row.items():
            g = got[key][name]
            if isinstance(value, float):
                assert math.isclose(g, value)
            else:
                assert g == value, (key, name, g, value)


def test_csv_parser_edge_cases(spark):
    # Lines made up for the test: quoted comma, doubled quote, padding,
    # a text "n/a" in a number, a wrong field count, a blank line.
    rows = [
        ("f.csv", 1, "header"),
        ("f.csv", 2, 'O1,1/2/2020,Std,C 1,Norland ,"Saint, Town","Say ""hi""",R,P1,Cat,Sub ,1.5, 2 ,0.1,NaN'),
        ("f.csv", 3, "O2,1/2/2020,Std,C1,N,City,S,R,P1,Cat,Sub,n/a,2,0.1,1"),
        ("f.csv", 4, "O3,1/2/2020,Std,C1,N,City,S,R,P1,Cat,Sub,1,2,0.1"),
        ("f.csv", 5, "   "),
        ("f.csv", 6, "O4,,Std,C1,N,City,S,R,P1,Cat,Sub,,2.5,0.1,1"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = parse_csv_lines(df)
    good = {r.line_no: r for r in parsed.rows.collect()}
    assert set(good) == {2}
    r = good[2]
    assert (r.city, r.state, r.country, r.sub_category) == ("Saint, Town", 'Say "hi"', "Norland ", "Sub ")
    assert r.quantity == 2 and r.profit is None and r.customer_id == "C 1"
    reasons = {q.line_no: q.reason for q in parsed.quarantine.collect()}
    assert reasons == {3: "bad_number", 4: "field_count", 6: "bad_number"}


def test_numbering_is_gap_free_at_any_partitioning(spark, mid_dir):
    from salesloom.operators.keys import number_rows
    lines = spark.read.parquet(f"{mid_dir}/order_lines.parquet").select("line_no")
    results = []
    for parts in (1, 7):
        numbered = number_rows(lines.repartition(parts), "line_no", "position", partitions=parts + 1)
        results.append(sorted((r.line_no, r.position) for r in numbered.collect()))
    assert results[0] == results[1]
    assert [p for _, p in results[0]] == list(range(1, len(results[0]) + 1))


def test_padded_ids_are_never_cut(spark):
    from salesloom.functions import padded_id
    df = spark.createDataFrame([(7,), (100000,), (123456,)], "n long")
    got = [r.id for r in df.select(padded_id("ROW_", "n").alias("id")).collect()]
    assert got == ["ROW_00007", "ROW_100000", "ROW_123456"]


def test_approximate_profiles_within_bounds(spark, mid_dir, duck_mid):
    exact = {r.column_name: r.distinct_values for r in L.profile_cardinality(spark, mid_dir).collect()}
    for r in L.approx_distinct_counts(spark, mid_dir).collect():
        assert abs(r.distinct_estimate - exact[r.column_name]) <= 0.05 * max(exact[r.column_name], 1)
    for r in L.approx_profile_quantiles(spark, mid_dir).collect():
        expr = {"sales": "sales", "quantity": "quantity", "discount": "discount", "profit": "profit"}[r.column_name]
        values = sorted(v for (v,) in duck_mid.execute(
            f"SELECT CAST({expr} AS DOUBLE) FROM order_lines WHERE {expr} IS NOT NULL AND NOT isnan(CAST({expr} AS DOUBLE))"
        ).fetchall())
        n = len(values)
        assert r["count"] == n
        for q, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - (n - 1) * q) for i in ranks) <= 0.01 * n + 1
    approx = {r.column_name: r for r in L.approx_iqr_outliers(spark, mid_dir).collect()}
    for name, r in approx.items():
        expr = name
        count = duck_mid.execute(
            f"SELECT count(*) FROM order_lines WHERE {expr} IS NOT NULL AND NOT isnan(CAST({expr} AS DOUBLE)) "
            f"AND ({expr} < {r.lower_fence} OR {expr} > {r.upper_fence})"
        ).fetchall()[0][0]
        assert r.outliers == count


def test_legacy_load_drops_invalid_and_unresolved(spark, mid_dir):
    facts = L.legacy_clean_load(spark, mid_dir)
    rows = facts.collect()
    assert rows and all(r.date_id is not None and r.location_id is not None for r in rows)
    assert all(r.sales >= 0 and 0 <= r.discount <= 1 for r in rows)
    assert all(r.row_id.startswith("ROW_") and len(r.row_id) == 10 for r in rows)
    assert len({r.row_id for r in rows}) == len(rows)


def test_star_tables_are_registered(spark, mid_dir):
    L.prepare_star_tables(spark, mid_dir)
    names = {t.name for t in spark.catalog.listTables("prepared_star")}
    assert {"dimension_date", "dimension_product", "dimension_location", "dimension_order", "fact_sales"} <= names
    counts = spark.table("prepared_star.fact_sales").agg(F.count("*")).first()[0]
    assert counts == spark.read.parquet(f"{mid_dir}/order_lines.parquet").count()


def test_star_reports_sum_the_raw_lines(spark, mid_dir, duck_mid, scratch_dir):
    root = f"{scratch_dir}/star-reports"
    L.prepare_star_tables(spark, mid_dir, root)
    sold = "CASE WHEN NOT isnan(sales) THEN sales END"
    for name, key, value in [
        ("sales_by_category", "category", f"sum({sold}) AS total_sales"),
        ("profit_by_category", "category", "sum(profit) AS total_profit"),
        ("sales_by_region", "region", f"sum({sold}) AS total_sales"),
        ("quantity_by_sub_category", "sub_category", "CAST(sum(quantity) AS BIGINT) AS total_quantity"),
        ("weighted_margin_by_category", "category", f"sum(profit) / sum({sold}) * 100 AS profit_margin"),
    ]:
        assert_same_rows(spark.read.parquet(f"{root}/reports/{name}"), duck_mid,
                         f"SELECT {key}, {value} FROM order_lines GROUP BY {key}")


@pytest.mark.parametrize("text, value", [("12", 12.0), (" -1.5e2 ", -150.0), (".5", 0.5), ("12d", None), ("3f", None),
                                         ("nan", None), ("Infinity", None)])
def test_numbers_in_csv_text(spark, text, value):
    # Lines made up for the test.
    line = ",".join(["x"] * 11 + [text, "1", "0", "0"])
    parsed = parse_csv_lines(spark.createDataFrame([("f", 2, line)], "file_name string, line_no long, line string"))
    assert [r.sales for r in parsed.rows.collect()] == ([] if value is None else [value])
    assert parsed.quarantine.count() == (value is None)


def _python_date(text):
    import datetime
    import re
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    iso = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text)
    try:
        if m:
            return datetime.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        if iso:
            return datetime.date(int(iso.group(1)), int(iso.group(2)), int(iso.group(3)))
    except ValueError:
        return None
    return None


def test_legacy_load_matches_brute_force(spark, mid_dir):
    raw = sorted(spark.read.parquet(f"{mid_dir}/csv_lines.parquet").collect(), key=lambda r: (r.file_name, r.line_no))
    kept = []
    for r in raw:
        if r.line_no == 1 or r.line.strip() == "":
            continue
        row = _python_parse(r.line)
        if row is None or None in (row["order_id"], row["product_id"], row["customer_id"]):
            continue
        if row["sales"] is None or row["sales"] < 0 or row["discount"] is None or not 0 <= row["discount"] <= 1:
            continue
        kept.append(row)
    dates, places, want = {}, {}, []
    for pos, row in enumerate(kept, start=1):
        d = _python_date(row["order_date"])
        if d is not None and d not in dates:
            dates[d] = len(dates) + 1
        place = (row["country"], row["city"], row["state"], row["region"])
        places.setdefault(place, len(places) + 1)
        if d is None:
            continue
        want.append((f"ROW_{pos:06d}", row["customer_id"], row["order_id"], row["product_id"], dates[d],
                     places[place], row["sales"], row["quantity"], row["discount"], row["profit"]))
    got = [tuple(r) for r in L.legacy_clean_load(spark, mid_dir).collect()]
    assert sorted(got, key=lambda t: t[0]) == sorted(want, key=lambda t: t[0])


def test_exact_quantiles_with_a_hot_value(spark):
    import numpy as np
    from salesloom.operators.keys import number_rows
    from salesloom.operators.profiling import exact_quantiles
    # A made-up measure where one value holds 90 % of the rows.
    values = [0.0] * 9000 + [float(i) for i in range(1, 1001)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    got = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75, 0.95]).first()
    want = np.percentile(np.array(values), [25, 50, 75, 95])
    assert [got.q0, got.q1, got.q2, got.q3] == pytest.approx(list(want))
    spread = number_rows(df.withColumn("_t", F.rand(3)), ["x", "_t"], "pos", partitions=8)
    per_part = spread.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_part) < 0.5 * len(values)
