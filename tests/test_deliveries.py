"""Appending CSV deliveries to a loaded star."""

import math
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from salesloom.functions import parse_order_date
from salesloom.operators import cleansing, views
from salesloom.plans import deliveries
from salesloom.sources import csv_text
from salesloom.sources.tables import LOCATION_COLUMNS, read_star, read_table


def test_delivery_matches_brute_force_and_appends_once(spark, mid_dir, scratch_dir):
    root = f"{scratch_dir}/deliveries"
    star = read_star(spark, mid_dir)
    rows = csv_text.parse_csv_lines(read_table(spark, mid_dir, "csv_lines")).rows
    kept = cleansing.validate_ranges(cleansing.drop_missing_keys(rows)).withColumn(
        "order_date", parse_order_date("order_date")).orderBy("file_name", "line_no").collect()
    dates, places = {}, {}
    for r in star["dimension_date"].collect():
        dates[r.order_date] = min(r.date_id, dates.get(r.order_date, r.date_id))
    for r in star["dimension_location"].collect():
        place = tuple(r[c] for c in LOCATION_COLUMNS)
        places[place] = min(r.location_id, places.get(place, r.location_id))
    next_date = star["dimension_date"].agg(F.max("date_id")).first()[0]
    next_place = star["dimension_location"].agg(F.max("location_id")).first()[0]
    last = max(int(r.row_id[4:]) for r in star["fact_sales"].select("row_id").collect() if r.row_id)
    want = []
    for number, r in enumerate(kept, last + 1):
        place = tuple(r[c] for c in LOCATION_COLUMNS)
        if place not in places:
            next_place += 1
            places[place] = next_place
        if r.order_date is None:
            continue
        if r.order_date not in dates:
            next_date += 1
            dates[r.order_date] = next_date
        want.append((f"ROW_{number:06d}", r.customer_id, r.order_id, r.product_id, dates[r.order_date],
                     places[place], r.sales, r.quantity, r.discount, r.profit))
    for _ in range(2):
        got = [tuple(r) for r in deliveries.append_csv_delivery(spark, mid_dir, root).collect()]
        assert sorted(got, key=lambda r: r[0]) == want
    tables = deliveries.warehouse_tables(spark, mid_dir, root)
    assert tables["fact_sales"].count() == star["fact_sales"].count() + len(want)
    assert tables["dimension_date"].count() == star["dimension_date"].count() + len(dates) - len(
        {r.order_date for r in star["dimension_date"].collect()})


def test_second_delivery_from_files_continues_the_numbers(spark, mid_dir, scratch_dir):
    root, folder = f"{scratch_dir}/more-deliveries", f"{scratch_dir}/files"
    os.makedirs(folder)
    seen = []
    for name in ("a", "b"):
        # An order made up for the test, at a place that no table holds.
        with open(f"{folder}/{name}.csv", "w") as out:
            out.write(f"{HEADER}\nNEW-{name},1/2/2031,Std,C1,Nowhere,Town,S,R,NEW-P,Cat,Sub,5,1,0.1,1\nshort,line\n")
        seen += deliveries.append_csv_delivery(spark, mid_dir, root, f"{folder}/{name}.csv").collect()
    first, second = seen
    assert int(second.row_id[4:]) == int(first.row_id[4:]) + 1
    assert (first.date_id, first.location_id) == (second.date_id, second.location_id)
    tables = deliveries.warehouse_tables(spark, mid_dir, root)
    assert tables["dimension_product"].filter("product_id = 'NEW-P'").count() == 1
    assert tables["dimension_date"].filter("year = 2031").count() == 1


HEADER = ("Order ID,Order Date,Ship Mode,Customer ID,Country,City,State,Region,Product ID,Category,Sub-Category,"
          "Sales,Quantity,Discount,Profit")


def write_orders(path, *orders):
    """Orders made up for the test: (order, product) pairs."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write("\n".join([HEADER, *(f"{o},1/2/2031,Std,C1,Nowhere,Town,S,R,{p},Cat,Sub,5,1,0.1,1" for o, p in orders)]) + "\n")
    return path


def test_parallel_deliveries_get_ids_of_their_own(spark, mid_dir, scratch_dir):
    root = f"{scratch_dir}/parallel-deliveries"
    files = [write_orders(f"{scratch_dir}/parallel/{n}.csv", *[(f"PAR-{n}-{i}", f"PAR-{n}") for i in range(3)]) for n in range(3)]
    with ThreadPoolExecutor(3) as pool:
        facts = list(pool.map(lambda path: deliveries.append_csv_delivery(spark, mid_dir, root, path).collect(), files))
    ids = [r.row_id for rows in facts for r in rows]
    assert len(set(ids)) == len(ids) == 9 and len({r.date_id for rows in facts for r in rows}) == 1
    tables = deliveries.warehouse_tables(spark, mid_dir, root)
    assert tables["fact_sales"].where("order_id LIKE 'PAR-%'").count() == 9
    assert tables["dimension_location"].where("country = 'Nowhere'").count() == 1


def test_same_file_from_another_folder_appends_nothing(spark, mid_dir, scratch_dir):
    root = f"{scratch_dir}/moved-deliveries"
    first, moved = (write_orders(f"{scratch_dir}/{folder}/x.csv", ("MOV-1", "P")) for folder in ("here", "there"))
    for path in (first, moved):
        assert deliveries.append_csv_delivery(spark, mid_dir, root, path).count() == 1
    assert deliveries.warehouse_tables(spark, mid_dir, root)["fact_sales"].where("order_id = 'MOV-1'").count() == 1


def test_stored_monthly_sums_equal_a_full_recomputation(spark, mid_dir, scratch_dir):
    root = f"{scratch_dir}/monthly-deliveries"
    # Facts of the loaded star that name products which only a delivery brings.
    fact = read_table(spark, mid_dir, "fact_sales").join(read_table(spark, mid_dir, "dimension_product"), "product_id", "left_anti")
    missing = [r.product_id for r in fact.select("product_id").dropna().distinct().collect()]
    assert missing
    for name, orders in (("one", [("M-1", "NEW-P")]), ("two", [("M-2", p) for p in missing]), ("three", [("M-3", "NEW-P")])):
        deliveries.append_csv_delivery(spark, mid_dir, root, write_orders(f"{scratch_dir}/monthly/{name}.csv", *orders))
    tables = deliveries.warehouse_tables(spark, mid_dir, root)
    want = {tuple(r)[:5]: tuple(r)[5:] for r in views.monthly_summary(*[tables[t] for t in views.MONTHLY_TABLES]).collect()}
    got = {tuple(r)[:5]: tuple(r)[5:] for r in deliveries.warehouse_months(spark, mid_dir, root).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert all(a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(got[key], row)), key


def test_lines_of_files_read_in_blocks_are_numbered(spark, scratch_dir):
    folder = f"{scratch_dir}/numbered-files"
    os.makedirs(folder)
    for name, rows in (("a", 900), ("b", 1), ("c", 350)):
        with open(f"{folder}/{name}.csv", "w") as out:
            out.writelines(f"{name}{i}\n" for i in range(1, rows + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = csv_text.csv_text_lines(spark, folder)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = lines.collect()
    assert len(rows) == 1251
    assert all(r.line == f"{r.file_name[-5]}{r.line_no}" for r in rows)
