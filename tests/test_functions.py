"""Column expressions and the command-line runner."""

import datetime as dt
from salesloom.functions import (
    month_name_of_number,
    month_number,
    month_start,
    parse_order_date,
    pretty_size,
)


def test_order_date_parsing(spark):
    # Date texts made up for the test, valid and not.
    texts = ["7/4/2021", "07/04/2021", "2021-07-04", "2019-02-30", "31/31/2020", " 7/4/2021",
             "unknown", "", None, "2021-7-4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_order_date("t").alias("d")).collect()]
    day = dt.date(2021, 7, 4)
    assert got == [day, day, day, None, None, None, None, None, None, None]


def test_month_helpers(spark):
    df = spark.createDataFrame([(2020, 9, "September"), (2021, 1, "Nope")], "y int, m int, n string")
    rows = df.select(month_name_of_number("m").alias("name"), month_number("n").alias("num"),
                     month_start("y", "m").alias("start")).collect()
    assert rows[0].name == "September" and rows[0].num == 9 and rows[0].start == dt.date(2020, 9, 1)
    assert rows[1].num is None


def test_pretty_size(spark):
    df = spark.createDataFrame([(512,), (136 * 1024,), (3 * 1024 ** 2,), (5 * 1024 ** 3,)], "b long")
    assert [r.s for r in df.select(pretty_size("b").alias("s")).collect()] == \
        ["512 bytes", "136 kB", "3 MB", "5 GB"]
