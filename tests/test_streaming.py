"""Streaming ingestion and daily sales over a landing folder the test fills
itself, including a restart between landings."""

import datetime as dt
import math

from salesloom.sources.tables import ORDER_LINES_SCHEMA
from salesloom.streaming import daily_sales


def _line(line_no, order_id, order_date, category, sales, received, discount=0.1, customer="C1", profit=1.0):
    # Order lines made up for the test.
    return (line_no, order_id, order_date, "Std", customer, "N", "City", "S", "R", "P1",
            category, "Sub", sales, 1, discount, profit, received)


def _land(spark, rows, landing):
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).write.mode("append").parquet(landing)


def test_daily_sales_ignores_late_lines_and_restarts(spark, scratch_dir):
    base = f"{scratch_dir}/daily"
    landing, log, ckpt = (f"{base}/{p}" for p in ("landing", "log", "ckpt"))
    day = dt.datetime(2024, 3, 1)
    _land(spark, [
        _line(1, "O1", "3/1/2024", "A", 10.0, day + dt.timedelta(hours=5)),
        _line(2, "O2", "3/1/2024", "A", float("nan"), day + dt.timedelta(days=7, hours=23)),  # last counted hour
        _line(3, "O3", "3/1/2024", None, 4.0, day + dt.timedelta(days=1)),                     # null category group
    ], landing)
    daily_sales.start_daily_sales(spark, landing, log, ckpt, available_now=True).awaitTermination()
    _land(spark, [
        _line(4, "O4", "3/1/2024", "A", 2.0, day + dt.timedelta(days=8)),                      # late: ignored
        _line(5, "O5", "2024-03-01", "A", 3.0, day + dt.timedelta(days=2)),
        _line(6, "O6", "31/31/2020", "A", 3.0, day),                                           # invalid date
    ], landing)
    daily_sales.start_daily_sales(spark, landing, log, ckpt, available_now=True).awaitTermination()
    got = {(r.order_date, r.category): (r.total_sales, r.line_count)
           for r in daily_sales.current_totals(spark.read.parquet(log)).collect()}
    assert got == {(dt.date(2024, 3, 1), "A"): (13.0, 3), (dt.date(2024, 3, 1), None): (4.0, 1)}
