"""Measure expressions: margins, labels, missing-value handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into null, so SQL null rules apply to it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def row_margin(profit: str | Column = "profit", sales: str | Column = "sales") -> Column:
    """Row profit margin in percent: profit / sales * 100 when sales > 0,
    otherwise 0 (also when sales is null)."""
    p, s = _col(profit), _col(sales)
    return F.when(s > 0, p / s * 100).otherwise(F.lit(0.0))


def ratio_margin(profit_sum: Column, sales_sum: Column) -> Column:
    """Margin of totals in percent; null when the sales total is 0 or null."""
    return F.try_divide(profit_sum, F.when(sales_sum != 0, sales_sum)) * 100


def profit_label(profit: str | Column = "profit") -> Column:
    """1 when profit >= 0, else 0; a missing profit counts as 0."""
    return F.when(_col(profit) >= 0, F.lit(1)).otherwise(F.lit(0))


def is_loss(profit: str | Column = "profit") -> Column:
    """True for a negative profit; a missing profit is not a loss."""
    return F.coalesce(_col(profit) < 0, F.lit(False))


def fill_zero(c: str | Column) -> Column:
    """Missing to 0."""
    return F.coalesce(_col(c), F.lit(0))
