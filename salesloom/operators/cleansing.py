"""Validation of sales lines: keys present and measures in range.

Each rule is a column expression; a line's first failed rule names why it
was set aside. Nothing here reorders, trims or deduplicates lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys a usable sales line must carry.
REQUIRED_KEYS = ["order_id", "product_id", "customer_id"]


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def validation_rules(
    required: Sequence[str] = REQUIRED_KEYS,
    min_sales: float = 0.0,
    discount_range: tuple[float, float] = (0.0, 1.0),
) -> list[tuple[str, Column]]:
    """(rule name, passing condition) pairs in the order they are checked.

    Empty strings count as present; NaN and null fail the measure rules.
    """
    rules = [(f"missing_{k}", F.col(k).isNotNull()) for k in required]
    rules.append(("invalid_sales", _finite("sales") & (F.col("sales") >= min_sales)))
    lo, hi = discount_range
    rules.append(("invalid_discount", _finite("discount") & F.col("discount").between(lo, hi)))
    return rules


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule a row fails; null when it passes them all."""
    expr = None
    for name, ok in rules:
        expr = F.when(~ok, F.lit(name)) if expr is None else expr.when(~ok, F.lit(name))
    return expr


@dataclass
class Cleansed:
    """Lines that passed every rule, and the others with their first failure."""

    valid: DataFrame
    quarantine: DataFrame


def cleanse(lines: DataFrame, rules: list[tuple[str, Column]] | None = None) -> Cleansed:
    """Split ``lines`` into valid rows (all columns unchanged, repeats kept)
    and quarantined rows carrying a ``failed_rule`` column."""
    rules = rules or validation_rules()
    tagged = lines.withColumn("failed_rule", first_failed_rule(rules))
    return Cleansed(
        valid=tagged.filter(F.col("failed_rule").isNull()).drop("failed_rule"),
        quarantine=tagged.filter(F.col("failed_rule").isNotNull()),
    )


def drop_missing_keys(df: DataFrame, keys: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Rows whose keys are all present."""
    return df.dropna(subset=list(keys))


def validate_ranges(df: DataFrame, min_sales: float = 0.0, discount_range=(0.0, 1.0)) -> DataFrame:
    """Rows with sales >= ``min_sales`` and discount inside ``discount_range``;
    null or NaN measures fail."""
    lo, hi = discount_range
    return df.filter(
        _finite("sales") & (F.col("sales") >= min_sales)
        & _finite("discount") & F.col("discount").between(lo, hi)
    )
