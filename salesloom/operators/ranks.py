"""The values at given ranks of whole columns, without sorting them.

Values are counted in buckets that keep their order, at first of equal relative
width. Only a bucket that holds a wanted rank and different values is counted again,
in finer buckets of its own range, until it holds one value. Each pass reads the
columns once and sends on one row per bucket and task, also where one value fills a
third of a column. The driver sees buckets, whose number does not grow with the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets for values that differ by a factor of e, in the first pass.
FIRST = 32
#: Buckets that a range is cut into in later passes.
FINER = 4096


@dataclass
class _Range:
    """Values of one column between two of them, with the wanted ranks there."""

    column: str
    low: float
    high: float
    #: Values below ``low``.
    before: int
    ranks: set[int]


def _by_magnitude(value: Column) -> Column:
    # log1p never falls as its argument rises, so buckets keep the order of values.
    return F.floor(F.signum(value) * F.floor(FIRST * F.log1p(F.abs(value) * 1e6)))


def _within(value: Column, part: _Range) -> Column:
    return F.when(value.between(part.low, part.high),
                  F.floor((value - part.low) / (part.high - part.low) * FINER))


def _counts(df: DataFrame, buckets: list[tuple[Column, Column]]) -> dict[int, list]:
    """For each pair of a value and its bucket: rows (n, low, high), in order."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("of"), bucket.alias("bucket"), value.alias("value")) for i, (value, bucket) in enumerate(buckets)]))
    rows = (
        df.select(cells.alias("cell")).select("cell.*").where("bucket IS NOT NULL").groupBy("of", "bucket")
        .agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect())
    found: dict[int, list] = {i: [] for i in range(len(buckets))}
    for row in sorted(rows, key=lambda r: (r.of, r.bucket)):
        found[row.of].append((row.n, row.low, row.high))
    return found


def values_at_ranks(
    df: DataFrame, columns: dict[str, Column], wanted: Callable[[int], Iterable[int]],
) -> dict[str, tuple[int, dict[int, float]]]:
    """Per column of doubles, how many values it has and those at the ranks that
    ``wanted`` gives for that number, counted from 0. Nulls have no rank; there may
    be no NaN."""
    first = _counts(df, [(value, _by_magnitude(value)) for value in columns.values()])
    sizes = {name: sum(n for n, _, _ in found) for name, found in zip(columns, first.values())}
    values: dict[str, dict[int, float]] = {name: {} for name in columns}
    parts = [_Range(name, 0, 0, 0, set(wanted(size)) if size else set()) for name, size in sizes.items()]
    found = first
    while parts:
        finer = []
        for part, buckets in zip(parts, found.values()):
            before = part.before
            for n, low, high in buckets:
                here = {rank for rank in part.ranks if before <= rank < before + n}
                if low == high:
                    values[part.column].update(dict.fromkeys(here, low))
                elif here:
                    finer.append(_Range(part.column, low, high, before, here))
                before += n
        parts = finer
        if parts:
            found = _counts(df, [(columns[part.column], _within(columns[part.column], part)) for part in parts])
    return {name: (size, values[name]) for name, size in sizes.items()}
