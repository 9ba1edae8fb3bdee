"""Deterministic keys: gap-free row positions and first-seen surrogate ids.

A global ``row_number()`` window would move every row into one task. Here
the rows are range-partitioned on the ordering key and sorted within each
partition; a row's index inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, row index
in the lower 33), each partition's row count is aggregated into a table with
one row per partition, and the running total of those counts is the offset
of the partition. Only the per-partition counts (one row per partition, a
bounded table) reach the driver, and come back as a small broadcast table of
offsets, so the plan is the same for any number of partitions; the data is
shuffled once.

The range-partitioned rows are materialised once (checkpointed to the
shared checkpoint folder) before partitions are counted: the range
boundaries are sampled when the exchange is planned, so counting and
numbering must read the same materialisation.

The ordering key must be unique (add tie-breaking columns otherwise), which
makes the numbering independent of how the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.session import cut_lineage

_LOCAL_BITS = 33


def _cols(order_by: str | Column | Sequence[str | Column]) -> list[Column]:
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def number_rows(
    df: DataFrame,
    order_by: str | Column | Sequence[str | Column],
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``position_col``: 1..n in the order of ``order_by``, gap-free over
    the whole DataFrame whatever its partitioning. Nulls sort first."""
    return number_rows_counted(df, order_by, position_col, partitions)[0]


def number_rows_counted(
    df: DataFrame,
    order_by: str | Column | Sequence[str | Column],
    position_col: str = "position",
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """:func:`number_rows` and the total row count, which the partition
    counts give for free."""
    keys = _cols(order_by)
    # Without an explicit count, adaptive execution sizes the range
    # partitions to the data; it only merges neighbouring ranges, so the
    # partition order still follows the key order.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys)
    tagged = ordered.withColumn("_rid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_rid"), _LOCAL_BITS).cast("int").alias("_part"),
        F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    )
    # The range boundaries are sampled when the exchange is planned, so the
    # counts and the rows must come from one materialisation of it.
    tagged = cut_lineage(tagged)
    # One row per partition: a bounded table, collected to compute offsets.
    counts = sorted(tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    sizes = [n for _, n in counts]
    offsets = pa.table({
        "_part": pa.array([part for part, _ in counts], pa.int32()),
        "_offset": pa.array([end - n for end, n in zip(accumulate(sizes), sizes)], pa.int64()),
    })
    numbered = tagged.join(F.broadcast(df.sparkSession.createDataFrame(offsets)), "_part").withColumn(
        position_col, F.col("_offset") + F.col("_local") + 1)
    return numbered.drop("_rid", "_part", "_local", "_offset"), sum(sizes)


def first_seen_ids(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` tuple (nulls equal to nulls) with
    ``id_col`` numbering the tuples 1, 2, ... by the smallest ``order_col``
    at which each occurs. ``order_col`` must be unique in ``df``.

    The grouping is a partial-then-final aggregation, so a hot tuple costs
    one partial row per task before the shuffle.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias("_first"))
    numbered = number_rows(firsts, "_first", id_col, partitions)
    return numbered.select(*keys, id_col, "_first")


def attach_ids(
    df: DataFrame,
    ids: DataFrame,
    keys: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Left lookup of ``id_col`` by ``keys`` with null-safe key equality, so
    no row drops out and a null key finds the id of the null tuple."""
    right = ids.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(id_col))
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(right[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, "left")
    return joined.drop(*[f"_k_{k}" for k in keys])
