"""Data profiling of raw order lines.

Each profile is one aggregation over all columns at once (one scan), then
``explode``d into one row per column. Exact quartiles (linear
interpolation at position (count-1)*p) come from counts of the values in ever
finer buckets (see :mod:`salesloom.operators.ranks`), in a few passes; the
``approx_*`` variants need one, with ``percentile_approx`` and
``approx_count_distinct`` sketches whose memory does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.functions import nan_to_null
from salesloom.operators.ranks import values_at_ranks
from salesloom.sources.tables import MEASURE_COLUMNS, SOURCE_COLUMNS


def _explode_structs(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.agg(F.array(*structs).alias("_r")).select(F.explode("_r").alias("_r")).select("_r.*")


def _measure(df: DataFrame, c: str) -> Column:
    """A measure as a double with NaN turned into null."""
    x = F.col(c).cast("double")
    return nan_to_null(x) if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)) else x


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between the sorted values at
    positions floor((n-1)p) and ceil((n-1)p), per measure (NaN as null).

    Returns one row per measure: ``column_name``, ``count`` and one column
    ``q<i>`` per probability.
    """
    def neighbours(n: int) -> set[int]:
        lower = [math.floor((n - 1) * p) for p in probs]
        return {*lower, *(min(rank + 1, n - 1) for rank in lower)}

    rows = []
    for column, (n, values) in values_at_ranks(df, {c: _measure(df, c) for c in columns}, neighbours).items():
        quantiles = []
        for p in probs if n else ():
            rank, part = divmod((n - 1) * p, 1)
            low, high = values[int(rank)], values[min(int(rank) + 1, n - 1)]
            quantiles.append(low + part * (high - low))
        rows.append((column, n, *(quantiles or [None] * len(probs))))
    names = ", ".join(f"q{j} double" for j in range(len(probs)))
    return df.sparkSession.createDataFrame(rows, f"column_name string, count long, {names}")


def profile_shape(df: DataFrame) -> DataFrame:
    """Row count (repeats included) and column count."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark type name and non-null count
    (NaN counts as a value here)."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(i + 1).cast("int").alias("ordinal"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            F.count(F.col(name)).cast("long").alias("non_null"),
        )
        for i, name in enumerate(df.columns)
    ]
    return _explode_structs(df, structs)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in a floating column) per column,
    listing only columns with some. Empty strings are values."""
    def missing(name: str) -> Column:
        c = F.col(name)
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    structs = [
        F.struct(F.lit(n).alias("column_name"), missing(n).cast("long").alias("missing"))
        for n in df.columns
    ]
    return _explode_structs(df, structs).filter(F.col("missing") > 0)


def profile_duplicates(df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Rows minus distinct rows over ``columns`` (nulls equal, NaN equal),
    so three equal lines add 2."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows")
    )


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def profile_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null values per text column, compared exactly."""
    cols = list(columns) if columns is not None else text_columns(df)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.count_distinct(F.col(c)).cast("long").alias("distinct_values"))
        for c in cols
    ]
    return _explode_structs(df, structs)


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per text column (HyperLogLog++,
    relative standard deviation ``rsd``).

    Rows are unpivoted to (column, value) so one sketch per column is built
    by a single grouped aggregation; its memory is fixed by ``rsd``.
    """
    cols = list(columns) if columns is not None else text_columns(df)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ])).alias("_p")).select("_p.*")
    est = long.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("distinct_estimate")
    )
    listed = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return listed.join(est, "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct_estimate"), F.lit(0)).cast("long").alias("distinct_estimate")
    )


def profile_describe(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max
    per measure; NaN counts as null."""
    structs = []
    for c in columns:
        x = _measure(df, c)
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(x).cast("long").alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        ))
    moments = _explode_structs(df, structs)
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    return moments.join(F.broadcast(quartiles), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def approx_profile_quantiles(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS,
                             accuracy: int = 10000) -> DataFrame:
    """Exact count and sketch-based quartiles (values present in the column,
    rank error at most 1/``accuracy`` of the count)."""
    structs = []
    for c in columns:
        x = _measure(df, c)
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).cast("long").alias("count"),
            F.get(q, 0).cast("double").alias("q1"), F.get(q, 1).cast("double").alias("median"),
            F.get(q, 2).cast("double").alias("q3"),
        ))
    return _explode_structs(df, structs)


def _fences(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None) -> DataFrame:
    if approx_accuracy:
        structs = []
        for c in columns:
            q = F.percentile_approx(_measure(df, c), [0.25, 0.75], approx_accuracy)
            structs.append(F.struct(F.lit(c).alias("column_name"),
                                    F.get(q, 0).cast("double").alias("q1"),
                                    F.get(q, 1).cast("double").alias("q3")))
        bounds = _explode_structs(df, structs)
    else:
        bounds = exact_quantiles(df, columns, [0.25, 0.75]).select(
            "column_name", F.col("q0").alias("q1"), F.col("q1").alias("q3")
        )
    iqr = F.col("q3") - F.col("q1")
    return bounds.select(
        "column_name", "q1", "q3",
        (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
        (F.col("q3") + 1.5 * iqr).alias("upper_fence"),
    )


def iqr_outliers(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS,
                 approx_accuracy: int | None = None) -> DataFrame:
    """Quartiles, fences 1.5 IQR beyond them and the count of values strictly
    outside the fences, per measure; nothing is removed.

    The fences are one row per measure (a bounded table), broadcast to the
    scan that counts; each row is unpivoted to (measure, value) so a single
    pass counts every measure.
    """
    cols = list(columns)
    fences = _fences(df, cols, approx_accuracy)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _measure(df, c).alias("value")) for c in cols
    ])).alias("_m")).select("_m.*")
    flagged = long.join(F.broadcast(fences.select("column_name", "lower_fence", "upper_fence")), "column_name")
    counts = flagged.groupBy("column_name").agg(F.count_if(
        (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    ).cast("long").alias("outliers"))
    return fences.join(counts, "column_name", "left").select(
        "column_name", "q1", "q3", "lower_fence", "upper_fence",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"),
    )


def preview(df: DataFrame, order_by: str = "line_no", n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, not a full sort)."""
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)


def column_contents(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: its place, rows, nulls, distinct values,
    characters (text only) and total (numbers only).

    Equal values are counted before anything else, so a value that fills a
    column costs one row per task."""
    numbers = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType)]
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]

    def text(c: str) -> Column:
        # Adding zero makes a negative zero equal to zero.
        return (F.col(c) + 0 if c in numbers else F.col(c)).cast("string")

    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), text(c).alias("value"))
        for i, c in enumerate(df.columns, 1)])).alias("cell")).select("cell.*")
    counted = cells.groupBy("position", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_number, is_text = F.col("column_name").isin(numbers), F.col("column_name").isin(texts)
    found = counted.groupBy("position", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.char_length("value") * F.col("n")), F.lit(0)).alias("characters"),
        F.coalesce(F.sum(F.when(is_number, F.col("value")).try_cast("double") * F.col("n")), F.lit(0.0)).alias("total"))
    columns = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(df.columns, 1)], "position int, column_name string")
    every = columns.join(found, ["position", "column_name"], "left")

    def count(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return every.select(
        F.lit(table_name).alias("table_name"), "column_name", "position",
        *[count(c).alias(c) for c in ("row_count", "missing", "distinct_values")],
        F.when(is_text, count("characters")).alias("characters"),
        F.when(is_number, F.coalesce("total", F.lit(0.0))).alias("total"))
