"""Feature preparation for the profit classifiers.

The vocabulary (the sorted levels of the four categorical columns) and the
scaling statistics are the model's schema: they grow with the number of
levels and features, never with the number of rows, so they are collected
to the driver, saved with the model and applied as literal column
expressions. Encoding, splitting and scaling run as ordinary Spark
expressions over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions import profit_label
from salesloom.operators.keys import number_rows_counted
from salesloom.session import cut_lineage, shuffle_partitions

NUMERIC_FEATURES = ["discount", "quantity", "sales"]
CATEGORICAL_FEATURES = ["category", "sub_category", "ship_mode", "region"]
FEATURE_INPUTS = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "is_profit"
DEFAULT_SEED = 42
TEST_FRACTION = 0.2
#: Most rows in one task of a training pass. A forest keeps about 2 kB for each.
TASK_ROWS = 1 << 17


def label_rows(view: DataFrame) -> DataFrame:
    """Each view row with ``is_profit``: 1 when profit >= 0, else 0."""
    return view.withColumn(LABEL, profit_label("profit").cast("int"))


def feature_rows(view: DataFrame) -> DataFrame:
    """Labelled view rows whose seven feature inputs are all present."""
    return label_rows(view).dropna(subset=FEATURE_INPUTS)


@dataclass
class Vocabulary:
    """Ordered levels per categorical column; defines the feature order."""

    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        names = list(NUMERIC_FEATURES)
        for col in CATEGORICAL_FEATURES:
            names += [f"{col}_{level}" for level in self.levels.get(col, [])]
        return names

    @property
    def size(self) -> int:
        return len(self.feature_names)

    def to_rows(self) -> list[tuple[str, int, str]]:
        return [(c, i, v) for c in CATEGORICAL_FEATURES for i, v in enumerate(self.levels.get(c, []))]

    @classmethod
    def from_rows(cls, rows) -> Vocabulary:
        levels: dict[str, list[tuple[int, str]]] = {}
        for col, idx, value in rows:
            levels.setdefault(col, []).append((idx, value))
        return cls({c: [v for _, v in sorted(vals)] for c, vals in levels.items()})


def fit_vocabulary(rows: DataFrame) -> Vocabulary:
    """Distinct levels of each categorical column among ``rows``, ascending
    by code point, none dropped. Only the distinct levels reach the driver."""
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).alias("level")) for c in CATEGORICAL_FEATURES
    ])).alias("s")).select("s.*").filter(F.col("level").isNotNull()).distinct()
    collected = stacked.collect()
    levels = {c: [] for c in CATEGORICAL_FEATURES}
    for r in collected:
        levels[r["col"]].append(r["level"])
    # Spark orders strings by their UTF-8 bytes, which is code point order.
    return Vocabulary({c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in levels.items()})


def feature_vector(vocab: Vocabulary, scaling: Scaling | None = None) -> Column:
    """``array<double>``: the numeric inputs (nulls stay null), then one 0/1
    indicator per level; a null or unseen level gives 0 in its block. With
    ``scaling``, every entry is scaled.

    An indicator's two scaled values are constants. Scaling it row by row makes so much
    code that the JVM interprets it instead of compiling it.
    """
    def scaled(value, i):
        return (value - scaling.means[i]) / scaling.stds[i] if scaling else value

    parts = [scaled(F.col(c).cast("double"), i) for i, c in enumerate(NUMERIC_FEATURES)]
    for col in CATEGORICAL_FEATURES:
        for level in vocab.levels.get(col, []):
            one, zero = scaled(1.0, len(parts)), scaled(0.0, len(parts))
            parts.append(F.when(F.col(col) == F.lit(level), F.lit(one)).otherwise(F.lit(zero)))
    return F.array(*parts)


def encode(rows: DataFrame, vocab: Vocabulary, keep: Sequence[str] = ("row_id", LABEL)) -> DataFrame:
    """``keep`` columns plus ``features`` in vocabulary order."""
    return rows.select(*keep, feature_vector(vocab).alias("features"))


def split_key(seed: int = DEFAULT_SEED) -> list[Column]:
    """Ordering that decides the split: a seeded hash of the row's content,
    then the content itself. Only equal rows tie; they are interchangeable,
    and a seeded random last key (column ``_tie``, added by
    :func:`assign_split`) keeps many copies of one row from landing in a
    single range partition."""
    content = [F.col("row_id"), *[F.col(c) for c in FEATURE_INPUTS], F.col("profit")]
    return [F.xxhash64(F.lit(seed), *content), *content, F.col("_tie")]


def task_count(rows: DataFrame, task_rows: int) -> int | None:
    """Partitions that hold ``task_rows`` rows or fewer on average; None for so few
    rows that any partitioning does."""
    n = rows.count()
    return max(shuffle_partitions(rows.sparkSession), -(-n // task_rows)) if n > 4 * task_rows else None


def assign_split(rows: DataFrame, seed: int = DEFAULT_SEED, test_fraction: float = TEST_FRACTION,
                 task_rows: int = TASK_ROWS) -> DataFrame:
    """Adds ``rid`` (a unique 1..n rank in seeded pseudo-random order) and
    ``is_test``: exactly ceil(test_fraction * n) rows are test. The result
    depends only on the seed and the rows, not on partitioning."""
    # The numbering reads its input twice, so that is written once before.
    tied = cut_lineage(rows.withColumn("_tie", F.rand(seed)))
    ranked, n = number_rows_counted(tied, split_key(seed), "rid", task_count(tied, task_rows))
    ranked = ranked.drop("_tie")
    n_test = _ceil_fraction(n, test_fraction)
    return ranked.withColumn("is_test", F.col("rid") <= F.lit(n_test))


def _ceil_fraction(n: int, fraction: float) -> int:
    from fractions import Fraction
    q = Fraction(str(fraction)) * n
    return int(-(-q.numerator // q.denominator))


@dataclass
class Scaling:
    """Training mean and population deviation per feature (0 deviation
    stored as 1, so a constant feature scales to 0)."""

    means: list[float]
    stds: list[float]


def fit_scaling(train: DataFrame, size: int, col: str = "features") -> Scaling:
    """Every feature's mean and population deviation over the training rows,
    in one vectorised pass (MLlib's ``Summarizer``); only the 2 x ``size``
    numbers reach the driver."""
    vec = train.select(array_to_vector(F.col(col)).alias("_v"))
    row = vec.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("_v")).alias("s")).first()
    n = row.s["count"]
    if not n:
        return Scaling([0.0] * size, [1.0] * size)
    means = [float(x) for x in row.s["mean"].toArray()]
    stds = []
    for v in row.s["variance"].toArray():
        pop = float(v) * (n - 1) / n if n > 1 else 0.0
        s = math.sqrt(pop) if pop > 0 else 0.0
        stds.append(1.0 if s == 0.0 else s)
    return Scaling(means, stds)


def scaled_vector(scaling: Scaling, col: str = "features") -> Column:
    """(x - mean) / std per entry, as literal arithmetic."""
    return F.array(*[
        (F.get(F.col(col), i) - F.lit(m)) / F.lit(s)
        for i, (m, s) in enumerate(zip(scaling.means, scaling.stds))
    ])
