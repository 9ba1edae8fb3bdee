"""Values at given ranks against a plain sort."""

import math
import random

import pytest
from pyspark.sql import functions as F

from salesloom.operators.profiling import exact_quantiles
from salesloom.operators.ranks import values_at_ranks

PICK = random.Random(5)
COLUMNS = {
    "one value fills a third": [7.25] * 300 + [PICK.uniform(-50, 50) for _ in range(600)],
    "wide range": [PICK.choice([-1, 1]) * 10 ** PICK.uniform(-300, 300) for _ in range(500)],
    "neighbouring doubles": [1 + i * 2.0 ** -52 for i in range(200)] + [math.nextafter(3.0, 0), 3.0],
    "tiny": [i * 5e-324 for i in range(-40, 40)] + [0.0, -0.0],
    "infinite ends": [-math.inf, -math.inf, 1.0, 2.0, math.inf],
    "single": [4.5],
    "none": [],
}


def test_every_rank_equals_a_sort(spark):
    names = {f"c{i}": values for i, values in enumerate(COLUMNS.values())}
    length = max(map(len, names.values()))
    rows = list(zip(*[PICK.sample(v, len(v)) + [None] * (length - len(v)) for v in names.values()]))
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).repartition(7)
    for step in (1, 97):
        found = values_at_ranks(df, {n: F.col(n) for n in names}, lambda n: range(0, n, step))
        assert found == {n: (len(v), dict(list(enumerate(sorted(v)))[::step])) for n, v in names.items()}


@pytest.mark.parametrize("column", ["sales", "profit"])
def test_quartiles_of_all_lines_need_no_sort(spark, mid_dir, column):
    df = spark.read.parquet(f"{mid_dir}/order_lines.parquet")
    values = sorted(v for (v,) in df.select(column).collect() if v is not None and not math.isnan(v))
    got = exact_quantiles(df, [column], [0.25, 0.5]).first()
    for p, q in ((0.25, got.q0), (0.5, got.q1)):
        at = (len(values) - 1) * p
        low, high = values[math.floor(at)], values[math.ceil(at)]
        assert got["count"] == len(values) and math.isclose(q, low + (at % 1) * (high - low))
