"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection with the tables registered under their own names."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from salesloom.session import local_session

TABLES = [
    "order_lines", "fact_sales", "dimension_date", "dimension_location",
    "dimension_product", "dimension_order", "csv_lines", "what_if_inputs",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salesloom-tests-")
    session = local_session(
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="salesloom-scratch-")


@pytest.fixture(scope="session")
def small_dir():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return scale_dir("sf0.01")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_mid(mid_dir):
    return duck_for(mid_dir)


def _plain(x):
    """Timestamps as naive UTC, so both engines' values compare."""
    if isinstance(x, datetime.datetime) and x.tzinfo is not None:
        return x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return x


def _close(a, b) -> bool:
    a, b = _plain(a), _plain(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple(
        (x is None, "" if x is None else (round(x, 4) if isinstance(x, float) else _plain(x))) for x in row
    )


def assert_same_rows(spark_df, con, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows, with
    the same column names, doubles compared with a relative tolerance."""
    got = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    want_cols = [c[0] for c in cur.description]
    want = [tuple(r) for r in cur.fetchall()]
    assert spark_df.columns == want_cols
    assert len(got) == len(want)
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)


def plan_metric(df, node: str, metric: str) -> int:
    """The sum of a metric over the plan nodes of ``df`` whose name starts with
    ``node``, after running it."""
    df.collect()
    total, todo = 0, [df._jdf.queryExecution().executedPlan()]
    while todo:
        at = todo.pop()
        kind, children = at.getClass().getSimpleName(), at.children()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(at.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(at.plan())
        todo += [children.apply(i) for i in range(children.size())]
        if at.nodeName().startswith(node) and at.metrics().contains(metric):
            total += at.metrics().apply(metric).value()
    return total
