"""Profit classifiers: encoding, split and scaling laws, model acceptance,
evaluation arithmetic, save/reload and scenario scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesloom.ml import features
from salesloom.plans import training as TR
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def prepared(spark, mid_dir):
    return TR.prepared(spark, mid_dir)


@pytest.mark.parametrize("name", ["label_profitable_lines", "build_feature_table", "align_scenario_features"])
def test_features_match_sql(spark, mid_dir, duck_mid, name):
    assert_same_rows(getattr(TR, name)(spark, mid_dir), duck_mid, getattr(TR, name.upper() + "_SQL"))


def test_split_law(spark, mid_dir, prepared):
    n = prepared.rows.count()
    assert prepared.test.count() == math.ceil(0.2 * n)
    again = TR.split_train_test(spark, mid_dir).groupBy("row_id", "is_test").count()
    first = prepared.rows.groupBy("row_id", "is_test").count()
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_scaling_law(prepared):
    arr = np.array([r.scaled for r in prepared.train.select("scaled").collect()])
    assert np.allclose(arr.mean(0), 0, atol=1e-9)
    std = arr.std(0)
    assert np.all(np.isclose(std, 1) | np.isclose(std, 0))


def test_training_tasks_hold_few_rows(spark):
    # Made-up sales; 20 rows a task must hold however many rows there are.
    rows = spark.range(2000).selectExpr(
        "concat('R', id) AS row_id", "1 AS is_profit", "0.1D AS discount", "1 AS quantity", "id * 1.5D AS sales",
        "'a' AS category", "'b' AS sub_category", "'c' AS ship_mode", "'d' AS region", "1D AS profit")
    split = features.assign_split(rows, task_rows=20)
    assert split.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 60
    assert split.filter("is_test").count() == 400 and split.select("rid").distinct().count() == 2000


def test_tasks_of_tree_learners_stay_small(spark):
    # A forest keeps about 2 kB for each row of a task.
    assert features.task_count(spark.range(600_000), features.TASK_ROWS)


def test_scaled_indicators_are_constants(prepared):
    # Arithmetic for every row and level is slow; only the three numbers need it.
    plan = prepared.rows.select("scaled")._jdf.queryExecution().analyzed().toString()
    assert plan.count(" / ") == 3
    for r in prepared.rows.limit(50).collect():
        scaling = prepared.scaling
        assert r.scaled == [(x - m) / s for x, m, s in zip(r.features, scaling.means, scaling.stds)]


def _accept(pred, margin=0.02):
    rows = pred.collect()
    acc = sum(r.is_profit == r.prediction for r in rows) / len(rows)
    share = sum(r.is_profit for r in rows) / len(rows)
    assert acc >= max(share, 1 - share) - margin
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    return rows


def test_forest_and_tree_accept(prepared):
    model, pred = TR.forest_predictions(prepared)
    _accept(pred)
    assert model.getNumTrees == 100
    tree, pred = TR.tree_predictions(prepared)
    _accept(pred)
    assert tree.depth <= 3


def test_knn_matches_brute_force(prepared):
    pred = {r.rid: r for r in TR.knn_predictions(prepared).collect()}
    train = prepared.train.select("row_id", "is_profit", "scaled").collect()
    x = np.array([r.scaled for r in train])
    order_of_id = {rid: i for i, rid in enumerate(sorted({r.row_id for r in train}))}
    id_rank = np.array([order_of_id[r.row_id] for r in train])
    labels = np.array([r.is_profit for r in train])
    test = prepared.test.select("rid", "scaled").collect()
    assert len(pred) == len(test)
    for r in test:
        d = ((x - np.array(r.scaled)) ** 2).sum(1)
        nearest = np.lexsort((id_rank, d))[:5]
        share = labels[nearest].mean()
        assert pred[r.rid].prediction == int(share > 0.5)
        assert math.isclose(pred[r.rid].probability, share)


def test_svm_probability_is_calibrated(prepared):
    model = TR.models.train_svm(prepared.train, len(prepared.train.first()["scaled"]))
    rows = model.predict(prepared.test, ["is_profit"]).collect()
    for low, high in ((0.0, 0.7), (0.7, 0.9), (0.9, 1.0)):
        part = [r for r in rows if low <= r.probability <= high]
        if len(part) >= 50:
            assert abs(np.mean([r.is_profit for r in part]) - np.mean([r.probability for r in part])) < 0.12


def test_knn_approx_agrees(prepared):
    exact = TR.knn_predictions(prepared).select("rid", F.col("prediction").alias("p"))
    approx = TR.knn_predictions(prepared, approx=True).select("rid", "prediction")
    agree = exact.join(approx, "rid").agg(F.avg((F.col("p") == F.col("prediction")).cast("double"))).first()[0]
    assert agree >= 0.95


def test_svm_accepts(prepared):
    _, pred = TR.svm_predictions(prepared)
    rows = pred.collect()
    recalls = []
    for c in (0, 1):
        of_class = [r for r in rows if r.is_profit == c]
        recalls.append(sum(r.prediction == c for r in of_class) / len(of_class))
    share = sum(r.is_profit for r in rows) / len(rows)
    balanced = sum(recalls) / 2
    assert balanced >= 0.5 and balanced >= max(share, 1 - share) - 0.05


def test_svm_separates_rings(spark):
    # Two concentric rings made up for the test; no line separates them.
    rng = np.random.default_rng(4)
    turn, outer = rng.uniform(0, 2 * np.pi, 600), rng.integers(0, 2, 600)
    rows = [(f"R{i:03}", int(o), [(1 + 2.0 * o) * math.cos(t), (1 + 2.0 * o) * math.sin(t)]) for i, (t, o) in enumerate(zip(turn.tolist(), outer.tolist()))]
    train = spark.createDataFrame(rows, "row_id string, is_profit int, scaled array<double>").repartition(5)
    model = TR.models.train_svm(train, 2)
    got = model.predict(train, ["is_profit"]).collect()
    assert all(r.prediction == r.is_profit == round(r.probability) for r in got)


def test_stopped_save_leaves_the_saved_model(spark, mid_dir, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/stopped-save"
    scenarios = spark.read.parquet(f"{mid_dir}/what_if_inputs.parquet").count()
    for part in ("save_mllib", "save_schema"):
        def stop(*_args):
            raise KeyboardInterrupt
        with monkeypatch.context() as patched:
            patched.setattr(TR.store, part, stop)
            with pytest.raises(KeyboardInterrupt):
                TR.score_what_if(spark, mid_dir, root)
        assert TR.ledger.latest_folder(spark, root) is None
    assert TR.score_what_if(spark, mid_dir, root).count() == scenarios
    assert len(TR.ledger.entries(spark, f"{root}/ledger")) == 1


def check_discounts(spark, mid_dir, saved, model_root):
    scenarios = spark.read.parquet(f"{mid_dir}/what_if_inputs.parquet").limit(60)
    got = {r.scenario_id: r for r in TR.highest_profitable_discounts(scenarios, saved).collect()}
    offers = scenarios.drop("discount").crossJoin(
        spark.createDataFrame([(d,) for d in TR.OFFERED_DISCOUNTS], "discount double"))
    best = {i: (None, None) for i in got}
    keyed = offers.withColumn("scenario_id", F.struct("scenario_id", "discount"))
    for r in sorted(TR.score_scenarios(spark, keyed, model_root).collect(), key=lambda r: r.scenario_id):
        if r.prediction == 1:
            best[r.scenario_id[0]] = (r.scenario_id[1], r.confidence)
    assert {i: (r.max_discount, r.confidence) for i, r in got.items()} == best
    assert len(got) == scenarios.count()
