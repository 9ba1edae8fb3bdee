"""Profit classifier jobs: features, split, scaling, the four models, their
evaluation, saving and reloading, and scoring of what-if scenarios.

All jobs train on the sales view of the star tables in ``data_dir``. The
prepared feature rows are checkpointed once per job because every model
reads them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions import input_json
from salesloom.ml import evaluation, knn, models, store
from salesloom.ml.features import (
    DEFAULT_SEED,
    FEATURE_INPUTS,
    LABEL,
    Scaling,
    Vocabulary,
    assign_split,
    encode,
    feature_rows,
    feature_vector,
    fit_scaling,
    fit_vocabulary,
    label_rows,
    scaled_vector,
)
from salesloom.operators.views import sales_view_from_star
from salesloom.plans.dashboard import SALES_VIEW_SQL
from salesloom.session import cut_lineage, output_root
from salesloom.sources import ledger
from salesloom.sources.tables import read_star, read_table

MODEL_NAMES = ["random_forest", "decision_tree", "knn", "svm"]
PREDICTION_COLUMNS = ["row_id", LABEL, "prediction", "probability"]


def sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_view_from_star(read_star(spark, data_dir))


@dataclass
class Prepared:
    """Encoded, split and scaled feature rows with their schema.

    ``rows`` has rid (unique), row_id, is_profit, is_test, features, scaled.
    """

    rows: DataFrame
    vocabulary: Vocabulary
    scaling: Scaling

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("is_test"))

    @property
    def schema(self) -> store.FeatureSchema:
        return store.FeatureSchema(self.vocabulary, self.scaling)


def prepare(view: DataFrame, seed: int = DEFAULT_SEED) -> Prepared:
    # Only what the split key and the features read is carried (and checkpointed).
    rows = feature_rows(view).select("row_id", LABEL, *FEATURE_INPUTS, "profit")
    # The split reads a checkpoint, so the view is joined once and encoding is map-only.
    split = assign_split(rows, seed)
    vocab = fit_vocabulary(split)
    scaling = fit_scaling(encode(split.filter(~F.col("is_test")), vocab), vocab.size)
    encoded = split.select("rid", "row_id", LABEL, "is_test", feature_vector(vocab).alias("features"),
                           feature_vector(vocab, scaling).alias("scaled"))
    return Prepared(encoded, vocab, scaling)


def prepared(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> Prepared:
    return prepare(sales_view(spark, data_dir), seed)


# Feature jobs -------------------------------------------------------------

def label_profitable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_rows(sales_view(spark, data_dir)).select("row_id", "profit", LABEL)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feature_rows(sales_view(spark, data_dir))
    return encode(rows, fit_vocabulary(rows))


def split_train_test(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    rows = feature_rows(sales_view(spark, data_dir))
    return assign_split(rows, seed).select("row_id", "is_test")


def scale_features(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return prepared(spark, data_dir, seed).rows.select("row_id", "is_test", "scaled")


# Models --------------------------------------------------------------------

def _qid(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("rid", "qid")


def forest_predictions(p: Prepared, seed: int = DEFAULT_SEED):
    model = models.train_random_forest(p.train, seed)
    return model, models.predict_mllib(model, p.test, ["rid", *PREDICTION_COLUMNS[:2]])


def tree_predictions(p: Prepared, seed: int = DEFAULT_SEED):
    model = models.train_decision_tree(p.train, seed)
    return model, models.predict_mllib(model, p.test, ["rid", *PREDICTION_COLUMNS[:2]])


def knn_predictions(p: Prepared, approx: bool = False):
    search = knn.knn_predict_approx if approx else knn.knn_predict
    out = search(p.train, _qid(p.test))
    return out.withColumnRenamed("qid", "rid")


def svm_predictions(p: Prepared, seed: int = DEFAULT_SEED):
    model = models.train_svm(p.train, p.vocabulary.size, seed)
    return model, model.predict(p.test, ["rid", *PREDICTION_COLUMNS[:2]])


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest_predictions(prepared(spark, data_dir))[1].select(*PREDICTION_COLUMNS)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_predictions(prepared(spark, data_dir))[1].select(*PREDICTION_COLUMNS)


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn_predictions(prepared(spark, data_dir)).select(*PREDICTION_COLUMNS)


def knn_predict_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn_predictions(prepared(spark, data_dir), approx=True).select(*PREDICTION_COLUMNS)


def svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return svm_predictions(prepared(spark, data_dir))[1].select(*PREDICTION_COLUMNS)


# Training run ----------------------------------------------------------------

@dataclass
class TrainingRun:
    prepared: Prepared
    predictions: DataFrame  # model, rid, row_id, is_profit, prediction, probability
    model_root: str
    fitted: dict


def train_all(spark: SparkSession, view: DataFrame, model_root: str, seed: int = DEFAULT_SEED) -> TrainingRun:
    """Train the four models, save each with the feature schema under
    ``model_root`` and return their test predictions."""
    p = prepare(view, seed)
    forest, rf_pred = forest_predictions(p, seed)
    tree, dt_pred = tree_predictions(p, seed)
    svm, svm_pred = svm_predictions(p, seed)
    knn_pred = knn_predictions(p)

    def save(folder: str) -> None:
        store.save_schema(spark, p.schema, f"{folder}/schema")
        store.save_mllib(forest, f"{folder}/random_forest")
        store.save_mllib(tree, f"{folder}/decision_tree")
        store.save_svm(spark, svm, f"{folder}/svm")
        store.save_knn(p.train, f"{folder}/knn")

    ledger.publish(spark, model_root, save)
    parts = {"random_forest": rf_pred, "decision_tree": dt_pred, "knn": knn_pred, "svm": svm_pred}
    preds = None
    for name, df in parts.items():
        d = df.select(F.lit(name).alias("model"), "rid", *PREDICTION_COLUMNS)
        preds = d if preds is None else preds.unionByName(d)
    preds = cut_lineage(preds)
    fitted = {"random_forest": forest, "decision_tree": tree, "svm": svm}
    return TrainingRun(p, preds, model_root, fitted)


def train_profit_models(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Train, evaluate and save the four classifiers; returns test rows and
    accuracy per model. The confusion matrices and the classification
    report are written beside the models."""
    root = model_root or output_root(spark, "train_profit_models")
    run = train_all(spark, sales_view(spark, data_dir), root)
    evaluation.confusion_matrix(run.predictions).coalesce(1).write.parquet(f"{root}/reports/confusion_matrix")
    evaluation.classification_report(run.predictions).coalesce(1).write.parquet(
        f"{root}/reports/classification_report")
    return evaluation.accuracy_by_model(run.predictions)


def model_evaluation_report(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    root = model_root or output_root(spark, "model_evaluation_report")
    run = train_all(spark, sales_view(spark, data_dir), root)
    return evaluation.classification_report(run.predictions)


# Reloading and scoring ----------------------------------------------------------

@dataclass
class ModelSet:
    """The four fitted models with the feature schema they were fitted on."""

    forest: object
    tree: object
    svm: models.SvmModel
    knn_rows: DataFrame  # scaled training rows: row_id, is_profit, scaled
    schema: store.FeatureSchema


def load_models(spark: SparkSession, model_root: str) -> ModelSet:
    """The four models and their schema as last saved under ``model_root``."""
    folder = ledger.latest_folder(spark, model_root)
    return ModelSet(
        forest=store.load_forest(f"{folder}/random_forest"),
        tree=store.load_tree(f"{folder}/decision_tree"),
        svm=store.load_svm(spark, f"{folder}/svm"),
        knn_rows=store.load_knn(spark, f"{folder}/knn"),
        schema=store.load_schema(spark, f"{folder}/schema"),
    )


def score_all_models(rows: DataFrame, fitted: ModelSet) -> DataFrame:
    """Score ``rows`` (rid, row_id, is_profit, features) with all four
    models; (model, rid, prediction, probability)."""
    scaled = rows.withColumn("scaled", scaled_vector(fitted.schema.scaling))
    keep = ["rid"]
    outs = {
        "random_forest": models.predict_mllib(fitted.forest, rows, keep),
        "decision_tree": models.predict_mllib(fitted.tree, rows, keep),
        "svm": fitted.svm.predict(scaled, keep),
        "knn": knn.knn_predict(fitted.knn_rows, _qid(scaled).select("qid", "row_id", LABEL, "scaled"))
        .withColumnRenamed("qid", "rid").select("rid", "prediction", "probability"),
    }
    out = None
    for name, df in outs.items():
        d = df.select(F.lit(name).alias("model"), "rid", "prediction", "probability")
        out = d if out is None else out.unionByName(d)
    return out


def save_and_reload_model(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Train and save the four models, reload them in a new session and
    count feature rows whose prediction or probability differ between the
    models as trained and as reloaded."""
    root = model_root or output_root(spark, "save_and_reload_model")
    run = train_all(spark, sales_view(spark, data_dir), root)
    rows_path = f"{root}/scored_rows"
    run.prepared.rows.select("rid", "row_id", LABEL, "features").write.parquet(rows_path)
    live_models = ModelSet(
        forest=run.fitted["random_forest"], tree=run.fitted["decision_tree"], svm=run.fitted["svm"],
        knn_rows=run.prepared.train.select("row_id", LABEL, "scaled"), schema=run.prepared.schema,
    )
    live = score_all_models(spark.read.parquet(rows_path), live_models)
    fresh = spark.newSession()
    reloaded = score_all_models(fresh.read.parquet(rows_path), load_models(fresh, root))
    # Compare in one session: the reloaded scores are written, then read back.
    reloaded_path = f"{root}/reloaded_scores"
    reloaded.write.parquet(reloaded_path)
    reloaded = spark.read.parquet(reloaded_path)
    a = live.alias("a")
    b = reloaded.alias("b")
    joined = a.join(b, ["model", "rid"], "full_outer")
    differs = (
        F.col("a.prediction").isNull() | F.col("b.prediction").isNull()
        | (F.col("a.prediction") != F.col("b.prediction"))
        | ~F.col("a.probability").eqNullSafe(F.col("b.probability"))
    )
    return joined.groupBy("model").agg(
        F.count_if(F.col("a.prediction").isNotNull() & F.col("b.prediction").isNotNull()).cast("long").alias("rows_scored"),
        F.count_if(differs).cast("long").alias("mismatches"),
    )


def align_features(scenarios: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Scenarios encoded in the training feature order: an unseen or null
    level gives zeros in its block, a null number stays null."""
    return scenarios.select("scenario_id", feature_vector(vocab).alias("features"))


def align_scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feature_rows(sales_view(spark, data_dir))
    return align_features(read_table(spark, data_dir, "what_if_inputs"), fit_vocabulary(rows))


@dataclass
class SavedForest:
    """The saved forest with the feature schema it was trained on."""

    forest: object
    schema: store.FeatureSchema

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction`` and ``probability`` (of profit), both
        null where discount, quantity or sales is null. Works on streams."""
        complete = F.col("discount").isNotNull() & F.col("quantity").isNotNull() & F.col("sales").isNotNull()
        features = F.transform(feature_vector(self.schema.vocabulary), lambda x: F.coalesce(x, F.lit(0.0)))
        scored = models.predict_mllib(self.forest, rows.withColumn("features", features), rows.columns)
        return scored.select(
            *rows.columns, *[F.when(complete, F.col(c)).alias(c) for c in ("prediction", "probability")])


def load_saved_forest(spark: SparkSession, model_root: str) -> SavedForest:
    folder = ledger.latest_folder(spark, model_root)
    return SavedForest(store.load_forest(f"{folder}/random_forest"), store.load_schema(spark, f"{folder}/schema"))


def saved_forest(spark: SparkSession, data_dir: str, model_root: str) -> SavedForest:
    """The forest saved under ``model_root``, by :func:`train_profit_models` or
    an earlier call; it is trained and saved there only when none is."""
    if not ledger.latest_folder(spark, model_root):
        p = prepared(spark, data_dir)
        forest = models.train_random_forest(p.train)

        def save(folder: str) -> None:
            store.save_mllib(forest, f"{folder}/random_forest")
            store.save_schema(spark, p.schema, f"{folder}/schema")

        ledger.publish(spark, model_root, save)
    return load_saved_forest(spark, model_root)


def confidence() -> Column:
    """Probability of the predicted class."""
    return F.when(F.col("prediction") == 1, F.col("probability")).otherwise(1 - F.col("probability"))


def score_scenarios(spark: SparkSession, scenarios: DataFrame, model_root: str) -> DataFrame:
    """Score scenarios with the saved forest and its saved feature schema.

    Scenarios missing a numeric input get null prediction, verdict and
    confidence.
    """
    prediction = F.col("prediction")
    return load_saved_forest(spark, model_root).score(scenarios).select(
        "scenario_id", "prediction",
        F.when(prediction == 1, F.lit("PROFITABLE")).when(prediction == 0, F.lit("LOSS")).alias("verdict"),
        confidence().alias("confidence"),
        input_json(*FEATURE_INPUTS).alias("input_json"),
    )


def score_what_if(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Verdict and confidence for every what-if scenario. Give the folder of
    a saved model to score with it; otherwise one is trained first."""
    root = model_root or output_root(spark, "score_what_if")
    saved_forest(spark, data_dir, root)
    return score_scenarios(spark, read_table(spark, data_dir, "what_if_inputs"), root)


#: Discounts that a seller can offer: 0 to 90 % in steps of 5.
OFFERED_DISCOUNTS = [step / 20 for step in range(19)]


def highest_profitable_discounts(scenarios: DataFrame, saved: SavedForest) -> DataFrame:
    """For each scenario the highest offered discount at which the forest
    predicts a profit, and its confidence; nulls where there is none. The
    scenario's own discount is not used."""
    offers = scenarios.select("scenario_id", *[c for c in FEATURE_INPUTS if c != "discount"]).withColumn(
        "discount", F.explode(F.array(*map(F.lit, OFFERED_DISCOUNTS))))
    profitable = F.when(F.col("prediction") == 1, F.struct("discount", "probability"))
    best = saved.score(offers).groupBy("scenario_id").agg(F.max(profitable).alias("best"))
    return best.select("scenario_id", F.col("best.discount").alias("max_discount"),
                       F.col("best.probability").alias("confidence"))


def suggest_discounts(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """How far each what-if scenario can be discounted and still make a profit."""
    saved = saved_forest(spark, data_dir, model_root or output_root(spark, "suggest_discounts"))
    return highest_profitable_discounts(read_table(spark, data_dir, "what_if_inputs"), saved)


# Reference SQL (DuckDB) over the star tables and scenarios.

_FEATURE_ROWS_SQL = SALES_VIEW_SQL + """,
fr AS (SELECT *, CASE WHEN profit >= 0 THEN 1 ELSE 0 END AS is_profit FROM v
       WHERE discount IS NOT NULL AND quantity IS NOT NULL AND sales IS NOT NULL AND category IS NOT NULL
         AND sub_category IS NOT NULL AND ship_mode IS NOT NULL AND region IS NOT NULL),
voc AS (SELECT (SELECT list(DISTINCT category ORDER BY category) FROM fr) AS c,
               (SELECT list(DISTINCT sub_category ORDER BY sub_category) FROM fr) AS s,
               (SELECT list(DISTINCT ship_mode ORDER BY ship_mode) FROM fr) AS m,
               (SELECT list(DISTINCT region ORDER BY region) FROM fr) AS r)
"""

_FEATURES_SQL = """
[CAST(discount AS DOUBLE), CAST(quantity AS DOUBLE), CAST(sales AS DOUBLE)]
  || list_transform(voc.c, lambda l: CASE WHEN category = l THEN 1.0 ELSE 0.0 END)
  || list_transform(voc.s, lambda l: CASE WHEN sub_category = l THEN 1.0 ELSE 0.0 END)
  || list_transform(voc.m, lambda l: CASE WHEN ship_mode = l THEN 1.0 ELSE 0.0 END)
  || list_transform(voc.r, lambda l: CASE WHEN region = l THEN 1.0 ELSE 0.0 END)
"""

LABEL_PROFITABLE_LINES_SQL = SALES_VIEW_SQL + """
SELECT row_id, profit, CASE WHEN profit >= 0 THEN 1 ELSE 0 END AS is_profit FROM v
"""

BUILD_FEATURE_TABLE_SQL = _FEATURE_ROWS_SQL + f"""
SELECT row_id, is_profit, CAST({_FEATURES_SQL} AS DOUBLE[]) AS features FROM fr, voc
"""

ALIGN_SCENARIO_FEATURES_SQL = _FEATURE_ROWS_SQL + f"""
SELECT scenario_id, CAST({_FEATURES_SQL} AS DOUBLE[]) AS features FROM what_if_inputs, voc
"""

