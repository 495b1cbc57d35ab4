"""Modelling jobs over the loaded panel: a regression and a classification study.

Every public function takes ``(spark, folder)`` and reads the loaded panel
table ``country_panel`` from the folder.  The panel is widened to doubles,
banded, split and folded once, then checkpointed, so the many model fits of a
search all read the same materialised rows.

Splits and folds hash the territory name, so they do not move when the data
is repartitioned and repeated names always fall on the same side.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.models import bands, forest, regression, split
from panelkit.operators import columns, ranking
from panelkit.plans import loading, workbooks
from panelkit.plans.panel import joined_sources
from panelkit.session import materialize
from panelkit.sources import tables as src
from panelkit.vocabulary import (
    BAND_LABEL,
    BAND_SOURCE,
    CLASSIFICATION_FEATURES,
    FOREST_GRID,
    KEY,
    PANEL_COLUMNS,
    PANEL_SCHEMA,
    PANEL_TABLE_SCHEMA,
    REGRESSION_FEATURES,
    REGRESSION_TARGET,
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]
)


# ---------------------------------------------------------------- prepared rows


def prepare(panel: DataFrame, complete_only: bool = False, banded: bool = True) -> DataFrame:
    """Panel as doubles with band, split side and fold; checkpointed once.

    With ``complete_only``, rows that lack any measure are left out first (a
    freshly loaded panel can hold NULL measures where spending text was not a
    number); otherwise such a row fails the fits.  A regression needs no bands.
    """
    rows = columns.conform_schema(panel, PANEL_SCHEMA)
    if complete_only:
        rows = rows.na.drop(how="any", subset=PANEL_COLUMNS)
    if banded:
        rows = bands.with_bands(rows, BAND_SOURCE, BAND_LABEL)
    sided = rows.withColumn("split", split.split_label(KEY))
    return materialize(split.with_folds(sided, KEY))


def prepared_panel(spark: SparkSession, folder: str, banded: bool = True) -> DataFrame:
    return prepare(src.country_panel(spark, folder), banded=banded)


def _sides(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        prepared.where(F.col("split") == "train"),
        prepared.where(F.col("split") == "test"),
    )


# ---------------------------------------------------------------- bands and splits


def approximate_band_cuts(spark: SparkSession, folder: str) -> DataFrame:
    return bands.approximate_cuts(src.country_panel(spark, folder), BAND_SOURCE)


def exact_band_cuts(spark: SparkSession, folder: str) -> DataFrame:
    return bands.exact_cuts(src.country_panel(spark, folder), BAND_SOURCE)


def panel_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each panel row with its share of GDP as stored and its band."""
    panel = src.country_panel(spark, folder).select(KEY, BAND_SOURCE)
    return bands.with_bands(panel, BAND_SOURCE, "band")


def split_sides(spark: SparkSession, folder: str) -> DataFrame:
    return src.country_panel(spark, folder).select(
        KEY, split.split_label(KEY).alias("split")
    )


def training_folds(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = split.train_test_split(src.country_panel(spark, folder).select(KEY), KEY)
    return split.with_folds(train, KEY).select(KEY, "fold")


def seeded_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """70/30 split by a seeded random draw with no key (depends on partitioning)."""
    panel = src.country_panel(spark, folder).select(KEY)
    train, test = split.random_split(panel)
    return train.withColumn("split", F.lit("train")).unionByName(
        test.withColumn("split", F.lit("test"))
    )


def regression_feature_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The seven regression features of each row as one ordered list of doubles."""
    from pyspark.ml.feature import VectorAssembler

    typed = columns.conform_schema(src.country_panel(spark, folder), PANEL_SCHEMA)
    assembler = VectorAssembler(
        inputCols=REGRESSION_FEATURES, outputCol="vector", handleInvalid="error"
    )
    return assembler.transform(typed).select(KEY, vector_to_array("vector").alias("features"))


def band_label_indices(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _sides(prepared_panel(spark, folder))
    return forest.label_indices(train, BAND_LABEL).withColumnRenamed(BAND_LABEL, "band")


# ---------------------------------------------------------------- regression study


@dataclass
class RegressionStudy:
    prepared: DataFrame
    baseline: object
    baseline_scores: DataFrame
    search: object | None = None


def run_regression(prepared: DataFrame, tune: bool = True) -> RegressionStudy:
    train, test = _sides(prepared)
    model = regression.fit_linear_regression(train, REGRESSION_FEATURES, REGRESSION_TARGET)
    scores = regression.score(model, test).select(
        KEY, F.col(REGRESSION_TARGET), F.col(regression.PREDICTION).alias("prediction")
    )
    search = None
    if tune:
        search = regression.tune_linear_regression(train, REGRESSION_FEATURES, REGRESSION_TARGET)
    return RegressionStudy(prepared, model, scores, search)


def baseline_regression_terms(spark: SparkSession, folder: str) -> DataFrame:
    study = run_regression(prepared_panel(spark, folder, banded=False), tune=False)
    rows = regression.terms(study.baseline, REGRESSION_FEATURES)
    return spark.createDataFrame(rows, "term string, coefficient double")


def baseline_regression_scores(spark: SparkSession, folder: str) -> DataFrame:
    return run_regression(prepared_panel(spark, folder, banded=False), tune=False).baseline_scores


def baseline_regression_rmse(spark: SparkSession, folder: str) -> DataFrame:
    scores = baseline_regression_scores(spark, folder)
    return regression.rmse(scores, REGRESSION_TARGET, "prediction")


def baseline_regression_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Five held-out territories (smallest names) with actual and predicted values."""
    scores = baseline_regression_scores(spark, folder)
    order = [F.col(KEY).asc(), F.col("prediction").asc()]
    return ranking.top_k(scores, order, 5).withColumn("position", F.col("position").cast("int"))


def _ranked(spark, rows, score_name: str) -> DataFrame:
    df = spark.createDataFrame(rows, f"feature string, {score_name} double")
    order = [F.col(score_name).desc(), F.col("feature").asc()]
    out = ranking.rank_by(df, order)
    return out.withColumn("position", F.col("position").cast("int"))


def ranked_baseline_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline coefficients ranked by signed value (not a measure of influence)."""
    study = run_regression(prepared_panel(spark, folder, banded=False), tune=False)
    rows = regression.terms(study.baseline, REGRESSION_FEATURES, with_intercept=False)
    return _ranked(spark, rows, "coefficient")


def significant_features(spark: SparkSession, folder: str) -> DataFrame:
    """How surely and how strongly each feature of the baseline regression matters."""
    train, _ = _sides(prepared_panel(spark, folder, banded=False))
    rows = regression.significance(train, REGRESSION_FEATURES, REGRESSION_TARGET)
    return spark.createDataFrame(
        rows,
        "feature string, position int, coefficient double, std_error double, "
        "t_value double, standardized double, vif double",
    )


def _regression_search_frame(spark, study: RegressionStudy) -> DataFrame:
    rows = [
        (float(r["regParam"]), float(r["elasticNetParam"]), int(r["maxIter"]), r["metric"], r["is_best"])
        for r in regression.search_rows(study.search, lower_is_better=True)
    ]
    return spark.createDataFrame(
        rows,
        "reg_param double, elastic_net_param double, max_iter int, mean_rmse double, is_best boolean",
    )


def regression_search(spark: SparkSession, folder: str) -> DataFrame:
    study = run_regression(prepared_panel(spark, folder, banded=False))
    return _regression_search_frame(spark, study)


def tuned_regression_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    study = run_regression(prepared_panel(spark, folder, banded=False))
    rows = regression.terms(study.search.bestModel, REGRESSION_FEATURES, with_intercept=False)
    return spark.createDataFrame(rows, "feature string, coefficient double")


def predicted_new_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Spending per head of the panel built now, as the panel loaded before would predict it.

    The baseline regression is fitted on the loaded panel and stored under the
    output folder; the stored model then scores every new row.  A row that lacks
    a feature gets no prediction, one that lacks only the actual value does.
    """
    fitted = run_regression(prepared_panel(spark, folder, banded=False), tune=False).baseline
    path = f"{loading.output_dir(spark, 'models')}/regression-{uuid.uuid4().hex[:12]}"
    fitted.save(path)
    model = regression.load_model(path)
    panel = columns.conform_schema(loading.panel_of(spark, folder), PANEL_TABLE_SCHEMA)
    scored = regression.score_complete(model, columns.conform_schema(panel, PANEL_SCHEMA), REGRESSION_FEATURES)
    return scored.select(KEY, REGRESSION_TARGET, F.col(regression.PREDICTION).alias(f"pred_{REGRESSION_TARGET}"))


def _regression_params(study: RegressionStudy) -> list[tuple[str, str]]:
    lr = study.search.bestModel.stages[-1]
    return [
        ("regParam", str(lr.getRegParam())),
        ("elasticNetParam", str(lr.getElasticNetParam())),
        ("maxIter", str(lr.getMaxIter())),
    ]


# ---------------------------------------------------------------- classification study


@dataclass
class ForestStudy:
    prepared: DataFrame
    baseline: object
    baseline_predictions: DataFrame
    search: object | None = None


def run_forest(prepared: DataFrame, tune: bool = True) -> ForestStudy:
    train, test = _sides(prepared)
    model = forest.fit_random_forest(train, CLASSIFICATION_FEATURES, BAND_LABEL)
    predictions = forest.predict_bands(model, test).select(
        KEY, F.col(BAND_LABEL).alias("label"), F.col("predicted").alias("prediction")
    )
    search = None
    if tune:
        search = forest.tune_random_forest(train, CLASSIFICATION_FEATURES, BAND_LABEL)
    return ForestStudy(prepared, model, predictions, search)


def baseline_forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return run_forest(prepared_panel(spark, folder), tune=False).baseline_predictions


def baseline_forest_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return forest.accuracy(baseline_forest_predictions(spark, folder), "label", "prediction")


def baseline_forest_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return forest.confusion_matrix(baseline_forest_predictions(spark, folder), "label", "prediction")


def _forest_search_frame(spark, study: ForestStudy) -> DataFrame:
    rows = [
        (int(r["numTrees"]), int(r["maxDepth"]), int(r["maxBins"]), str(r["impurity"]), r["metric"], r["is_best"])
        for r in regression.search_rows(study.search, lower_is_better=False)
    ]
    return spark.createDataFrame(
        rows,
        "num_trees int, max_depth int, max_bins int, impurity string, mean_accuracy double, is_best boolean",
    )


def forest_search(spark: SparkSession, folder: str) -> DataFrame:
    return _forest_search_frame(spark, run_forest(prepared_panel(spark, folder)))


def tuned_forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    study = run_forest(prepared_panel(spark, folder))
    return _ranked(spark, forest.importances(study.search.bestModel, CLASSIFICATION_FEATURES), "importance")


def _forest_params(study: ForestStudy) -> list[tuple[str, str]]:
    rf = study.search.bestModel.stages[-1]
    return [
        ("numTrees", str(rf.getNumTrees)),
        ("maxDepth", str(rf.getMaxDepth())),
        ("maxBins", str(rf.getMaxBins())),
        ("impurity", str(rf.getImpurity())),
    ]


def forest_without_each_feature(spark: SparkSession, folder: str) -> DataFrame:
    return ablation(spark, run_forest(prepared_panel(spark, folder)))


def ablation(spark: SparkSession, study: ForestStudy) -> DataFrame:
    """What each feature adds to the tuned forest: accuracy with all features and without this one.

    ``correlation`` is the feature's with the measure that the bands are cut from,
    over all panel rows; NULL if either never changes.
    """
    train, test = _sides(study.prepared)
    best = study.search.bestModel.stages[-1]
    setting = {name: best.getOrDefault(name) for name in FOREST_GRID}

    def accuracy(model) -> float:
        return _first(forest.accuracy(forest.predict_bands(model, test), BAND_LABEL, "predicted"), "accuracy")

    related = study.prepared.agg(*[F.corr(f, BAND_SOURCE).alias(f) for f in CLASSIFICATION_FEATURES]).first()
    with_all = accuracy(study.search.bestModel)
    rows = []
    for feature in CLASSIFICATION_FEATURES:
        others = [f for f in CLASSIFICATION_FEATURES if f != feature]
        without = accuracy(forest.fit_random_forest(train, others, BAND_LABEL, **setting))
        known = related[feature] is not None and not math.isnan(related[feature])
        rows.append((feature, related[feature] if known else None, with_all, without))
    return spark.createDataFrame(rows, "feature string, correlation double, accuracy_all double, accuracy_without double")


def winning_settings(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepared_panel(spark, folder)
    rows = [("regression", n, v) for n, v in _regression_params(run_regression(prepared))]
    rows += [("forest", n, v) for n, v in _forest_params(run_forest(prepared))]
    return spark.createDataFrame(rows, "model string, name string, value string")


# ---------------------------------------------------------------- summaries


def _first(df: DataFrame, column: str) -> float:
    return float(df.select(column).first()[0])


def regression_summary(spark: SparkSession, study: RegressionStudy) -> DataFrame:
    """Regression part of the study table: metrics, parameters, target, features, coefficients."""
    _, test = _sides(study.prepared)
    baseline = _first(regression.rmse(study.baseline_scores, REGRESSION_TARGET, "prediction"), "rmse")
    tuned_scores = regression.score(study.search.bestModel, test)
    tuned = _first(regression.rmse(tuned_scores, REGRESSION_TARGET), "rmse")
    rows = [
        ("regression", "metric", "baseline", None, baseline, "rmse"),
        ("regression", "metric", "tuned", None, tuned, "rmse"),
        ("regression", "target", "target", None, None, REGRESSION_TARGET),
    ]
    rows += [("regression", "param", n, None, None, v) for n, v in _regression_params(study)]
    rows += [("regression", "feature", f, i + 1, None, f) for i, f in enumerate(REGRESSION_FEATURES)]
    coefs = regression.terms(study.search.bestModel, REGRESSION_FEATURES, with_intercept=False)
    ranked = sorted(coefs, key=lambda fc: (-fc[1], fc[0]))
    rows += [("regression", "coefficient", f, i + 1, c, None) for i, (f, c) in enumerate(ranked)]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def forest_summary(spark: SparkSession, study: ForestStudy) -> DataFrame:
    """Forest part of the study table: metrics, parameters, target, features, importances."""
    _, test = _sides(study.prepared)
    baseline = _first(forest.accuracy(study.baseline_predictions, "label", "prediction"), "accuracy")
    tuned_pred = forest.predict_bands(study.search.bestModel, test)
    tuned = _first(forest.accuracy(tuned_pred, BAND_LABEL, "predicted"), "accuracy")
    rows = [
        ("forest", "metric", "baseline", None, baseline, "accuracy"),
        ("forest", "metric", "tuned", None, tuned, "accuracy"),
        ("forest", "target", "target", None, None, BAND_LABEL),
    ]
    rows += [("forest", "param", n, None, None, v) for n, v in _forest_params(study)]
    rows += [("forest", "feature", f, i + 1, None, f) for i, f in enumerate(CLASSIFICATION_FEATURES)]
    imps = forest.importances(study.search.bestModel, CLASSIFICATION_FEATURES)
    ranked = sorted(imps, key=lambda fv: (-fv[1], fv[0]))
    rows += [("forest", "importance", f, i + 1, v, None) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def summarize(spark: SparkSession, prepared: DataFrame) -> DataFrame:
    """Both studies as one result table (model, section, name, position, value, text)."""
    reg = regression_summary(spark, run_regression(prepared))
    cls = forest_summary(spark, run_forest(prepared))
    return reg.unionByName(cls)


def study_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Both studies' results, written as a table beside the other outputs."""
    summary = summarize(spark, prepared_panel(spark, folder))
    path = f"{loading.output_dir(spark, 'studies')}/study_summary"
    summary.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def regression_study(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, tune and explain the regression; its part of the study table."""
    return regression_summary(spark, run_regression(prepared_panel(spark, folder, banded=False)))


def classification_study(spark: SparkSession, folder: str) -> DataFrame:
    """Band, fit, tune and explain the forest; its part of the study table."""
    return forest_summary(spark, run_forest(prepared_panel(spark, folder)))


def annual_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly run end to end; returns the stored report of both studies.

    Consolidates the workbooks, builds the panel from their rows and loads it
    (CSV export and database table), then runs both studies on the table just
    loaded.  Rows with a NULL measure are loaded but not modelled.
    """
    out = loading.output_dir(spark, "annual-refresh")
    spending = workbooks.consolidate_workbooks(spark, folder, f"{out}/spending_wide").drop("workbook")
    rules = src.name_aliases(spark, folder), src.excluded_entities(spark, folder)
    joined = joined_sources(spending, src.indicator_rows(spark, folder), *rules)
    url, table = loading.panel_table_target(spark)
    panel = loading.load_joined(joined, out, url, table)
    report = summarize(spark, prepare(loading.read_panel_in_parts(panel, url, table), complete_only=True))
    report.write.mode("overwrite").parquet(f"{out}/study_summary")
    return spark.read.parquet(f"{out}/study_summary")
