"""Feature and model jobs over a table folder.

Feature jobs read claim rows as delivered. Model jobs work on the current
claims and share the models of the complete scoring run for the same folder
(fitting them first when there is none), so the forest and the classifier are
fitted once per input and every model job reports on the same models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.models import classifier as clf
from claimscope.models import isolation_forest as iso
from claimscope.models import metrics
from claimscope.operators import features as feat
from claimscope.operators import prepare
from claimscope.plans import scoring
from claimscope.sources import sinks, tables


# Features -----------------------------------------------------------------

def encode_categories(spark: SparkSession, path: str) -> DataFrame:
    return feat.encode_categories(tables.claims(spark, path))


def row_features(spark: SparkSession, path: str) -> DataFrame:
    return feat.row_features(tables.claims(spark, path))


def high_amount_flag(spark: SparkSession, path: str) -> DataFrame:
    return feat.high_amount_flag(tables.claims(spark, path))


def approx_high_amount_flag(spark: SparkSession, path: str) -> DataFrame:
    return feat.approx_high_amount_flag(tables.claims(spark, path))


def risk_composite(spark: SparkSession, path: str) -> DataFrame:
    return feat.risk_composite(tables.claims(spark, path))


def feature_matrix(spark: SparkSession, path: str) -> DataFrame:
    return feat.feature_matrix(tables.claims(spark, path))


def standardize_features(spark: SparkSession, path: str) -> DataFrame:
    return feat.standardize_features(feat.feature_matrix(tables.claims(spark, path)))


def stratified_split(spark: SparkSession, path: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    return feat.stratified_split(prepare.dedupe_claims(tables.claims(spark, path)), test, seed)


def balanced_weights(spark: SparkSession, path: str) -> DataFrame:
    return feat.balanced_weights(stratified_split(spark, path))


# Models -------------------------------------------------------------------

def _models(spark: SparkSession, path: str) -> scoring.ScoringModels:
    out = scoring.run_scoring(spark, path, use_labels=True)
    return scoring.load_models(spark, f"{out}/model")


def _current_features(spark: SparkSession, path: str, models: scoring.ScoringModels) -> DataFrame:
    cur = prepare.dedupe_claims(tables.claims(spark, path))
    z, _, _, _ = scoring.model_features(cur, models.vocab, models.threshold, models.scaling)
    return z


def fit_isolation_forest(spark: SparkSession, path: str) -> DataFrame:
    """The fitted forest's nodes: tree, node, depth, split feature and
    threshold, children and the number of training rows reaching the node."""
    return iso.nodes_frame(spark, _models(spark, path).forest)


def anomaly_scores(spark: SparkSession, path: str) -> DataFrame:
    """claim_id and anomaly_score of every current claim, rescaled over the batch."""
    models = _models(spark, path)
    return iso.anomaly_scores(spark, _current_features(spark, path, models), models.forest)


def fit_fraud_classifier(spark: SparkSession, path: str) -> DataFrame:
    """One row per tree of the fitted classifier: index, depth and node count."""
    models = _models(spark, path)
    if models.classifier is None:
        raise ValueError("no labelled claims of both classes to train the classifier on")
    return clf.forest_summary(spark, models.classifier)


def fraud_probability(spark: SparkSession, path: str) -> DataFrame:
    """claim_id and ml_fraud_probability (0-100) of every current claim."""
    models = _models(spark, path)
    if models.classifier is None:
        raise ValueError("no labelled claims of both classes to train the classifier on")
    return clf.fraud_probability(models.classifier, _current_features(spark, path, models))


def feature_importance(spark: SparkSession, path: str) -> DataFrame:
    models = _models(spark, path)
    if models.classifier is None:
        raise ValueError("no labelled claims of both classes to train the classifier on")
    return clf.feature_importance(spark, models.classifier, feat.FEATURES)


def _labelled_scores(spark: SparkSession, path: str) -> DataFrame:
    cur = prepare.dedupe_claims(tables.claims(spark, path)).select("claim_id", "is_fraud")
    scores = tables.claim_scores(spark, path).select("claim_id", "ml_fraud_probability")
    return cur.join(scores, "claim_id", "inner").filter(
        F.col("is_fraud").isNotNull() & F.col("ml_fraud_probability").isNotNull()
    )


def roc_auc(spark: SparkSession, path: str) -> DataFrame:
    """ROC AUC of the stored fraud probabilities against the known labels."""
    return metrics.roc_auc(_labelled_scores(spark, path))


def classification_report(spark: SparkSession, path: str) -> DataFrame:
    """Classification report of the stored probabilities, fraud above 50."""
    rows = _labelled_scores(spark, path).withColumn(
        "predicted", F.col("ml_fraud_probability") > F.lit(scoring.DECISION_PERCENT)
    )
    return metrics.classification_report(rows)


def backtest_fraud_model(spark: SparkSession, path: str) -> DataFrame:
    """How well the classifier finds the fraud of each calendar half-year when it has
    seen only labelled claims dated before it: a row for each half-year but the first.

    Categories, the high-amount threshold, scaling and the forest are all fitted on
    the earlier claims. Without both classes among them, the measures are null."""
    half = F.concat(F.year("claim_date"), F.when(F.month("claim_date") < 7, "H1").otherwise("H2"))
    labelled = prepare.dedupe_claims(tables.claims(spark, path)).filter("is_fraud is not null").withColumn("period", half)
    # Every half-year reads the earlier claims several times, a few columns each.
    labelled = sinks.stored(labelled)
    # A row for each half-year.
    periods = labelled.groupBy("period").agg(F.count("*").alias("n"), F.count_if("is_fraud").alias("frauds")).orderBy("period").collect()
    rows, before = [], 0
    for period, n, frauds in periods:
        if before:
            rows.append((period, before, n, frauds, *_found_fraud(labelled, period)))
        before += n
    return spark.createDataFrame(
        rows, "period string, train_claims bigint, test_claims bigint, test_frauds bigint, auc double, precision double, recall double")


def _found_fraud(labelled: DataFrame, period: str) -> tuple[float | None, float | None, float | None]:
    """AUC, precision and recall in ``period`` of a classifier fitted on earlier claims."""
    earlier, during = labelled.filter(F.col("period") < period), labelled.filter(F.col("period") == period)
    split = feat.LabelSplit.fit(earlier, test=0, seed=scoring.SEED, most=scoring.TRAINING_CLAIMS)
    if len(split.sizes) < 2:
        return None, None, None
    z, *fitted = scoring.model_features(earlier, carry=("is_fraud",))
    model = scoring.fit_classifier(z, split)
    z = scoring.model_features(during, *fitted, carry=("is_fraud",))[0]
    scored = sinks.materialize(clf.fraud_probability(model, z, "is_fraud"))
    predicted = scored.withColumn("predicted", F.col("ml_fraud_probability") > scoring.DECISION_PERCENT)
    fraud = metrics.classification_report(predicted).filter("label = 'Fraud'").first()
    return metrics.roc_auc(scored).first()["auc"], fraud["precision"], fraud["recall"]
