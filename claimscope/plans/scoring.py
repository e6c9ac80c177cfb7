"""The fraud scoring job and the incremental scorer.

``score_claims`` fits every model on the current claims, scores every claim,
blends and flags the scores and publishes one complete set of outputs in a
new ``run=<millis>`` folder under the session's shared working folder:

    scores/                 claim_id, anomaly_score, ml_fraud_probability, risk fields (CSV)
    feature_importance/     only when a classifier was fitted (CSV)
    roc_auc/, classification_report/   test-split metrics of the classifier (CSV)
    claims/, customers/     published inputs, without the fraud label (CSV)
    model/                  forest nodes, fitted statistics and the classifier
    _COMPLETE/              written last

A complete earlier run over the same claim files is reused as it is; once a file
is added or replaced, the models are fitted again. A run stopped part-way leaves
an unmarked folder that no reader takes, and the next run starts a new folder.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions.risk import with_risk_fields
from claimscope.models import classifier as clf
from claimscope.models import isolation_forest as iso
from claimscope.models import metrics
from claimscope.operators import features as feat
from claimscope.operators import prepare
from claimscope.session import job_dir
from claimscope.sources import sinks, snapshots, tables
from claimscope.sources.schemas import TABLE_SCHEMAS

# Isolation forest settings.
FOREST_TREES = 200
FOREST_SAMPLE = 256
SEED = 42
# Of each class, at most this many claims train the classifier; the weights make up for
# those left out.
TRAINING_CLAIMS = 2_000_000
# Training holds about 2 KB a claim in memory, and each partition adds a copy of the
# statistics of all open tree nodes: partitions of this many claims keep both small.
TRAINING_PARTITION = 100_000
# Fraud is predicted when the probability exceeds this many percent.
DECISION_PERCENT = 50.0

SCORE_COLUMNS = [
    "claim_id", "anomaly_score", "ml_fraud_probability", "risk_score", "risk_category",
    "flagged_for_review", "requires_investigation",
]
SCORES_SCHEMA = (
    "claim_id string, anomaly_score double, ml_fraud_probability double, risk_score double, "
    "risk_category string, flagged_for_review boolean, requires_investigation boolean"
)


@dataclass
class ScoringModels:
    """Everything fitted on one batch and reused to score later batches."""

    vocab: DataFrame
    threshold: float | None
    scaling: feat.ScalingStats
    forest: iso.IsolationForestModel
    classifier: PipelineModel | None


def model_features(cur: DataFrame, vocab=None, threshold=None, scaling=None,
                   carry: tuple[str, ...] = ()):
    """Standardized model features of ``cur``, fitting whatever is not given."""
    if vocab is None:
        vocab = feat.fit_vocabularies(cur)
    if threshold is None:
        threshold = feat.amount_threshold(cur)
    t = F.lit(threshold).cast("double")
    fm = feat.feature_matrix(cur, vocab, t, carry=carry)
    scaling = scaling or feat.fit_scaling(fm)
    return feat.apply_scaling(fm, scaling), vocab, threshold, scaling


def fit_classifier(z: DataFrame, split: feat.LabelSplit, seed: int = SEED) -> PipelineModel | None:
    """The classifier fitted on the claims of ``z`` that train by ``split``, or None
    where only one class does."""
    if len([n for n in split.trained.values() if n]) < 2:
        return None
    # The forest passes over its input several times: materialize it.
    train = z.filter(split.is_trained()).withColumn("weight", split.weight())
    train = sinks.spread(train, -(-sum(split.trained.values()) // TRAINING_PARTITION))
    return clf.fit_fraud_classifier(train, feat.FEATURES, seed=seed)


def fit_models(spark: SparkSession, cur: DataFrame, use_labels: bool = True,
               trees: int = FOREST_TREES, sample: int = FOREST_SAMPLE, seed: int = SEED):
    """Fit the scaler, the isolation forest and, with labels, the classifier.

    Returns the models, the persisted standardized features of ``cur`` (with
    is_fraud carried along) and the stratified split (or None)."""
    carry = ("is_fraud",) if "is_fraud" in cur.columns else ()
    # The current claims feed the vocabularies, the amount quantile, the
    # features and the split: compute them once, without the columns that none reads.
    read = {*feat.KEYS, *carry, *feat.FEATURES, *feat.CATEGORY_COLUMNS}
    cur = sinks.materialize(cur.select(*[c for c in cur.columns if c in read]))
    z, vocab, threshold, scaling = model_features(cur, carry=carry)
    z = sinks.spread(z)
    forest = iso.fit_isolation_forest(z, feat.FEATURES, trees=trees, sample=sample, seed=seed)
    model, split = None, None
    if use_labels and carry:
        own = feat.LabelSplit.fit(z, seed=seed, most=TRAINING_CLAIMS)
        split = z.filter("is_fraud is not null").select("claim_id", "is_fraud", own.is_test().alias("is_test"))
        model = fit_classifier(z, own, seed)
    return ScoringModels(vocab, threshold, scaling, forest, model), z, split


def score(spark: SparkSession, z: DataFrame, models: ScoringModels, fit_bounds: bool = True) -> DataFrame:
    """Score standardized features: anomaly score scaled over the batch (or by
    the stored bounds when ``fit_bounds`` is false), fraud probability, blended
    risk score, band and flags. One pass computes both model outputs."""
    cols = ["claim_id", *feat.FEATURES]
    base = z.select(*cols)
    if models.classifier is not None:
        base = models.classifier.transform(z.select(*cols)).select(
            *cols, (vector_to_array("_probability")[1] * F.lit(100.0)).alias("ml_fraud_probability")
        )
    else:
        base = base.withColumn("ml_fraud_probability", F.lit(None).cast("double"))
    raw = iso.raw_scores(spark, base, models.forest).select("claim_id", "ml_fraud_probability", "_isolation")
    raw = sinks.materialize(raw)
    if fit_bounds:
        bounds = raw.agg(F.min("_isolation"), F.max("_isolation")).first()
        models.forest.score_min = None if bounds[0] is None else float(bounds[0])
        models.forest.score_max = None if bounds[1] is None else float(bounds[1])
    lo, hi = models.forest.score_min, models.forest.score_max
    if lo is None or hi is None or hi == lo:
        anomaly = F.lit(None).cast("double")
    else:
        unit = (F.col("_isolation") - F.lit(lo)) / F.lit(hi - lo)
        anomaly = F.lit(100.0) * F.least(F.greatest(unit, F.lit(0.0)), F.lit(1.0))
    scored = raw.select("claim_id", anomaly.alias("anomaly_score"), "ml_fraud_probability")
    return with_risk_fields(scored).select(*SCORE_COLUMNS)


def test_metrics(scores: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """ROC AUC and classification report of the classifier on the test split."""
    test = split.filter("is_test").select("claim_id", "is_fraud").join(
        scores.select("claim_id", "ml_fraud_probability"), "claim_id", "inner"
    )
    predicted = test.withColumn("predicted", F.col("ml_fraud_probability") > F.lit(DECISION_PERCENT))
    return metrics.roc_auc(test), metrics.classification_report(predicted)


def _save_models(spark: SparkSession, models: ScoringModels, folder: str) -> None:
    sinks.write_parquet(iso.nodes_frame(spark, models.forest), f"{folder}/forest")
    sinks.write_parquet(models.vocab, f"{folder}/vocabulary")
    params = {
        "threshold": models.threshold,
        "means": models.scaling.means,
        "stddevs": models.scaling.stddevs,
        "sample_size": models.forest.sample_size,
        "features": models.forest.features,
        "score_min": models.forest.score_min,
        "score_max": models.forest.score_max,
    }
    spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1).write.mode("overwrite").text(
        f"{folder}/params"
    )
    if models.classifier is not None:
        models.classifier.write().overwrite().save(f"{folder}/classifier")


def load_models(spark: SparkSession, folder: str) -> ScoringModels:
    """Read models stored by a complete scoring run."""
    params = json.loads(spark.read.text(f"{folder}/params").first()[0])
    nodes = spark.read.parquet(f"{folder}/forest").toPandas()
    forest = iso.IsolationForestModel(
        params["features"], int(params["sample_size"]), pd.DataFrame(nodes), params["score_min"], params["score_max"]
    )
    model = PipelineModel.load(f"{folder}/classifier") if sinks.path_exists(spark, f"{folder}/classifier") else None
    scaling = feat.ScalingStats(params["means"], params["stddevs"])
    vocab = spark.read.schema(feat.VOCABULARY).parquet(f"{folder}/vocabulary")
    return ScoringModels(vocab, params["threshold"], scaling, forest, model)


def latest_run(spark: SparkSession, path: str, name: str = "score_claims", out: str | None = None) -> str | None:
    """Folder of the newest complete run if the claim files are still those that
    it was fitted on, else None."""
    latest = sinks.latest_complete_run(spark, out or job_dir(spark, name, path))
    if latest and sinks.completion_note(spark, latest) == tables.file_state(tables.claims(spark, path)):
        return latest
    return None


def run_scoring(spark: SparkSession, path: str, use_labels: bool = True, if_missing: bool = True,
                out: str | None = None) -> str:
    """Fit, score and publish; returns the folder of the run's outputs.

    Each run writes into a new ``run=<millis>`` folder under ``out`` and marks
    it complete last, so a complete set is never overwritten and a stopped run
    never leaves a partial set that readers would take. With ``if_missing``
    the newest complete run is returned as it is while the claim files are
    those that it read.
    """
    name = "score_claims" if use_labels else "score_claims_unsupervised"
    if if_missing:
        latest = latest_run(spark, path, name, out)
        if latest:
            return latest
    out = sinks.new_run_folder(out or job_dir(spark, name, path))
    claims = tables.claims(spark, path)
    state = tables.file_state(claims)
    cur = prepare.dedupe_claims(claims)
    models, z, split = fit_models(spark, cur, use_labels=use_labels)
    scores = score(spark, z, models)
    sinks.write_csv(scores, f"{out}/scores")
    if models.classifier is not None:
        sinks.write_csv(clf.feature_importance(spark, models.classifier, feat.FEATURES), f"{out}/feature_importance")
        auc, report = test_metrics(scores, split)
        sinks.write_csv(auc, f"{out}/roc_auc")
        sinks.write_csv(report, f"{out}/classification_report")
    sinks.publish_tables({"claims": claims, "customers": tables.policyholders(spark, path)}, out)
    _save_models(spark, models, f"{out}/model")
    sinks.mark_complete(spark, out, state)
    return out


def scoring_pipeline(spark: SparkSession, path: str, use_labels: bool = True, if_missing: bool = False) -> DataFrame:
    """The end-to-end scoring job: fit, score, flag and publish, then return
    the scores. With ``if_missing`` a complete earlier run is kept as it is."""
    return read_scores(spark, run_scoring(spark, path, use_labels=use_labels, if_missing=if_missing))


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SCORES_SCHEMA).option("header", True).csv(f"{out}/scores")


def score_claims(spark: SparkSession, path: str) -> DataFrame:
    """End-to-end scoring with the anomaly model and the labelled classifier."""
    return read_scores(spark, run_scoring(spark, path, use_labels=True))


def score_claims_unsupervised(spark: SparkSession, path: str) -> DataFrame:
    """Scoring with the anomaly model alone; no classifier, no feature importance."""
    return read_scores(spark, run_scoring(spark, path, use_labels=False))


def all_scores(spark: SparkSession, path: str, added: str) -> DataFrame:
    """The delivered claim scores and those of the runs stored under ``added``."""
    scores = tables.claim_scores(spark, path)
    runs = [snapshots.version_path(added, run) for run in snapshots.committed_versions(spark, added)]
    if runs:
        scores = scores.unionByName(spark.read.schema(TABLE_SCHEMAS["claim_scores"]).parquet(*runs))
    return scores


def scores_of_new_claims(spark: SparkSession, path: str, current: DataFrame, scores: DataFrame) -> DataFrame | None:
    """Rows to append to ``scores`` for the claims in ``current`` that have none, or
    None if all have one.

    The models are those of the newest complete scoring run (fitted first if there
    is none). New claims are encoded, flagged and scaled with its vocabularies,
    threshold, statistics and anomaly bounds, so their scores are comparable with
    earlier runs; a category never seen in training gets its own code.
    """
    fresh = sinks.materialize(current.join(scores.select("claim_id"), "claim_id", "left_anti"))
    if fresh.isEmpty():
        return None
    out = sinks.latest_complete_run(spark, job_dir(spark, "score_claims", path)) or run_scoring(spark, path)
    models = load_models(spark, f"{out}/model")
    z, _, _, _ = model_features(fresh, models.vocab, models.threshold, models.scaling)
    run = (scores.agg(F.max("run_id")).first()[0] or 0) + 1
    return score(spark, z, models, fit_bounds=False).select(
        "claim_id",
        F.lit(run).cast("bigint").alias("run_id"),
        "anomaly_score",
        "ml_fraud_probability",
        F.localtimestamp().alias("scored_at"),
    )


def score_new_claims(spark: SparkSession, path: str) -> DataFrame:
    """Score the current claims that have no score yet, append their scores as the
    next run and return the whole scores table, added runs included. A call with
    nothing new adds nothing, and a claim that was sent again keeps its score."""
    added = f"{job_dir(spark, 'score_new_claims', path)}/claim_scores"
    scores = all_scores(spark, path, added)
    new = scores_of_new_claims(spark, path, prepare.dedupe_claims(tables.claims(spark, path)), scores)
    if new is None:
        return scores
    snapshots.write_version(new, added, (snapshots.latest_version(spark, added) or 0) + 1)
    return all_scores(spark, path, added)
