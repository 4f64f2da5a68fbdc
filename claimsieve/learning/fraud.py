"""Fraud classifier trained on completed investigations, as an alternative to manual weights."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.learning.behaviour import FEATURES, provider_behaviour
from claimsieve.operators.staging import materialize
from claimsieve.scoring.tuning import fraud_labels
from claimsieve.session import run_concurrently
from claimsieve.sources.store import (
    get_latest_version_path,
    glob_paths,
    new_version,
    publish,
)

log = logging.getLogger(__name__)

N_FOLDS = 4

_MIN_SAMPLES_PER_CLASS = 3
_DEFAULT_PROBABILITY = 0.5
_RESULT_COLUMNS = ["provider_id", "known_fraud", "fraud_probability"]


def train_fraud_classifier(
    claims: DataFrame, investigations: DataFrame, output_dir: str
) -> DataFrame:
    """Train the model and return each provider's nullable ``known_fraud`` label and probability.

    ``fraud_probability`` is predicted out of fold: each fold is scored by a random forest trained
    on the other folds, so a provider's own label never leaks into its probability. Writes the
    ``probabilities``, held-out ``quality`` metrics, and a ``model`` trained on all labels (for
    ``score_providers``) under ``output_dir``. With too few labels, every provider gets 0.5, the
    evaluation metrics are null, and any previous model is superseded by an empty version.
    """
    providers = materialize(
        _build_features(claims)
        .join(fraud_labels(investigations), "provider_id", "left")
        .selectExpr(
            "*",
            "double(known_fraud) AS label",
            f"pmod(xxhash64(provider_id), {N_FOLDS}) AS fold",
        )
    )
    labeled = providers.where("label IS NOT NULL")
    if not _has_enough_labels(labeled):
        log.warning("Too few finished investigations to learn from")
        fallback = providers.withColumn(
            "fraud_probability", F.lit(_DEFAULT_PROBABILITY)
        )
        with new_version(claims.sparkSession, f"{output_dir}/model"):
            scored = publish(
                fallback.select(*_RESULT_COLUMNS), f"{output_dir}/probabilities"
            )
            _publish_metrics(scored, f"{output_dir}/quality", learned=False)
        return scored

    def score_fold(fold: int) -> DataFrame:
        return _score(
            _fit(labeled.where(f"fold <> {fold}")), providers.where(f"fold = {fold}")
        )

    def fit_and_save_model() -> None:
        with new_version(claims.sparkSession, f"{output_dir}/model") as model_dir:
            _fit(labeled).save(model_dir)

    _, *folds = run_concurrently(
        claims.sparkSession,
        [fit_and_save_model, *(partial(score_fold, fold) for fold in range(N_FOLDS))],
    )
    scored = publish(
        reduce(DataFrame.union, folds).select(*_RESULT_COLUMNS),
        f"{output_dir}/probabilities",
    )
    _publish_metrics(scored, f"{output_dir}/quality")
    return scored


def score_providers(claims: DataFrame, output_dir: str) -> DataFrame:
    """Predict provider ``fraud_probability`` with the model saved by ``train_fraud_classifier``."""
    model_dir = get_latest_version_path(claims.sparkSession, f"{output_dir}/model")
    if model_dir is None or not glob_paths(claims.sparkSession, model_dir, "metadata"):
        raise FileNotFoundError(f"No fraud model has been stored under {output_dir}")
    model = RandomForestClassificationModel.load(model_dir)
    return _score(model, _build_features(claims)).select(
        "provider_id", "fraud_probability"
    )


def _build_features(claims: DataFrame) -> DataFrame:
    vector = array_to_vector(F.expr(f"array(n_lines, {', '.join(FEATURES)})"))
    return provider_behaviour(claims).select("provider_id", vector.alias("features"))


def _has_enough_labels(labeled: DataFrame) -> bool:
    count_exprs = (
        f"count_if(label = {label} AND fold <> {fold})"
        for label in (0, 1)
        for fold in range(N_FOLDS)
    )
    return min(labeled.selectExpr(*count_exprs).first()) >= _MIN_SAMPLES_PER_CLASS


def _fit(labeled: DataFrame) -> RandomForestClassificationModel:
    classifier = RandomForestClassifier(
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=3,
        featureSubsetStrategy="onethird",
        seed=0,
    )
    return classifier.fit(labeled)


def _score(model: RandomForestClassificationModel, providers: DataFrame) -> DataFrame:
    return model.transform(providers).withColumn(
        "fraud_probability", vector_to_array("probability")[1]
    )


def _publish_metrics(scored: DataFrame, path: str, learned: bool = True) -> None:
    held_out = scored.where("known_fraud IS NOT NULL").withColumn(
        "label", F.expr("double(known_fraud)")
    )
    auc = None
    if learned:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="fraud_probability"
        ).evaluate(held_out)
        log.info("Area under the ROC curve on held-out providers: %.3f", auc)
    metrics = held_out.select(
        F.expr("count(*) AS n_judged"),
        F.expr("count_if(known_fraud) AS n_fraud"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.expr(
            f"if({learned}, avg(pow(fraud_probability - label, 2)), NULL) AS brier_score"
        ),
    )
    publish(metrics, path)
