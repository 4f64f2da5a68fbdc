"""Metrics on detector hits, used to choose detectors, options and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.operators.joins import lookup_join
from claimsieve.operators.ordering import rank_rows
from claimsieve.operators.staging import materialize, stage
from claimsieve.scoring.totals import blend_sums, clean_hits, hit_sums, risk_ranking


def hit_summary(hits: DataFrame) -> DataFrame:
    """Summarize hits, providers, scores and amounts per model, to compare the models' scales."""
    agg_exprs = [
        "count(*) AS n_hits",
        "count(DISTINCT provider_id) AS n_providers",
        "min(score) AS min_score",
        "max(score) AS max_score",
        "avg(score) AS mean_score",
        "coalesce(sum(monetary), 0) AS monetary",
    ]
    return clean_hits(hits).groupBy("model").agg(*map(F.expr, agg_exprs))


def model_overlap(hits: DataFrame) -> DataFrame:
    """Return the flagged provider counts and their Jaccard ``overlap`` for each pair of models.

    Providers are pre-aggregated by their set of models, so the cost of generating pairs does not
    depend on the number of providers.
    """
    model_sets = materialize(
        hits.groupBy("provider_id")
        .agg(F.expr("sort_array(collect_set(model)) AS models"))
        .groupBy("models")
        .count()
    )
    pair_counts = (
        _model_pairs(model_sets).groupBy("a", "b").agg(F.expr("sum(count) AS n_both"))
    )
    model_counts = (
        model_sets.selectExpr("explode(models) AS model", "count")
        .groupBy("model")
        .agg(F.expr("sum(count) AS n"))
        .selectExpr("sort_array(collect_list(struct(model, n))) AS models")
    )
    return (
        _model_pairs(model_counts)
        .selectExpr(
            "a.model AS model_a", "b.model AS model_b", "a.n AS n_a", "b.n AS n_b"
        )
        .join(
            pair_counts.toDF("model_a", "model_b", "n_both"),
            ["model_a", "model_b"],
            "left",
        )
        .fillna({"n_both": 0})
        .withColumn("overlap", F.expr("n_both / (n_a + n_b - n_both)"))
    )


def fraud_labels(investigations: DataFrame) -> DataFrame:
    """Label providers that have a closed investigation; any fraud outcome sets ``known_fraud``."""
    closed_cases = investigations.where("outcome IN ('fraud', 'cleared')")
    return closed_cases.groupBy("provider_id").agg(
        F.expr("any(outcome = 'fraud') AS known_fraud")
    )


def model_precision(hits: DataFrame, investigations: DataFrame) -> DataFrame:
    """Compute each model's precision and recall against closed investigations."""
    labels = materialize(fraud_labels(investigations))
    fraud_count = labels.selectExpr("count_if(known_fraud)").scalar()
    return (
        hits.select("model", "provider_id")
        .distinct()
        .join(labels, "provider_id", "left")
        .groupBy("model")
        .agg(
            F.expr("count(*) AS n_flagged"),
            F.expr("count_if(known_fraud) AS n_guilty"),
            F.expr("count_if(NOT known_fraud) AS n_cleared"),
        )
        .withColumn(
            "precision_rate", F.expr("try_divide(n_guilty, n_guilty + n_cleared)")
        )
        .withColumn("recall_rate", F.try_divide("n_guilty", fraud_count))
    )


def ranking_sensitivity(hits: DataFrame) -> DataFrame:
    """Compute leave-one-out scores and ranks per ``omitted_model``, alongside the ``full_rank``.

    Hits are aggregated once per provider and model, and all rankings are derived from those sums in
    a single sort. Each trial is numbered by the model it omits; trial 0 includes all models.
    """
    model_sums = materialize(hit_sums(hits, ["model"]))
    models = stage(
        rank_rows(stage(model_sums.select("model").distinct()), ["model"], name="trial")
    )
    zero_literals = {
        "score_sum": "0D",
        "weight_sum": "0D",
        "monetary": "0D",
        "n_flags": "0L",
    }
    trial_sums = (
        lookup_join(model_sums, models, "model")
        .groupBy("provider_id")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(trial, {', '.join(zero_literals)}))) AS parts"
            )
        )
        .selectExpr("*", f"explode(sequence(0L, {models.rows})) AS trial")
        .withColumn("parts", F.expr("filter(parts, part -> part.trial <> trial)"))
        .where("size(parts) > 0")
        .selectExpr(
            "trial",
            "provider_id",
            *(
                f"aggregate(parts.{name}, {zero}, (a, b) -> a + b) AS {name}"
                for name, zero in zero_literals.items()
            ),
        )
    )
    full_rank = F.expr("min_by(risk_rank, trial)").over(
        Window.partitionBy("provider_id")
    )
    totals = blend_sums(trial_sums, ["trial"])
    ranked = risk_ranking(totals, ["trial"]).withColumn("full_rank", full_rank)
    return lookup_join(ranked, models, "trial").selectExpr(
        "model AS omitted_model", "provider_id", "total_score", "risk_rank", "full_rank"
    )


def _model_pairs(sorted_models: DataFrame) -> DataFrame:
    """Explode the small ``models`` array into all pairs in which ``a`` precedes ``b``."""
    exploded = sorted_models.selectExpr("*", "posexplode(models) AS (position, a)")
    return exploded.selectExpr(
        "*", "explode(slice(models, position + 2, size(models))) AS b"
    )
