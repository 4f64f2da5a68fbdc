"""Tuning of per-detector score cutoffs to reduce false positives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.joins import lookup_join
from claimsieve.operators.ordering import running_total
from claimsieve.operators.staging import materialize, stage
from claimsieve.scoring.totals import RANK_DECIMALS, clean_hits
from claimsieve.scoring.tuning import fraud_labels
from claimsieve.sources.store import publish

_PASSES_CUTOFF = "cutoff IS NULL OR top_score >= cutoff"


def tune_cutoffs(hits: DataFrame, investigations: DataFrame, output: str) -> DataFrame:
    """Choose for each model the cutoff that maximizes true positives minus false positives.

    Each provider counts once per model, with its highest score. The candidate cutoffs are the
    scores of labeled providers, and ties go to the highest. A model without labeled providers gets
    a null cutoff, which filters nothing. Publishes the counts at each candidate as ``curve``, and
    the chosen ``cutoffs`` for ``apply_cutoffs``. Returns each model's flagged, guilty and cleared
    provider counts, before and after the cutoff.
    """
    flagged = materialize(
        _top_scores(hits).join(fraud_labels(investigations), "provider_id", "left")
    )
    curve = publish(_cutoff_curve(flagged), f"{output}/curve")
    best_cutoff_sql = "max(struct(guilty_kept - cleared_kept, cutoff)).cutoff AS cutoff"
    cutoffs = publish(
        curve.groupBy("model").agg(F.expr(best_cutoff_sql)), f"{output}/cutoffs"
    )
    count_exprs = [
        "count(*) AS n_flagged",
        "count_if(known_fraud) AS n_guilty",
        "count_if(NOT known_fraud) AS n_cleared",
        "count_if(kept) AS n_kept",
        "count_if(kept AND known_fraud) AS guilty_kept",
        "count_if(kept AND NOT known_fraud) AS cleared_kept",
    ]
    with_cutoffs = lookup_join(flagged, cutoffs, "model", "left").withColumn(
        "kept", F.expr(_PASSES_CUTOFF)
    )
    return with_cutoffs.groupBy("model", "cutoff").agg(*map(F.expr, count_exprs))


def apply_cutoffs(hits: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Drop a provider's hits for a model if its highest score is below that model's cutoff.

    Hits are kept if the model has no cutoff, or if all the provider's scores for it are null.
    """
    below_cutoff = lookup_join(_top_scores(hits), cutoffs, "model").where(
        f"NOT ({_PASSES_CUTOFF})"
    )
    return lookup_join(
        hits, below_cutoff, ["model", "provider_id"], "left_anti"
    ).select(hits.columns)


def _top_scores(hits: DataFrame) -> DataFrame:
    grouped_hits = (
        clean_hits(hits).where("score IS NOT NULL").groupBy("model", "provider_id")
    )
    return grouped_hits.agg(F.round(F.max("score"), RANK_DECIMALS).alias("top_score"))


def _cutoff_curve(flagged: DataFrame) -> DataFrame:
    label_counts = stage(
        flagged.where("known_fraud IS NOT NULL")
        .groupBy("model", F.col("top_score").alias("cutoff"))
        .agg(
            F.expr("count_if(known_fraud) AS guilty"),
            F.expr("count_if(NOT known_fraud) cleared"),
        )
    )
    for label in ("guilty", "cleared"):
        cumulative = running_total(
            label_counts, F.col(label), [F.desc("cutoff")], ["model"], f"{label}_kept"
        )
        label_counts = label_counts.derive(cumulative)
    return label_counts.frame.drop("guilty", "cleared")
