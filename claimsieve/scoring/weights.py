"""Tune detector weights so that providers with confirmed fraud score above cleared providers.

A *candidate* assigns a weight to every model. Its *quality* is the ROC AUC: the fraction of
(fraudulent, cleared) provider pairs in which the fraudulent one has the higher total score, with
ties counting half. Weights only affect severity, so hits are aggregated once per provider and
model. Any number of candidates can then be evaluated together, in one pass over the flagged
providers and one over the labeled providers.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.detectors.hits import MODELS
from claimsieve.detectors.run import run_detectors
from claimsieve.detectors.settings import STANDARD_SETTINGS, Settings, write_settings
from claimsieve.operators.concordance import concordance
from claimsieve.operators.staging import materialize
from claimsieve.options import require_number
from claimsieve.scoring.totals import (
    RANK_DECIMALS,
    STANDARD_BLEND,
    clean_hits,
    hit_sums,
    total_score,
)
from claimsieve.scoring.tuning import fraud_labels

log = logging.getLogger(__name__)

ALLOWED_WEIGHTS = (0, 0.5, 1, 2, 4)

WeightVector = tuple[float, ...]


@dataclass(frozen=True)
class TuningResult:
    """Tuned ``weights`` by model, with final and initial AUC (None unless both labels occur)."""

    weights: Mapping[str, float]
    quality: Fraction | None
    start_quality: Fraction | None


class WeightEvaluator:
    """Evaluates candidate weights for ``models``. Hits from other models keep their own weight."""

    def __init__(
        self, hits: DataFrame, investigations: DataFrame, models: Sequence[str]
    ):
        # Slot 0 holds all other models and always has a factor of 1.
        slot = F.coalesce(
            F.array_position(F.lit(list(models)), F.col("model")), F.lit(0)
        )
        unweighted = clean_hits(hits).withColumns(
            {"slot": slot, "weight": F.when(slot > 0, 1.0).otherwise(F.col("weight"))}
        )
        sum_exprs = {
            f"{name}{i}": f"sum(if(slot = {i}, {name}, 0))"
            for name in ("score_sum", "weight_sum")
            for i in range(len(models) + 1)
        }
        fixed_points = total_score(hits, blend=(0, *STANDARD_BLEND[1:]))
        self._flagged = materialize(
            hit_sums(unweighted, ["slot"])
            .groupBy("provider_id")
            .agg(*(F.expr(expr).alias(name) for name, expr in sum_exprs.items()))
            .join(
                fixed_points.selectExpr("provider_id", "total_score AS fixed"),
                "provider_id",
            )
        )
        labeled = fraud_labels(investigations).join(
            self._flagged, "provider_id", "left"
        )
        self._judged = materialize(labeled)
        numerator, denominator = (
            " + ".join(f"{name}{i} * factors[{i}]" for i in range(len(models) + 1))
            for name in ("score_sum", "weight_sum")
        )
        self._severity = F.expr(f"try_divide({numerator}, {denominator})")

    def qualities(self, candidates: Sequence[WeightVector]) -> list[Fraction | None]:
        """Return each candidate's exact AUC; None without a fraudulent and a cleared provider."""
        trials = F.posexplode(
            F.array(*(_double_array([1, *weights]) for weights in candidates))
        )
        trials = trials.alias("trial", "factors")
        maxima = (
            self._flagged.select("*", trials)
            .groupBy("trial")
            .agg(F.max(self._severity))
        )
        max_severities = _double_array(
            list(map(dict(maxima.collect()).get, range(len(candidates))))
        )
        points = STANDARD_BLEND[0] * F.try_divide(
            self._severity, max_severities[F.col("trial")]
        )
        total = F.round(F.zeroifnull(points) + F.zeroifnull("fixed"), RANK_DECIMALS)
        scored = self._judged.select("*", trials).withColumn("total", total)
        pair_stats = concordance(scored, "total", "known_fraud", ["trial"]).where(
            "n_pairs > 0"
        )
        aucs = {
            i: Fraction(credit) / Fraction(2 * n_pairs)
            for i, n_pairs, credit in pair_stats.collect()
        }
        return list(map(aucs.get, range(len(candidates))))


def tune_weights(
    hits: DataFrame,
    investigations: DataFrame,
    initial_weights: Mapping[str, float],
    allowed_weights: Sequence[float] = ALLOWED_WEIGHTS,
) -> TuningResult:
    """Hill-climb from ``initial_weights`` until no change to a single weight improves the AUC.

    Each step evaluates every change of one weight to a value in ``allowed_weights`` and takes the
    best, or the first on a tie. AUCs are exact fractions and strictly increase, so no iteration
    limit is needed. Providers without hits score 0, and any fraud outcome labels a provider as
    fraudulent.
    """
    for weight in (*initial_weights.values(), *allowed_weights):
        require_number("weight", weight)
    evaluator = WeightEvaluator(hits, investigations, list(initial_weights))
    current = (*initial_weights.values(),)
    history = []
    while True:
        candidates = [current, *_neighbouring_weights(current, allowed_weights)]
        aucs = evaluator.qualities(candidates)
        history.append(aucs[0])
        if aucs[0] is None or aucs[0] == max(aucs):
            return TuningResult(
                dict(zip(initial_weights, current)), history[-1], history[0]
            )
        current = candidates[aucs.index(max(aucs))]
        log.info("The weights %s raise the quality to %.4f", current, max(aucs))


def tune_detector_weights(
    claims: DataFrame,
    investigations: DataFrame,
    output: str,
    settings: Settings = STANDARD_SETTINGS,
    allowed_weights: Sequence[float] = ALLOWED_WEIGHTS,
) -> DataFrame:
    """Run the detectors once, tune their weights, and publish them as ``<output>/settings``.

    Returns each ``model`` with its ``standard_weight`` from the given settings, its
    ``tuned_weight``, and the quality (AUC) of both sets of weights. The AUC is measured in-sample,
    so expect it to be somewhat lower on new cases.
    """
    hits = run_detectors(claims, settings)
    initial_weights = {
        MODELS[name]: options["weight"] for name, options in settings.items()
    }
    result = tune_weights(hits, investigations, initial_weights, allowed_weights)
    tuned_settings = {
        name: {**settings[name], "weight": result.weights[MODELS[name]]}
        for name in settings
    }
    write_settings(claims.sparkSession, tuned_settings, f"{output}/settings")
    model_weights = F.arrays_zip(
        F.lit(list(initial_weights)),
        _double_array([*initial_weights.values()]),
        _double_array([*result.weights.values()]),
    )
    aucs = _double_array([result.start_quality, result.quality])
    return claims.sparkSession.range(1, numPartitions=1).select(
        F.inline(model_weights).alias("model", "standard_weight", "tuned_weight"),
        aucs[0].alias("standard_quality"),
        aucs[1].alias("tuned_quality"),
    )


def _neighbouring_weights(
    weights: WeightVector, allowed_weights: Sequence[float]
) -> Iterator[WeightVector]:
    for i, current in enumerate(weights):
        alternatives = (weight for weight in allowed_weights if weight != current)
        yield from (
            (*weights[:i], weight, *weights[i + 1 :]) for weight in alternatives
        )


def _double_array(values: Sequence[float | Fraction | None]) -> Column:
    literals = ("NULL" if value is None else f"'{float(value)!r}'" for value in values)
    return F.expr(f"CAST(array({', '.join(literals)}) AS array<double>)")
