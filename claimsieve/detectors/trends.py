"""Revenue trend and seasonality detectors. Input claims must be from a single calendar year."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.detectors.hits import MODELS, to_hits
from claimsieve.features.rollups import Claims, Rollups
from claimsieve.features.timeline import cumulative_revenue, seasonal_profile
from claimsieve.functions.numbers import FLOAT_TOLERANCE, exceeds, ratio
from claimsieve.operators.staging import materialize

_MONTHS = 12
# Sum slopes over a common denominator so that rounding cannot hide a mean slope of exactly 0.
_COMMON_DENOMINATOR = math.lcm(*range(1, _MONTHS + 1))


def compute_growth_ratios(claims: Claims) -> DataFrame:
    """Compute provider ``growth``: mean monthly revenue divided by mean cumulative revenue slope.

    Constant revenue gives 1. A gradual or step increase has lower early slopes and gives more.
    """
    summed_slopes = F.expr(
        f"sum(running_revenue * ({_COMMON_DENOMINATOR} div month_no))"
    )
    baseline_slopes = F.expr(
        f"sum(revenue) * count(*) * {_COMMON_DENOMINATOR // _MONTHS}"
    )
    return (
        cumulative_revenue(claims)
        .groupBy("provider_id")
        .agg(ratio(baseline_slopes, summed_slopes).alias("growth"))
        .where("growth IS NOT NULL")
    )


def compute_seasonal_deviations(claims: Claims) -> DataFrame:
    """Compute provider ``departure``: the absolute value of its mean seasonal ``deviation``."""
    periods = seasonal_profile(claims)
    return periods.groupBy("provider_id").agg(
        F.expr("abs(avg(deviation)) AS departure")
    )


def rising_revenue(
    claims: Claims, *, sigmas: float = 2.0, weight: float = 1.0
) -> DataFrame:
    """Flag growth ratios more than ``sigmas`` standard deviations above 1, scored by the excess."""
    ratios = materialize(compute_growth_ratios(claims))
    stddev = F.stddev_pop("growth")
    has_variance = stddev > F.abs(F.avg("growth")) * FLOAT_TOLERANCE
    norms = Rollups.of(claims).norms
    growth_stddev = norms.value(
        "growth_spread", ratios.select(F.when(has_variance, stddev))
    )
    z_scores = ratios.withColumn("z", F.try_divide(F.col("growth") - 1, growth_stddev))
    return _build_threshold_hits(
        z_scores, "z", sigmas, MODELS["increasing_revenue"], weight
    )


def seasonality(
    claims: Claims, *, threshold: float = 1.0, weight: float = 1.0
) -> DataFrame:
    """Flag revenue that deviates from population seasonality by more than sampling noise."""
    return _build_threshold_hits(
        compute_seasonal_deviations(claims),
        "departure",
        threshold,
        MODELS["seasonality"],
        weight,
    )


def _build_threshold_hits(
    df: DataFrame, metric: str, threshold: float, model: str, weight: float
) -> DataFrame:
    flagged = df.where(exceeds(metric, F.lit(float(threshold))))
    return to_hits(
        flagged.withColumn("score", F.col(metric) - threshold),
        model,
        weight,
        monetary="0",
    )
