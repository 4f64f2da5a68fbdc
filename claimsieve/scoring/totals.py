"""Aggregate detector hits into a total risk score per provider, and rank providers by it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.numbers import finite
from claimsieve.operators.norms import DEFAULT_NORMS, Norms
from claimsieve.operators.ordering import rank_rows
from claimsieve.operators.staging import materialize, stage

# Maximum points for the severity, monetary and flag count components, in that order.
STANDARD_BLEND = (40, 40, 20)

# Scores that are equal when rounded to this many decimals are treated as tied.
RANK_DECIMALS = 8

TOTALS_SCHEMA = {
    "provider_id": "bigint",
    "weighted_score": "double",
    "monetary": "double",
    "n_flags": "bigint",
    "total_score": "double",
}

_SCORE_COMPONENTS = ("weighted_score", "monetary", "n_flags")


def clean_hits(hits: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null so that they cannot distort a maximum."""
    return hits.withColumns(
        {name: finite(name) for name in ("score", "monetary", "weight")}
    )


def hit_sums(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the additive aggregates for each provider's score, from batch or streaming hits."""
    return (
        clean_hits(hits)
        .groupBy(*by, "provider_id")
        .agg(
            F.expr("coalesce(sum(score * weight), 0) AS score_sum"),
            F.expr("coalesce(sum(nvl2(score, weight, NULL)), 0) AS weight_sum"),
            F.expr("coalesce(sum(monetary), 0) AS monetary"),
            F.expr("count(*) AS n_flags"),
        )
    )


def blend_sums(
    sums: DataFrame,
    by: Sequence[str] = (),
    blend: Sequence[float] = STANDARD_BLEND,
    norms: Norms = DEFAULT_NORMS,
) -> DataFrame:
    """Compute total scores from ``hit_sums``, normalizing by the maxima of each ``by`` group."""
    total_score_sql = f"{' + '.join(_component_points_sql(blend))} AS total_score"
    providers = stage(
        sums.withColumn("weighted_score", F.try_divide("score_sum", "weight_sum"))
    )
    maxima_sql = ", ".join(f"max({name}) AS {name}" for name in _SCORE_COMPONENTS)
    maxima = providers.frame.groupBy(*by).agg(
        F.expr(f"struct({maxima_sql}) AS highest")
    )
    return norms.attach("maxima", providers, lambda: maxima, by).selectExpr(
        *by, "provider_id", *_SCORE_COMPONENTS, total_score_sql
    )


def total_score(
    hits: DataFrame,
    by: Sequence[str] = (),
    blend: Sequence[float] = STANDARD_BLEND,
    norms: Norms = DEFAULT_NORMS,
) -> DataFrame:
    """Return one row per flagged provider, with a ``total_score`` from 0 to 100.

    The score combines ``weighted_score`` (the weighted mean severity), the unweighted ``monetary``
    sum and ``n_flags`` (the hit count), each normalized by its maximum across providers. An
    undefined component contributes 0. A hit with weight 0 still counts towards ``monetary`` and
    ``n_flags``.
    """
    return blend_sums(hit_sums(hits, by), by, blend, norms)


def score_breakdown(
    hits: DataFrame, blend: Sequence[float] = STANDARD_BLEND
) -> DataFrame:
    """Return ``n_hits`` and the ``points`` contributed to ``total_score`` per provider and model.

    Points are split into ``severity_points``, ``money_points`` and ``flag_points``. ``reason_rank``
    is 1 for the model that contributes most; ties are broken by model name.
    """
    provider_window = Window.partitionBy("provider_id")
    severity = F.try_divide("score_sum", F.sum("weight_sum").over(provider_window))
    provider_totals = F.struct(
        *(F.sum(name).over(provider_window).alias(name) for name in _SCORE_COMPONENTS)
    )
    model_sums = hit_sums(hits, ["model"]).withColumn("weighted_score", severity)
    model_sums = materialize(model_sums.withColumn("whole", provider_totals))
    maxima = model_sums.select(
        F.struct(*(F.max(f"whole.{name}").alias(name) for name in _SCORE_COMPONENTS))
    )
    point_cols = "severity_points", "money_points", "flag_points"
    rank_window = provider_window.orderBy(
        F.round("points", RANK_DECIMALS).desc(), "model"
    )
    return (
        model_sums.withColumn("highest", maxima.scalar())
        .selectExpr(
            "provider_id",
            "model",
            "n_flags AS n_hits",
            *(
                f"{expr} AS {name}"
                for expr, name in zip(_component_points_sql(blend), point_cols)
            ),
        )
        .withColumn("points", F.expr(" + ".join(point_cols)))
        .withColumn("reason_rank", F.row_number().over(rank_window))
    )


def risk_ranking(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``risk_rank``, where 1 is the highest score; ties go to the lower provider id."""
    return rank_rows(totals, _ranking_order(), by, "risk_rank")


def top_suspects(totals: DataFrame, k: int | None = 5) -> DataFrame:
    """Return the top ``k`` providers by risk without a full sort, or all if ``k`` is None."""
    top_k = totals if k is None else stage(totals.orderBy(*_ranking_order()).limit(k))
    ranked = rank_rows(top_k, _ranking_order(), name="risk_rank")
    return ranked.select(
        "risk_rank", "provider_id", "total_score", "monetary", "n_flags"
    )


def rank_movements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each provider's score and rank in two rankings, with nulls where it is absent.

    ``movement`` is one of new, dropped, up (towards rank 1), down or same.
    """
    before_ranks, after_ranks = (
        ranking.selectExpr(
            "provider_id",
            f"total_score AS score_{suffix}",
            f"risk_rank AS rank_{suffix}",
        )
        for ranking, suffix in ((before, "before"), (after, "after"))
    )
    movement_sql = """CASE WHEN rank_before IS NULL THEN 'new' WHEN rank_after IS NULL THEN 'dropped'
        WHEN rank_after < rank_before THEN 'up' WHEN rank_after > rank_before THEN 'down'
        ELSE 'same' END"""
    return before_ranks.join(after_ranks, "provider_id", "full").withColumn(
        "movement", F.expr(movement_sql)
    )


def _component_points_sql(blend: Sequence[float]) -> list[str]:
    return [
        f"coalesce({float(points)}D * try_divide({name}, highest.{name}), 0)"
        for name, points in zip(_SCORE_COMPONENTS, blend, strict=True)
    ]


def _ranking_order() -> list[Column]:
    # Round so that floating-point summation order cannot break ties between equal scores.
    return [F.round("total_score", RANK_DECIMALS).desc(), F.col("provider_id")]
