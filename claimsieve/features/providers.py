"""Provider-level metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.features.lines import MAX_PERIODIC_TREATMENTS
from claimsieve.features.rollups import Claims, complete
from claimsieve.functions import codes
from claimsieve.functions.dates import is_off_day
from claimsieve.functions.numbers import ratio, total, total_paid


def member_costs(claims: Claims, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_members``, ``total_paid`` and ``cost_per_member`` per provider and ``by`` key."""
    lines = complete(claims, "provider_id", "member_id", "paid_amt")
    return (
        lines.groupBy(*by, "provider_id")
        .agg(
            F.count_distinct("member_id").alias("n_members"),
            total_paid(lines).alias("total_paid"),
        )
        .withColumn("cost_per_member", ratio("total_paid", "n_members"))
    )


def provider_specialisms(claims: Claims) -> DataFrame:
    """Return ``n_lines`` per provider and declared specialism, with its ``n_specialisms``."""
    return _count_declared_specialisms(claims).withColumn(
        "n_specialisms", F.count("*").over(Window.partitionBy("provider_id"))
    )


def main_specialisms(claims: Claims) -> DataFrame:
    """Return each provider's most frequently declared specialism; ties go to the lowest value."""
    mode_expr = (
        "min(struct(-n_lines, prov_specialism)).prov_specialism AS prov_specialism"
    )
    return (
        _count_declared_specialisms(claims)
        .groupBy("provider_id")
        .agg(F.expr(mode_expr))
    )


def code_day_totals(claims: Claims) -> DataFrame:
    """Count lines and non-null amounts, and sum the amounts, per provider, code and ``off_day``."""
    return (
        complete(claims, "provider_id")
        .groupBy("provider_id", "procedure_code", is_off_day().alias("off_day"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count(paid_amt) AS n_paid"),
            F.expr("sum(paid_amt) AS paid"),
        )
    )


def provider_scorecard(claims: Claims, totals: DataFrame | None = None) -> DataFrame:
    """Compute the raw metrics used by the rule and peer detectors for every provider.

    Scans the claims twice, or once if precomputed ``code_day_totals`` are passed as ``totals``.
    """
    ratios = {
        "off_day_share": ratio(
            _sum("n_paid", "off_day"), _sum("n_paid", "off_day IS NOT NULL")
        ),
        "expensive_share": ratio(
            _sum("paid", "expensive"), _sum("paid", "expensive IS NOT NULL")
        ),
        "free_rate": ratio(_sum("paid", "free"), _sum("n_paid", "free")),
    }
    line_metrics = (
        (code_day_totals(claims) if totals is None else totals)
        .withColumns(
            {
                "expensive": codes.is_expensive(),
                "free": codes.in_families(codes.FREE_RATE_FAMILIES),
            }
        )
        .groupBy("provider_id")
        .agg(
            F.expr("sum(n) AS n_lines"), *(ratios[name].alias(name) for name in ratios)
        )
    )
    return line_metrics.join(
        _aggregate_member_metrics(claims), "provider_id", "left"
    ).selectExpr(
        "provider_id",
        "n_lines",
        "cost_per_member",
        *ratios,
        "coalesce(pair_visits, 0) AS pair_visits",
        "coalesce(periodic_excess, 0) AS periodic_excess",
    )


def _aggregate_member_metrics(claims: Claims) -> DataFrame:
    """Aggregate by visit, member, then provider. Only lines used by a rule are grouped by date."""
    is_first, is_second = (
        F.col("procedure_code") == code for code in codes.FORBIDDEN_PAIR
    )
    is_periodic = codes.in_families([codes.PERIODIC_FAMILY])
    day = F.when(is_first | is_second | is_periodic, F.col("treatment_date")).alias(
        "day"
    )
    return (
        complete(claims, "provider_id", "member_id")
        .groupBy("provider_id", "member_id", day)
        .agg(
            F.expr("sum(paid_amt) AS paid"),
            (F.bool_or(is_first) & F.bool_or(is_second)).alias("has_pair"),
            F.bool_or(is_periodic).alias("is_periodic"),
        )
        .groupBy("provider_id", "member_id")
        .agg(
            F.expr("sum(paid) AS paid"),
            F.expr("count(if(has_pair, day, NULL)) AS n_pairs"),
            F.expr("count(if(is_periodic, day, NULL)) AS n_periodic"),
        )
        .groupBy("provider_id")
        .agg(
            ratio(total("paid"), F.count("paid")).alias("cost_per_member"),
            F.expr("sum(n_pairs) AS pair_visits"),
            F.expr(
                f"sum(greatest(n_periodic - {MAX_PERIODIC_TREATMENTS}, 0)) AS periodic_excess"
            ),
        )
    )


def _sum(column: str, condition: str) -> Column:
    return F.expr(f"sum(if({condition}, {column}, 0))")


def _count_declared_specialisms(claims: Claims) -> DataFrame:
    keys = ["provider_id", "prov_specialism"]
    return complete(claims, *keys).groupBy(*keys).agg(F.expr("count(*) AS n_lines"))
