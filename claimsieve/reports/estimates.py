"""Fast approximate reports that shuffle mergeable sketches instead of members or lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.features.rollups import complete
from claimsieve.functions.numbers import ratio, total
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import materialize
from claimsieve.schemas import AMOUNT_TYPE

# 2^14 HyperLogLog buckets give a standard error under 1%; low cardinalities are almost exact.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Percentile sketches store doubles, which preserve cent precision for amounts below this.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def monthly_member_sketches(claims: DataFrame) -> DataFrame:
    """Return ``n_lines`` and an HLL ``sketch`` of members per provider and month (``span``)."""
    return (
        complete(claims, "provider_id", "member_id", "treatment_date")
        .groupBy("provider_id", F.trunc("treatment_date", "month").alias("span"))
        .agg(F.expr("count(*) AS n_lines"), _member_sketch().alias("sketch"))
        .withColumn("span", F.date_format("span", "yyyy-MM"))
    )


def estimate_member_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per provider from sketches, by month and overall (span ``all``).

    Sketches from several loads can be passed together; repeated members are counted only once.
    """
    return (
        sketches.withColumn("span", F.expr("explode(array(span, 'all'))"))
        .groupBy("provider_id", "span")
        .agg(
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_members"),
        )
    )


def estimate_cost_outliers(claims: DataFrame, fraction: float = 0.9) -> DataFrame:
    """Estimate each provider's cost per member, ``flagged`` if above its specialism's percentile."""
    costs = materialize(
        complete(claims, "prov_specialism", "provider_id", "member_id", "paid_amt")
        .groupBy("prov_specialism", "provider_id")
        .agg(
            total("paid_amt").alias("total_paid"),
            F.hll_sketch_estimate(_member_sketch()).alias("approx_members"),
        )
        .withColumn("approx_cost", ratio("total_paid", "approx_members"))
    )
    limit = F.percentile_approx("approx_cost", fraction, _PERCENTILE_ACCURACY).alias(
        "approx_limit"
    )
    with_limits = lookup_join(
        costs, costs.groupBy("prov_specialism").agg(limit), "prov_specialism"
    )
    return with_limits.withColumn("flagged", F.expr("approx_cost > approx_limit"))


def estimate_rate_quantiles(
    claims: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 95)
) -> DataFrame:
    """Estimate paid amount percentiles per specialism and code; each is an observed amount."""
    group_keys = ["prov_specialism", "procedure_code"]
    paid_lines = complete(claims, *group_keys, "paid_amt")
    fractions = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(
        F.expr("double(paid_amt)"), fractions, _PERCENTILE_ACCURACY
    )
    quantiles = paid_lines.groupBy(*group_keys).agg(
        F.expr("count(*) AS n_lines"), estimates.alias("estimates")
    )
    # Recover exact amounts where a double loses cents; Parquet pushdown skips files without any.
    large_amounts = (
        paid_lines.where(
            f"paid_amt >= {_MAX_EXACT_DOUBLE_AMOUNT} OR paid_amt <= -{_MAX_EXACT_DOUBLE_AMOUNT}"
        )
        .groupBy(*group_keys, F.expr("double(paid_amt) AS estimate"))
        .agg(F.expr("min(paid_amt) AS exact"))
    )
    amount_sql = f"coalesce(exact, try_cast(estimate AS {AMOUNT_TYPE}))"
    return (
        quantiles.selectExpr(
            *group_keys, "n_lines", "posexplode(estimates) AS (at, estimate)"
        )
        .join(large_amounts, [*group_keys, "estimate"], "left")
        .groupBy(*group_keys, "n_lines")
        .agg(
            *(
                F.expr(f"min(if(at = {index}, {amount_sql}, NULL)) AS p{percent}")
                for index, percent in enumerate(percents)
            )
        )
    )


def _member_sketch() -> Column:
    return F.hll_sketch_agg("member_id", _HLL_LG_CONFIG_K)
