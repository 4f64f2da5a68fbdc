"""Distributions of practice sizes, costs and rates across providers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.features.providers import member_costs
from claimsieve.features.rollups import complete
from claimsieve.functions.numbers import ratio, total
from claimsieve.operators.histogram import histogram
from claimsieve.operators.outliers import peer_limits
from claimsieve.operators.staging import stage

BINS = 50


def practice_size_histogram(claims: DataFrame, bins: int = BINS) -> DataFrame:
    """Return a histogram of providers by distinct member count."""
    sizes = (
        complete(claims, "provider_id", "member_id")
        .groupBy("provider_id")
        .agg(F.count_distinct("member_id").alias("n_members"))
    )
    return histogram(sizes, "n_members", bins).withColumnRenamed(
        "n_rows", "n_providers"
    )


def cost_histogram(
    claims: DataFrame, by: Sequence[str] = (), bins: int = BINS
) -> DataFrame:
    """Return a histogram of providers by cost per member, within each ``by`` group."""
    costs = member_costs(complete(claims, "provider_id", *by), by)
    bin_counts = histogram(costs, "total_paid", bins, by, per="n_members")
    return bin_counts.withColumnRenamed("n_rows", "n_providers")


def rate_limits(claims: DataFrame) -> DataFrame:
    """Return the upper limit on a provider's mean rate, per specialism, code and outlier rule."""
    group_keys = ["prov_specialism", "procedure_code"]
    rates = (
        complete(claims, *group_keys, "provider_id", "paid_amt")
        .groupBy(*group_keys, "provider_id")
        .agg(ratio(total("paid_amt"), F.count("*")).alias("rate"))
    )
    return peer_limits(stage(rates.drop("provider_id")), "rate", group_keys).selectExpr(
        *group_keys,
        "outlier_rule",
        "n_values AS n_providers",
        "min_value",
        "median_value",
        "max_value",
        "upper_limit",
    )
