"""Queries that build feature tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.features import lines, mix, providers, timeline
from claimsieve.sources.tables import read_table


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every claim line with family, tier, month, period and off-day columns."""
    return lines.claim_features(read_table(spark, data_dir, "claims"))


def member_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's member count and mean cost per member."""
    return providers.member_costs(read_table(spark, data_dir, "claims"))


def provider_specialisms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's declared specialisms and how many it declares."""
    return providers.provider_specialisms(read_table(spark, data_dir, "claims"))


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule and peer detector metrics for every provider, flagged or not."""
    return providers.provider_scorecard(read_table(spark, data_dir, "claims"))


def revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's share of revenue per procedure code."""
    return mix.revenue_mix(read_table(spark, data_dir, "claims"))


def revenue_mix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue mix pivoted to one column per standard code."""
    return mix.revenue_mix_wide(read_table(spark, data_dir, "claims"))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's monthly revenue, running total and slope."""
    return timeline.cumulative_revenue(read_table(spark, data_dir, "claims"))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's revenue share per two-month period, compared with the population."""
    return timeline.seasonal_profile(read_table(spark, data_dir, "claims"))


def revenue_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's revenue change point month and linear trend."""
    return timeline.revenue_change_points(read_table(spark, data_dir, "claims"))
