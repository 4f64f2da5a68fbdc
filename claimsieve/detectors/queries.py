"""Queries that run individual detectors on a data directory with standard options and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.detectors import outliers, replay, rules, trends
from claimsieve.detectors.settings import STANDARD_SETTINGS, validate_saved_settings
from claimsieve.functions.dates import CLAIMS_YEAR, quarter_ends
from claimsieve.sources.tables import read_table


def cost_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag providers whose cost per member is above the 90th percentile of their specialism."""
    claims = read_table(spark, data_dir, "claims")
    return _rename_peer_group_to_specialism(
        outliers.cost_per_member(claims, **STANDARD_SETTINGS["costs"])
    )


def cost_per_member_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost outliers overall and per specialism, for each outlier rule."""
    return outliers.find_cost_outliers(read_table(spark, data_dir, "claims"))


def cost_per_member_learned_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost outliers in peer groups learned from billing patterns, for each outlier rule."""
    flagged = outliers.find_cost_outliers(
        read_table(spark, data_dir, "claims"), ["learned"]
    )
    return flagged.select(
        "outlier_rule", "provider_id", "peer_group", "score", "monetary"
    )


def cost_flags_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the cost detector at each quarter end to show when providers are first flagged."""
    return replay.replay_cost_flags(
        read_table(spark, data_dir, "claims"), quarter_ends(CLAIMS_YEAR)
    )


def fraction_expensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag providers whose expensive-tier revenue share is unusually high for their specialism."""
    claims = read_table(spark, data_dir, "claims")
    return _rename_peer_group_to_specialism(
        outliers.fraction_expensive(claims, **STANDARD_SETTINGS["fraction_expensive"])
    )


def fraction_expensive_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upcoding outliers for each combination of grouping, mode and outlier rule."""
    return outliers.find_upcoding_outliers(read_table(spark, data_dir, "claims"))


def freely_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag providers whose mean rate for a free-rate family is an outlier in their specialism."""
    claims = read_table(spark, data_dir, "claims")
    return _rename_peer_group_to_specialism(
        outliers.freely_billed(claims, **STANDARD_SETTINGS["freely_billed"])
    )


def freely_billed_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find free-rate outliers for each combination of grouping, mode and outlier rule."""
    return outliers.find_free_rate_outliers(read_table(spark, data_dir, "claims"))


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose total paid amount is unusually high within a specialism."""
    return outliers.find_member_outliers(read_table(spark, data_dir, "claims"))


def billing_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag providers whose revenue mix falls outside every dense cluster."""
    claims = read_table(spark, data_dir, "claims")
    return outliers.billing_pattern(claims, **STANDARD_SETTINGS["billing"])


def weekends_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag providers with an unusually high share of weekend and holiday treatments."""
    claims = read_table(spark, data_dir, "claims")
    return rules.weekends_holidays(claims, **STANDARD_SETTINGS["weekends"])


def weekends_holidays_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every provider with at least one weekend or holiday treatment."""
    return rules.weekends_holidays(read_table(spark, data_dir, "claims"), mode="all")


def combination_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag providers who bill the forbidden code pair in a single visit."""
    claims = read_table(spark, data_dir, "claims")
    return rules.combination_codes(claims, **STANDARD_SETTINGS["combination"])


def periodic_often(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag providers who exceed the per-member frequency limit for a periodic treatment."""
    claims = read_table(spark, data_dir, "claims")
    return rules.periodic_often(claims, **STANDARD_SETTINGS["periodic_often"])


def rule_evidence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim lines supporting the hits of the three business rule detectors."""
    return rules.get_rule_evidence(read_table(spark, data_dir, "claims"))


def rising_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag providers whose revenue rises during the year, gradually or as a step change."""
    claims = read_table(spark, data_dir, "claims")
    return trends.rising_revenue(claims, **STANDARD_SETTINGS["increasing_revenue"])


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag providers whose revenue deviates from the population's seasonal pattern."""
    claims = read_table(spark, data_dir, "claims")
    return trends.seasonality(claims, **STANDARD_SETTINGS["seasonality"])


def settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved detector setting and report which profiles are runnable."""
    results = validate_saved_settings(read_table(spark, data_dir, "detector_settings"))
    return results.select("profile_name", "detector", "verdict", "runnable")


def _rename_peer_group_to_specialism(hits: DataFrame) -> DataFrame:
    return hits.withColumnRenamed("peer_group", "prov_specialism")
