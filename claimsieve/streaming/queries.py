"""Streaming jobs that process all available input in a data directory and return their table.

When rerun with the same ``output`` directory, a job reads only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.detectors.run import run_detectors
from claimsieve.detectors.settings import get_standard_settings
from claimsieve.features.rollups import MonthlyRollup
from claimsieve.operators.staging import materialize
from claimsieve.session import unique_temp_path
from claimsieve.sources.tables import read_tables, stream_table
from claimsieve.streaming import alerts, loading, totals


def stream_claim_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest delivered CSV lines exactly once and return the per-file totals."""
    loader = loading.DeliveryLoader(spark, output or unique_temp_path(spark, "loaded"))
    return loading.compute_file_totals(
        loader.follow(stream_table(spark, data_dir, "claim_files")).finish()
    )


def stream_weekly_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update weekly payments per specialism from incoming claims."""
    claims = stream_table(spark, data_dir, "claims")
    return totals.track_weekly_payments(
        claims, output or unique_temp_path(spark, "weeks")
    ).finish()


def stream_provider_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the monthly provider totals used by the time-pattern detectors."""
    claims = stream_table(spark, data_dir, "claims")
    return totals.track_provider_months(
        claims, output or unique_temp_path(spark, "months")
    ).finish()


def stream_time_pattern_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the monthly provider totals and run the three time-pattern detectors on them."""
    rollup = MonthlyRollup(materialize(stream_provider_months(spark, data_dir, output)))
    return run_detectors(
        rollup, get_standard_settings("weekends", "increasing_revenue", "seasonality")
    )


def stream_total_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each provider's total risk score from other scenarios' hits."""
    hits = stream_table(spark, data_dir, "scenario_hits")
    return totals.track_total_scores(
        hits, output or unique_temp_path(spark, "scores")
    ).finish()


def stream_combination_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert as soon as a visit has been billed with both codes of the forbidden pair."""
    claims = stream_table(spark, data_dir, "claims")
    return alerts.monitor_forbidden_pairs(
        claims, output or unique_temp_path(spark, "pairs")
    ).finish()


def stream_periodic_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag members who exceed the periodic treatment limit at a single provider."""
    claims = stream_table(spark, data_dir, "claims")
    output = output or unique_temp_path(spark, "periodic")
    return alerts.monitor_periodic_treatments(claims, output).finish()


def stream_rate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check incoming free-rate lines against thresholds precomputed from the paid claims."""
    output = output or unique_temp_path(spark, "rates")
    alerts.initialize_rate_thresholds(
        *read_tables(spark, data_dir, "claims", "tariff"), output
    )
    return alerts.monitor_free_rates(
        stream_table(spark, data_dir, "claims"), output
    ).finish()
