"""Descriptive report queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.reports import activity, distributions, drivers, estimates
from claimsieve.session import unique_temp_path
from claimsieve.sources.store import publish
from claimsieve.sources.tables import read_table


def procedure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count treatments per specialism and procedure family."""
    return activity.procedure_counts(read_table(spark, data_dir, "claims"))


def daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount paid per treatment date."""
    return activity.daily_payments(read_table(spark, data_dir, "claims"))


def weekly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount paid per week ending on Wednesday, and per working day."""
    return activity.weekly_payments(read_table(spark, data_dir, "claims"))


def working_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's working and off days, with the treatment activity on each."""
    return activity.calendar_activity(read_table(spark, data_dir, "claims"))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of cost per member across all providers and specialisms."""
    return distributions.cost_histogram(read_table(spark, data_dir, "claims"))


def histogram_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of practice sizes."""
    return distributions.practice_size_histogram(read_table(spark, data_dir, "claims"))


def histogram_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of cost per member within each specialism."""
    return distributions.cost_histogram(
        read_table(spark, data_dir, "claims"), ["prov_specialism"]
    )


def peer_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper limit on the mean rate per specialism and code, for each outlier rule."""
    return distributions.rate_limits(read_table(spark, data_dir, "claims"))


def approx_member_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish monthly member sketches, and use them to estimate distinct members per provider."""
    sketches = estimates.monthly_member_sketches(read_table(spark, data_dir, "claims"))
    output = output or unique_temp_path(spark, "reach")
    return estimates.estimate_member_reach(
        publish(sketches, f"{output}/member_sketches")
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate paid amount percentiles per specialism and code, as a quick price benchmark."""
    return estimates.estimate_rate_quantiles(read_table(spark, data_dir, "claims"))


def approx_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag providers with a high cost per member, using approximate member counts and limits."""
    return estimates.estimate_cost_outliers(read_table(spark, data_dir, "claims"))


def cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the gap between provider and peer cost per member to volume, mix or price."""
    return drivers.cost_drivers(read_table(spark, data_dir, "claims"))
