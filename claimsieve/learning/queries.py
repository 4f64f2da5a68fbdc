"""Entry points that run the ML models on a data directory.

Jobs that write results take an ``output`` directory, defaulting to a unique shared temp path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.learning import forecast, fraud, segments, specialisms
from claimsieve.session import unique_temp_path
from claimsieve.sources.store import publish
from claimsieve.sources.tables import read_table, read_tables


def peer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster all providers into three peer segments by revenue mix."""
    claims = read_table(spark, data_dir, "claims")
    return segments.build_peer_segments(
        claims, output or unique_temp_path(spark, "segments")
    )


def specialism_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict provider specialisms from claims, and publish the predictions and agreement rates."""
    output = output or unique_temp_path(spark, "specialisms")
    predictions = specialisms.predict_specialisms(read_table(spark, data_dir, "claims"))
    predictions = publish(predictions, f"{output}/specialisms")
    publish(specialisms.agreement(predictions), f"{output}/agreement")
    return predictions


def fraud_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each provider's fraud probability, training on other providers' investigations."""
    claims, investigations = read_tables(spark, data_dir, "claims", "investigations")
    return fraud.train_fraud_classifier(
        claims, investigations, output or unique_temp_path(spark, "fraud")
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each provider's last-quarter revenue from earlier quarters, alongside actuals."""
    return forecast.forecast_revenue(read_table(spark, data_dir, "claims"))
