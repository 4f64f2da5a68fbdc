"""Ingestion, validation and cleaning jobs that run against a data directory.

Jobs that write take an ``output`` directory, which defaults to a new path in the shared directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimsieve.session import run_concurrently, unique_temp_path
from claimsieve.sources import deliveries, imputation, netting, quality
from claimsieve.sources.store import publish
from claimsieve.sources.tables import read_table, read_tables


def read_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw CSV lines into a typed claims table, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "claim_files")
    return deliveries.load_delivery(
        lines, output or unique_temp_path(spark, "delivery")
    )


def claims_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, redelivered and rejected (by reason) lines in each delivered file."""
    return deliveries.audit_delivery(read_table(spark, data_dir, "claim_files"))


def claims_quality_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the lines that fail each data quality check, and quarantine them."""
    claims = read_table(spark, data_dir, "claims")
    tariff = read_table(spark, data_dir, "tariff")
    return quality.check_quality(
        claims, tariff, output or unique_temp_path(spark, "quality")
    )


def claims_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing amounts and specialisms, and publish the result as a claims table."""
    imputed = imputation.impute_claims(
        *read_tables(spark, data_dir, "claims", "tariff")
    )
    return publish(imputed, f"{output or unique_temp_path(spark, 'imputed')}/claims")


def claims_reversal_netting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match reversals to their original payments, and publish the claims with both removed."""
    claims = read_table(spark, data_dir, "claims")
    return netting.net_reversals(claims, output or unique_temp_path(spark, "netted"))
