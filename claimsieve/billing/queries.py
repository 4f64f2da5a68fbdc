"""Queries that check a data directory's claims against the tariff, billing cycles and code rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.billing import bundles, cycles, tariff, violations
from claimsieve.sources.tables import read_table, read_tables


def tariff_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the list price to each claim line, distinguishing free-rate codes from unlisted ones."""
    return tariff.tariff_lookup(*read_tables(spark, data_dir, "claims", "tariff"))


def next_batch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the provider's first billing batch date after the treatment to each claim line."""
    return cycles.add_next_batch_date(
        *read_tables(spark, data_dir, "claims", "billing_batches")
    )


def billing_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a due date to each claim line, based on the provider's billing cycle."""
    tables = read_tables(spark, data_dir, "claims", "billing_cycles", "billing_batches")
    return cycles.add_billing_due_date(*tables)


def off_cycle_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lines and amounts billed outside each provider's agreed billing cycle."""
    tables = read_tables(spark, data_dir, "claims", "billing_cycles", "billing_batches")
    return cycles.off_cycle_billing(*tables)


def code_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers who violate rules on procedures billed together or too close in time."""
    return violations.find_code_rule_violations(
        *read_tables(spark, data_dir, "claims", "code_rules")
    )


def repeated_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers paid more than once for the same procedure and amount within a visit."""
    return violations.repeated_billing(read_table(spark, data_dir, "claims"))


def procedure_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procedures frequently billed in the same visit, with their confidence and lift."""
    return bundles.find_procedure_bundles(read_table(spark, data_dir, "claims"))
