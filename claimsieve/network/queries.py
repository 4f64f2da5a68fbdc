"""Provider network queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.network import links, rings
from claimsieve.sources.tables import read_table, read_tables


def shared_member_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of providers that share a substantial fraction of their members."""
    return links.shared_member_links(read_table(spark, data_dir, "claims"))


def provider_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rings of providers connected through shared members, to be investigated together."""
    return rings.provider_rings(read_table(spark, data_dir, "claims"))


def offender_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers' network distance to the nearest known offender, to find new suspects."""
    return rings.offender_distance(
        *read_tables(spark, data_dir, "claims", "investigations")
    )
