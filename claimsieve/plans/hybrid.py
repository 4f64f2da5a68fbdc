"""The main job: run the detectors and rank the flagged providers by total risk."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from claimsieve.detectors.run import run_detectors
from claimsieve.detectors.settings import (
    STANDARD_SETTINGS,
    CustomDetectors,
    Settings,
    validate_settings,
)
from claimsieve.scoring.cutoffs import apply_cutoffs
from claimsieve.scoring.totals import risk_ranking, total_score
from claimsieve.sources.deliveries import load_delivery
from claimsieve.sources.exports import read_claims
from claimsieve.sources.store import publish

log = logging.getLogger(__name__)

_LOG_TOP_N = 5


def run_hybrid(
    spark: SparkSession,
    claims_path: str,
    settings: Settings,
    output: str,
    *,
    format: str = "parquet",
    year: int | None = None,
    custom: CustomDetectors | None = None,
    cutoffs: DataFrame | None = None,
) -> DataFrame:
    """Run ``rank_providers`` on a claims export, validating the settings before reading it."""
    validate_settings(settings, custom)
    claims = read_claims(spark, claims_path, format)
    return rank_providers(
        claims, settings, output, year=year, custom=custom, cutoffs=cutoffs
    )


def rank_delivery(
    csv_lines: DataFrame, year: int, output: str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Ingest raw CSV lines and publish the ranking for ``year`` under ``<output>/<year>``."""
    validate_settings(settings)
    claims = load_delivery(csv_lines, f"{output}/delivery")
    return rank_providers(claims, settings, f"{output}/{year}", year=year)


def rank_providers(
    claims: DataFrame,
    settings: Settings,
    output: str,
    *,
    year: int | None = None,
    custom: CustomDetectors | None = None,
    cutoffs: DataFrame | None = None,
) -> DataFrame:
    """Publish ``hits`` and ``ranking`` under ``output``, log the top five and return the ranking.

    ``cutoffs`` are the thresholds published by ``tune_cutoffs``; hits below them are filtered out.
    """
    hits = run_detectors(claims, settings, custom, year)
    hits = publish(
        hits if cutoffs is None else apply_cutoffs(hits, cutoffs), f"{output}/hits"
    )
    ranking = publish(risk_ranking(total_score(hits)), f"{output}/ranking")
    for row in ranking.orderBy("risk_rank").take(_LOG_TOP_N):
        log.info(
            "Suspect %d: provider %d, total score %.2f, money at risk %.2f",
            row.risk_rank,
            row.provider_id,
            row.total_score,
            row.monetary,
        )
    return ranking
