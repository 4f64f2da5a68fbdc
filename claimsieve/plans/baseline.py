"""Fit a baseline once and score against it, so that scores are comparable across runs.

A regular run derives every threshold and maximum from the providers being scored, so one new claim
can change all scores. With a baseline, a provider's total depends only on its own claim lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimsieve.detectors.run import run_detectors
from claimsieve.detectors.settings import (
    STANDARD_SETTINGS,
    Settings,
    read_settings,
    validate_settings,
)
from claimsieve.features.rollups import Claims, Rollups
from claimsieve.operators.norms import StoredNorms
from claimsieve.operators.staging import stage
from claimsieve.scoring.totals import risk_ranking, total_score
from claimsieve.sources import store


def learn_baseline(
    claims: Claims, path: str, settings: Settings = STANDARD_SETTINGS
) -> None:
    """Compute all cross-provider statistics for ``settings`` and publish both as a baseline."""
    validate_settings(settings)
    if settings.get("costs", {}).get("grouping") == "learned":
        raise ValueError(
            "A baseline needs declared peer groups; learned ones change with each run"
        )
    rollups = _shared(claims)
    spark = rollups.lines.sparkSession
    with store.new_version(spark, path) as version_path:
        norms = StoredNorms(spark, version_path, learning=True)
        total_score(run_detectors(rollups.with_norms(norms), settings), norms=norms)
        store.write_json(spark, settings, f"{version_path}/settings.json")


def score_against_baseline(path: str, claims: Claims, output: str) -> DataFrame:
    """Publish ``hits`` and ``ranking`` using the baseline at ``path``, and return the ranking.

    Nothing is refitted, so a total can exceed 100. Peer groups with no baseline threshold produce
    no hits. If the baseline has no flagged providers to normalize by, the hit's score is null, and
    a score component with no stored maximum contributes nothing to the total.
    """
    rollups = _shared(claims)
    spark = rollups.lines.sparkSession
    version_path = store.get_latest_version_path(spark, path)
    if version_path is None:
        raise FileNotFoundError(f"No baseline has been published under {path}")
    norms = StoredNorms(spark, version_path)
    settings = read_settings(spark, f"{version_path}/settings.json")
    hits = store.publish(
        run_detectors(rollups.with_norms(norms), settings), f"{output}/hits"
    )
    return store.publish(
        risk_ranking(stage(total_score(hits, norms=norms))), f"{output}/ranking"
    )


def _shared(claims: Claims) -> Rollups:
    return claims if isinstance(claims, Rollups) else Rollups(claims)
