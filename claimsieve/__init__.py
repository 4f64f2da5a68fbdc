"""Rank healthcare providers by fraud risk from paid claim lines using Apache Spark."""

from claimsieve.detectors.run import run_detectors
from claimsieve.detectors.settings import STANDARD_SETTINGS, validate_settings
from claimsieve.features.rollups import Rollups
from claimsieve.plans.hybrid import run_hybrid
from claimsieve.scoring.totals import risk_ranking, top_suspects, total_score
from claimsieve.sources.store import read_published

__all__ = [
    "STANDARD_SETTINGS",
    "Rollups",
    "read_published",
    "risk_ranking",
    "run_detectors",
    "run_hybrid",
    "top_suspects",
    "total_score",
    "validate_settings",
]
