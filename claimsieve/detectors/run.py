"""Run multiple detectors on the same claims."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame

from claimsieve.detectors.hits import validate_hit_schema
from claimsieve.detectors.settings import (
    DETECTORS,
    STANDARD_SETTINGS,
    CustomDetectors,
    Settings,
    validate_settings,
)
from claimsieve.features.rollups import Claims, Rollups
from claimsieve.functions.dates import HOLIDAYS, has_holiday_in
from claimsieve.operators.staging import materialize
from claimsieve.schemas import HITS_SCHEMA
from claimsieve.session import run_concurrently

log = logging.getLogger(__name__)


def run_detector(claims: Claims, name: str, options: Mapping[str, Any]) -> DataFrame:
    """Run one built-in detector and return its hits without detector-specific columns."""
    return DETECTORS[name].find(claims, **options).select(*HITS_SCHEMA)


def run_detectors(
    claims: Claims,
    settings: Settings = STANDARD_SETTINGS,
    custom: CustomDetectors | None = None,
    year: int | None = None,
) -> DataFrame:
    """Run all detectors in ``settings`` and union their hits, optionally for one treatment ``year``.

    ``custom`` maps names to user-defined detectors, which the settings can reference like built-in
    ones. Each is called as ``find(claims, weight=..., **options)`` and must return the hit columns.
    The settings and custom result schemas are validated before any built-in detector runs.
    """
    validate_settings(settings, custom)
    rollups = claims if isinstance(claims, Rollups) else Rollups(claims)
    if year is not None:
        rollups = rollups.of_year(year)
        holidays = (
            settings["weekends"].get("holidays", HOLIDAYS)
            if "weekends" in settings
            else ()
        )
        if holidays and not has_holiday_in(year, holidays):
            log.warning(
                "None of the holidays lies in %d, so only weekends count as off days",
                year,
            )
    lines = rollups.lines
    custom_hits = [
        validate_hit_schema(custom[name](lines, **settings[name]), name)
        for name in settings
        if name not in DETECTORS
    ]

    def materialize_hits(name: str) -> DataFrame:
        return materialize(run_detector(rollups, name, settings[name]))

    builtin_hits = run_concurrently(
        lines.sparkSession,
        [partial(materialize_hits, name) for name in settings if name in DETECTORS],
    )
    return reduce(DataFrame.unionByName, builtin_hits + custom_hits)
