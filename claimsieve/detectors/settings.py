"""Detector registry, required options and settings validation.

Settings map a detector's name to its keyword options. The weight and the options listed in
``DETECTORS`` have no defaults in settings, because they determine which providers are flagged.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsieve.detectors import outliers, rules, trends
from claimsieve.functions.numbers import finite
from claimsieve.operators.outliers import RULES
from claimsieve.options import (
    require_choice,
    require_dates,
    require_number,
    require_texts,
)
from claimsieve.patterns.peers import DECLARED_GROUPINGS, GROUPINGS
from claimsieve.sources import store

Settings = Mapping[str, Mapping[str, Any]]
CustomDetectors = Mapping[str, Callable[..., DataFrame]]


@dataclass(frozen=True)
class Detector:
    """A detector function and its required options: enumerated ``choices``, integer ``counts``."""

    find: Callable[..., DataFrame]
    choices: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    counts: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [*self.choices, *self.counts]


_PEER_TEST = {"grouping": DECLARED_GROUPINGS, "rule": outliers.SHARE_AND_RATE_RULES}

DETECTORS = {
    "costs": Detector(outliers.cost_per_member, {"grouping": GROUPINGS, "rule": RULES}),
    "billing": Detector(outliers.billing_pattern),
    "weekends": Detector(rules.weekends_holidays, {"mode": rules.OFF_DAY_MODES}),
    "increasing_revenue": Detector(trends.rising_revenue),
    "seasonality": Detector(trends.seasonality),
    "combination": Detector(rules.combination_codes),
    "fraction_expensive": Detector(
        outliers.fraction_expensive, {**_PEER_TEST, "mode": outliers.UPCODING_MODES}
    ),
    "freely_billed": Detector(
        outliers.freely_billed, {**_PEER_TEST, "mode": outliers.FREE_RATE_MODES}
    ),
    "periodic_often": Detector(rules.periodic_often, counts=("max_number",)),
}

# Detector options and weights for a standard run.
STANDARD_SETTINGS: Settings = {
    "costs": {"weight": 1, "grouping": "specialism", "rule": "p90"},
    "billing": {"weight": 0.5},
    "weekends": {"weight": 1, "mode": "too_many"},
    "increasing_revenue": {"weight": 2},
    "seasonality": {"weight": 1},
    "combination": {"weight": 1},
    "fraction_expensive": {
        "weight": 1,
        "grouping": "specialism",
        "mode": "price",
        "rule": "p90",
    },
    "freely_billed": {
        "weight": 1,
        "grouping": "specialism",
        "mode": "per_family",
        "rule": "iqr",
    },
    "periodic_often": {"weight": 1, "max_number": 2},
}

# Validators for the non-enumerated options of built-in detectors.
_OPTION_VALIDATORS = {
    "weight": require_number,
    "max_number": partial(require_number, whole=True),
    "sigmas": require_number,
    "threshold": require_number,
    "unit_loss": require_number,
    "eps": partial(require_number, positive=True),
    "k": partial(require_number, whole=True, positive=True),
    "min_samples": partial(require_number, whole=True, positive=True),
    "codes": partial(require_texts, count=2),
    "families": require_texts,
    "family": lambda name, value: require_texts(name, [value], count=1),
    "holidays": require_dates,
}

# Maps each option to its column in the saved profiles table.
SAVED_OPTION_COLUMNS = {
    "weight": "weight",
    "grouping": "peer_grouping",
    "rule": "outlier_rule",
    "mode": "detector_mode",
    "max_number": "max_number",
}


def get_standard_settings(*detectors: str) -> Settings:
    """Return the standard settings for the given detectors only."""
    return {name: STANDARD_SETTINGS[name] for name in detectors}


def validate_settings(
    settings: Settings, custom: CustomDetectors | None = None
) -> None:
    """Raise ``ValueError`` for an unknown detector, or an unknown, missing or invalid option."""
    conflicts = sorted(DETECTORS.keys() & (custom or {}).keys())
    if conflicts:
        raise ValueError(f"The names {conflicts} belong to built-in detectors")
    registry = DETECTORS | {
        name: Detector(func) for name, func in (custom or {}).items()
    }
    if not isinstance(settings, Mapping) or not settings:
        raise ValueError("The settings name no detector")
    for name, options in settings.items():
        require_choice("detector", name, tuple(registry))
        try:
            _validate_options(registry[name], options)
        except (TypeError, ValueError) as exc:
            raise ValueError(f"Bad settings for detector {name!r}: {exc}") from None


def write_settings(spark: SparkSession, settings: Settings, path: str) -> str:
    """Publish settings as a new version under ``path`` and return the JSON file's path."""
    validate_settings(settings)
    with store.new_version(spark, path) as version_dir:
        store.write_json(spark, settings, f"{version_dir}/settings.json")
    return f"{version_dir}/settings.json"


def read_settings(spark: SparkSession, path: str) -> Settings:
    """Read settings from a JSON file, or from the latest version published under ``path``."""
    version_dir = store.get_latest_version_path(spark, path)
    settings = store.read_json(
        spark, f"{version_dir}/settings.json" if version_dir else path
    )
    validate_settings(settings)
    return settings


def validate_saved_settings(settings_df: DataFrame) -> DataFrame:
    """Add a validation ``verdict`` per saved setting and a ``runnable`` flag per profile."""
    verdict = F.when(~F.col("detector").isin(*DETECTORS), "unknown_detector")
    verdict = verdict.when(_fails_any_check([finite("weight") >= 0]), "bad_weight")
    for name, detector in DETECTORS.items():
        checks = [
            F.col(SAVED_OPTION_COLUMNS[option]).isin(*allowed)
            for option, allowed in detector.choices.items()
        ]
        checks += [
            F.col(SAVED_OPTION_COLUMNS[option]) >= 0 for option in detector.counts
        ]
        if checks:
            verdict = verdict.when(
                (F.col("detector") == name) & _fails_any_check(checks), "bad_option"
            )
    all_ok = F.expr("every(verdict = 'ok')").over(Window.partitionBy("profile_name"))
    return settings_df.withColumn("verdict", verdict.otherwise("ok")).withColumn(
        "runnable", all_ok
    )


def _validate_options(detector: Detector, options: Mapping[str, Any]) -> None:
    missing = [
        option for option in ("weight", *detector.required) if option not in options
    ]
    if missing:
        raise ValueError(f"missing {', '.join(missing)}")
    inspect.signature(detector.find).bind("claims", **options)
    for option, value in options.items():
        if option in detector.choices:
            require_choice(option, value, detector.choices[option])
        elif option == "weight" or detector in DETECTORS.values():
            _OPTION_VALIDATORS[option](option, value)


def _fails_any_check(checks: list[Column]) -> Column:
    return ~reduce(lambda acc, check: acc & check, checks).eqNullSafe(True)
