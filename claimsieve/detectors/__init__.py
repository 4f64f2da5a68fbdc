"""The nine built-in fraud detectors.

Each takes claims and keyword options and returns hits with the columns ``provider_id``, ``model``,
``score``, ``monetary`` and ``weight``. Scores are normalized to be comparable across detectors. A
detector drops only lines with a null in a column it requires, and does not deduplicate lines.
"""

from claimsieve.detectors.outliers import (
    billing_pattern,
    cost_per_member,
    fraction_expensive,
    freely_billed,
)
from claimsieve.detectors.rules import (
    combination_codes,
    periodic_often,
    weekends_holidays,
)
from claimsieve.detectors.trends import rising_revenue, seasonality

__all__ = [
    "billing_pattern",
    "combination_codes",
    "cost_per_member",
    "fraction_expensive",
    "freely_billed",
    "periodic_often",
    "rising_revenue",
    "seasonality",
    "weekends_holidays",
]
