"""Option validators that run before any Spark job. Each raises ``ValueError`` on invalid input."""

from __future__ import annotations

import math
from collections.abc import Sequence
from numbers import Integral, Real

from claimsieve.functions.dates import split_holidays


def require_choice(name: str, value: object, allowed: Sequence[str]) -> None:
    """Validate that ``value`` is one of the allowed values."""
    if value not in allowed:
        raise ValueError(f"{name} must be one of {', '.join(allowed)}, not {value!r}")


def require_choices(
    name: str, values: Sequence[object], allowed: Sequence[str]
) -> None:
    """Validate that ``values`` is non-empty and contains only allowed values."""
    for value in values or [None]:
        require_choice(name, value, allowed)


def require_number(
    name: str, value: object, whole: bool = False, positive: bool = False
) -> None:
    """Validate that ``value`` is a finite, non-negative number."""
    is_number = isinstance(value, Integral if whole else Real) and not isinstance(
        value, bool
    )
    if not is_number or not 0 <= value < math.inf or (positive and value == 0):
        kind = "whole" if whole else "finite"
        bound = "above 0" if positive else "of 0 or more"
        raise ValueError(f"{name} must be a {kind} number {bound}, not {value!r}")


def require_texts(name: str, value: object, count: int | None = None) -> None:
    """Validate a non-empty list of distinct strings, of length ``count`` if given."""
    is_str_list = isinstance(value, (list, tuple)) and all(
        isinstance(item, str) for item in value
    )
    if (
        not is_str_list
        or not value
        or not len(value) == len(set(value)) == (count or len(value))
    ):
        raise ValueError(
            f"{name} must be {count or 'some'} different texts, not {value!r}"
        )


def require_dates(name: str, value: object) -> None:
    """Validate a list of dates, ISO date strings or annually recurring ``--MM-DD`` dates."""
    try:
        split_holidays(value)
    except (TypeError, ValueError):
        raise ValueError(f"{name} must be a list of dates, not {value!r}") from None
