"""Procedure codes: a family character followed by a tier digit, parsed without normalization."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard procedure codes, and the subsets used by the billing rules.
STANDARD_CODES = tuple("A1 A2 A3 B1 B2 B3 C1 C2 C3 D1 D2 E1 E2 F1 F2 G1 H1 I1".split())
FREE_RATE_FAMILIES = ("C", "F", "I")
PERIODIC_FAMILY = "B"
FORBIDDEN_PAIR = ("H1", "I1")


def family(code_col: str = "procedure_code") -> Column:
    """Return the first character of the code, or an empty string for an empty code."""
    return F.substring(code_col, 1, 1)


def tier(code_col: str = "procedure_code") -> Column:
    """Return the second character as an integer, or null if it is not an ASCII digit."""
    digit = F.ascii(F.substring(code_col, 2, 1)) - ord("0")
    return F.when(digit.between(0, 9), digit)


def is_expensive(code_col: str = "procedure_code") -> Column:
    """Check whether the tier is above the basic tier (1); null for a code without a tier."""
    return tier(code_col) > 1


def in_families(families: Iterable[str], code_col: str = "procedure_code") -> Column:
    """Check whether the code is in one of the families. Supports Parquet predicate pushdown."""
    return reduce(
        operator.or_, (F.col(code_col).startswith(prefix) for prefix in families)
    )
