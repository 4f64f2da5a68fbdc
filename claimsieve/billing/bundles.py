"""Find procedures frequently billed together, as candidates for new code combination rules."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from claimsieve.operators.itemsets import frequent_itemsets
from claimsieve.schemas import VISIT_KEY

MIN_SUPPORT = Fraction(1, 1000)


def find_procedure_bundles(
    claims: DataFrame, min_support: Fraction | float = MIN_SUPPORT
) -> DataFrame:
    """Return association rules for frequent itemsets of two or more procedure codes.

    ``min_support`` is the minimum fraction of visits that must contain every code in a bundle.
    Each bundle has one row per code (``added_code``), with the remaining codes sorted and joined
    by ``+`` in ``given_codes``. ``confidence`` is the fraction of visits with the given codes that
    also contain the added code. A ``lift`` far below 1 indicates codes that legitimate providers
    rarely combine; a value far above 1 suggests unbundling (one procedure billed as several).

    Codes are not normalized and count once per visit, regardless of the amount paid. Lines with a
    null code or an incomplete visit key are ignored.
    """
    rules = frequent_itemsets(claims, VISIT_KEY, "procedure_code", min_support).rules()
    return rules.selectExpr(
        "array_join(given, '+') AS given_codes",
        "added AS added_code",
        "size(given) + 1 AS bundle_size",
        "n AS n_visits",
        "confidence",
        "lift",
    )
