"""Build and validate hits, the output format shared by all detectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.norms import DEFAULT_NORMS, Norms
from claimsieve.operators.quantiles import relative_to_median
from claimsieve.schemas import HITS_SCHEMA

# Maps each built-in detector's settings key to the ``model`` label on its hits.
MODELS = {
    "costs": "Costs per patient",
    "billing": "Billing pattern",
    "weekends": "Treatments on holidays and weekends",
    "increasing_revenue": "Rising revenue",
    "seasonality": "Seasonality",
    "combination": "Combination codes",
    "fraction_expensive": "Fraction expensive treatments",
    "freely_billed": "Rate per freely billed procedure",
    "periodic_often": "Periodic treatment too often",
}


def to_hits(
    flagged: DataFrame,
    model: str,
    weight: float,
    score: str = "score",
    monetary: str = "monetary",
    details: Sequence[str] = (),
) -> DataFrame:
    """Convert flagged providers to the hit schema. ``score`` and ``monetary`` are SQL expressions."""
    return flagged.select(
        "provider_id",
        *details,
        F.lit(model).alias("model"),
        F.expr(f"double({score}) AS score"),
        F.expr(f"double({monetary}) AS monetary"),
        F.lit(float(weight)).alias("weight"),
    )


def build_violation_hits(
    counts: DataFrame,
    count: str,
    monetary: str,
    model: str,
    weight: float,
    norms: Norms = DEFAULT_NORMS,
) -> DataFrame:
    """Build hits from each provider's violation ``count``, normalized so the median scores 1."""
    scored = relative_to_median(counts, count, "score", norms=norms.under(count))
    return to_hits(scored, model, weight, monetary=monetary)


def validate_hit_schema(result: object, detector: str) -> DataFrame:
    """Check that a detector's result has the hit columns and types, and select those columns."""
    if not isinstance(result, DataFrame):
        raise ValueError(
            f"Detector {detector!r} returned {type(result).__name__}, not a DataFrame"
        )
    missing = [
        f"{name} {dtype}"
        for name, dtype in HITS_SCHEMA.items()
        if (name, dtype) not in result.dtypes
    ]
    if missing:
        raise ValueError(
            f"The result of detector {detector!r} lacks the columns {', '.join(missing)}"
        )
    return result.select(*HITS_SCHEMA)
