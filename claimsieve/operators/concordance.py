"""Exact concordance counts for ROC AUC, without a pairwise join of the two classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.ordering import running_total
from claimsieve.operators.staging import stage


def concordance(
    df: DataFrame, score: str, positive: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's positive-negative pair count ``n_pairs`` and concordance ``points``.

    A pair gives 2 points if the positive row scores higher and 1 if they tie, so the area under the
    ROC curve is ``points / (2 * n_pairs)`` (Mann and Whitney, 1947). Rows are counted per score,
    and a running total gives the number of negatives below each score. Rows with a null score or
    label are ignored.
    """
    class_counts = stage(
        df.dropna(subset=[score, positive])
        .groupBy(*by, score)
        .agg(
            F.count_if(positive).alias("_pros"),
            F.count_if(~F.col(positive)).alias("_cons"),
        )
    )
    cumulative = running_total(class_counts, F.col("_cons"), [score], by, "_through")
    positives_decimal = "CAST(_pros AS decimal(18))"
    return cumulative.groupBy(*by).agg(
        F.expr(f"sum({positives_decimal}) * sum(_cons) AS n_pairs"),
        F.expr(f"sum({positives_decimal} * (2 * _through - _cons)) AS points"),
    )
