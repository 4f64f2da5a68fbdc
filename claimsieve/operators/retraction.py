"""Incrementally maintain an aggregate table of sums as input rows are inserted or retracted.

Uses the counting algorithm for view maintenance (Gupta, Mumick and Subrahmanian, 1993). Sums are
integers or decimals, so any sequence of changes gives exactly the same result as a full recompute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from claimsieve.functions.numbers import ratio

RETRACTED = "retracted"


def to_changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union both DataFrames, flagging the rows from ``before`` as ``retracted``."""
    retractions = before.withColumn(RETRACTED, F.lit(True))
    return retractions.unionByName(after.withColumn(RETRACTED, F.lit(False)))


@dataclass(frozen=True)
class AdditiveMeasures:
    """The measure columns of an aggregate table. All other columns form a null-safe grouping key.

    A group is kept while its ``count`` is nonzero, regardless of its ``totals``. Each entry in
    ``ratios`` is the quotient of two of those columns.
    """

    count: str
    totals: Sequence[str] = ()
    ratios: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def patch(
        self,
        stored_df: DataFrame,
        changelog_df: DataFrame,
        together: Sequence[str] = (),
    ) -> DataFrame:
        """Apply a changelog to the stored aggregates and return the updated table.

        Changelog rows have the table's columns and are added, or subtracted if ``retracted``.
        A negative resulting count raises an error, since the changelog must then belong to a
        different dataset. Groups with equal values in the ``together`` key columns are placed in
        the same partition.
        """
        sum_types = {
            name: stored_df.schema[name].dataType for name in (self.count, *self.totals)
        }
        for name, dtype in sum_types.items():
            if not isinstance(dtype, (IntegralType, DecimalType)):
                raise TypeError(
                    f"{name} is a {dtype.simpleString()}, so retractions would drift"
                )
        key_cols = [
            name for name in stored_df.columns if name not in {*sum_types, *self.ratios}
        ]
        net_sums = (
            F.sum(F.when(F.col(RETRACTED), -F.col(name)).otherwise(F.col(name))).cast(
                dtype
            )
            for name, dtype in sum_types.items()
        )
        count = F.col(self.count)
        error_msg = f"More {self.count} were retracted than are stored"
        combined_df = stored_df.withColumn(RETRACTED, F.lit(False)).unionByName(
            changelog_df
        )
        return (
            (combined_df.repartition(*together) if together else combined_df)
            .groupBy(*key_cols)
            .agg(*(total.alias(name) for name, total in zip(sum_types, net_sums)))
            .where(F.when(count < 0, F.raise_error(error_msg)).otherwise(count > 0))
            .withColumns(
                {name: ratio(*operands) for name, operands in self.ratios.items()}
            )
            .select(stored_df.columns)
        )
