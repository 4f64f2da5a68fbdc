"""Providers of dataset-wide statistics such as limits, medians, means and maxima.

Code that requests each statistic by name can use either values computed from its current input or
values previously fitted on other data, without duplicating its logic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from claimsieve.operators.joins import lookup_join, with_group_value
from claimsieve.operators.staging import Staged


class Norms:
    """Computes statistics from the current input without persisting them."""

    is_stored = False
    learning = True

    def under(self, namespace: str) -> Norms:
        """Return norms scoped to ``namespace``, so that different callers' names cannot collide."""
        return self

    def table(
        self, name: str, compute: Callable[[], DataFrame | Staged]
    ) -> DataFrame | Staged:
        """Return the statistics table produced by ``compute``."""
        return compute()

    def value(self, name: str, aggregate: DataFrame) -> Column:
        """Return the single value of ``aggregate`` as a scalar subquery."""
        return self.table(name, lambda: aggregate.toDF(name)).scalar()

    def attach(
        self,
        name: str,
        staged: Staged,
        compute: Callable[[], DataFrame],
        by: Sequence[str],
    ) -> DataFrame:
        """Add the per-group statistic produced by ``compute`` to each row."""
        return with_group_value(staged, compute(), by)


DEFAULT_NORMS = Norms()


@dataclass(frozen=True)
class StoredNorms(Norms):
    """Reads statistics from ``folder``, computing and writing them first if ``learning`` is set."""

    spark: SparkSession
    folder: str
    learning: bool = False

    is_stored = True

    def under(self, namespace: str) -> Norms:
        return replace(self, folder=f"{self.folder}/{namespace}")

    def table(self, name: str, compute: Callable[[], DataFrame | Staged]) -> DataFrame:
        if self.learning:
            stats = compute()
            stats_df = stats.frame if isinstance(stats, Staged) else stats
            stats_df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def attach(
        self,
        name: str,
        staged: Staged,
        compute: Callable[[], DataFrame],
        by: Sequence[str],
    ) -> DataFrame:
        """Add the stored statistic to each row. Groups not seen during fitting get null."""
        stats_df = self.table(name, compute)
        if by:
            return lookup_join(staged.frame, stats_df, by, "left")
        return with_group_value(staged, stats_df, by)
