"""Running totals and ranks within groups of any size.

A window function sorts each group in a single task. This module range-partitions the rows instead,
computes a running total per partition, and offsets it by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import Staged, materialize


def group_key(by: Sequence[str]) -> Column:
    """Build a null-safe join key from the grouping columns, valid even when ``by`` is empty."""
    return F.struct(F.lit(0).alias("_all"), *by)


def running_total(
    df: DataFrame | Staged,
    weight: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight`` per group. ``order_by`` must have no ties."""
    frame = df.frame if isinstance(df, Staged) else df
    helper_cols = {"_group": group_key(by), "_slice": F.spark_partition_id()}
    single_partition = isinstance(df, Staged) and df.fits_task
    if single_partition:
        partitioned = frame.coalesce(1).withColumns(helper_cols)
    else:
        partitioned = materialize(
            frame.repartitionByRange(*by, *order_by).withColumns(helper_cols)
        )

    partition_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    totals = partitioned.withColumn(
        name,
        F.sum(weight).over(partition_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    if not single_partition and partitioned.rdd.getNumPartitions() > 1:
        offset_window = Window.partitionBy("_group").orderBy("_slice")
        offsets = (
            partitioned.groupBy("_group", "_slice")
            .agg(F.sum(weight).alias("_sum"))
            .withColumn("_carry", F.sum("_sum").over(offset_window) - F.col("_sum"))
        )
        totals = lookup_join(totals, offsets, ["_group", "_slice"])
        totals = totals.withColumn(name, F.col(name) + F.col("_carry"))
    return totals.select(*frame.columns, name)


def rank_rows(
    df: DataFrame | Staged,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties."""
    return running_total(df, F.lit(1), order_by, by, name)
