"""Exact all-pairs vector comparison, partitioned into tiles that each fit in one task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.joins import lookup_join

_TILE_SIZE = 2048


def compare_in_tiles(
    df: DataFrame,
    group_keys: list[str],
    compare_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to tiles; each query/non-query pair in a group shares exactly one tile."""
    grid_df = df.groupBy(*group_keys).agg(
        F.expr(f"ceil(count_if(is_query) / {_TILE_SIZE}) AS height"),
        F.expr(f"ceil(count_if(NOT is_query) / {_TILE_SIZE}) AS width"),
    )
    tile_rows = "if(is_query, array(node % height), sequence(0, height - 1))"
    tile_columns = "if(is_query, sequence(0, width - 1), array(node % width))"
    return (
        lookup_join(df, grid_df.where("height * width > 0"), group_keys)
        .withColumn("y", F.explode(F.expr(tile_rows)))
        .withColumn("x", F.explode(F.expr(tile_columns)))
        .groupBy(*group_keys, "y", "x")
        .applyInArrow(lambda tile: compare_fn(tile), schema)
    )
