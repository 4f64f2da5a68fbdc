"""Reliable checkpoints with row count and size metrics.

Reused results are checkpointed to the shared folder, so they survive executor loss. The same job
collects their size, so downstream steps can choose between a broadcast or single-task plan and a
distributed plan based on measured rather than estimated statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from claimsieve.session import (
    unique_temp_path,
    hadoop_path,
    max_broadcast_bytes,
    max_task_rows,
    shared_folder,
)

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_WORD_BYTES = 8
_DERIVED_VALUE_BYTES = 48
_OBSERVATION_NAME = "staged"
_SCRATCH_DIR_PROPERTY = "claimsieve.scratch"


@dataclass(frozen=True)
class Staged:
    """A DataFrame that is cheap to re-read, with upper bounds on its row count and byte size."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def fits_task(self) -> bool:
        return self.rows <= max_task_rows(self.frame.sparkSession)

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= max_broadcast_bytes(self.frame.sparkSession)

    def select(self, *expressions: str) -> Staged:
        """Select or rename columns. Any new columns must be fixed-width."""
        added_bytes = self.rows * len(expressions) * _WORD_BYTES
        return Staged(
            self.frame.selectExpr(*expressions), self.rows, self.size + added_bytes
        )

    def where(self, condition: Column | str) -> Staged:
        """Filter rows, keeping the existing upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def union(self, other: Staged) -> Staged:
        """Union by column position and sum the upper bounds."""
        return Staged(
            self.frame.union(other.frame),
            self.rows + other.rows,
            self.size + other.size,
        )

    def derive(self, derived_df: DataFrame, per_row: int = 1) -> Staged:
        """Stage a derived DataFrame that has at most ``per_row`` output rows per input row.

        New values are assumed to be short. If the inferred bounds fit both a single task and a
        broadcast, the result stays lazy and no job is triggered.
        """
        added_bytes = self.rows * len(derived_df.columns) * _DERIVED_VALUE_BYTES
        bounded = Staged(
            derived_df, self.rows * per_row, (self.size + added_bytes) * per_row
        )
        return (
            bounded
            if bounded.fits_task and bounded.fits_broadcast
            else stage(derived_df)
        )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame | Staged) -> Staged:
    """Materialize the DataFrame and measure its size, unless it is already staged."""
    return df if isinstance(df, Staged) else stage_and_observe(df, [])[0]


def stage_and_observe(df: DataFrame, aggregates: Sequence[str]) -> tuple[Staged, list]:
    """Stage the DataFrame and compute numeric SQL aggregates over it in the same job."""
    metric_exprs = [*_size_aggregates(df), *aggregates]
    observed_df = df.observe(_OBSERVATION_NAME, *map(F.expr, metric_exprs))
    checkpointed_df = materialize(observed_df)
    # An Observation object would wait for a listener event that a busy cluster may drop, and in
    # Spark 4.1 it leaves the session unserializable, which breaks MLlib models fitted afterwards.
    metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply(_OBSERVATION_NAME)
    )
    row_count, size_bytes, *values = (metrics.get(i) for i in range(len(metric_exprs)))
    return Staged(checkpointed_df, row_count, size_bytes), values


def stage_as_table(df: DataFrame) -> Staged:
    """Stage the DataFrame as a Parquet table, which is compressed and supports partial reads."""
    return _write_table(df, _scratch_folder(df.sparkSession, "staged"))


class LoopState:
    """Stages each iteration's state as a table and deletes the previous iteration's table.

    A checkpoint retains Spark's size estimate, which joins multiply. In an iterative algorithm the
    estimate soon has millions of digits and stalls the planner. Reading from a table resets it to
    the actual size.
    """

    def __init__(self):
        self._folder = None

    def advance(self, df: DataFrame) -> Staged:
        """Write the next state. The previous state is deleted and must not be read afterwards."""
        folder = _scratch_folder(df.sparkSession, "loop")
        staged = _write_table(df, folder)
        if self._folder:
            _delete_folder(df.sparkSession, self._folder)
        self._folder = folder
        return staged


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in the block on exit. The block must write out its results first."""
    sc = spark.sparkContext
    folder = unique_temp_path(spark, "scratch")
    # Local properties are inherited by threads started with `run_concurrently`.
    previous_folder = sc.getLocalProperty(_SCRATCH_DIR_PROPERTY)
    sc.setLocalProperty(_SCRATCH_DIR_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_DIR_PROPERTY, previous_folder)
        _delete_folder(spark, folder)


def _scratch_folder(spark: SparkSession, label: str) -> str:
    shared_root, _, name = unique_temp_path(spark, label).rpartition("/")
    return f"{spark.sparkContext.getLocalProperty(_SCRATCH_DIR_PROPERTY) or shared_root}/{name}"


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, path = hadoop_path(spark, folder)
    fs.delete(path, True)


def _write_table(df: DataFrame, folder: str) -> Staged:
    df.write.parquet(folder)
    table_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return Staged(table_df, *table_df.selectExpr(*_size_aggregates(table_df)).first())


def _size_aggregates(df: DataFrame) -> list[str]:
    return ["count(*)", f"coalesce(sum({' + '.join(map(_size_sql, df.schema))}), 0)"]


def _size_sql(field: StructField) -> str:
    dtype = field.dataType
    quoted_name = f"`{field.name}`"
    if isinstance(dtype, _FIXED_WIDTH_TYPES):
        return str(_WORD_BYTES)
    if isinstance(dtype, ArrayType) and isinstance(
        dtype.elementType, _FIXED_WIDTH_TYPES
    ):
        return f"{_WORD_BYTES} * (3 + coalesce(array_size({quoted_name}), 0))"
    return (
        f"{2 * _WORD_BYTES} + coalesce(octet_length(CAST({quoted_name} AS string)), 0)"
    )
