"""Read declared tables from a data directory, each a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.schemas import TABLE_SCHEMAS, to_ddl

# Cap the micro-batch size so that a failure during a large backlog only reprocesses one batch.
_BYTES_PER_BATCH = 256 * 2**30


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        get_table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream in which each new Parquet file is processed once."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))
