"""Versioned tables with atomic commits, so that failed or retried jobs cannot corrupt them.

Every write goes to a new ``v<number>-<attempt>`` directory, which is committed by adding a
``_COMPLETE`` marker. Nothing is overwritten or deleted, so readers see either the old or the new
version. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Container, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsieve.session import run_concurrently, hadoop_path

_COMMIT_MARKER = "_COMPLETE"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves identically on every node."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a directory that match a glob, on any Hadoop-compatible file system."""
    escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, glob = hadoop_path(spark, f"{escaped}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob) or ()]


def list_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Map a table's committed version numbers to their directories, oldest first."""
    markers = glob_paths(spark, path, f"v[0-9]*-*/{_COMMIT_MARKER}")
    matches = (
        re.fullmatch(rf"(.*/v(\d+)-\w+)/{_COMMIT_MARKER}", marker) for marker in markers
    )
    return dict(sorted((int(match[2]), match[1]) for match in matches if match))


def get_latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the directory of a table's latest committed version, or None if there is none."""
    return next(reversed(list_versions(spark, path).values()), None)


@contextmanager
def new_version(
    spark: SparkSession, path: str, number: int | None = None
) -> Iterator[str]:
    """Yield a directory for version ``number`` (by default the next) and commit it on success."""
    if number is None:
        number = max(list_versions(spark, path), default=-1) + 1
    version_dir = f"{path}/v{number:06d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    fs, marker = hadoop_path(spark, f"{version_dir}/{_COMMIT_MARKER}")
    fs.create(marker).close()


def write_version(
    df: DataFrame, path: str, number: int | None = None, **options: object
) -> str:
    """Write a new version with the given ``DataFrameWriter.save`` options; return its directory."""
    with new_version(df.sparkSession, path, number) as version_dir:
        df.write.save(version_dir, **{"format": "parquet", **options})
    return version_dir


def scan(
    spark: SparkSession, schema: StructType | str, folders: Sequence[str]
) -> DataFrame:
    """Read the Parquet files in ``folders``, or return an empty DataFrame if none are given."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)


def write_json(spark: SparkSession, content: object, file: str) -> None:
    """Write a small object to a new JSON file, serializing dates as ISO strings."""
    fs, jvm_path = hadoop_path(spark, file)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(json.dumps(content, indent=2, default=str).encode())


def read_json(spark: SparkSession, file: str) -> Any:
    """Parse a small JSON file from any Hadoop-compatible file system."""
    return json.loads(spark.read.text(file, wholetext=True).first().value)


def publish(df: DataFrame, path: str, folders_by: Sequence[str] = ()) -> DataFrame:
    """Replace a table's contents, partitioned by ``folders_by``, and read back the new version."""
    version_dir = write_version(df, path, partitionBy=list(folders_by) or None)
    published = scan(df.sparkSession, df.schema, [version_dir])
    return published.select(df.columns) if folders_by else published


def publish_all(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each to ``<output>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    write_jobs = [
        partial(publish, df, f"{output}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_jobs)))


def read_published(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the latest published version. With a ``schema``, a missing table is read as empty."""
    version_dir = get_latest_version_path(spark, path)
    if schema:
        return scan(spark, schema, [version_dir] if version_dir else [])
    if version_dir is None:
        raise FileNotFoundError(f"Nothing has been published under {path}")
    return spark.read.parquet(version_dir)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table whose writes are idempotent per batch id."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch unless it is already committed, and return its stored rows."""
        batch_dir = list_versions(self.spark, self.path).get(batch_id)
        if batch_dir:
            # A streaming query only commits state when the batch is evaluated, even on a replay.
            df.write.format("noop").mode("append").save()
        return scan(
            self.spark,
            self.schema,
            [batch_dir or write_version(df, self.path, batch_id)],
        )

    def read(self, batch_ids: Container[int] | None = None) -> DataFrame:
        """Read all batches, or only those in ``batch_ids``."""
        versions = list_versions(self.spark, self.path)
        batch_dirs = [
            versions[number]
            for number in versions
            if batch_ids is None or number in batch_ids
        ]
        return scan(self.spark, self.schema, batch_dirs)


class UpsertTable:
    """A merge-on-read table in which each batch upserts rows by key.

    Each batch is written as a delta. Every ``fold_every`` batches the deltas are compacted into a
    full snapshot, which bounds the number of batches that a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_every: int = 32,
    ):
        self._spark = spark
        self._keys = keys
        self._fold_every = fold_every
        self._stamped = StructType([*schema.fields]).add("_batch", "long")
        self._changes = AppendTable(spark, f"{path}/changes", self._stamped)
        self._folded = AppendTable(spark, f"{path}/folded", self._stamped)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have one row per key. Idempotent per ``batch_id``."""
        self._changes.add(
            df.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_id
        )
        if (batch_id + 1) % self._fold_every == 0:
            self._folded.add(self._newest_rows(), batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest_rows().drop("_batch")

    def _newest_rows(self) -> DataFrame:
        snapshots = list_versions(self._spark, self._folded.path)
        versions = list_versions(self._spark, self._changes.path) | snapshots
        version_dirs = [
            versions[number]
            for number in versions
            if number >= max(snapshots, default=0)
        ]
        df = scan(self._spark, self._stamped, version_dirs)
        if len(version_dirs) <= 1:
            return df
        latest = df.groupBy(*self._keys).agg(F.expr("max_by(struct(*), _batch) AS row"))
        return latest.select("row.*")
