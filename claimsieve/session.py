"""Spark session setup and accessors for the configuration that the library uses."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_TASK_ROWS = "spark.claimsieve.maxTaskRows"
MAX_BROADCAST_BYTES = "spark.claimsieve.maxBroadcastBytes"

# A run creates many checkpoints, and more distinct plans than Spark's default codegen cache holds.
_SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
}
_CONCURRENT_JOBS = 12
_checkpoint_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI; settings not given here come from spark-submit."""
    builder = SparkSession.builder.appName("claimsieve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def max_task_rows(spark: SparkSession) -> int:
    """Return the in-memory row limit per task; larger inputs use a distributed algorithm."""
    return int(spark.conf.get(MAX_TASK_ROWS, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in measured bytes; the hash table is several times larger."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(16 * 2**20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint dir if none is set.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only a local session falls back
    to a temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="claimsieve-")
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any supported storage."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
