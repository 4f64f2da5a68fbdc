"""Exact deduplication against a persistent index of text digests, in plain DataFrame operations."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm.documents import ascii_lower, doc_id, doc_key, sanitized_text
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import materialize, stage_and_observe
from claimsieve.options import require_number
from claimsieve.session import unique_temp_path, shuffle_partitions
from claimsieve.sources import store

_COMPACTED = "_COMPACTED"


class DigestIndex:
    """Persistent map from each text's SHA-256 ``digest`` to the retained document's ``keep_id``.

    The files are bucketed and sorted by digest, so a join shuffles only the new data and never the
    index. Each append writes a directory that becomes visible once committed; a failed job leaves
    the index unchanged. The catalog entry is rebuilt from those directories, so any session can
    open the index by its path. Concurrent writers are not supported.

    ``buckets`` is fixed when the index is created and defaults to the session's number of shuffle
    partitions. Allow one bucket per five million texts over the lifetime of the index.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark, self._path = spark, path
        if not store.get_latest_version_path(spark, f"{path}/layout"):
            n_buckets = shuffle_partitions(spark) if buckets is None else buckets
            require_number("buckets", n_buckets, whole=True, positive=True)
            store.publish(spark.sql(f"SELECT {n_buckets} AS buckets"), f"{path}/layout")
        [self.buckets] = store.read_published(
            spark, f"{path}/layout", "buckets int"
        ).first()
        layout_path = store.get_latest_version_path(spark, f"{path}/layout")
        self._table = (
            f"digest_index_{hashlib.sha256(layout_path.encode()).hexdigest()[:16]}"
        )
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"The index at {path} has {self.buckets} buckets, not {buckets}"
            )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint, batch int)
            USING parquet PARTITIONED BY (batch)
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {_quote_sql_string(path)}"""
        )

    def entries(self) -> DataFrame:
        """Return all committed entries as a bucketed scan."""
        versions = store.list_versions(self._spark, self._path)
        partition_specs = " ".join(
            f"PARTITION (batch = {version}) LOCATION {_quote_sql_string(folder)}"
            for version, folder in versions.items()
        )
        if partition_specs:
            self._spark.sql(
                f"ALTER TABLE {self._table} ADD IF NOT EXISTS {partition_specs}"
            )
        markers = store.glob_paths(self._spark, self._path, f"*/{_COMPACTED}")
        min_batch = max(
            (v for v in versions if f"{versions[v]}/{_COMPACTED}" in markers), default=0
        )
        return (
            self._spark.table(self._table)
            .where(f"batch >= {min_batch}")
            .select("digest", "keep_id")
        )

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join ``df``, which must be unique on ``digest``, to the index by bucket."""
        repartitioned = df.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", how)

    def append(self, candidates: DataFrame) -> None:
        """Insert the (``digest``, ``doc_id``) rows not yet indexed. Digests must be unique."""
        new_entries = self.join(candidates, "left_anti").selectExpr(
            "digest", "doc_id AS keep_id"
        )
        with store.new_version(self._spark, self._path) as folder:
            self._write(new_entries, folder)

    def compact(self) -> None:
        """Rewrite all entries as one file per bucket. Later reads skip the older versions."""
        with store.new_version(self._spark, self._path) as folder:
            # An aggregation makes Spark read each bucket in one task, without a shuffle.
            self._write(self.entries().distinct(), folder)
            store.write_json(self._spark, True, f"{folder}/{_COMPACTED}")

    def _write(self, entries: DataFrame, folder: str) -> None:
        # Bucketed writes require a table. It is external, so dropping it preserves the files.
        temp_table = f"{self._table}_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self.buckets, "digest").sortBy("digest")
        writer.saveAsTable(temp_table, format="parquet", path=folder)
        self._spark.sql(f"DROP TABLE {temp_table}")


def deduplicate(
    docs: DataFrame, index: DigestIndex | None = None, appends: int = 2
) -> DataFrame:
    """Flag which rows to keep after exact deduplication, and add new texts to the index.

    Texts are compared after ASCII lowercasing, with null treated as empty. A text that is already
    indexed keeps its existing ``keep_id``. Otherwise the row with the largest id is kept: null ids
    rank last, and exactly one of any tied or duplicate rows is kept. The operation is idempotent,
    so a failed job can be retried. If ``index`` is omitted, a new one is created in the shared
    directory. Rows are appended in up to ``appends`` id ranges, highest first, so the anti-join
    filters out duplicates in later ranges. Each append is committed independently.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with this text), ``kept``,
    ``text_sha256`` and ``doc_key`` for each row; empty input gives an empty result. Other columns
    are ignored. Digests are shuffled instead of texts, and duplicates are counted map-side first.
    """
    require_number("appends", appends, whole=True, positive=True)
    spark = docs.sparkSession
    index = index or DigestIndex(spark, unique_temp_path(spark, "digests"))
    digest = F.unhex(F.sha2(ascii_lower(sanitized_text()), 256)).alias("digest")
    sort_key = F.struct(
        doc_key(), F.monotonically_increasing_id().alias("row_no")
    ).alias("place")
    staged, [min_id, max_id] = stage_and_observe(
        docs.select(doc_id(), digest, sort_key),
        ["nvl(min(doc_id), 0)", "nvl(max(doc_id), 0)"],
    )
    rows = staged.frame
    starts = _compute_range_starts(min_id, max_id, appends)
    range_no = sum(
        (F.expr(f"if(doc_id >= {start}, 1, 0)") for start in starts[1:]), F.lit(0)
    )
    candidates = materialize(
        rows.groupBy(range_no.alias("range_no"), "digest").agg(
            F.expr("max(doc_id) AS doc_id"),
            F.expr("max(place) AS place"),
            F.expr("count(*) AS n"),
        )
    )
    for range_idx in reversed(range(len(starts))):
        index.append(candidates.where(f"range_no = {range_idx}"))

    groups = candidates.groupBy("digest").agg(
        F.expr("max(place) AS last_place"), F.expr("sum(n) AS group_size")
    )
    indexed_groups = index.join(groups, "inner")
    return lookup_join(
        rows, indexed_groups, "digest", frequency="group_size"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "place = last_place AND doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
        "place.doc_key",
    )


def _compute_range_starts(min_id: int, max_id: int, count: int) -> list[int]:
    return sorted({min_id + (max_id + 1 - min_id) * i // count for i in range(count)})


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
