"""Streaming ingestion of delivered CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsieve.functions.numbers import total
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import materialize, stage_and_observe
from claimsieve.schemas import to_ddl
from claimsieve.sources import deliveries
from claimsieve.sources.deliveries import IS_HEADER, LINE_KEY_SCHEMA, RAW_LINES_SCHEMA
from claimsieve.sources.store import AppendTable, UpsertTable
from claimsieve.streaming.runner import AVAILABLE_NOW, StreamJob, Trigger, start


class DeliveryLoader:
    """Writes each delivered line exactly once, to either ``claims`` or ``rejected``.

    Every distinct line is first stored as raw text in ``received``. Redelivered lines are
    deduplicated against that table rather than the streaming state. A line is parsed in its own
    batch if its file's header is available, or else in the later batch that delivers the header.
    A small index maps file IDs to batch IDs, so each batch reads only the earlier batches that
    contain lines from the same files.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.received = AppendTable(
            spark, f"{output}/received", to_ddl(RAW_LINES_SCHEMA)
        )
        self.claims = AppendTable(
            spark, f"{output}/claims", to_ddl(deliveries.ACCEPTED_LINES_SCHEMA)
        )
        self.rejected = AppendTable(
            spark, f"{output}/rejected", to_ddl(deliveries.REJECTED_LINES_SCHEMA)
        )
        index_schema = StructType().add("file_id", "long").add("batch_id", "long")
        self._index = UpsertTable(
            spark, f"{output}/index", index_schema, index_schema.names
        )

    def follow(self, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW) -> StreamJob:
        """Start a streaming query that ingests ``lines``."""
        query = start(
            lines.select(*RAW_LINES_SCHEMA),
            "append",
            self.load_batch,
            self._output,
            trigger,
        )
        return StreamJob(query, self.claims.read)

    def waiting(self) -> DataFrame:
        """Return the pending lines whose file header has not arrived yet."""
        received = self.received.read()
        return lookup_join(
            received, _get_file_ids_with_header(received), "file_id", "left_anti"
        )

    def load_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Load one micro-batch. Replay is safe because it depends only on earlier batches."""
        prior_lines = self._earlier_lines(lines, batch_id)
        deduplicated = lines.distinct().join(
            prior_lines, list(LINE_KEY_SCHEMA), "left_anti"
        )
        new_lines = self.received.add(
            deduplicated.sortWithinPartitions(*LINE_KEY_SCHEMA), batch_id
        )
        index_entries = new_lines.selectExpr(
            "file_id", f"{batch_id}L AS batch_id"
        ).distinct()
        self._index.add(index_entries, batch_id)

        all_lines = prior_lines.union(new_lines)
        ready_new = lookup_join(
            new_lines, _get_file_ids_with_header(all_lines), "file_id", "left_semi"
        )
        ready_prior = lookup_join(
            prior_lines, _get_file_ids_with_header(new_lines), "file_id", "left_semi"
        )
        accepted, rejected = deliveries.split_accepted_rejected(
            ready_new.union(ready_prior), all_lines
        )
        self.rejected.add(rejected, batch_id)
        self.claims.add(accepted, batch_id)

    def _earlier_lines(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Return previously received lines from the same files, pruning unrelated batches."""
        file_ids = lines.select("file_id").distinct()
        staged_ids, (min_id, max_id) = stage_and_observe(
            file_ids, ["min(file_id)", "max(file_id)"]
        )

        def filter_to_batch_files(df: DataFrame) -> DataFrame:
            in_range = df.where(F.col("file_id").between(min_id, max_id))
            return lookup_join(in_range, staged_ids, "file_id", "left_semi")

        index_entries = filter_to_batch_files(
            self._index.read().where(F.col("batch_id") < batch_id)
        )
        batch_ids = {
            row.batch_id
            for row in index_entries.select("batch_id").distinct().collect()
        }
        return materialize(filter_to_batch_files(self.received.read(batch_ids)))


def compute_file_totals(claims: DataFrame) -> DataFrame:
    """Return line count, provider count and total paid per file, to reconcile with the sender."""
    return claims.groupBy("file_id").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count(DISTINCT provider_id) AS n_providers"),
        total("paid_amt").alias("total_paid"),
    )


def _get_file_ids_with_header(lines: DataFrame) -> DataFrame:
    return lines.where(IS_HEADER).select("file_id")
