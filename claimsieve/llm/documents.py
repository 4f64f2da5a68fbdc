"""Schema conventions and helpers shared by all document operators.

A *document* is an integer ``doc_id`` together with a ``text``. Either may be null and ids need not
be unique; rows that match on both are duplicates of the same document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import stage_and_observe
from claimsieve.sources.tables import get_table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of a corpus table (``documents`` by default) from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, table))


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def doc_key() -> Column:
    """Return a compact document join key that also works for null or duplicate ids."""
    return F.struct(doc_id(), F.xxhash64(sanitized_text()).alias("text_hash")).alias(
        "doc_key"
    )


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row for each document flagged ``kept`` by any row of ``decisions``.

    ``decisions`` must have a ``doc_key`` for every row of ``docs``. Only the keys of dropped or
    duplicated documents are joined to the texts, which avoids shuffling the texts as long as there
    are few such keys.
    """
    dropped_or_duplicated, [n_duplicated] = stage_and_observe(
        decisions.groupBy("doc_key")
        .agg(F.expr("any(kept) AS kept"), F.expr("count(*) AS n_rows"))
        .where("n_rows > 1 OR NOT kept"),
        ["count_if(kept)"],
    )
    keyed = docs.select(doc_key(), F.struct("*").alias("row"))
    rows = lookup_join(
        keyed, dropped_or_duplicated, "doc_key", "left_anti", "n_rows"
    ).select("row")
    if n_duplicated:
        duplicates = lookup_join(
            keyed, dropped_or_duplicated.where("kept"), "doc_key", "left_semi", "n_rows"
        )
        deduped = duplicates.groupBy("doc_key").agg(
            F.expr("min_by(row, string(row)) AS row")
        )
        rows = rows.union(deduped.select("row"))
    return rows.select("row.*")
