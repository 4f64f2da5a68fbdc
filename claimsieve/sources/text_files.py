"""Read text files with line numbers, scaling to any file count and size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import stage, stage_as_table

_FILE_ID_PATTERN = r"\A(0|-?[1-9][0-9]*)\.csv(\.\w+)?\z"


def read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read text files and return a DataFrame of numbered lines and one of per-file metadata.

    The first has ``file_id``, ``line_no`` and ``line_text``; the second has ``file_id``, ``path``
    and ``n_lines``.

    A file named ``<number>.csv``, optionally compressed, uses that number as its ID. Any other file
    uses the hash of its path. Duplicate file IDs raise ``ValueError``. Line numbers are zero-based
    and include blank lines. Lines end with LF, CRLF or CR. Empty files and files whose name starts
    with ``.`` or ``_`` are skipped.

    Large files are read in multiple splits. Each split's line offset is computed from the per-split
    line counts alone, so the text is never sorted.
    """
    id_from_name = F.regexp_extract(
        "_metadata.file_name", _FILE_ID_PATTERN, 1
    ).try_cast("bigint")
    lines = stage_as_table(
        spark.read.text(path).select(
            F.coalesce(id_from_name, F.xxhash64("_metadata.file_path")).alias(
                "file_id"
            ),
            F.expr("_metadata.file_path AS path"),
            F.expr("_metadata.file_block_start AS split"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("line_text"),
        )
    ).frame
    cumulative_window = Window.partitionBy("file_id").orderBy("split")
    splits = stage(
        lines.groupBy("file_id", "path", "split")
        .agg(F.expr("count(*) AS n_lines"), F.expr("max(counter) AS last_counter"))
        .withColumn(
            "shift",
            F.sum("n_lines").over(cumulative_window) - 1 - F.col("last_counter"),
        )
    )
    files = splits.frame.groupBy("file_id").agg(
        F.expr("min(path) AS path"),
        F.expr("max(path) AS other"),
        F.expr("sum(n_lines) AS n_lines"),
    )
    if collision := files.where("path <> other").first():
        raise ValueError(
            f"{collision.path} and {collision.other} both have the id {collision.file_id}"
        )
    split_offsets = splits.select("file_id", "split", "shift", "n_lines")
    lines_with_offsets = lookup_join(
        lines, split_offsets, ["file_id", "split"], frequency="n_lines"
    )
    return (
        lines_with_offsets.selectExpr(
            "file_id", "int(counter + shift) AS line_no", "line_text"
        ),
        files.drop("other"),
    )
