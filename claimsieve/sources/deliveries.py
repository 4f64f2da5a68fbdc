"""Ingest delivered CSV files, held as one row per line: ``file_id``, ``line_no``, ``line_text``.

Line 0 of each file is its header, and column order can differ between files. Each line is joined to
its file's header layout and parsed independently, so no file has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.csv_text import split_fields, strict_cast, unquote
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import materialize, stage_as_table
from claimsieve.options import require_choice
from claimsieve.schemas import CLAIMS_SCHEMA, CSV_HEADERS, to_ddl
from claimsieve.sources.exports import FORMATS
from claimsieve.sources.store import publish_all
from claimsieve.sources.text_files import read_numbered_lines

LINE_KEY_SCHEMA = {"file_id": "bigint", "line_no": "int"}
RAW_LINES_SCHEMA = {**LINE_KEY_SCHEMA, "line_text": "string"}
ACCEPTED_LINES_SCHEMA = {**LINE_KEY_SCHEMA, **CLAIMS_SCHEMA}
REJECTED_LINES_SCHEMA = {**RAW_LINES_SCHEMA, "reason": "string"}
REJECT_REASONS = ("bad_header", "bad_shape", "bad_value")

IS_HEADER = "line_no = 0"


def read_delivery(spark: SparkSession, path: str, format: str = "csv") -> DataFrame:
    """Read numbered lines from a directory of CSV files or from a Parquet table of raw lines.

    CSV files are read with ``read_numbered_lines``, so a line break always ends a record.
    """
    require_choice("format", format, FORMATS)
    if format == "parquet":
        return spark.read.schema(to_ddl(RAW_LINES_SCHEMA)).parquet(path)
    return read_numbered_lines(spark, path)[0]


def header_layouts(lines: DataFrame) -> DataFrame:
    """Return ``n_fields`` and ``positions`` for files whose header has each claims column once."""
    required_sql = f"array({', '.join(map(repr, CSV_HEADERS.values()))})"
    header_names = F.transform(split_fields(F.col("line_text")), unquote)
    present_sql = f"filter(names, name -> array_contains({required_sql}, name))"
    return (
        lines.where(IS_HEADER)
        .select("file_id", header_names.alias("names"))
        .where(f"sort_array({present_sql}) = sort_array({required_sql})")
        .selectExpr(
            "file_id",
            "size(names) AS n_fields",
            f"transform({required_sql}, name -> int(array_position(names, name) - 1)) AS positions",
        )
        .distinct()
    )


def parse_lines(lines: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Add the typed claims columns and the first applicable rejection ``reason``, if any.

    ``raw_lines`` holds the original lines of the same files, including their headers.
    """
    text_cols = {
        f"{name}_text": unquote(F.expr(f"get(fields, positions[{i}])"))
        for i, name in enumerate(CLAIMS_SCHEMA)
    }
    cast_failed = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in CLAIMS_SCHEMA
    )
    return (
        lookup_join(
            lines, header_layouts(raw_lines), "file_id", "left", frequency=raw_lines
        )
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(text_cols)
        .withColumns(
            {
                name: strict_cast(F.col(f"{name}_text"), dtype)
                for name, dtype in CLAIMS_SCHEMA.items()
            }
        )
        .selectExpr(
            *lines.columns,
            *CLAIMS_SCHEMA,
            f"""CASE WHEN n_fields IS NULL THEN 'bad_header'
                     WHEN NOT array_size(fields) <=> n_fields THEN 'bad_shape'
                     WHEN {cast_failed} THEN 'bad_value' END AS reason""",
        )
    )


def split_accepted_rejected(
    lines: DataFrame, raw_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse deduplicated lines once and split them into accepted claims and rejected lines."""
    parsed = parse_lines(lines.where(f"NOT {IS_HEADER}"), raw_lines)
    parsed = materialize(
        parsed.withColumn("line_text", F.expr("nvl2(reason, line_text, NULL)"))
    )
    return (
        parsed.where("reason IS NULL").select(*ACCEPTED_LINES_SCHEMA),
        parsed.where("reason IS NOT NULL").select(*REJECTED_LINES_SCHEMA),
    )


def load_delivery(lines: DataFrame, output: str) -> DataFrame:
    """Publish ``claims`` and the ``rejected`` quarantine table under ``output``; return the claims.

    Redelivered lines are deduplicated.
    """
    accepted, rejected = split_accepted_rejected(
        lines.select(*RAW_LINES_SCHEMA).distinct(), lines
    )
    return publish_all(output, claims=accepted, rejected=rejected)["claims"]


def load_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a directory of CSV files, keeping each row's lineage to its source file and line.

    Publishes ``claims`` and ``rejected`` like ``load_delivery``, plus ``files``, which maps file
    ids to paths. Returns all numbered lines with a ``status`` of header, accepted or rejected.
    """
    lines, files = read_numbered_lines(spark, folder)
    status = F.expr(f"if({IS_HEADER}, 'header', nvl2(reason, 'rejected', 'accepted'))")
    parsed = stage_as_table(
        parse_lines(lines, lines).withColumn("status", status)
    ).frame
    publish_all(
        output,
        claims=parsed.where("status = 'accepted'").select(*ACCEPTED_LINES_SCHEMA),
        rejected=parsed.where("status = 'rejected'").select(*REJECTED_LINES_SCHEMA),
        files=files,
    )
    return parsed.select(*RAW_LINES_SCHEMA, "status")


def audit_delivery(lines: DataFrame) -> DataFrame:
    """Count the redelivered, rejected (by reason) and accepted lines in each file."""
    deduplicated = lines.groupBy(*RAW_LINES_SCHEMA).agg(
        F.expr("count(*) - 1 AS n_resent")
    )
    count_exprs = [
        "sum(n_resent) AS n_resent",
        f"count_if(NOT {IS_HEADER}) AS n_lines",
        *(
            f"count_if(NOT {IS_HEADER} AND reason = '{reason}') AS n_{reason}"
            for reason in REJECT_REASONS
        ),
        f"count_if(NOT {IS_HEADER} AND reason IS NULL) AS n_accepted",
    ]
    return (
        parse_lines(deduplicated, lines)
        .groupBy("file_id")
        .agg(*map(F.expr, count_exprs))
    )
