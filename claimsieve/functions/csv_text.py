"""Strict CSV line parsing (RFC 4180).

Spark's built-in CSV functions repair malformed quoting and parse values leniently. Payment files
must be read exactly as written or rejected, so lines are matched with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsieve.schemas import AMOUNT_TYPE

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Required text format for each data type.
_TYPE_PATTERNS = {
    "bigint": r"[0-9]{1,18}",
    "int": r"[0-9]{1,9}",
    AMOUNT_TYPE: r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes; null if the result is empty."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``; null if it does not match that type's required format."""
    if data_type == "string":
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
