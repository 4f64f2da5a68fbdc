"""Schemas of the tables that the library reads and returns."""

from __future__ import annotations

from collections.abc import Mapping

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# One row per paid procedure. There is no primary key: duplicate rows are separate payments.
CLAIMS_SCHEMA = {
    "member_id": "bigint",
    "provider_id": "bigint",
    "procedure_code": "string",
    "paid_amt": AMOUNT_TYPE,
    "treatment_date": "date",
    "billing_date": "date",
    "prov_specialism": "int",
    "billing_party": "string",
}

# Maps each claims column to its header name in a CSV export.
CSV_HEADERS = {
    "member_id": "Member_ID",
    "provider_id": "Provider_ID",
    "procedure_code": "Procedure_code",
    "paid_amt": "Paid_amt",
    "treatment_date": "Treatment_date",
    "billing_date": "Billing_date",
    "prov_specialism": "Prov_specialism",
    "billing_party": "Billing_party",
}

# A visit consists of all lines with the same provider, member and treatment date.
VISIT_KEY = ["provider_id", "member_id", "treatment_date"]

# One row per detector finding: its severity, the amount at risk and the detector's weight.
HITS_SCHEMA = {
    "provider_id": "bigint",
    "model": "string",
    "score": "double",
    "monetary": "double",
    "weight": "double",
}

TABLE_SCHEMAS = {
    "claims": CLAIMS_SCHEMA,
    "claim_files": {
        "file_id": "bigint",
        "line_no": "int",
        "exported_at": "timestamp_ntz",
        "line_text": "string",
    },
    "visit_corrections": {
        "correction_id": "bigint",
        "received_at": "timestamp_ntz",
        "provider_id": "bigint",
        "member_id": "bigint",
        "treatment_date": "date",
        "billing_date": "date",
        "prov_specialism": "int",
        "billing_party": "string",
        "new_lines": f"array<struct<procedure_code: string, paid_amt: {AMOUNT_TYPE}>>",
    },
    "billing_cycles": {
        "provider_id": "bigint",
        "billing_cycle": "string",
        "lag_days": "int",
    },
    "billing_batches": {"provider_id": "bigint", "batch_date": "date"},
    "scenario_hits": {**HITS_SCHEMA, "reported_at": "timestamp_ntz"},
    "investigations": {
        "case_id": "bigint",
        "provider_id": "bigint",
        "opened_on": "date",
        "closed_on": "date",
        "outcome": "string",
    },
    "tariff": {"procedure_code": "string", "list_price": AMOUNT_TYPE},
    "code_rules": {
        "rule_id": "bigint",
        "first_code": "string",
        "second_code": "string",
        "min_days": "int",
        "max_days": "int",
        "unit_loss": AMOUNT_TYPE,
    },
    "detector_settings": {
        "profile_name": "string",
        "detector": "string",
        "weight": "double",
        "peer_grouping": "string",
        "outlier_rule": "string",
        "detector_mode": "string",
        "max_number": "int",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
