"""Explicit schemas for all input tables. Readers never infer column types."""

from collections.abc import Mapping
from decimal import Decimal

ACCOUNT_COLUMNS = {
    "account_id": "bigint",
    "company_name": "string",
    "industry": "string",
    "region": "string",
    "employee_count": "int",
    "signup_date": "date",
    "current_tier": "string",
    "account_status": "string",
    "churn_date": "date",
}

TIER_COLUMNS = {
    "contract_tier": "string",
    "tier_rank": "smallint",
    "annual_list_price_per_seat": "decimal(12,2)",
    "annual_cost_per_seat": "decimal(12,2)",
    "included_seats": "int",
    "included_api_calls": "bigint",
    "included_storage_gb": "decimal(12,2)",
    "elasticity_coefficient": "decimal(6,3)",
    "test_list_uplift_pct": "decimal(6,4)",
    "capacity_threshold_pct": "decimal(6,4)",
    "target_gross_margin_pct": "decimal(6,4)",
}

USAGE_MEASURES = {
    "active_seats": "int",
    "api_calls_count": "bigint",
    "storage_gb": "decimal(12,2)",
}

USAGE_COLUMNS = {"account_id": "bigint", "recorded_date": "date", **USAGE_MEASURES}

# The fifteen writable ledger columns. Prices and cost are annual totals for the whole deal.
DEAL_COLUMNS = {
    "account_id": "bigint",
    "deal_id": "string",
    "contract_tier": "string",
    "deal_type": "string",
    "deal_stage": "string",
    "pricing_variant": "string",
    "contracted_seats": "int",
    "list_price": "decimal(14,2)",
    "realized_price": "decimal(14,2)",
    "unit_cost": "decimal(14,2)",
    "win_probability": "decimal(5,4)",
    "contract_term_months": "smallint",
    "contract_start_date": "date",
    "contract_end_date": "date",
    "close_date": "date",
}

# Columns of one deal version in the CRM, where crm_stage replaces deal_stage.
CRM_DEAL_COLUMNS = {
    "crm_stage" if name == "deal_stage" else name: dtype
    for name, dtype in DEAL_COLUMNS.items()
}

# The four warehouse tables without their surrogate keys, dimensions before facts.
BUSINESS_COLUMNS = {
    "accounts": ACCOUNT_COLUMNS,
    "tiers": TIER_COLUMNS,
    "usage_snapshots": USAGE_COLUMNS,
    "deals": DEAL_COLUMNS,
}
DIMENSIONS = ("accounts", "tiers")
FACTS = ("usage_snapshots", "deals")

# Source system row IDs. Passed through unchanged, and null for rows that originate elsewhere.
SURROGATE_KEYS = {"usage_snapshots": "metric_id", "deals": "transaction_id"}

# Maps each warehouse table to its staging table in a raw batch.
STAGED_NAMES = {
    "accounts": "staged_accounts",
    "tiers": "staged_tiers",
    "usage_snapshots": "staged_usage",
    "deals": "staged_deals",
}

# The names of the fact tables in a later extract of the same warehouse.
LATER_NAMES = {"usage_snapshots": "later_usage", "deals": "later_deals"}

# Default values for columns that are missing entirely from the input files.
COLUMN_DEFAULTS = {
    "account_status": "active",
    "capacity_threshold_pct": Decimal("0.85"),
}

SCHEMAS = {
    "accounts": ACCOUNT_COLUMNS,
    "tiers": TIER_COLUMNS,
    "usage_snapshots": {"metric_id": "bigint", **USAGE_COLUMNS},
    "deals": {"transaction_id": "bigint", **DEAL_COLUMNS},
    "deal_changes": {
        "change_seq": "bigint",
        **CRM_DEAL_COLUMNS,
        "modified_at": "timestamp_ntz",
        "polled_at": "timestamp_ntz",
        "rep_note": "string",
    },
    "meter_readings": {
        "reading_id": "bigint",
        "account_id": "bigint",
        "read_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **USAGE_MEASURES,
    },
    "deal_csv_lines": {"line_id": "bigint", "raw_line": "string"},
    "rule_books": {"revision": "bigint", "rules_json": "string"},
    **{
        staged_name: {"row_id": "bigint", **BUSINESS_COLUMNS[table]}
        for table, staged_name in STAGED_NAMES.items()
    },
    "measure_requests": {
        "request_id": "bigint",
        "measures": "array<string>",
        "group_by": "array<string>",
        "filters": "array<struct<attribute: string, allowed: array<string>>>",
    },
}
SCHEMAS |= {later_name: SCHEMAS[table] for table, later_name in LATER_NAMES.items()}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
