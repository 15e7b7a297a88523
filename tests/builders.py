"""Build small input tables for tests. All names and figures are synthetic."""

import calendar
import json
import re
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seatwise import Tables
from seatwise.sources.schemas import SCHEMAS, TIER_COLUMNS

_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    SCHEMAS["measure_requests"]["filters"]: pa.list_(
        pa.struct({"attribute": pa.string(), "allowed": pa.list_(pa.string())})
    ),
}

_id_counter = count(1)

TIERS = [
    dict(zip(TIER_COLUMNS, values))
    for values in [
        ("Starter", 1, 240, 90, 25, 1000, 100, -1.5, 0.08, 0.85, 0.625),
        ("Growth", 2, 160, 48, 100, 4000, 400, -1.0, 0.05, 0.85, 0.7),
        ("Enterprise", 3, 120, 30, 500, 20000, 2000, -0.4, 0.1, 0.9, 0.75),
    ]
]


def add_months(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def account(account_id: int, **changed) -> dict:
    return {
        "account_id": account_id,
        "company_name": f"Company {account_id}",
        "industry": "Software",
        "region": "North",
        "employee_count": 50,
        "signup_date": "2024-01-10",
        "current_tier": "Starter",
        "account_status": "active",
        "churn_date": None,
    } | changed


def deal(
    account_id: int = 1, price=1200, start="2024-01-15", end="2027-01-15", **changed
) -> dict:
    """Build a deal row at list price. ``deal_stage`` defaults to ``closed_won``."""
    stage = changed.get("deal_stage", "closed_won")
    transaction_id = next(_id_counter)
    return {
        "transaction_id": transaction_id,
        "account_id": account_id,
        "deal_id": f"D-{transaction_id}",
        "contract_tier": "Starter",
        "deal_type": "new_business",
        "deal_stage": stage,
        "pricing_variant": "not_in_test",
        "contracted_seats": 10,
        "list_price": price,
        "realized_price": price,
        "unit_cost": 0,
        "win_probability": {"closed_won": 1, "closed_lost": 0}.get(stage, 0.5),
        "contract_term_months": 12,
        "contract_start_date": start if stage == "closed_won" else None,
        "contract_end_date": end if stage == "closed_won" else None,
        "close_date": start,
    } | changed


def snapshot(
    account_id: int, recorded_date, seats: int = 0, api: int = 0, storage=0
) -> dict:
    return {
        "metric_id": next(_id_counter),
        "account_id": account_id,
        "recorded_date": recorded_date,
        "active_seats": seats,
        "api_calls_count": api,
        "storage_gb": storage,
    }


def change(
    change_seq: int,
    deal_id: str,
    stage_label: str,
    timestamp="2026-05-01 10:00",
    **changed,
) -> dict:
    feed_fields = {
        "change_seq": change_seq,
        "crm_stage": stage_label,
        "modified_at": timestamp,
        "polled_at": timestamp,
    }
    return deal(deal_id=deal_id, win_probability=0.5) | feed_fields | changed


def reading(
    reading_id: int, account_id: int | None, timestamp, seats=1, api=1, storage=1
) -> dict:
    feed_fields = {
        "reading_id": reading_id,
        "read_at": timestamp,
        "received_at": timestamp,
    }
    return snapshot(account_id, None, seats, api, storage) | feed_fields


def rule_book(revision: int = 1, tiers: list[dict] = TIERS, **sections) -> dict:
    tier_rules = {
        tier["contract_tier"]: {
            "rank": tier["tier_rank"],
            "annual_list_price_per_seat": tier["annual_list_price_per_seat"],
            "annual_cost_to_serve_per_seat": tier["annual_cost_per_seat"],
            "entitlements": {
                name: tier[name] for name in tier if name.startswith("included_")
            },
            "elasticity_coefficient": tier["elasticity_coefficient"],
            "test_list_uplift_pct": tier["test_list_uplift_pct"],
            "discount": {
                "control_mean_pct": 0.1,
                "test_mean_pct": 0.1,
                "max_pct": 0.25,
            },
            "annual_churn_rate": 0.6 / tier["tier_rank"] ** 3,
        }
        for tier in tiers
    }
    rules = {
        "expansion_rules": {"capacity_threshold_pct": 0.85},
        "tiers": tier_rules,
    } | sections
    return {"revision": revision, "rules_json": json.dumps(rules, indent=1)}


def with_row_ids(rows: list[dict]) -> list[dict]:
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows, 1)]


def _arrow_column(values: list, dtype: str) -> pa.Array:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype):
        precision, scale = map(int, decimal_match.groups())
        values = [None if v is None else round(Decimal(str(v)), scale) for v in values]
        return pa.array(values, pa.decimal128(precision, scale))
    if parse := {
        "date": date.fromisoformat,
        "timestamp_ntz": datetime.fromisoformat,
    }.get(dtype):
        values = [parse(value) if isinstance(value, str) else value for value in values]
    return pa.array(values, _ARROW_TYPES[dtype])


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = SCHEMAS[table_name].items()
    return pa.table(
        {c: _arrow_column([row.get(c) for row in rows], dtype) for c, dtype in columns}
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )
    return spark.createDataFrame(arrow_table(table_name, rows), schema)


def tables(
    spark: SparkSession, accounts=(), deals=(), usage=(), tiers=TIERS, as_of=None
) -> Tables:
    rows_by_table = {
        "accounts": accounts,
        "deals": deals,
        "usage_snapshots": usage,
        "tiers": tiers,
    }
    dfs = {
        name: make_df(spark, name, list(rows)) for name, rows in rows_by_table.items()
    }
    return Tables.from_frames(as_of, **dfs)


def write_input_folder(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
