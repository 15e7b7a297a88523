"""Warehouse integrity constraints and the operators that find rows violating them.

Parquet does not enforce constraints, so every load runs these. They follow SQL semantics: a check
fails only when false, keys containing nulls are never duplicates, and null foreign keys pass.
A *batch* maps warehouse table names to DataFrames. Row-level reports require a ``row_id`` column.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.frames import stack
from seatwise.functions.columns import any_of, all_matching_labels
from seatwise.operators.skew import broadcast_or_salted_join, salted_join
from seatwise.sources.schemas import BUSINESS_COLUMNS, DIMENSIONS, FACTS, SURROGATE_KEYS
from seatwise.sources.scratch import materialise

Batch = Mapping[str, DataFrame]

OPTIONAL_COLUMNS = ("churn_date", "contract_start_date", "contract_end_date")

# Valid contract tiers, formatted as a SQL list.
_TIERS = "('Starter', 'Growth', 'Enterprise')"

# Named check constraints per table, as row-level SQL predicates that also run in databases.
CHECKS = {
    "accounts": {
        "employees": "employee_count > 0",
        "tier": f"current_tier in {_TIERS}",
        "status": "account_status in ('active', 'churned')",
        "churn_pair": "(account_status = 'churned') = (churn_date is not null)",
        "churn_order": "churn_date >= signup_date",
    },
    "tiers": {
        "name": f"contract_tier in {_TIERS}",
        "prices": "annual_list_price_per_seat > 0 and annual_cost_per_seat >= 0",
        "capacity": "capacity_threshold_pct > 0 and capacity_threshold_pct <= 1",
        "entitlement": "included_seats > 0 and included_api_calls > 0 and included_storage_gb > 0",
    },
    "usage_snapshots": {
        "nonneg": "active_seats >= 0 and api_calls_count >= 0 and storage_gb >= 0"
    },
    "deals": {
        "tier": f"contract_tier in {_TIERS}",
        "type": "deal_type in ('new_business', 'expansion', 'renewal', 'upgrade')",
        "stage": "deal_stage in ('closed_won', 'closed_lost', 'open')",
        "variant": "pricing_variant in ('control', 'test', 'not_in_test')",
        "seats": "contracted_seats > 0",
        "prices": "list_price > 0 and realized_price > 0 and unit_cost >= 0",
        "discount": "realized_price <= list_price",
        "prob": "win_probability between 0 and 1",
        "term": "contract_term_months between 1 and 60",
        "contract": (
            "(deal_stage = 'closed_won') = (contract_start_date is not null)"
            " and (deal_stage = 'closed_won') = (contract_end_date is not null)"
            " and (contract_start_date is null) = (contract_end_date is null)"
        ),
        "window": "contract_end_date > contract_start_date",
        "prob_settled": (
            "case when deal_stage = 'closed_won' then win_probability = 1"
            " when deal_stage = 'closed_lost' then win_probability = 0"
            " else deal_stage = 'open' end"
        ),
    },
}

UNIQUE_KEYS = {
    "accounts": [("account_id",), ("company_name",)],
    "tiers": [("contract_tier",), ("tier_rank",)],
    "usage_snapshots": [("account_id", "recorded_date")],
    "deals": [("deal_id",)],
}

# (child table, column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = [
    ("usage_snapshots", "account_id", "accounts"),
    ("deals", "account_id", "accounts"),
    ("deals", "contract_tier", "tiers"),
]


def _required_columns(table: str) -> list[str]:
    return [name for name in BUSINESS_COLUMNS[table] if name not in OPTIONAL_COLUMNS]


def _null_conditions(table: str) -> dict[str, Column]:
    return {name: F.isnull(name) for name in _required_columns(table)}


def _check_failure_conditions(table: str) -> dict[str, Column]:
    return {
        name: F.expr(f"({check}) is false") for name, check in CHECKS[table].items()
    }


def has_missing_value(table: str) -> Column:
    """Return a predicate that is true when any required column is null."""
    return any_of(_null_conditions(table).values())


def has_failed_check(table: str) -> Column:
    """Return a predicate that is true when any of the table's checks evaluates to false."""
    return any_of(_check_failure_conditions(table).values())


def find_failed_checks(df: DataFrame, table: str) -> DataFrame:
    """Return each row once per failed check, with the check's name in ``rule``."""
    return df.withColumn(
        "rule", F.explode(all_matching_labels(_check_failure_conditions(table)))
    )


def _tag_with_table_name(
    df: DataFrame, table: str, *columns: Column | str
) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), *columns)


def find_missing_values(batch: Batch) -> DataFrame:
    """Return one row per null value in a required column."""
    return stack(
        _tag_with_table_name(
            df,
            table,
            "row_id",
            F.explode(all_matching_labels(_null_conditions(table))).alias(
                "column_name"
            ),
        )
        for table, df in batch.items()
    )


def _unique_keys(table: str, df: DataFrame) -> list[tuple[str, ...]]:
    surrogate_key = SURROGATE_KEYS.get(table)
    return UNIQUE_KEYS[table] + (
        [(surrogate_key,)] if surrogate_key in df.columns else []
    )


def find_duplicate_keys(batch: Batch) -> DataFrame:
    """Return one violation per row and unique key whose value is duplicated in its table."""

    def serialise_keys(table: str, df: DataFrame) -> DataFrame:
        map_entries = []
        for columns in _unique_keys(table, df):
            key_value = F.when(
                ~any_of(map(F.isnull, columns)), F.concat_ws(",", *columns)
            )
            map_entries += [F.lit(",".join(columns)), key_value]
        keys = F.explode(F.create_map(*map_entries)).alias("key_name", "key_value")
        return _tag_with_table_name(df, table, keys, "row_id")

    # Serialise keys to strings so that one aggregation and one join cover all tables.
    key_values = stack(serialise_keys(*entry) for entry in batch.items()).dropna(
        subset="key_value"
    )
    join_keys = ["table_name", "key_name", "key_value"]
    duplicate_keys = (
        key_values.groupBy(*join_keys)
        .agg(F.count("*").alias("copies"), F.min("row_id").alias("first_row_id"))
        .where(F.col("copies") > 1)
    )
    return broadcast_or_salted_join(
        key_values, duplicate_keys, join_keys, spread_by="row_id", how="inner"
    ).drop("key_value")


def find_foreign_key_violations(batch: Batch) -> DataFrame:
    """Return one violation per row and foreign key with no match in the parent table."""

    def find_orphans(table: str, column: str, parent: str) -> DataFrame:
        child_rows = batch[table].dropna(subset=column)
        parent_keys = batch[parent].select(column)
        # The tiers table is far below the broadcast threshold, so its join needs no skew handling.
        hot_keys = {} if parent == "tiers" else None
        return _tag_with_table_name(
            salted_join(
                child_rows,
                parent_keys.distinct(),
                [column],
                "row_id",
                "left_anti",
                hot_keys,
            ),
            table,
            "row_id",
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("missing_value"),
        )

    return stack(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def _find_invalid_rows(batch: Batch) -> DataFrame:
    return stack(
        _tag_with_table_name(
            df.where(has_missing_value(table) | has_failed_check(table)),
            table,
            "row_id",
        )
        for table, df in batch.items()
    )


def find_violating_rows(batch: Batch) -> DataFrame:
    """Return the distinct ``table_name`` and ``row_id`` of rows that violate any constraint."""
    violations = [
        _find_invalid_rows(batch),
        find_duplicate_keys(batch),
        find_foreign_key_violations(batch),
    ]
    return stack(violations).select("table_name", "row_id").distinct()


def _find_row_violations(batch: Batch, table: str) -> DataFrame:
    """Count a table's not-null, check and foreign key violations in a single scan."""
    conditions = {
        f"required {name}": is_null for name, is_null in _null_conditions(table).items()
    }
    conditions |= {
        f"check {name}": failed
        for name, failed in _check_failure_conditions(table).items()
    }
    parents = {
        column: parent for child, column, parent in FOREIGN_KEYS if child == table
    }
    violation_labels = F.when(
        any_of(conditions.values()), F.array_join(all_matching_labels(conditions), ",")
    ).alias("found")
    counts = batch[table].groupBy(violation_labels, *parents).count()
    for column, parent in parents.items():
        parent_keys = (
            batch[parent].select(column, F.lit(True).alias("known")).distinct()
        )
        orphan_label = F.when(
            F.isnotnull(column) & F.isnull("known"), f"foreign_key {column}"
        )
        counts = counts.join(parent_keys, column, "left")
        counts = counts.withColumn(
            "found", F.concat_ws(",", "found", orphan_label)
        ).drop("known")
    violations = counts.withColumn("found", F.explode(F.split("found", ","))).where(
        "found <> ''"
    )
    kind, rule = (F.split("found", " ")[index] for index in (0, 1))
    return _tag_with_table_name(
        violations, table, kind.alias("kind"), rule.alias("rule"), "count"
    )


def count_violations(batch: Batch) -> DataFrame:
    """Count the ``rows`` violating each constraint, by ``table_name``, ``kind`` and ``rule``.

    This needs neither row IDs nor a join back to the source rows, so it is the cheap way to
    accept or reject a batch. The result is empty for a valid batch.
    """
    violations = [_find_row_violations(batch, table) for table in batch]
    for table, df in batch.items():
        for key in _unique_keys(table, df):
            duplicate_keys = (
                df.dropna(subset=key).groupBy(*key).count().where(F.col("count") > 1)
            )
            labels = F.lit("unique").alias("kind"), F.lit(",".join(key)).alias("rule")
            violations.append(
                _tag_with_table_name(duplicate_keys, table, *labels, "count")
            )
    return (
        stack(violations)
        .groupBy("table_name", "kind", "rule")
        .agg(F.sum("count").alias("rows"))
    )


def constraint_report(batch: Batch) -> DataFrame:
    """Return the ``violating_rows`` count for every constraint, including those that pass."""
    constraints = [(table, "foreign_key", column) for table, column, _ in FOREIGN_KEYS]
    for table, df in batch.items():
        constraints += [
            (table, "required", column) for column in _required_columns(table)
        ]
        constraints += [(table, "check", name) for name in CHECKS[table]]
        constraints += [
            (table, "unique", ",".join(key)) for key in _unique_keys(table, df)
        ]
    counts = count_violations(batch)
    join_keys = ["table_name", "kind", "rule"]
    return (
        counts.sparkSession.createDataFrame(
            pa.table(list(zip(*constraints)), join_keys)
        )
        .join(counts, join_keys, "left")
        .select(*join_keys, F.zeroifnull("rows").alias("violating_rows"))
    )


def filter_by_table(violations: DataFrame, table: str) -> DataFrame:
    """Filter violations to one table and drop the ``table_name`` column."""
    return violations.where(F.col("table_name") == table).drop("table_name")


def find_rejected_rows(batch: Batch) -> DataFrame:
    """Return the rows to reject so the rest satisfy all constraints, each with its first reason.

    An ``invalid`` row lacks a required value or fails a check. A ``duplicate`` shares a key with
    an earlier row that is not invalid. An ``orphan`` references a missing or rejected account or
    tier, so dimensions are validated before facts.
    """

    def tag_with_outcome(outcome: str, df: DataFrame) -> DataFrame:
        return df.select(
            "table_name", "row_id", F.lit(outcome).alias("outcome")
        ).distinct()

    valid_batch = {
        table: df.where(~has_missing_value(table) & ~has_failed_check(table))
        for table, df in batch.items()
    }
    later_occurrences = find_duplicate_keys(valid_batch).where(
        F.col("row_id") > F.col("first_row_id")
    )
    duplicates = materialise(tag_with_outcome("duplicate", later_occurrences))
    parents = {
        table: valid_batch[table].join(
            filter_by_table(duplicates, table), "row_id", "left_anti"
        )
        for table in DIMENSIONS
    }
    fk_violations = find_foreign_key_violations(
        parents | {table: valid_batch[table] for table in FACTS}
    )
    orphans = tag_with_outcome("orphan", fk_violations).join(
        duplicates, ["table_name", "row_id"], "left_anti"
    )
    invalid_rows = _find_invalid_rows(batch).withColumn("outcome", F.lit("invalid"))
    return stack([invalid_rows, duplicates, orphans])
