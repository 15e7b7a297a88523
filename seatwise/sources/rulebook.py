"""Parse revisions of the nested JSON pricing rulebook and flatten them to one row per tier."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.policy import DiscountPolicy, ExpansionPolicy, Policy, PriceTestDesign
from seatwise.sources.schemas import ACCOUNT_COLUMNS, DEAL_COLUMNS, TIER_COLUMNS

# Use wider decimal types than the rate card so that calculations get the unrounded values.
_AMOUNT = "decimal(16,6)"
_COUNT = "decimal(22,2)"
_RATE = "decimal(12,8)"

RULEBOOK_SCHEMA = f"""
    description string,
    currency string,
    experiment struct<
        window_start: date,
        window_end: date,
        eligible_deal_types: array<string>,
        stratification: array<string>>,
    discount_governance struct<
        approval_bands: array<struct<max_discount_pct: {_RATE}, approver: string>>,
        floor_margin_pct: {_RATE}>,
    expansion_rules struct<
        capacity_threshold_pct: {_RATE},
        sustained_months_required: int,
        readiness_index_weights: struct<
            seat_utilization: double, api_utilization: double, storage_utilization: double>>,
    tiers map<string, struct<
        rank: {_COUNT},
        annual_list_price_per_seat: {_AMOUNT},
        annual_cost_to_serve_per_seat: {_AMOUNT},
        entitlements: struct<
            included_seats: {_COUNT},
            included_api_calls: {_COUNT},
            included_storage_gb: {_AMOUNT}>,
        elasticity_coefficient: {_RATE},
        test_list_uplift_pct: {_RATE},
        discount: struct<control_mean_pct: {_RATE}, test_mean_pct: {_RATE}, max_pct: {_RATE}>,
        annual_churn_rate: double>>
"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_rulebook_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single JSON file as a ``rule_books`` table with one revision."""
    raw_df = spark.read.text(path, wholetext=True)
    return raw_df.select(
        F.lit(1).cast("bigint").alias("revision"), F.col("value").alias("rules_json")
    )


def _is_json(text: Column) -> Column:
    # Spark stops parsing after the first JSON value. Wrapping the document in a two-element array
    # makes parsing fail if it is truncated or has trailing content.
    pair = F.from_json(
        F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.array_size(pair) == 2


def _parse_valid_revisions(rulebooks_df: DataFrame) -> DataFrame:
    valid_df = rulebooks_df.where(_is_json(F.col("rules_json")))
    return valid_df.select(
        "revision",
        (F.col("revision") == valid_df.agg(F.max("revision")).scalar()).alias(
            "is_current"
        ),
        F.from_json("rules_json", RULEBOOK_SCHEMA, _STRICT_JSON_OPTIONS).alias("rules"),
    )


def get_tier_rules(rulebooks_df: DataFrame) -> DataFrame:
    """Return one row per tier and valid JSON revision, flagging the latest as ``is_current``."""
    exploded_df = _parse_valid_revisions(rulebooks_df).select(
        "revision",
        "is_current",
        "rules.expansion_rules.capacity_threshold_pct",
        F.explode("rules.tiers").alias("contract_tier", "tier"),
    )
    return exploded_df.select(
        "revision",
        "is_current",
        "contract_tier",
        "capacity_threshold_pct",
        F.col("tier.rank").alias("tier_rank"),
        "tier.annual_list_price_per_seat",
        F.col("tier.annual_cost_to_serve_per_seat").alias("annual_cost_per_seat"),
        "tier.entitlements.*",
        "tier.elasticity_coefficient",
        "tier.test_list_uplift_pct",
        F.col("tier.discount.control_mean_pct").alias("control_discount"),
        F.col("tier.discount.test_mean_pct").alias("test_discount"),
        F.col("tier.discount.max_pct").alias("max_discount"),
        "tier.annual_churn_rate",
    )


def get_current_rules(rulebooks_df: DataFrame) -> DataFrame:
    """Return the :func:`get_tier_rules` rows for the current revision."""
    return get_tier_rules(rulebooks_df).where("is_current")


def get_rate_cards(rulebooks_df: DataFrame) -> DataFrame:
    """Return each revision's rate card, cast to the ``tiers`` schema. Missing fields are null."""
    price = F.col("annual_list_price_per_seat")
    cost = F.col("annual_cost_per_seat")
    typed_cols = [
        F.col(name).try_cast(dtype).alias(name) for name, dtype in TIER_COLUMNS.items()
    ]
    return (
        get_tier_rules(rulebooks_df)
        .withColumn("target_gross_margin_pct", F.try_divide(price - cost, price))
        .select("revision", *typed_cols, "is_current")
    )


def get_current_rate_card(rulebooks_df: DataFrame) -> DataFrame:
    """Build the ``tiers`` table from the current revision."""
    return get_rate_cards(rulebooks_df).where("is_current").select(*TIER_COLUMNS)


def _parse_strata(columns: list[str] | None) -> tuple[str, ...] | None:
    """Validate and deduplicate strata, dropping ``contract_tier`` as it is always implied."""
    if columns is None:
        return None
    if unknown := [
        name for name in columns if name not in DEAL_COLUMNS | ACCOUNT_COLUMNS
    ]:
        raise ValueError(
            f"the rulebook stratifies on {unknown}: no columns of deals or accounts"
        )
    return tuple(name for name in dict.fromkeys(columns) if name != "contract_tier")


def get_current_policy(rulebooks_df: DataFrame) -> Policy:
    """Build the policy from the current revision, using defaults for unspecified parameters."""
    rules = (
        _parse_valid_revisions(rulebooks_df)
        .where("is_current")
        .select(
            "rules.experiment.*",
            "rules.discount_governance.*",
            "rules.expansion_rules.*",
        )
        .select("*", "readiness_index_weights.*")
        .first()
    )
    if rules is None:
        raise ValueError("no revision of the rulebook is valid JSON")

    def apply_overrides(defaults, **values):
        overrides = {name: value for name, value in values.items() if value is not None}
        return replace(defaults, **overrides)

    return Policy(
        price_test=apply_overrides(
            PriceTestDesign(),
            window_start=rules.window_start,
            window_end=rules.window_end,
            eligible_types=tuple(rules.eligible_deal_types or ()) or None,
            strata=_parse_strata(rules.stratification),
        ),
        discounts=apply_overrides(
            DiscountPolicy(),
            bands=tuple(sorted(tuple(band) for band in rules.approval_bands or ()))
            or None,
            margin_floor=rules.floor_margin_pct,
        ),
        expansion=apply_overrides(
            ExpansionPolicy(),
            seat_weight=rules.seat_utilization,
            api_weight=rules.api_utilization,
            storage_weight=rules.storage_utilization,
            sustained_months=rules.sustained_months_required,
        ),
    )
