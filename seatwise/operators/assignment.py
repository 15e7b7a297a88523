"""Assign accounts to price test arms and audit the ledger against the experiment design."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import all_matching_labels, alias_columns
from seatwise.functions.dates import date_literal, month_ordinal
from seatwise.functions.deals import ARMS, NOT_IN_TEST, entry_order, in_price_test
from seatwise.functions.numeric import safe_divide, snap_to_zero
from seatwise.operators.ranking import with_running_totals
from seatwise.operators.skew import salted_join
from seatwise.policy import CALENDAR_SPAN, PriceTestDesign

_BLOCKING_COLUMNS = ("current_tier", "signup_month")


def _get_first_deals(deals: DataFrame, **fields: str) -> DataFrame:
    """Select columns from each account's earliest deal, aliased as ``new_name="column"``."""
    selected_fields = F.struct(
        *[F.col(column).alias(name) for name, column in fields.items()]
    )
    first_deal = F.min_by(
        selected_fields, F.struct("close_date", entry_order(), "deal_id")
    )
    return (
        deals.groupBy("account_id")
        .agg(first_deal.alias("first"))
        .select("account_id", "first.*")
    )


def _with_baseline_seats(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Add the seat count of each account's first new-business deal, or 0 if it has none."""
    new_business = deals.where(F.col("deal_type") == "new_business")
    baselines = _get_first_deals(new_business, baseline_seats="contracted_seats")
    return accounts.join(baselines, "account_id", "left").fillna({"baseline_seats": 0})


def _in_window(design: PriceTestDesign) -> Column:
    start = date_literal(design.window_start)
    end = date_literal(design.window_end)
    return F.col("close_date").between(start, end)


def _is_eligible_type(design: PriceTestDesign) -> Column:
    return F.col("deal_type").isin(*design.eligible_types)


def assign_matched_pairs(
    accounts: DataFrame, deals: DataFrame, seed: int = 0
) -> DataFrame:
    """Pair accounts by size within each tier and signup month, and assign one to each arm.

    A hash of the seed and the pair selects the test account, so assignment is independent of
    row order and partitioning. An unpaired last account in a block goes to the control arm.
    """
    account_baselines = _with_baseline_seats(accounts, deals).select(
        "account_id",
        "current_tier",
        F.trunc("signup_date", "month").alias("signup_month"),
        "baseline_seats",
    )
    ranked_accounts = with_running_totals(
        account_baselines,
        ["baseline_seats", "account_id"],
        {"place": F.lit(1)},
        keys=_BLOCKING_COLUMNS,
    )
    rank = F.col("place")
    pair_no = F.shiftright(rank + 1, 1)
    is_paired = pair_no * 2 <= F.col("place_total")
    test_parity = F.pmod(F.xxhash64(F.lit(seed), *_BLOCKING_COLUMNS, pair_no), F.lit(2))
    return ranked_accounts.select(
        *account_baselines.columns,
        pair_no.alias("pair_no"),
        is_paired.alias("paired"),
        F.when(is_paired & (rank % 2 == test_parity), "test")
        .otherwise("control")
        .alias("arm"),
    )


def get_observed_arms(deals: DataFrame) -> DataFrame:
    """Return the ``arm`` and ``contract_tier`` of each account's first labelled deal."""
    labelled_deals = deals.where(in_price_test())
    return _get_first_deals(
        labelled_deals, arm="pricing_variant", contract_tier="contract_tier"
    )


def label_exposure(
    deals: DataFrame, arms: DataFrame, design: PriceTestDesign = PriceTestDesign()
) -> DataFrame:
    """Label eligible deals with their account's arm and all other deals as not in the test.

    ``arms`` holds ``account_id`` and ``arm``, either assigned or observed.
    """
    account_arms = arms.select("account_id", F.col("arm").alias("account_arm"))
    is_eligible = _in_window(design) & _is_eligible_type(design)
    variant = F.coalesce(F.when(is_eligible, F.col("account_arm")), F.lit(NOT_IN_TEST))
    return salted_join(deals, account_arms, ["account_id"], spread_by="deal_id").select(
        "deal_id",
        "account_id",
        "account_arm",
        is_eligible.alias("eligible"),
        variant.alias("pricing_variant"),
        (variant != F.col("pricing_variant")).alias("relabelled"),
    )


def audit_experiment_integrity(
    deals: DataFrame, design: PriceTestDesign = PriceTestDesign()
) -> DataFrame:
    """Return one row per deal and violation of the experiment design."""
    is_labelled = in_price_test()
    in_window = _in_window(design)
    is_eligible_type = _is_eligible_type(design)
    has_control, has_test = (F.bool_or(F.col("pricing_variant") == arm) for arm in ARMS)
    experiment_accounts = (
        deals.where(is_labelled)
        .groupBy("account_id")
        .agg((has_control & has_test).alias("in_both_arms"))
    )
    in_both_arms = F.col("in_both_arms")
    findings = all_matching_labels(
        {
            "outside_window": is_labelled & ~in_window,
            "ineligible_type": is_labelled & ~is_eligible_type,
            "still_open": is_labelled & (F.col("deal_stage") == "open"),
            "two_price_cards": is_labelled & in_both_arms,
            "missed_exposure": ~is_labelled & in_both_arms.isNotNull(),
        }
    )
    deals_to_audit = deals.where(is_labelled | (in_window & is_eligible_type))
    return salted_join(
        deals_to_audit, experiment_accounts, ["account_id"], spread_by="deal_id"
    ).select(
        "deal_id", F.explode(findings).alias("finding"), "account_id", "pricing_variant"
    )


def compute_arm_balance(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute covariate balance between arms per tier, for headcount, signup month and seats."""
    calendar_start = month_ordinal(date_literal(CALENDAR_SPAN[0]))
    signup_month = month_ordinal("signup_date") - calendar_start + 1
    covariates = (
        _with_baseline_seats(
            get_observed_arms(deals).join(accounts, "account_id"), deals
        )
        .withColumn("signup_month", signup_month)
        .unpivot(
            ["contract_tier", "arm"],
            ["employee_count", "signup_month", "baseline_seats"],
            "covariate",
            "value",
        )
    )
    moments = {}
    for arm in ARMS:
        value = F.when(F.col("arm") == arm, F.col("value"))
        moments |= {
            f"{arm}_accounts": F.count(value),
            f"{arm}_mean": F.avg(value),
            f"{arm}_var": F.var_samp(value),
        }
    pooled_std = snap_to_zero(
        F.sqrt((F.col("control_var") + F.col("test_var")) / 2), 1e-7
    )
    return (
        covariates.groupBy("contract_tier", "covariate")
        .agg(*alias_columns(moments))
        .select(
            "contract_tier",
            "covariate",
            "control_accounts",
            "test_accounts",
            "control_mean",
            "test_mean",
            safe_divide(F.col("test_mean") - F.col("control_mean"), pooled_std).alias(
                "std_difference"
            ),
        )
    )
