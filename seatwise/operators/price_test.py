"""Stratified analysis of an A/B price test.

Deal types differ so much in size that a random imbalance in deal mix between the arms can
outweigh the price effect. The arms are therefore compared within each stratum, and only in
*paired* strata, where both arms won seats. Two outcomes at the same exposure are then summed:

``legacy_*``
    the control arm's results on the old price card;
``raised_*``
    the test arm's results, scaled to the control arm's number of opportunities.

Every estimate is a ratio of those sums, so the ledger is scanned and aggregated just once.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.frames import sum_by
from seatwise.functions.columns import first_matching_label, alias_columns
from seatwise.functions.deals import ARMS, in_price_test, is_won, margin
from seatwise.functions.numeric import (
    MONEY,
    is_at_least,
    round_half_up,
    to_percent,
    safe_divide,
    relative_change,
    snap_to_zero,
)
from seatwise.operators.skew import salted_join
from seatwise.policy import PriceTestDesign
from seatwise.sources.tables import Tables

TIER_SEGMENT = ("contract_tier",)

REJECT = "REJECT - margin dilutive"
ADOPT = "ADOPT"
MARGINAL = "ADOPT - marginal"


def join_deals_to_accounts(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join the deals in either arm of the price test to their account attributes."""
    experiment_deals = deals.where(in_price_test())
    return salted_join(
        experiment_deals, accounts, ["account_id"], spread_by="deal_id", how="inner"
    )


def with_strata(tables: Tables, design: PriceTestDesign) -> DataFrame:
    """Return deals with all stratification columns, joining to accounts if any are missing."""
    if set(design.strata) <= set(tables.deals.columns):
        return tables.deals
    return join_deals_to_accounts(tables.deals, tables.accounts)


def arm_amounts() -> dict[str, Column]:
    """Return per-deal expressions for each arm's opportunities, wins, seats, value and margin."""
    amounts = {}
    for arm in ARMS:
        in_arm = F.col("pricing_variant") == arm
        won_in_arm = in_arm & is_won()
        amounts |= {
            f"{arm}_opps": in_arm.cast("int"),
            f"{arm}_won": won_in_arm.cast("int"),
            f"{arm}_seats": F.when(won_in_arm, F.col("contracted_seats")),
            f"{arm}_list": F.when(won_in_arm, F.col("list_price")),
            f"{arm}_acv": F.when(won_in_arm, F.col("realized_price")),
            f"{arm}_margin": F.when(won_in_arm, margin()),
        }
    return amounts


def is_paired() -> Column:
    """Return whether both arms won seats."""
    return (F.col("control_seats") > 0) & (F.col("test_seats") > 0)


def with_outcomes(
    strata: DataFrame, amounts: Sequence[str] = ("won", "seats", "acv", "margin")
) -> DataFrame:
    """Add the legacy and raised outcomes to arm totals per stratum; null where unpaired.

    ``repriced_acv`` is the control arm's seats valued at the test arm's price per seat.
    """
    exposure_ratio = safe_divide("control_opps", "test_opps")
    outcomes = {
        "legacy_opps": F.col("control_opps"),
        "repriced_acv": F.col("control_seats") * safe_divide("test_acv", "test_seats"),
    }
    for name in amounts:
        outcomes[f"legacy_{name}"] = F.col(f"control_{name}")
        outcomes[f"raised_{name}"] = F.col(f"test_{name}") * exposure_ratio
    paired = is_paired()
    return strata.withColumns(
        {name: F.when(paired, value) for name, value in outcomes.items()}
    )


def price_change() -> Column:
    """Return the relative change in price per seat, weighted by the control arm's seat mix."""
    return relative_change("repriced_acv", "legacy_acv")


def quantity_change() -> Column:
    """Return the relative change in seats per opportunity, at the control arm's opportunity mix."""
    return relative_change("raised_seats", "legacy_seats")


def elasticity() -> Column:
    """Return the price elasticity of demand, or null if the price did not change."""
    return safe_divide(quantity_change(), price_change())


def aggregate_by_stratum(deals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each arm's totals and variance of seats per opportunity, grouped by ``keys``."""
    seats_won = F.when(is_won(), F.col("contracted_seats")).otherwise(0)
    agg_exprs = {name: F.sum(amount) for name, amount in arm_amounts().items()}
    for arm in ARMS:
        seats = F.when(F.col("pricing_variant") == arm, seats_won)
        agg_exprs[f"{arm}_seat_var"] = F.zeroifnull(F.var_samp(seats))
    return deals.where(in_price_test()).groupBy(*keys).agg(*alias_columns(agg_exprs))


def _aggregate_paired_strata(
    deals: DataFrame, segment: Sequence[str], design: PriceTestDesign
) -> DataFrame:
    """Compute additive metrics per paired stratum, including the outcomes' sampling variances."""
    variances = {}
    for outcome, arm in zip(("legacy", "raised"), ARMS):
        scale = safe_divide(F.pow("control_opps", F.lit(2)), f"{arm}_opps")
        win_rate = safe_divide(f"{arm}_won", f"{arm}_opps")
        variances[f"{outcome}_seats_var"] = scale * F.col(f"{arm}_seat_var")
        variances[f"{outcome}_won_var"] = scale * win_rate * (1 - win_rate)
    strata = aggregate_by_stratum(deals, [*segment, *design.strata]).where(is_paired())
    return (
        with_outcomes(strata)
        .withColumns(variances)
        .drop(*design.strata, "control_seat_var", "test_seat_var")
    )


def compute_stratified_totals(
    deals: DataFrame,
    segment: Sequence[str] = TIER_SEGMENT,
    design: PriceTestDesign = PriceTestDesign(),
) -> DataFrame:
    """Sum arm totals, outcomes and their variances over each segment's paired strata."""
    return sum_by(_aggregate_paired_strata(deals, segment, design), segment)


def _log_volume_standard_error() -> Column:
    """Return the standard error of ``log(raised_seats / legacy_seats)``."""
    return F.sqrt(
        safe_divide("raised_seats_var", F.pow("raised_seats", F.lit(2)))
        + safe_divide("legacy_seats_var", F.pow("legacy_seats", F.lit(2)))
    )


def _with_effects(totals: DataFrame, design: PriceTestDesign) -> DataFrame:
    """Add price and volume changes, elasticity with its confidence interval, and ``volume_effect``.

    The interval uses the delta method on the log of the volume ratio. It treats the price
    change as known and deals as independent; ``bootstrap_elasticity`` assumes neither.
    """
    log_std_error = _log_volume_standard_error()
    lower, upper = (
        relative_change(
            F.col("raised_seats") * F.exp(z * log_std_error), "legacy_seats"
        )
        for z in (-design.z, design.z)
    )
    changes = totals.withColumns(
        {
            "price_change": price_change(),
            "quantity_change": quantity_change(),
            "quantity_lo": lower,
            "quantity_hi": upper,
        }
    )
    bounds = [
        safe_divide(bound, "price_change") for bound in ("quantity_lo", "quantity_hi")
    ]
    significance_conditions = {
        "significant decline": F.col("quantity_hi") < 0,
        "significant increase": F.col("quantity_lo") > 0,
    }
    return changes.withColumns(
        {
            "elasticity": safe_divide("quantity_change", "price_change"),
            # A price cut reverses the order of the bounds.
            "elasticity_ci_lo": F.least(*bounds),
            "elasticity_ci_hi": F.greatest(*bounds),
            "volume_effect": first_matching_label(
                significance_conditions, otherwise="not significant"
            ),
        }
    )


def estimate_price_elasticity(
    deals: DataFrame,
    segment: Sequence[str] = TIER_SEGMENT,
    design: PriceTestDesign = PriceTestDesign(),
) -> DataFrame:
    """Estimate unrounded elasticity, confidence bounds and relative margin uplift per segment."""
    return _with_effects(
        compute_stratified_totals(deals, segment, design), design
    ).select(
        *segment,
        "control_opps",
        "test_opps",
        "price_change",
        "quantity_change",
        "elasticity",
        "elasticity_ci_lo",
        "elasticity_ci_hi",
        "volume_effect",
        relative_change("raised_margin", "legacy_margin").alias("margin_uplift"),
    )


def _tier_only_columns(design: PriceTestDesign) -> dict[str, Column]:
    """Return the report columns that apply to individual tiers but not to the portfolio total."""
    legacy_margin = F.col("legacy_margin")
    raised_margin = F.col("raised_margin")
    return {
        "control_eur_per_seat": round_half_up(
            safe_divide("legacy_acv", "legacy_seats"), 2
        ),
        "test_eur_per_seat": round_half_up(
            safe_divide("repriced_acv", "legacy_seats"), 2
        ),
        "pct_price_change": to_percent("price_change"),
        "pct_quantity_change": to_percent("quantity_change"),
        "elasticity": round_half_up("elasticity", 2),
        "elasticity_ci_lo": round_half_up("elasticity_ci_lo", 2),
        "elasticity_ci_hi": round_half_up("elasticity_ci_hi", 2),
        "design_elasticity": round_half_up("elasticity_coefficient", 2),
        "volume_effect": F.col("volume_effect"),
        "win_rate_gap_pp": to_percent(
            safe_divide(F.col("raised_won") - F.col("legacy_won"), "legacy_opps")
        ),
        "control_gm_pct": to_percent(safe_divide(legacy_margin, "legacy_acv")),
        "test_gm_pct": to_percent(safe_divide(raised_margin, "raised_acv")),
        "recommendation": first_matching_label(
            {
                REJECT: ~is_at_least(raised_margin, legacy_margin),
                ADOPT: is_at_least(
                    raised_margin, legacy_margin * (1 + design.adopt_at)
                ),
            },
            otherwise=MARGINAL,
        ),
    }


def price_test_report(
    deals: DataFrame, tiers: DataFrame, design: PriceTestDesign = PriceTestDesign()
) -> DataFrame:
    """Report elasticity, its confidence interval, margin uplift and a recommendation per tier.

    The last row is the portfolio total.
    """
    strata = _aggregate_paired_strata(deals, TIER_SEGMENT, design)
    sum_exprs = [
        F.sum(name).alias(name) for name in strata.columns if name not in TIER_SEGMENT
    ]
    totals = strata.rollup(*TIER_SEGMENT).agg(
        *sum_exprs, (F.grouping_id() == 0).alias("is_tier")
    )
    is_tier = F.col("is_tier")
    tier_columns = {
        name: F.when(is_tier, value)
        for name, value in _tier_only_columns(design).items()
    }
    return (
        _with_effects(totals, design)
        .join(tiers, "contract_tier", "left")
        .withColumns(tier_columns)
        .orderBy(is_tier.desc(), F.asc_nulls_last("tier_rank"))
        .select(
            F.when(is_tier, F.col("contract_tier"))
            .otherwise("PORTFOLIO")
            .alias("contract_tier"),
            "control_opps",
            "test_opps",
            "control_seats",
            "test_seats",
            "control_eur_per_seat",
            "test_eur_per_seat",
            "pct_price_change",
            "pct_quantity_change",
            "elasticity",
            "elasticity_ci_lo",
            "elasticity_ci_hi",
            "design_elasticity",
            "volume_effect",
            "win_rate_gap_pp",
            round_half_up(safe_divide("legacy_margin", "legacy_opps"), 0).alias(
                "control_gm_per_opp"
            ),
            round_half_up(safe_divide("raised_margin", "legacy_opps"), 0).alias(
                "test_gm_per_opp"
            ),
            to_percent(relative_change("raised_margin", "legacy_margin")).alias(
                "gm_uplift_pct"
            ),
            "control_gm_pct",
            "test_gm_pct",
            F.coalesce("recommendation", F.lit("see per-tier rows")).alias(
                "recommendation"
            ),
        )
    )


def build_experiment_cells(
    deals: DataFrame,
    segment: Sequence[str] = TIER_SEGMENT,
    design: PriceTestDesign = PriceTestDesign(),
) -> DataFrame:
    """Return the report's underlying metrics and weights, one row per segment, stratum and arm."""

    def compute_weight(col_name: str) -> Column:
        paired_amount = F.when(is_paired(), F.col(col_name))
        return safe_divide(
            paired_amount, F.sum(paired_amount).over(Window.partitionBy(*segment))
        )

    def build_cell(arm: str) -> Column:
        return F.struct(
            F.lit(arm).alias("pricing_variant"),
            F.col(f"{arm}_opps").alias("opportunities"),
            F.col(f"{arm}_won").alias("wins"),
            F.zeroifnull(f"{arm}_seats").alias("seats"),
            F.zeroifnull(f"{arm}_acv").cast(MONEY).alias("revenue"),
            F.zeroifnull(f"{arm}_margin").cast(MONEY).alias("gross_margin"),
            safe_divide(F.zeroifnull(f"{arm}_seats"), f"{arm}_opps").alias("seat_mean"),
            F.col(f"{arm}_seat_var").alias("seat_var"),
        )

    keys = [*segment, *design.strata]
    weights = {
        "paired": is_paired().eqNullSafe(True),
        "opportunity_weight": compute_weight("control_opps"),
        "seat_weight": compute_weight("control_seats"),
    }
    return (
        aggregate_by_stratum(deals, keys)
        .withColumns(weights)
        .select(*keys, F.inline(F.array(*map(build_cell, ARMS))), *weights)
        .where(F.col("opportunities") > 0)
    )


def summarise_arms(
    deals: DataFrame, tiers: DataFrame, design: PriceTestDesign = PriceTestDesign()
) -> DataFrame:
    """Return stratified metrics per tier and arm, with the observed and assumed elasticities."""

    def build_arm_metrics(arm: str, outcome: str, acv_col: str) -> Column:
        return F.struct(
            F.lit(arm).alias("arm"),
            F.col(f"{arm}_opps").alias("opportunities"),
            F.col(f"{arm}_seats").alias("seats"),
            round_half_up(safe_divide(acv_col, "legacy_seats"), 2).alias(
                "price_per_seat"
            ),
            to_percent(safe_divide(f"{outcome}_won", "legacy_opps")).alias(
                "win_rate_pct"
            ),
            to_percent(safe_divide(f"{outcome}_margin", f"{outcome}_acv")).alias(
                "gm_pct"
            ),
            round_half_up(safe_divide(f"{outcome}_margin", "legacy_opps"), 0).alias(
                "gm_per_opp"
            ),
        )

    arm_metrics = F.array(
        build_arm_metrics("control", "legacy", "legacy_acv"),
        build_arm_metrics("test", "raised", "repriced_acv"),
    )
    return (
        compute_stratified_totals(deals, TIER_SEGMENT, design)
        .join(tiers, "contract_tier", "left")
        .select(
            "contract_tier",
            F.inline(arm_metrics),
            round_half_up(elasticity(), 2).alias("elasticity"),
            round_half_up("elasticity_coefficient", 2).alias("design_elasticity"),
        )
    )


def compute_stratification_bias(
    deals: DataFrame,
    segment: Sequence[str] = TIER_SEGMENT,
    design: PriceTestDesign = PriceTestDesign(),
) -> DataFrame:
    """Compare the naive pooled elasticity with the stratified estimate."""
    strata = with_outcomes(aggregate_by_stratum(deals, [*segment, *design.strata]))
    pooled = sum_by(strata.drop(*design.strata), segment).where(is_paired())

    def compute_pooled_change(amount: str, per: str) -> Column:
        control, test = (safe_divide(f"{arm}_{amount}", f"{arm}_{per}") for arm in ARMS)
        return relative_change(test, control)

    price = compute_pooled_change("acv", per="seats")
    quantity = compute_pooled_change("seats", per="opps")
    naive = F.col("naive_elasticity")
    stratified = F.col("stratified_elasticity")
    return pooled.select(
        *segment,
        price.alias("naive_price_change"),
        quantity.alias("naive_quantity_change"),
        safe_divide(quantity, price).alias("naive_elasticity"),
        elasticity().alias("stratified_elasticity"),
    ).withColumns({"bias": naive - stratified, "sign_flips": naive * stratified < 0})


def compute_win_rate_effect(
    deals: DataFrame,
    segment: Sequence[str] = TIER_SEGMENT,
    design: PriceTestDesign = PriceTestDesign(),
) -> DataFrame:
    """Decompose the volume change into win rate and order size effects."""
    control_rate = safe_divide("legacy_won", "legacy_opps")
    test_rate = safe_divide("raised_won", "legacy_opps")
    gap_pp = 100 * (test_rate - control_rate)
    std_error = 100 * safe_divide(
        F.sqrt(F.col("legacy_won_var") + F.col("raised_won_var")), "legacy_opps"
    )
    order_size_effect = relative_change(
        safe_divide("raised_seats", "raised_won"),
        safe_divide("legacy_seats", "legacy_won"),
    )
    return compute_stratified_totals(deals, segment, design).select(
        *segment,
        control_rate.alias("control_win_rate"),
        test_rate.alias("test_win_rate"),
        gap_pp.alias("gap_pp"),
        (gap_pp - design.z * std_error).alias("gap_lo_pp"),
        (gap_pp + design.z * std_error).alias("gap_hi_pp"),
        quantity_change().alias("quantity_change"),
        relative_change(test_rate, control_rate).alias("close_rate_effect"),
        order_size_effect.alias("order_size_effect"),
    )


def build_margin_uplift_bridge(
    deals: DataFrame,
    segment: Sequence[str] = TIER_SEGMENT,
    design: PriceTestDesign = PriceTestDesign(),
) -> DataFrame:
    """Decompose the margin uplift into volume, list price, discount and cost effects.

    The effects are applied in that order within each stratum, so they sum exactly to raised minus
    legacy margin. This separates a higher list price from reduced discounting.
    """
    seats = F.col("raised_seats")
    control_price = safe_divide("control_acv", "control_seats")
    control_cost, test_cost = (
        safe_divide(F.col(f"{arm}_acv") - F.col(f"{arm}_margin"), f"{arm}_seats")
        for arm in ARMS
    )
    price_at_control_discount = safe_divide("test_list", "test_seats") * safe_divide(
        "control_acv", "control_list"
    )
    steps = {
        "legacy_margin": F.col("legacy_margin").cast("double"),
        "from_volume": (seats - F.col("control_seats"))
        * safe_divide("control_margin", "control_seats"),
        "from_list_price": seats * (price_at_control_discount - control_price),
        "from_discount": seats
        * (safe_divide("test_acv", "test_seats") - price_at_control_discount),
        "from_cost": seats * snap_to_zero(control_cost - test_cost),
        "raised_margin": F.col("raised_margin"),
    }
    return sum_by(
        _aggregate_paired_strata(deals, segment, design).select(
            *segment, *alias_columns(steps)
        ),
        segment,
    )


def compute_statistical_power(
    deals: DataFrame,
    segment: Sequence[str] = TIER_SEGMENT,
    design: PriceTestDesign = PriceTestDesign(),
    power: float = 0.8,
    target_margin_of_error: float = 0.5,
) -> DataFrame:
    """Compute the minimum detectable effect and the sample size needed for a target precision.

    ``detectable_decline`` is the smallest volume decline that the test would find significant with
    probability ``power``. ``elasticity_margin`` is the approximate half-width of the elasticity's
    confidence interval, and ``control_opps_needed`` is the control sample size at which that
    shrinks to ``target_margin_of_error``.
    """
    log_std_error = _log_volume_standard_error()
    detectable_decline = 1 - F.exp(
        -(design.z + NormalDist().inv_cdf(power)) * log_std_error
    )
    volume_margin_of_error = (
        design.z * log_std_error * safe_divide("raised_seats", "legacy_seats")
    )
    sample_size_factor = F.pow(
        F.col("elasticity_margin") / target_margin_of_error, F.lit(2)
    )
    return (
        compute_stratified_totals(deals, segment, design)
        .select(
            *segment,
            "control_opps",
            "test_opps",
            detectable_decline.alias("detectable_decline"),
            safe_divide(volume_margin_of_error, F.abs(price_change())).alias(
                "elasticity_margin"
            ),
        )
        .withColumn(
            "control_opps_needed", F.ceil(F.col("control_opps") * sample_size_factor)
        )
    )
