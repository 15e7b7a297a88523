"""Discount governance: approval routing, margin escalation and discount cost reporting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.frames import coalesce_for_sketches
from seatwise.functions.columns import (
    all_matching_labels,
    first_matching_label,
    alias_columns,
)
from seatwise.functions.deals import (
    approver,
    discount_given,
    discount_pct,
    derive_deal_economics,
    gross_margin_pct,
    is_won,
)
from seatwise.functions.numeric import MONEY, money_sum, safe_divide
from seatwise.operators.screening import is_valid
from seatwise.policy import DiscountPolicy


def _needs_approval(policy: DiscountPolicy) -> Column:
    """Return a predicate that is true when the discount exceeds the seller's approval limit."""
    seller_limit, _ = policy.bands[0]
    return discount_pct() > seller_limit


def _is_below_margin_floor(policy: DiscountPolicy) -> Column:
    return gross_margin_pct() < policy.margin_floor


def with_approval_routing(
    deals: DataFrame, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Add the discount's required ``approver`` and an ``escalate`` flag for below-floor margins.

    The two rules are independent. They use the rounded ``discount_pct`` and ``gross_margin_pct``
    fractions, which are also added.
    """
    return deals.withColumns(
        {"discount_pct": discount_pct(), "gross_margin_pct": gross_margin_pct()}
    ).withColumns(
        {
            "approver": approver(F.col("discount_pct"), policy),
            "escalate": F.col("gross_margin_pct") < policy.margin_floor,
        }
    )


def get_approval_routing(
    deals: DataFrame, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Return each deal's discount, margin, approver and escalation flag, as shown in the CRM."""
    return with_approval_routing(deals, policy).select(
        "deal_id", "discount_pct", "gross_margin_pct", "approver", "escalate"
    )


def find_rate_card_outliers(
    deals: DataFrame, tiers: DataFrame, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Return deals whose net seat price is outside the policy tolerance of the tier's rate card."""
    seat_price = F.col("realized_price_per_seat")
    card_price = F.col("annual_list_price_per_seat")
    tolerance = card_price * policy.card_tolerance
    return (
        deals.join(tiers, "contract_tier")
        .withColumns(derive_deal_economics())
        .where(F.abs(seat_price - card_price) > tolerance)
        .select(
            "deal_id",
            "account_id",
            "contract_tier",
            seat_price,
            card_price.alias("card_price"),
            safe_divide(seat_price - card_price, card_price).alias("deviation"),
            first_matching_label(
                {"above": seat_price > card_price}, otherwise="below"
            ).alias("direction"),
        )
    )


def summarise_discounts(
    deals: DataFrame, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Aggregate discounts on won deals by tier, pricing variant and approver."""
    group_keys = ["contract_tier", "pricing_variant"]
    total_discount = money_sum(discount_given())
    discount_share = safe_divide(
        "discount_given", F.sum("discount_given").over(Window.partitionBy(*group_keys))
    )
    return (
        with_approval_routing(deals.where(is_won()), policy)
        .groupBy(*group_keys, "approver")
        .agg(
            F.count("*").alias("deals_won"),
            money_sum("realized_price").alias("booked_acv"),
            total_discount.alias("discount_given"),
            safe_divide(total_discount, F.sum("list_price")).alias("discount"),
            F.count_if("escalate").alias("below_floor"),
        )
        .withColumn("share_of_discount", discount_share)
    )


def estimate_discount_quantiles(
    deals: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile discount on won deals per tier and quarter.

    Each estimate is an observed discount with a relative rank error of at most ``rank_error``.
    """
    discount = discount_pct()
    quantiles = F.percentile_approx(discount, [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        coalesce_for_sketches(deals.where(is_won()))
        .groupBy(
            "contract_tier", F.trunc("close_date", "quarter").alias("quarter_start")
        )
        .agg(
            F.count("*").alias("deals_won"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
            F.max(discount).alias("max_discount"),
        )
    )


def _guard_conditions(policy: DiscountPolicy) -> dict[str, Column]:
    return {
        "rejected": ~is_valid(),
        "discount_approval": is_valid() & _needs_approval(policy),
        "margin_floor": is_valid() & _is_below_margin_floor(policy),
    }


def hourly_guard_counts(
    screened_changes: DataFrame, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Count changes and guard exceptions per modification hour. Expects deduplicated input."""
    flag_names = ("rejected", "needs_approval", "below_floor")
    flags = dict(zip(flag_names, _guard_conditions(policy).values()))
    # Truncating directly to the hour would depend on the session time zone.
    midnight = F.col("modified_at").cast("date").cast("timestamp_ntz")
    hour_start = F.timestamp_add("HOUR", F.hour("modified_at"), midnight)
    return (
        screened_changes.select(hour_start.alias("hour_start"), *alias_columns(flags))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("change_count"),
            *[F.count_if(name).alias(name) for name in flag_names],
        )
    )


def _to_log_entries(
    df: DataFrame, flow: str, ref_column: str, reason: Column, amount_column: str
) -> DataFrame:
    return df.select(
        F.lit(flow).alias("flow"),
        F.col(ref_column).alias("ref_id"),
        reason.alias("reason"),
        F.col(amount_column).cast(MONEY).alias("amount"),
    )


def build_guard_exceptions(
    screened_changes: DataFrame, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Build exception log entries for changes rejected, needing approval or below margin floor."""
    reasons = F.explode(all_matching_labels(_guard_conditions(policy)))
    entries = _to_log_entries(
        screened_changes, "margin_guard", "change_seq", reasons, "realized_price"
    )
    return entries.distinct()


def build_sweep_exceptions(proposals: DataFrame) -> DataFrame:
    """Build exception log entries for the usage sweep's proposals."""
    reason = F.lit("expansion_proposed")
    return _to_log_entries(proposals, "usage_sweep", "account_id", reason, "list_price")
