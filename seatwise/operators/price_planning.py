"""Price card scenario analysis: rollouts, price changes and rule-based repricing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.columns import literal_array
from seatwise.functions.deals import discount_pct, is_won
from seatwise.functions.numeric import (
    is_at_least,
    money_sum,
    safe_divide,
    divide_half_up,
)
from seatwise.operators import price_test
from seatwise.policy import PriceTestDesign

_REPRICING_RULES = [
    "annual_list_price_per_seat",
    "annual_cost_per_seat",
    "elasticity_coefficient",
    "test_list_uplift_pct",
    "control_discount",
    "test_discount",
    "max_discount",
]


def simulate_price_card_rollout(
    deals: DataFrame, design: PriceTestDesign = PriceTestDesign()
) -> DataFrame:
    """Simulate per-tier outcomes of applying the new card nowhere, everywhere or selectively.

    The selective (``differentiated``) scenario applies it only where margin does not fall.
    """
    is_raised_by_scenario = F.create_map(
        F.lit("legacy"),
        F.lit(False),
        F.lit("blanket"),
        F.lit(True),
        F.lit("differentiated"),
        is_at_least(F.col("raised_margin"), F.col("legacy_margin")),
    )

    def get_outcome(name: str) -> Column:
        return F.when(F.col("raised"), F.col(f"raised_{name}")).otherwise(
            F.col(f"legacy_{name}")
        )

    return (
        price_test.compute_stratified_totals(deals, design=design)
        .select("*", F.explode(is_raised_by_scenario).alias("scenario", "raised"))
        .select(
            "scenario",
            "contract_tier",
            "raised",
            get_outcome("seats").alias("seats"),
            get_outcome("acv").alias("acv"),
            get_outcome("margin").alias("gross_margin"),
            (get_outcome("margin") - F.col("legacy_margin")).alias("margin_gain"),
        )
    )


def simulate_price_moves(
    deals: DataFrame,
    tiers: DataFrame,
    moves_pct: range = range(-10, 26),
    design: PriceTestDesign = PriceTestDesign(),
) -> DataFrame:
    """Project each tier under linear demand for a range of price moves and flag the best margin.

    The baseline is deals won on the old price card whose deal type is eligible for a new one. The
    projection uses decimal arithmetic so that equal margins tie exactly; ties go to the lower move.
    """
    in_baseline = F.col("deal_type").isin(*design.eligible_types) & (
        F.col("pricing_variant") != "test"
    )
    baseline = (
        deals.where(is_won() & in_baseline)
        .groupBy("contract_tier")
        .agg(
            F.sum("contracted_seats").alias("base_seats"),
            money_sum("realized_price").alias("base_acv"),
            money_sum("unit_cost").alias("base_cost"),
        )
    )
    price_move = (F.col("price_move_pct").cast("decimal(3,0)") / 100).cast(
        "decimal(3,2)"
    )
    volume_factor = F.greatest(
        1 + F.col("elasticity_coefficient") * price_move, F.lit(0)
    ).cast("decimal(9,5)")
    repriced_acv = (F.col("base_acv") * (1 + price_move)).cast("decimal(27,4)")
    gross_margin = (repriced_acv - F.col("base_cost")) * volume_factor
    margin_rank_window = Window.partitionBy("contract_tier").orderBy(
        F.round(gross_margin, 2).desc(), "price_move_pct"
    )
    return (
        baseline.join(tiers, "contract_tier")
        .withColumn("price_move_pct", F.explode(literal_array(moves_pct, "int")))
        .select(
            "contract_tier",
            "price_move_pct",
            (F.col("base_seats") * volume_factor).cast("double").alias("seats"),
            (repriced_acv * volume_factor).cast("double").alias("acv"),
            gross_margin.cast("double").alias("gross_margin"),
            (gross_margin - (F.col("base_acv") - F.col("base_cost")))
            .cast("double")
            .alias("margin_gain"),
            (F.row_number().over(margin_rank_window) == 1).alias("is_best"),
        )
    )


def _planned_net_prices() -> tuple[Column, Column]:
    """Return the planned net prices of the control and test arms as fractions of list price."""
    control = 1 - F.col("control_discount")
    test = (1 + F.col("test_list_uplift_pct")) * (1 - F.col("test_discount"))
    return control, test


def compare_design_to_observed(
    deals: DataFrame, rules: DataFrame, design: PriceTestDesign = PriceTestDesign()
) -> DataFrame:
    """Compare the price and volume changes planned in the tier ``rules`` with those observed."""
    control_price, test_price = _planned_net_prices()
    planned_price_change = safe_divide(test_price - control_price, control_price)
    design_elasticity = F.col("elasticity_coefficient").cast("double")
    observed_totals = price_test.compute_stratified_totals(deals, design=design)
    return rules.join(observed_totals, "contract_tier", "left").select(
        "contract_tier",
        design_elasticity.alias("design_elasticity"),
        planned_price_change.alias("planned_price_change"),
        (design_elasticity * planned_price_change).alias("planned_quantity_change"),
        price_test.price_change().alias("observed_price_change"),
        price_test.quantity_change().alias("observed_quantity_change"),
        price_test.elasticity().alias("observed_elasticity"),
        (price_test.elasticity() - design_elasticity).alias("elasticity_error"),
    )


def reprice_deals(deals: DataFrame, rules: DataFrame) -> DataFrame:
    """Reprice each deal from the tier ``rules``, clamping its discount to ``[0, max_discount]``.

    Deals in the test arm also get the list price uplift and the planned seat reduction. Tiers
    with incomplete rules are excluded.
    """
    control_price, test_price = _planned_net_prices()
    base_rate = F.col("annual_list_price_per_seat")
    seat_numerator = control_price + F.col("elasticity_coefficient") * (
        test_price - control_price
    )
    # Keep the seat factor as a numerator and denominator so that exact halves round correctly.
    price_card = rules.dropna(subset=_REPRICING_RULES).withColumns(
        {
            "seat_numerator": seat_numerator.cast("decimal(24,18)"),
            "seat_denominator": control_price,
            "test_rate": (base_rate * (1 + F.col("test_list_uplift_pct"))).cast(
                "decimal(26,14)"
            ),
        }
    )

    def round_to_cents(amount: Column) -> Column:
        return amount.try_cast("decimal(14,2)")

    in_test_arm = F.col("pricing_variant") == "test"
    seats = F.col("contracted_seats")
    new_seats = F.col("new_seats")
    adjusted_seats = divide_half_up(
        seats * F.col("seat_numerator"), F.col("seat_denominator")
    )
    test_seats = F.when(adjusted_seats < 1, 1).otherwise(adjusted_seats).try_cast("int")
    list_rate = F.when(in_test_arm, F.col("test_rate")).otherwise(base_rate)
    discount = F.least(F.greatest(discount_pct(), F.lit(0)), F.col("max_discount"))
    return (
        deals.join(price_card, "contract_tier")
        .withColumn("new_seats", F.when(in_test_arm, test_seats).otherwise(seats))
        .withColumn("new_list_price", round_to_cents(new_seats * list_rate))
        .withColumn(
            "new_realized_price",
            round_to_cents(F.col("new_list_price") * (1 - discount)),
        )
        .select(
            "deal_id",
            "new_seats",
            "new_list_price",
            "new_realized_price",
            round_to_cents(new_seats * F.col("annual_cost_per_seat")).alias(
                "new_unit_cost"
            ),
            round_to_cents(F.col("new_realized_price") - F.col("realized_price")).alias(
                "acv_change"
            ),
        )
    )
