"""The single source of truth for measure definitions.

A measure is a formula over totals that ``seatwise.measures.totals`` aggregates from the fact
tables. Ratios are therefore always ratios of sums, as unrounded fractions. Unless a measure states
otherwise, an empty count is 0, an empty sum is null, and a zero or null divisor gives null.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import Flag, auto

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.functions.columns import first_matching_label
from seatwise.functions.deals import ARMS
from seatwise.functions.numeric import (
    MONEY,
    EPSILON,
    WEIGHTED_MONEY,
    safe_divide,
    relative_change,
)
from seatwise.operators import price_test
from seatwise.operators.usage import excess_seats


class Source(Flag):
    """The inputs that must be computed before a formula can be applied."""

    # Deals, attributed to their close date.
    BOOKINGS = auto()
    EXPERIMENT = auto()
    # Contracts active at period end, at the previous month end, and one year earlier.
    NOW = auto()
    PRIOR_MONTH = auto()
    YEAR_AGO = auto()
    # Seats used and purchased as of the latest snapshot date.
    CAPACITY = auto()
    # Constants unaffected by grouping or filtering.
    MEAN_CARD_PRICE = auto()
    REPORTING_DATE = auto()

    BALANCES = NOW | PRIOR_MONTH | YEAR_AGO


@dataclass(frozen=True)
class Measure:
    """A measure's description, its required sources, and its formula over their totals."""

    meaning: str
    sources: Source
    formula: Callable[[], Column]


def _define_measures(
    sources: Source, **definitions: tuple[str, Callable[[], Column]]
) -> dict[str, Measure]:
    return {
        name: Measure(description, sources, formula)
        for name, (description, formula) in definitions.items()
    }


def _count_formula(total_col: str) -> Callable[[], Column]:
    return lambda: F.zeroifnull(total_col)


def _sum_formula(total_col: str, data_type: str = MONEY) -> Callable[[], Column]:
    return lambda: F.col(total_col).cast(data_type)


def _ratio_formula(numerator: str, denominator: str) -> Callable[[], Column]:
    return lambda: safe_divide(numerator, denominator)


def _null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns, treating a single null as 0 and returning null if both are null."""
    return F.coalesce(left + right, left, right)


def _gross_margin() -> Column:
    return (F.col("won_acv") - F.col("won_cost")).cast(MONEY)


def _seat_price() -> Column:
    return safe_divide("won_acv", "won_seats")


BOOKING_MEASURES = _define_measures(
    Source.BOOKINGS,
    deal_count=("Deals of any stage", _count_formula("deals")),
    deals_won=("Won deals", _count_formula("won_deals")),
    deals_lost=("Lost deals", _count_formula("lost_deals")),
    deals_open=("Open deals", _count_formula("open_deals")),
    win_rate=(
        "Won share of the settled deals",
        lambda: safe_divide("won_deals", F.col("won_deals") + F.col("lost_deals")),
    ),
    booked_acv=("Annual contract value won", _sum_formula("won_acv")),
    booked_list_value=("Annual value won, before discounts", _sum_formula("won_list")),
    cost_to_serve=("Annual cost of the won deals", _sum_formula("won_cost")),
    gross_margin=("Annual margin of the won deals", _gross_margin),
    unit_margin=(
        "Margin over booked value; 0 without wins",
        lambda: F.zeroifnull(safe_divide(_gross_margin(), "won_acv")),
    ),
    contracted_seats=("Seats won", _sum_formula("won_seats", "bigint")),
    realized_price_per_seat=("Booked value per seat won", _seat_price),
    list_price_per_seat=(
        "List value per seat won",
        _ratio_formula("won_list", "won_seats"),
    ),
    discount=(
        "Share of the won list value given away; 0 without wins",
        lambda: F.zeroifnull(
            safe_divide(F.col("won_list") - F.col("won_acv"), "won_list")
        ),
    ),
    average_deal_size=(
        "Booked value per won deal",
        _ratio_formula("won_acv", "won_deals"),
    ),
) | _define_measures(
    Source.BOOKINGS | Source.MEAN_CARD_PRICE,
    price_vs_card=(
        "Net seat price against the mean list price of all tiers",
        lambda: relative_change(_seat_price(), "mean_card_price"),
    ),
)

FORECAST_MEASURES = _define_measures(
    Source.BOOKINGS,
    open_acv=("Annual value of the open deals", _sum_formula("open_acv")),
    weighted_forecast=(
        "Open value times win probability",
        _sum_formula("open_weighted", WEIGHTED_MONEY),
    ),
    avg_win_probability=(
        "Plain mean over open deals",
        _ratio_formula("open_probability", "open_deals"),
    ),
    coverage=("Open value over booked value", _ratio_formula("open_acv", "won_acv")),
    forecast_acv=(
        "Booked value plus the weighted forecast",
        lambda: _null_safe_add(F.col("won_acv"), F.col("open_weighted")).cast(
            WEIGHTED_MONEY
        ),
    ),
)


def _arm_measures(arm: str) -> dict[str, tuple[str, Callable[[], Column]]]:
    return {
        f"{arm}_opps": (f"Deals in the {arm} arm", _count_formula(f"{arm}_opps")),
        f"{arm}_won": (f"Deals won in the {arm} arm", _count_formula(f"{arm}_won")),
        f"{arm}_seats": (
            f"Seats won in the {arm} arm",
            _sum_formula(f"{arm}_seats", "bigint"),
        ),
        f"{arm}_acv": (
            f"Annual value won in the {arm} arm",
            _sum_formula(f"{arm}_acv"),
        ),
        f"{arm}_margin": (
            f"Annual margin won in the {arm} arm",
            _sum_formula(f"{arm}_margin"),
        ),
        f"{arm}_price_per_seat": (
            f"Unstratified net seat price in the {arm} arm",
            _ratio_formula(f"{arm}_acv", f"{arm}_seats"),
        ),
    }


def _control_per_opp(metric: str) -> Column:
    """Return the metric per control deal, including strata in which the test arm has no wins."""
    return safe_divide(f"control_{metric}", "control_opps")


def _test_per_opp(metric: str) -> Column:
    return safe_divide(f"raised_{metric}", "legacy_opps")


def _uplift(metric: str) -> Column:
    return (_test_per_opp(metric) - _control_per_opp(metric)) * F.col("control_opps")


def _relative_margin_uplift() -> Column:
    return relative_change(_test_per_opp("margin"), _control_per_opp("margin"))


def _verdict() -> Column:
    uplift = _relative_margin_uplift()
    return first_matching_label(
        {
            "No experiment data in context": uplift.isNull(),
            price_test.REJECT: uplift < 0,
            price_test.ADOPT: uplift >= F.col("adopt_at") - EPSILON,
        },
        otherwise=price_test.MARGINAL,
    )


EXPERIMENT_MEASURES = _define_measures(
    Source.EXPERIMENT,
    experiment_opps=(
        "Deals in either arm",
        lambda: F.zeroifnull(F.col("control_opps") + F.col("test_opps")),
    ),
    **{
        name: definition
        for arm in ARMS
        for name, definition in _arm_measures(arm).items()
    },
    control_acv_per_opp=("Value won per control deal", lambda: _control_per_opp("acv")),
    test_acv_per_opp=(
        "Value won per test deal, at the control mix",
        lambda: _test_per_opp("acv"),
    ),
    control_gm_per_opp=(
        "Margin won per control deal",
        lambda: _control_per_opp("margin"),
    ),
    test_gm_per_opp=(
        "Margin won per test deal, at the control mix",
        lambda: _test_per_opp("margin"),
    ),
    price_change=("Stratified move in net seat price", price_test.price_change),
    quantity_change=("Stratified move in seats per deal", price_test.quantity_change),
    elasticity=("Volume response per unit of price move", price_test.elasticity),
    acv_uplift=("Value gained at the control arm's exposure", lambda: _uplift("acv")),
    margin_uplift=(
        "Margin gained at the control arm's exposure",
        lambda: _uplift("margin"),
    ),
    relative_margin_uplift=(
        "Relative gain in margin per deal",
        _relative_margin_uplift,
    ),
    win_rate_gap_pp=(
        "Unstratified test minus control win rate, in points",
        lambda: 100
        * _null_safe_add(
            safe_divide("test_won", "test_opps"),
            -safe_divide("control_won", "control_opps"),
        ),
    ),
    verdict=("Whether to adopt the new price card", _verdict),
)


def _null_if_future_period(value: Column) -> Column:
    """Return ``value``, or null (not zero) if the period starts after the reporting date."""
    return F.when(F.col("as_of_date").isNotNull(), value)


def _live_mrr(balance: str = "now") -> Column:
    return F.when(F.col(f"{balance}_customers") > 0, F.col(f"{balance}_mrr")).cast(
        MONEY
    )


def _movement_formula(total_col: str) -> Callable[[], Column]:
    return lambda: _null_if_future_period(F.zeroifnull(total_col)).cast(MONEY)


RECURRING_MEASURES = _define_measures(
    Source.NOW,
    as_of_date=(
        "The period's end, or the reporting date if earlier",
        lambda: F.col("as_of_date"),
    ),
    active_mrr=("Monthly recurring revenue (MRR) of the live contracts", _live_mrr),
    active_arr=("Twelve times the active MRR", lambda: (_live_mrr() * 12).cast(MONEY)),
    active_customers=(
        "Accounts with a live contract",
        lambda: _null_if_future_period(F.zeroifnull("now_customers")),
    ),
    arpa=("MRR per active customer", _ratio_formula("now_mrr", "now_customers")),
    active_contracts=(
        "Live contracts",
        lambda: _null_if_future_period(F.zeroifnull("now_contracts")),
    ),
    seats_under_contract=(
        "Seats of the live contracts",
        lambda: F.when(F.col("now_customers") > 0, F.col("now_seats")),
    ),
) | _define_measures(
    Source.NOW | Source.PRIOR_MONTH,
    prior_mrr=("MRR at the previous month end", lambda: _live_mrr("prior")),
    net_mrr_change=(
        "Change in MRR since the previous month end",
        lambda: _null_safe_add(_live_mrr(), -_live_mrr("prior")).cast(MONEY),
    ),
    new_mrr=(
        "MRR of accounts that had none before, returning ones too",
        _movement_formula("new_mrr"),
    ),
    expansion_mrr=("Growth of paying accounts", _movement_formula("expansion_mrr")),
    contraction_mrr=(
        "Shrinkage of paying accounts; negative",
        _movement_formula("contraction_mrr"),
    ),
    churned_mrr=(
        "MRR of accounts that stopped paying; negative",
        _movement_formula("churned_mrr"),
    ),
)

RETENTION_MEASURES = _define_measures(
    Source.NOW | Source.YEAR_AGO,
    base_accounts=(
        "The base: accounts with a live contract a year earlier",
        lambda: _null_if_future_period(F.zeroifnull("year_ago_customers")),
    ),
    year_ago_mrr=("The base's MRR a year earlier", lambda: _live_mrr("year_ago")),
    retained_mrr=(
        "The base's MRR now",
        lambda: F.when(F.col("year_ago_customers") > 0, F.col("retained_mrr")).cast(
            MONEY
        ),
    ),
    net_retention=(
        "The base's MRR now over then",
        _ratio_formula("retained_mrr", "year_ago_mrr"),
    ),
    gross_retention=(
        "Net retention with each account capped at its earlier MRR",
        _ratio_formula("capped_mrr", "year_ago_mrr"),
    ),
    logo_retention=(
        "Share of the base that still pays",
        _ratio_formula("retained_customers", "year_ago_customers"),
    ),
)

CAPACITY_MEASURES = _define_measures(
    Source.CAPACITY,
    active_seats=(
        "Seats in use at the latest snapshot",
        _sum_formula("used_seats", "bigint"),
    ),
    live_seats=(
        "Seats bought as of the latest snapshot",
        _sum_formula("bought_seats", "bigint"),
    ),
    seat_utilisation=(
        "Seats in use over seats bought",
        _ratio_formula("used_seats", "bought_seats"),
    ),
    seats_over_contract=(
        "Seats in use beyond those bought, netted across accounts",
        lambda: excess_seats("used_seats", "bought_seats"),
    ),
    expansion_acv_opportunity=(
        "Each account's excess seats at its own tier's list price",
        _sum_formula("excess_value"),
    ),
    accounts_over_capacity=(
        "Paying accounts with excess seats",
        _count_formula("accounts_over"),
    ),
)

MEASURES: dict[str, Measure] = {
    **BOOKING_MEASURES,
    **FORECAST_MEASURES,
    **EXPERIMENT_MEASURES,
    **RECURRING_MEASURES,
    **RETENTION_MEASURES,
    **CAPACITY_MEASURES,
    **_define_measures(
        Source.REPORTING_DATE,
        reporting_date=(
            "The day of the latest usage snapshot",
            lambda: F.col("reporting_date"),
        ),
    ),
}


def build_measure_columns(names: Iterable[str]) -> list[Column]:
    """Build a column expression over the aggregated totals for each named measure."""
    return [MEASURES[name].formula().alias(name) for name in names]
