"""Standard reports built from the measures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.frames import sum_by
from seatwise.functions.deals import ARMS, is_ever_live
from seatwise.functions.numeric import money_sum
from seatwise.measures import rollup
from seatwise.measures.catalogue import (
    BOOKING_MEASURES,
    CAPACITY_MEASURES,
    build_measure_columns,
)
from seatwise.measures.evaluation import evaluate
from seatwise.measures.slicing import EMPTY_DATE_RANGE, SliceContext
from seatwise.measures.totals import booking_totals
from seatwise.operators.skew import broadcast_or_salted_join
from seatwise.policy import CALENDAR_SPAN, PriceTestDesign
from seatwise.sources.scratch import materialise
from seatwise.sources.tables import Tables

REVENUE = (
    "deals_won",
    "booked_acv",
    "unit_margin",
    "realized_price_per_seat",
    "discount",
)
MRR_LEVELS = (
    "active_mrr",
    "active_arr",
    "active_customers",
    "arpa",
    "prior_mrr",
    "net_mrr_change",
)
MRR_MOVEMENTS = ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")
RETENTION_RATES = ("net_retention", "gross_retention", "logo_retention")
OVERAGE = ("seat_utilisation", "seats_over_contract", "expansion_acv_opportunity")
HEADLINE = (
    *(
        "as_of_date",
        "deals_won",
        "booked_acv",
        "unit_margin",
        "contracted_seats",
        "active_mrr",
    ),
    *RETENTION_RATES,
    *("weighted_forecast", "expansion_acv_opportunity", "accounts_over_capacity"),
)

_TARGET_KEYS = ("account_id", "company_name", "region", "current_tier")


def _history_date_range(
    tables: Tables, start_date: date | None, months_per_period: int = 1
) -> tuple[date, date]:
    """Return the range from the start of the period containing ``start_date`` to the reporting date."""
    if start_date is None or tables.reporting_date is None:
        return EMPTY_DATE_RANGE
    first_month = start_date.month - (start_date.month - 1) % months_per_period
    return date(start_date.year, first_month, 1), tables.reporting_date


def bookings_by_month_and_region(tables: Tables) -> DataFrame:
    """Return all booking measures by close month and region."""
    return evaluate(tables, list(BOOKING_MEASURES), by=["month_start", "region"])


def revenue_by(tables: Tables, attribute: str) -> DataFrame:
    """Return booked revenue, margin, price and discount grouped by ``attribute``."""
    return evaluate(tables, [*REVENUE, "gross_margin"], by=[attribute])


def revenue_cube(
    tables: Tables, dimensions: Sequence[str] = ("region", "industry", "contract_tier")
) -> DataFrame:
    """Return revenue measures for every subset of ``dimensions``; rolled-up dimensions are null.

    Deals are pre-aggregated at the finest grain to avoid replicating them for each grouping set.
    """
    totals_df = booking_totals(
        SliceContext(tables, dimensions, {"deal_stage": "closed_won"}, span=None)
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in totals_df.columns if name not in dimensions
    ]
    return (
        totals_df.cube(*dimensions)
        .agg(*agg_exprs)
        .select(*dimensions, *build_measure_columns(REVENUE))
    )


def quarterly_forecast(tables: Tables) -> DataFrame:
    """Return booked, open and probability-weighted value by close quarter and tier."""
    pipeline_measures = ["open_acv", "weighted_forecast", "avg_win_probability"]
    measures = [*pipeline_measures, "booked_acv", "coverage", "forecast_acv"]
    return evaluate(tables, measures, by=["quarter_start", "contract_tier"])


def arms_by_region_and_tier(tables: Tables) -> DataFrame:
    """Return price test totals per arm and exposure-adjusted uplifts by region and tier."""
    additive_metrics = ["opps", "won", "seats", "acv", "margin"]
    metrics = [*additive_metrics, "price_per_seat", "acv_per_opp", "gm_per_opp"]
    arm_measures = [f"{arm}_{metric}" for metric in metrics for arm in ARMS]
    measures = ["experiment_opps", *arm_measures, "acv_uplift", "margin_uplift"]
    result_df = evaluate(tables, measures, by=["region", "contract_tier"])
    return result_df.withColumnRenamed("experiment_opps", "opportunities")


def price_test_matrix(
    tables: Tables, design: PriceTestDesign = PriceTestDesign()
) -> DataFrame:
    """Return unrounded price test results and a verdict for each tier.

    There is no total row because tiers differ too much for it to be meaningful.
    """
    response_measures = ["price_change", "quantity_change", "elasticity"]
    margin_measures = [
        "control_gm_per_opp",
        "test_gm_per_opp",
        "relative_margin_uplift",
    ]
    measures = [
        "control_opps",
        "test_opps",
        *response_measures,
        *margin_measures,
        "win_rate_gap_pp",
        "verdict",
    ]
    matrix_df = evaluate(
        tables, measures, by=["contract_tier"], keep_empty=True, design=design
    )
    return matrix_df.withColumnRenamed("relative_margin_uplift", "margin_uplift")


def mrr_trend(tables: Tables) -> DataFrame:
    """Return recurring revenue and paying customers at each month end since the first signup."""
    return evaluate(
        tables, ["as_of_date", *MRR_LEVELS], by=["month_end"], keep_empty=True
    )


def mrr_waterfall(tables: Tables) -> DataFrame:
    """Return new, expansion, contraction and churned MRR by month.

    This report counts reactivated accounts as new.
    """
    return evaluate(tables, MRR_MOVEMENTS, by=["month_end"], keep_empty=True)


def mrr_by_tier_and_quarter(tables: Tables) -> DataFrame:
    """Return quarter-end MRR and the final month's MRR movements by contract tier.

    An upgrade therefore counts as churn in one tier and new MRR in another.
    """
    measures = [
        "as_of_date",
        "active_mrr",
        "prior_mrr",
        "active_customers",
        *MRR_MOVEMENTS,
    ]
    date_range = _history_date_range(tables, tables.first_signup, months_per_period=3)
    return evaluate(
        tables,
        measures,
        ["contract_tier", "quarter_start"],
        span=date_range,
        keep_empty=True,
    )


def retention_by_month_and_region(tables: Tables) -> DataFrame:
    """Return net, gross and logo retention for accounts that were paying a year earlier."""
    min_start_date = (
        tables.deals.where(is_ever_live()).agg(F.min("contract_start_date")).first()[0]
    )
    measures = [
        "as_of_date",
        "base_accounts",
        "year_ago_mrr",
        "retained_mrr",
        *RETENTION_RATES,
    ]
    return (
        evaluate(
            tables,
            measures,
            by=["month_end", "region"],
            span=_history_date_range(tables, min_start_date),
        )
        .where(F.col("base_accounts") > 0)
        .select(
            "as_of_date",
            "region",
            F.add_months("as_of_date", -12).alias("prior_date"),
            "base_accounts",
            F.col("year_ago_mrr").alias("prior_mrr"),
            F.col("retained_mrr").alias("current_mrr"),
            *RETENTION_RATES,
        )
    )


def daily_balances(tables: Tables, start_date: date = CALENDAR_SPAN[0]) -> DataFrame:
    """Return daily active contracts, seats, MRR and customers up to the reporting date."""
    date_range = (
        (start_date, tables.reporting_date)
        if tables.reporting_date
        else EMPTY_DATE_RANGE
    )
    rename_map = {
        "active_contracts": "live_contracts",
        "seats_under_contract": "live_seats",
    }
    measures = [*rename_map, "active_mrr", "active_customers"]
    daily_df = evaluate(
        tables, measures, by=["date_key"], span=date_range, keep_empty=True
    )
    return daily_df.withColumnsRenamed(rename_map)


def capacity_by_region_and_tier(tables: Tables) -> DataFrame:
    """Return used seats, contracted seats and overage value by region and current tier."""
    return evaluate(tables, list(CAPACITY_MEASURES), by=["region", "current_tier"])


def overage_targets(tables: Tables) -> DataFrame:
    """Return accounts that exceed their contracted seats, largest expansion opportunity first."""
    accounts_df = evaluate(tables, OVERAGE, _TARGET_KEYS)
    return _rank_targets(materialise(accounts_df.where("seats_over_contract > 0")))


def _rank_targets(targets_df: DataFrame) -> DataFrame:
    region_totals_df = targets_df.groupBy("region").agg(
        money_sum("expansion_acv_opportunity").alias("region_opportunity")
    )
    return (
        broadcast_or_salted_join(
            targets_df, region_totals_df, ["region"], spread_by="account_id"
        )
        .select(*targets_df.columns, "region_opportunity")
        .orderBy(F.desc("expansion_acv_opportunity"), "account_id")
    )


def yearly_overview(
    tables: Tables, date_range: tuple[date, date] = CALENDAR_SPAN
) -> DataFrame:
    """Return measures from every category by industry, tier and year, including empty groups."""
    close_date_measures = [
        "deals_won",
        "booked_acv",
        "weighted_forecast",
        "experiment_opps",
    ]
    measures = [
        *close_date_measures,
        "active_mrr",
        "active_customers",
        "live_seats",
        "active_seats",
    ]
    group_keys = ["industry", "contract_tier", "year_number"]
    overview_df = evaluate(
        tables, measures, group_keys, span=date_range, keep_empty=True
    )
    return overview_df.withColumn("year_number", F.col("year_number").cast("int"))


def account_scorecard(tables: Tables) -> DataFrame:
    """Return bookings, forecast, recurring revenue, retention and seat usage per account.

    At account grain all totals share a grouping key, so they need only one scan of the ledger.
    """
    sales_measures = [
        "deals_won",
        "win_rate",
        "booked_acv",
        "gross_margin",
        "weighted_forecast",
    ]
    mrr_measures = ["active_mrr", "year_ago_mrr", "net_retention"]
    seat_measures = ["live_seats", "active_seats", "seat_utilisation"]
    accounts_df = rollup.account_totals(tables, rollup.ledger_rollup(tables))
    return accounts_df.select(
        "account_id",
        "company_name",
        *build_measure_columns([*sales_measures, *mrr_measures, *seat_measures]),
    )


def present_state(tables: Tables) -> dict[str, DataFrame]:
    """Build the dashboard's headline, revenue and overage tables from one scan of the ledger."""
    tier_rollup_df = materialise(rollup.ledger_rollup(tables, "contract_tier"))
    account_rollup_df = sum_by(tier_rollup_df.drop("contract_tier"), ["account_id"])
    accounts_df = materialise(rollup.account_totals(tables, account_rollup_df, "full"))
    targets_df = accounts_df.select(
        *_TARGET_KEYS, *build_measure_columns(OVERAGE)
    ).where("seats_over_contract > 0")
    return {
        "headline": rollup.compute_overall_measures(tables, accounts_df, HEADLINE),
        "revenue_by_tier": rollup.bookings_by(
            tier_rollup_df, "contract_tier", [*REVENUE, "gross_margin"]
        ),
        "revenue_by_region": rollup.bookings_by(
            accounts_df, "region", [*REVENUE, "gross_margin"]
        ),
        "overage_targets": _rank_targets(targets_df),
        "overage_by_region": targets_df.groupBy("region").agg(
            F.count("*").alias("accounts"),
            F.sum("seats_over_contract").alias("seats_over_contract"),
            money_sum("expansion_acv_opportunity").alias("expansion_acv_opportunity"),
        ),
    }
