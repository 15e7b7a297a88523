"""Additive totals that the measures are derived from, aggregated by a request's grouping keys.

Each function sums everything its measures could need. Catalyst prunes the aggregates a request
does not use, along with their columns in the scan.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.frames import stack, sum_by
from seatwise.functions.columns import literal_array, alias_columns
from seatwise.functions.dates import date_literal, count_dates_before
from seatwise.functions.deals import (
    in_price_test,
    is_live,
    is_lost,
    is_open,
    is_won,
    weighted_value,
)
from seatwise.measures.catalogue import Source
from seatwise.measures.slicing import (
    ACCOUNT_ATTRIBUTES,
    DATE_ATTRIBUTES,
    DEAL_ATTRIBUTES,
    TIER_ATTRIBUTES,
    SliceContext,
)
from seatwise.operators import balances, price_test
from seatwise.operators.usage import excess_seats
from seatwise.sources.tables import Tables

# Maps each source to its balance name and a function from as-of date to balance date.
_BALANCE_DATE_RULES = {
    Source.NOW: ("now", lambda as_of: as_of),
    Source.PRIOR_MONTH: ("prior", lambda as_of: F.date_sub(F.trunc(as_of, "month"), 1)),
    Source.YEAR_AGO: ("year_ago", lambda as_of: F.add_months(as_of, -12)),
}


def booking_amounts() -> dict[str, Column]:
    """Return the per-deal expressions that are summed into booking and forecast totals."""
    is_won_deal, is_open_deal = is_won(), is_open()
    return {
        "deals": F.lit(1),
        "won_deals": is_won_deal.cast("int"),
        "lost_deals": is_lost().cast("int"),
        "open_deals": is_open_deal.cast("int"),
        "won_acv": F.when(is_won_deal, F.col("realized_price")),
        "won_list": F.when(is_won_deal, F.col("list_price")),
        "won_cost": F.when(is_won_deal, F.col("unit_cost")),
        "won_seats": F.when(is_won_deal, F.col("contracted_seats")),
        "open_acv": F.when(is_open_deal, F.col("realized_price")),
        "open_weighted": F.when(is_open_deal, weighted_value()),
        "open_probability": F.when(is_open_deal, F.col("win_probability")),
    }


def join_by_account(
    left_df: DataFrame, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join on ``account_id`` to avoid broadcasting either side through the driver.

    Both sides grow with the number of accounts, but a few compressed columns can look small enough
    to broadcast. A plan with many requests would then collect them again for every join.
    """
    return left_df.join(right_df.hint("merge"), "account_id", how)


def _with_account_attributes(
    context: SliceContext, per_account_df: DataFrame
) -> DataFrame:
    """Join account attributes. Aggregate deals per account first to avoid skew from hot keys."""
    lookup_df = context.account_lookup
    return (
        per_account_df
        if lookup_df is None
        else join_by_account(per_account_df, lookup_df)
    )


def _totals_by_close_date(
    context: SliceContext, deals_df: DataFrame, amount_exprs: dict[str, Column]
) -> DataFrame:
    totals_df = context.by_close_date(deals_df).withColumns(amount_exprs)
    if context.account_lookup is not None:
        fact_keys = [
            "account_id",
            *context.keys(TIER_ATTRIBUTES | DEAL_ATTRIBUTES | DATE_ATTRIBUTES),
        ]
        totals_df = _with_account_attributes(
            context, sum_by(totals_df.select(*fact_keys, *amount_exprs), fact_keys)
        )
    return sum_by(totals_df.select(*context.by, *amount_exprs), context.by)


def booking_totals(context: SliceContext) -> DataFrame:
    """Aggregate deal counts and values for each stage."""
    return _totals_by_close_date(context, context.deals, booking_amounts())


def experiment_totals(context: SliceContext, strata: Sequence[str]) -> DataFrame:
    """Aggregate per-arm totals and paired-strata outcomes scaled to the control arm's exposure."""
    extra_keys = [name for name in strata if name not in context.by]
    stratum_context = replace(context, by=(*context.by, *extra_keys))
    experiment_deals_df = stratum_context.deals.where(in_price_test())
    cells_df = _totals_by_close_date(
        stratum_context, experiment_deals_df, price_test.arm_amounts()
    )
    return sum_by(price_test.with_outcomes(cells_df).drop(*extra_keys), context.by)


def get_balance_dates(sources: Source, as_of: Column) -> dict[str, Column]:
    """Return the balance date for each of ``sources``, keyed by balance name."""
    return {
        name: date_fn(as_of)
        for source, (name, date_fn) in _BALANCE_DATE_RULES.items()
        if source in sources
    }


def balance_terms(sources: Source) -> dict[str, Column]:
    """Return the per-account balance expressions that are summed into MRR and retention totals."""
    current_mrr = F.col("now_mrr")
    amount_exprs = {
        "now_contracts": F.col("now_contracts"),
        "now_seats": F.col("now_seats"),
    }
    for source, (name, _) in _BALANCE_DATE_RULES.items():
        if source in sources:
            amount_exprs[f"{name}_mrr"] = F.col(f"{name}_mrr")
            amount_exprs[f"{name}_customers"] = (F.col(f"{name}_contracts") > 0).cast(
                "int"
            )
    if Source.PRIOR_MONTH in sources:
        prior_mrr = F.col("prior_mrr")
        amount_exprs |= {
            "new_mrr": F.when(prior_mrr == 0, current_mrr),
            "expansion_mrr": F.when(
                (prior_mrr > 0) & (current_mrr > prior_mrr), current_mrr - prior_mrr
            ),
            "contraction_mrr": F.when(
                (current_mrr > 0) & (current_mrr < prior_mrr), current_mrr - prior_mrr
            ),
            "churned_mrr": F.when(current_mrr == 0, -prior_mrr),
        }
    if Source.YEAR_AGO in sources:
        in_base_cohort = F.col("year_ago_contracts") > 0
        amount_exprs |= {
            "retained_mrr": F.when(in_base_cohort, current_mrr),
            "capped_mrr": F.least(current_mrr, F.col("year_ago_mrr")),
            "retained_customers": (in_base_cohort & (current_mrr > 0)).cast("int"),
        }
    return amount_exprs


def _balances_as_of(context: SliceContext, sources: Source, as_of: Column) -> DataFrame:
    balance_dates = get_balance_dates(sources, as_of)
    min_date = F.array_min(F.array(*balance_dates.values()))
    per_account_df = (
        balances.contracts_between(context.deals, min_date, as_of)
        .groupBy("account_id", *context.keys(TIER_ATTRIBUTES | DEAL_ATTRIBUTES))
        .agg(*alias_columns(balances.balances_on(balance_dates)))
    )
    keys = context.keys(ACCOUNT_ATTRIBUTES | TIER_ATTRIBUTES | DEAL_ATTRIBUTES)
    amounts_df = _with_account_attributes(context, per_account_df).select(
        *keys, *alias_columns(balance_terms(sources))
    )
    return sum_by(amounts_df, keys).withColumn("as_of_date", as_of)


def _balances_over_time(
    context: SliceContext, sources: Source, balance_dates: dict[str, list]
) -> DataFrame:
    """Compute balance totals for multiple as-of dates.

    ``balance_dates`` maps each balance name to its dates in ascending order, one per ``tick``.
    """
    tick_ranges = {
        name: (
            count_dates_before(dates, "contract_start_date"),
            count_dates_before(dates, "contract_end_date"),
        )
        for name, dates in balance_dates.items()
    }
    as_of_dates = balance_dates["now"]
    min_date = min(dates[0] for dates in balance_dates.values())
    end_tick = F.lit(len(as_of_dates))
    contracts_df = balances.contracts_between(
        context.deals, date_literal(min_date), date_literal(as_of_dates[-1])
    )
    steps_df = balances.build_balance_steps(
        contracts_df,
        ["account_id", *context.keys(TIER_ATTRIBUTES | DEAL_ATTRIBUTES)],
        tick_ranges,
        end_tick,
    )
    totals_df = balances.totals_per_tick(
        _with_account_attributes(context, steps_df),
        context.keys(ACCOUNT_ATTRIBUTES | TIER_ATTRIBUTES | DEAL_ATTRIBUTES),
        balance_terms(sources),
        end_tick,
    )
    as_of = F.get(literal_array(as_of_dates, "date"), F.col("tick"))
    return totals_df.withColumn("as_of_date", as_of).drop("tick")


def balance_totals(context: SliceContext, sources: Source) -> DataFrame:
    """Aggregate MRR, MRR movements and retention totals at the end of each period."""
    as_of = context.tables.reporting_date
    date_rows = []
    if context.is_dated:
        date_exprs = alias_columns(get_balance_dates(sources, F.col("as_of_date")))
        # Safe to collect: at most one row per day in the date range.
        date_rows = sorted(set(context.periods.select(*date_exprs).dropna().collect()))
        as_of = date_rows[0].now if date_rows else None

    if len(date_rows) > 1:
        balance_dates = {
            name: [row[name] for row in date_rows] for name in date_rows[0].asDict()
        }
        totals_df = _balances_over_time(context, sources, balance_dates)
    else:
        totals_df = _balances_as_of(context, sources, date_literal(as_of))
    if context.keys(DATE_ATTRIBUTES):
        totals_df = totals_df.join(context.periods, "as_of_date")
    return totals_df.drop("as_of_date")


def with_seats_in_use(accounts_df: DataFrame, tables: Tables) -> DataFrame:
    """Add each account's ``used_seats`` at the latest snapshot, and its tier's ``card_price``."""
    is_latest_snapshot = F.col("recorded_date") == date_literal(tables.snapshot_date)
    usage_df = tables.usage_snapshots.where(is_latest_snapshot).select(
        "account_id", F.col("active_seats").alias("used_seats")
    )
    prices_df = tables.tiers.select(
        F.col("contract_tier").alias("current_tier"),
        F.col("annual_list_price_per_seat").alias("card_price"),
    )
    return join_by_account(
        accounts_df.join(prices_df, "current_tier", "left"), usage_df, "left"
    )


def capacity_terms() -> dict[str, Column]:
    """Return the per-account expressions for capacity totals, based on used and contracted seats."""
    overage_seats = excess_seats("used_seats", "bought_seats")
    return {
        "used_seats": F.col("used_seats"),
        "bought_seats": F.col("bought_seats"),
        "excess_value": overage_seats * F.col("card_price"),
        "accounts_over": ((overage_seats > 0) & (F.col("bought_seats") > 0)).cast(
            "int"
        ),
    }


def capacity_totals(context: SliceContext) -> DataFrame:
    """Aggregate used seats, contracted seats and per-account overage value at the latest snapshot.

    Usage is not attributed to deals, so each tier or deal slice compares all usage with its own
    contracted seats. Every slice starts from a baseline that assumes no contracted seats, then adds
    adjustments for accounts with seats in that slice. Only the aggregated baseline is replicated
    per slice, never the account rows.
    """
    deal_keys = context.keys(TIER_ATTRIBUTES | DEAL_ATTRIBUTES)
    keys = context.keys(ACCOUNT_ATTRIBUTES | TIER_ATTRIBUTES | DEAL_ATTRIBUTES)
    accounts_df = with_seats_in_use(context.accounts, context.tables)
    amount_exprs = capacity_terms()
    contracted_seats_df = (
        context.deals.where(is_live(date_literal(context.tables.snapshot_date)))
        .groupBy("account_id", *deal_keys)
        .agg(F.sum("contracted_seats").alias("bought_seats"))
    )
    if not deal_keys:
        amounts_df = join_by_account(accounts_df, contracted_seats_df, "left").select(
            *keys, *alias_columns(amount_exprs)
        )
        return context.for_each_period(sum_by(amounts_df, keys))

    baseline_df = accounts_df.withColumn("bought_seats", F.lit(None).cast("bigint"))
    baseline_df = baseline_df.select(
        *accounts_df.columns, F.struct(*alias_columns(amount_exprs)).alias("seatless")
    )
    baseline_totals_df = sum_by(
        baseline_df.select(*context.keys(ACCOUNT_ATTRIBUTES), "seatless.*"),
        context.keys(ACCOUNT_ATTRIBUTES),
    )
    adjustment_exprs = {
        name: expr - F.zeroifnull(f"seatless.{name}")
        for name, expr in amount_exprs.items()
    }
    adjustments_df = join_by_account(baseline_df, contracted_seats_df).select(
        *keys, *alias_columns(adjustment_exprs)
    )
    amounts_df = stack(
        [context.for_each_deal_slice(baseline_totals_df), adjustments_df]
    )
    return context.for_each_period(sum_by(amounts_df, keys))


def fill_capacity_periods(combined_df: DataFrame, context: SliceContext) -> DataFrame:
    """Fill in capacity totals for periods that come only from close dates, such as future ones."""
    all_periods_window = Window.partitionBy(
        *context.keys(ACCOUNT_ATTRIBUTES | TIER_ATTRIBUTES | DEAL_ATTRIBUTES)
    )
    capacity_cols = ("used_seats", "bought_seats", "excess_value", "accounts_over")
    return combined_df.withColumns(
        {name: F.max(name).over(all_periods_window) for name in capacity_cols}
    )
