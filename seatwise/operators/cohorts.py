"""Monthly recurring revenue (MRR) balances and movements per account and signup cohort.

MRR is measured at month end. Accounts are included from their signup month, even with no MRR.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.frames import stack, sum_by
from seatwise.functions.columns import first_matching_label, alias_columns
from seatwise.functions.dates import (
    date_literal,
    month_end_of,
    month_ordinal,
    month_start_of,
)
from seatwise.functions.numeric import (
    MONEY,
    round_half_up,
    money_sum,
    to_percent,
    safe_divide,
    round_to_whole_units,
)
from seatwise.operators.balances import (
    build_balance_steps,
    contracts,
    explode_ticks,
    month_end_span,
)
from seatwise.sources.tables import Tables

# Movement types included in each line of the bridge from starting to ending MRR.
_BRIDGE_LINES = {
    "new_mrr": ("new",),
    "expansion_mrr": ("expansion", "reactivation"),
    "contraction_mrr": ("contraction",),
    "churned_mrr": ("churn",),
}


def _month_after_report(tables: Tables) -> Column:
    return month_ordinal(date_literal(tables.reporting_date)) + 1


def _build_account_mrr_steps(tables: Tables) -> DataFrame:
    """Build each account's intervals of constant ``mrr``, with the movement that started each."""
    start, stop = month_end_span()
    end = _month_after_report(tables)
    cohorts = tables.accounts.select(
        "account_id", month_ordinal("signup_date").alias("cohort")
    )
    contract_spans = contracts(tables.deals).select(
        "account_id",
        "mrr",
        "contracted_seats",
        start.alias("first"),
        stop.alias("stop"),
    )
    # Add a zero-MRR placeholder contract so every account has a step starting in its signup month.
    signup_spans = cohorts.select(
        "account_id",
        F.lit(0).alias("mrr"),
        F.col("cohort").alias("first"),
        end.alias("stop"),
    )
    spans = {"live": (F.col("first"), F.col("stop"))}
    steps = build_balance_steps(
        stack([contract_spans, signup_spans]), ["account_id"], spans, end
    )

    account_window = Window.partitionBy("account_id").orderBy("tick")
    current_mrr = F.col("mrr")
    prev_mrr = F.zeroifnull("prev_mrr")
    movement = first_matching_label(
        {
            "new": F.col("tick") == F.col("first_paid"),
            "reactivation": (prev_mrr == 0) & (current_mrr > 0),
            "churn": (prev_mrr > 0) & (current_mrr == 0),
            "expansion": current_mrr > prev_mrr,
            "contraction": current_mrr < prev_mrr,
        },
        otherwise="flat",
    )
    return (
        steps.join(cohorts, "account_id")
        .where(F.col("tick") >= F.col("cohort"))
        .withColumn("mrr", F.col("live_mrr").cast(MONEY))
        .withColumns(
            {
                "prev_mrr": F.lag(current_mrr).over(account_window),
                "first_paid": F.min(F.when(current_mrr > 0, F.col("tick"))).over(
                    account_window
                ),
            }
        )
        .withColumn("movement_type", movement)
    )


def mrr_movements(tables: Tables) -> DataFrame:
    """Return MRR and movement type per account and month, from signup to the reporting month."""
    is_step_start = F.col("tick") == F.col("step_start")
    return explode_ticks(_build_account_mrr_steps(tables)).select(
        "account_id",
        month_start_of("tick").alias("month_start"),
        month_start_of("cohort").alias("cohort_month"),
        "mrr",
        F.when(is_step_start, F.col("prev_mrr"))
        .otherwise(F.col("mrr"))
        .alias("prev_mrr"),
        F.when(is_step_start, F.col("movement_type"))
        .otherwise("flat")
        .alias("movement_type"),
    )


def cohort_bridge(tables: Tables) -> DataFrame:
    """Build the unrounded bridge from starting to ending MRR per ``cohort`` and month (``tick``).

    Balances and movements are aggregated independently, so that reconciling them is a real check
    rather than true by construction. Decreases are negative.
    """
    current_mrr = F.col("mrr")
    prev_mrr = F.zeroifnull("prev_mrr")
    movement = F.col("movement_type")
    movement_aggs = {
        "churned_accounts": F.count_if(movement == "churn"),
        **{
            line: money_sum(
                current_mrr - prev_mrr, where=movement.isin(*movement_types)
            )
            for line, movement_types in _BRIDGE_LINES.items()
        },
    }
    # Pre-aggregate steps that cover the same months so that only their totals are exploded.
    interval_totals = (
        _build_account_mrr_steps(tables)
        .groupBy("cohort", "tick", "until")
        .agg(
            F.count("*").alias("cohort_accounts"),
            F.count_if(current_mrr > 0).alias("active_accounts"),
            money_sum(prev_mrr).alias("starting_mrr"),
            money_sum(current_mrr).alias("ending_mrr"),
            *alias_columns(movement_aggs),
        )
    )
    is_step_start = F.col("tick") == F.col("step_start")
    flat_month_values = {
        "starting_mrr": F.col("ending_mrr"),
        **dict.fromkeys(movement_aggs, 0),
    }
    monthly_rows = explode_ticks(interval_totals).withColumns(
        {
            name: F.when(is_step_start, F.col(name)).otherwise(value)
            for name, value in flat_month_values.items()
        }
    )
    return sum_by(monthly_rows.drop("step_start"), ["cohort", "tick"])


def cohort_retention(tables: Tables) -> DataFrame:
    """Compute monthly movements and retention per cohort. Reactivations count as expansion."""
    cohort_window = Window.partitionBy("cohort").orderBy("tick")
    ending_mrr = F.col("ending_mrr")
    retained_mrr = (
        F.col("starting_mrr") + F.col("contraction_mrr") + F.col("churned_mrr")
    )

    def percent_of_month_zero(name: str) -> Column:
        return to_percent(safe_divide(name, F.first(name).over(cohort_window)))

    return (
        cohort_bridge(tables)
        .select(
            F.date_format(month_start_of("cohort"), "yyyy-MM").alias("cohort_month"),
            (F.col("tick") - F.col("cohort")).alias("month_index"),
            "cohort_accounts",
            "active_accounts",
            "churned_accounts",
            *[
                round_to_whole_units(name).alias(name)
                for name in ("starting_mrr", *_BRIDGE_LINES)
            ],
            round_to_whole_units(ending_mrr).alias("ending_mrr"),
            to_percent(
                safe_divide(retained_mrr + F.col("expansion_mrr"), "starting_mrr")
            ).alias("nrr_mom_pct"),
            to_percent(safe_divide(retained_mrr, "starting_mrr")).alias("grr_mom_pct"),
            to_percent(
                safe_divide(ending_mrr, F.lag(ending_mrr, 12).over(cohort_window))
            ).alias("nrr_ttm_pct"),
            percent_of_month_zero("ending_mrr").alias("mrr_retention_vs_m0_pct"),
            percent_of_month_zero("active_accounts").alias("logo_retention_vs_m0_pct"),
            round_half_up(safe_divide(ending_mrr, "active_accounts"), 0)
            .cast("bigint")
            .alias("arpa"),
            round_to_whole_units(-F.sum("churned_mrr").over(cohort_window)).alias(
                "cumulative_churned_mrr"
            ),
        )
        .orderBy("cohort_month", "month_index")
    )


def _aggregate_ledger_by_month(tables: Tables) -> DataFrame:
    """Sum the ledger's active MRR and ACV at each month end, including deals with no account."""
    start, stop = month_end_span()
    end = _month_after_report(tables)
    interval_totals = (
        contracts(tables.deals)
        .where((start < stop) & (start < end))
        .groupBy(start.alias("tick"), F.least(stop, end).alias("until"))
        .agg(
            money_sum("mrr").alias("ledger_mrr"),
            money_sum("realized_price").alias("ledger_acv"),
        )
    )
    return sum_by(explode_ticks(interval_totals).drop("step_start"), ["tick"])


def reconcile_mrr(tables: Tables) -> DataFrame:
    """Reconcile monthly cohort totals with the ledger, and fail if a bridge does not balance.

    ``ledger_gap`` is revenue from contracts that predate their account's signup month.
    ``rounding_gap`` is ledger MRR minus ACV / 12, caused by rounding MRR per deal.
    """
    gained_mrr = F.col("new_mrr") + F.col("expansion_mrr")
    lost_mrr = -(F.col("contraction_mrr") + F.col("churned_mrr"))
    bridge_gap = F.col("starting_mrr") + gained_mrr - lost_mrr - F.col("ending_mrr")
    error_message = F.format_string(
        "the MRR bridge of cohort %s does not close in %s",
        *[
            F.date_format(month_start_of(month), "yyyy-MM")
            for month in ("cohort", "tick")
        ],
    )
    bridge = cohort_bridge(tables).select(
        "tick",
        "starting_mrr",
        gained_mrr.alias("gained_mrr"),
        lost_mrr.alias("lost_mrr"),
        F.col("ending_mrr").alias("cohort_mrr"),
        F.when(bridge_gap != 0, F.raise_error(error_message))
        .otherwise(bridge_gap)
        .alias("bridge_gap"),
    )
    ledger_mrr = F.zeroifnull("ledger_mrr")
    metrics = {
        **{name: F.col(name) for name in bridge.columns if name != "tick"},
        "ledger_mrr": ledger_mrr,
        "ledger_gap": ledger_mrr - F.col("cohort_mrr"),
        "rounding_gap": ledger_mrr - (F.zeroifnull("ledger_acv") / 12).cast(MONEY),
    }
    return (
        sum_by(bridge, ["tick"])
        .join(_aggregate_ledger_by_month(tables), "tick", "left")
        .select(
            month_end_of("tick").alias("month_end"),
            *[amount.cast(MONEY).alias(name) for name, amount in metrics.items()],
        )
    )
