"""Score account usage against entitlements.

A snapshot's score is a weighted sum of three ratios: active seats to contracted seats, and API
calls and storage to the tier's monthly allowances. Historical snapshots are also scored against
the current contracts and tier, so trends reflect usage changes rather than contract changes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.dates import date_literal, month_ordinal
from seatwise.functions.deals import discount_pct, is_live
from seatwise.functions.numeric import clamp, round_half_up, money_sum, safe_divide
from seatwise.operators.skew import salted_join
from seatwise.policy import ChurnAssumptions, ExpansionPolicy
from seatwise.sources.schemas import USAGE_MEASURES
from seatwise.sources.tables import Tables

# Round scores to this many decimals so floating-point error cannot push them below a threshold.
SCORE_PLACES = 9


def is_active() -> Column:
    """Return whether the account's stored status is active."""
    return F.col("account_status") == "active"


def usage_ratios(snapshot: Column) -> dict[str, Column]:
    """Return the ratios of the ``snapshot`` struct's usage to the entitlements in the same row."""
    return {
        "seat_ratio": safe_divide(snapshot["active_seats"], "contracted_seats"),
        "api_ratio": safe_divide(snapshot["api_calls_count"], "included_api_calls"),
        # Scale to whole numbers, which are exact as doubles, so that equal ratios compare equal.
        "storage_ratio": safe_divide(
            snapshot["storage_gb"] * 100, F.col("included_storage_gb") * 100
        ),
    }


def usage_score(snapshot: Column, policy: ExpansionPolicy) -> Column:
    """Return the uncapped weighted sum of the :func:`usage_ratios`."""
    seats, api, storage = usage_ratios(snapshot).values()
    score = (
        policy.seat_weight * seats
        + policy.api_weight * api
        + policy.storage_weight * storage
    )
    return round_half_up(score, SCORE_PLACES)


def is_at_capacity(score_col: str) -> Column:
    """Return whether ``score_col`` is at or above the capacity threshold of the account's tier."""
    return F.col(score_col) >= F.col("capacity_threshold_pct").cast("double")


def excess_seats(active_seats: Column | str, contracted_seats: Column | str) -> Column:
    """Return the number of active seats above the contracted count, treating nulls as 0."""
    return F.greatest(
        F.zeroifnull(active_seats) - F.zeroifnull(contracted_seats), F.lit(0)
    )


def account_holdings(deals_df: DataFrame, as_of: date | None) -> DataFrame:
    """Aggregate the contracts live on ``as_of`` by account, summing overlapping contracts."""
    as_of_date = date_literal(as_of)
    discount = discount_pct()
    return (
        deals_df.where(is_live(as_of_date))
        .groupBy("account_id")
        .agg(
            as_of_date.alias("as_of_date"),
            F.count("*").alias("live_contracts"),
            money_sum("realized_price").alias("current_acv"),
            F.sum("contracted_seats").alias("contracted_seats"),
            safe_divide(F.sum(discount), F.count(discount)).alias("avg_discount"),
            F.min("contract_end_date").alias("next_renewal_date"),
        )
    )


def entitlements(tables: Tables) -> DataFrame:
    """Join each account to its current tier's rate card and its holdings (null if it has none)."""
    holdings_df = account_holdings(tables.deals, tables.reporting_date).drop(
        "as_of_date"
    )
    tiers_df = tables.tiers.withColumnRenamed("contract_tier", "current_tier")
    return tables.accounts.join(tiers_df, "current_tier", "left").join(
        holdings_df, "account_id", "left"
    )


def get_paying_accounts(tables: Tables) -> DataFrame:
    """Return the :func:`entitlements` of active accounts with contracted seats."""
    return entitlements(tables).where(is_active() & (F.col("contracted_seats") > 0))


def score_snapshots(
    usage_df: DataFrame,
    entitlements_df: DataFrame,
    policy: ExpansionPolicy = ExpansionPolicy(),
) -> DataFrame:
    """Inner join snapshots to ``entitlements_df`` and add the usage ratios and ``score``."""
    snapshot = F.struct(*USAGE_MEASURES)
    return usage_df.join(entitlements_df, "account_id").withColumns(
        {**usage_ratios(snapshot), "score": usage_score(snapshot, policy)}
    )


def _account_history_window():
    """Return a window over each account's snapshots in date order.

    Usage is unique per account and day, so partition size is bounded by the number of days.
    """
    return Window.partitionBy("account_id").orderBy("recorded_date")


def get_recent_usage(usage_df: DataFrame, **offsets: int) -> DataFrame:
    """Return one row per account, with a snapshot struct column for each keyword argument.

    Each offset counts back from the account's latest snapshot, which is offset 0. Older snapshots
    are dropped before the shuffle.
    """
    latest_first = Window.partitionBy("account_id").orderBy(F.desc("recorded_date"))
    snapshot = F.struct("recorded_date", *USAGE_MEASURES)
    columns = {
        name: F.lead(snapshot, offset).over(latest_first)
        for name, offset in offsets.items()
    }
    return (
        usage_df.withColumn("recency", F.row_number().over(latest_first))
        .where(F.col("recency") <= max(offsets.values()) + 1)
        .withColumns(columns)
        .where(F.col("recency") == 1)
        .select("account_id", *columns)
    )


def compute_usage_score_trend(
    tables: Tables, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Score each paying account's snapshots and compare each score with earlier ones."""
    window = _account_history_window()
    snapshot_count = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    momentum = F.col("score") - F.lag("score", policy.momentum_lag).over(window)
    return score_snapshots(
        tables.usage_snapshots, get_paying_accounts(tables), policy
    ).select(
        "account_id",
        "recorded_date",
        "seat_ratio",
        "api_ratio",
        "storage_ratio",
        "score",
        F.lag("score").over(window).alias("previous_score"),
        round_half_up(momentum, SCORE_PLACES).alias("momentum"),
        (snapshot_count - F.row_number().over(window) + 1).alias("recency_rank"),
        snapshot_count.alias("months_observed"),
    )


def compute_breach_streaks(
    tables: Tables, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Count the consecutive calendar months each paying account has been at capacity.

    Each month uses its latest snapshot. A month with no snapshot resets the streak.
    """
    window = _account_history_window()
    month = F.col("month")
    breach = F.col("breach")
    continues_streak = F.lag(F.when(breach, month)).over(window).eqNullSafe(month - 1)
    streak_length = F.when(
        breach, month - F.max("run_start").over(window) + 1
    ).otherwise(0)
    return (
        score_snapshots(tables.usage_snapshots, get_paying_accounts(tables), policy)
        .withColumns(
            {"month": month_ordinal("recorded_date"), "breach": is_at_capacity("score")}
        )
        .withColumn("superseded", F.lead(month).over(window).eqNullSafe(month))
        .where(~F.col("superseded"))
        .withColumn("run_start", F.when(breach & ~continues_streak, month))
        .select(
            "account_id",
            F.trunc("recorded_date", "month").alias("month_start"),
            "breach",
            streak_length.alias("months_running"),
        )
        .withColumn("sustained", F.col("months_running") >= policy.sustained_months)
    )


def ready_accounts(
    tables: Tables, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Return the paying accounts with a sustained breach as of their own latest month.

    See :func:`compute_breach_streaks`. Only each account's last ``policy.sustained_months`` months
    are needed, so older snapshots are dropped before the shuffle.
    """
    months = policy.sustained_months
    month = F.col("month")
    month_rank = F.dense_rank().over(
        Window.partitionBy("account_id").orderBy(month.desc())
    )
    latest_snapshot = F.max(F.struct("recorded_date", *USAGE_MEASURES)).alias("last")
    recent_df = (
        tables.usage_snapshots.withColumn("month", month_ordinal("recorded_date"))
        .withColumn("age", month_rank)
        .where(F.col("age") <= months)
        .groupBy("account_id", "month")
        .agg(latest_snapshot)
        .select("account_id", "month", "last.*")
    )
    is_sustained = (F.count_if(is_at_capacity("score")) == months) & (
        F.max(month) - F.min(month) < months
    )
    scored_df = score_snapshots(recent_df, get_paying_accounts(tables), policy)
    return (
        scored_df.groupBy("account_id")
        .agg(is_sustained.alias("ready"))
        .where("ready")
        .drop("ready")
    )


def capacity_alerts(
    usage_df: DataFrame,
    entitlements_df: DataFrame,
    policy: ExpansionPolicy = ExpansionPolicy(),
) -> DataFrame:
    """Return an alert whenever an account is at capacity for two consecutive month ends.

    Each breaching snapshot is exploded into its own month and the next, and a month with both rows
    produces an alert. This requires no ordering, so ``usage_df`` may be a streaming DataFrame.
    """
    day = F.col("recorded_date")
    breaches_df = score_snapshots(
        usage_df.where(day == F.last_day(day)), entitlements_df, policy
    ).where(is_at_capacity("score"))
    alert_dates = F.array(day, F.last_day(F.add_months(day, 1)))
    is_current_month = F.col("months_later") == 0
    seat_overage = excess_seats("active_seats", "contracted_seats")
    return (
        breaches_df.select(
            "*", F.posexplode(alert_dates).alias("months_later", "alert_date")
        )
        .groupBy("account_id", F.col("alert_date").alias("recorded_date"))
        .agg(
            F.max(F.when(is_current_month, F.col("score"))).alias("score"),
            F.max(F.when(~is_current_month, F.col("score"))).alias("previous_score"),
            F.max(F.when(is_current_month, seat_overage)).alias(
                "seats_over_contracted"
            ),
        )
        .dropna(subset=["score", "previous_score"])
    )


def estimate_renewal_risk(
    tables: Tables,
    rules_df: DataFrame,
    policy: ExpansionPolicy = ExpansionPolicy(),
    assumptions: ChurnAssumptions = ChurnAssumptions(),
) -> DataFrame:
    """Estimate each live contract's churn probability from its tier's rate, scaled by usage."""
    scores_df = (
        get_recent_usage(tables.usage_snapshots, latest=0)
        .join(get_paying_accounts(tables), "account_id")
        .select("account_id", usage_score(F.col("latest"), policy).alias("score"))
    )
    max_rank = tables.tiers.agg(F.max("tier_rank")).scalar()
    tiers_df = tables.tiers.select(
        "contract_tier", (F.col("tier_rank") < max_rank).alias("below_top")
    )

    score, hazard = F.col("score"), F.col("hazard")
    usage_factor = assumptions.intercept - assumptions.slope * score
    usage_factor = clamp(usage_factor, assumptions.min_factor, assumptions.max_factor)
    annual_survival = 1 - clamp(hazard, float("-inf"), assumptions.max_annual_hazard)
    churn_probability = 1 - F.pow(annual_survival, F.col("contract_term_months") / 12)
    can_upgrade = (score >= assumptions.upgrade_score) & F.col("below_top")

    live_deals_df = tables.deals.where(is_live(date_literal(tables.reporting_date)))
    return (
        salted_join(
            live_deals_df, scores_df, ["account_id"], spread_by="deal_id", how="inner"
        )
        .join(tiers_df, "contract_tier", "left")
        .join(
            rules_df.select("contract_tier", "annual_churn_rate"),
            "contract_tier",
            "left",
        )
        .withColumn("hazard", F.col("annual_churn_rate").cast("double") * usage_factor)
        .select(
            "deal_id",
            "account_id",
            "score",
            "hazard",
            churn_probability.alias("churn_probability"),
            (churn_probability * F.col("realized_price")).alias("acv_at_risk"),
            can_upgrade.eqNullSafe(True).alias("upgrade_eligible"),
        )
    )
