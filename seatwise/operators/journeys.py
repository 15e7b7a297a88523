"""Month-end contract history per account, tier migration and expansion signal backtesting.

Contracts are pre-aggregated by account and month range. This bounds the rows per account by the
number of possible start and end month pairs, regardless of how many contracts it has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.dates import date_literal, month_end_of, month_ordinal
from seatwise.functions.deals import entry_order, is_contract, is_won, mrr
from seatwise.functions.numeric import money_sum, safe_divide
from seatwise.operators.balances import month_end_span
from seatwise.operators.usage import is_at_capacity, usage_score
from seatwise.policy import ExpansionPolicy
from seatwise.sources.schemas import USAGE_MEASURES
from seatwise.sources.tables import Tables

NO_TIER = "none"
UPSELL_DEAL_TYPES = ("expansion", "upgrade")


def _first_incomplete_month(tables: Tables) -> Column:
    return month_ordinal(F.date_add(date_literal(tables.reporting_date), 1))


def get_month_end_tiers(tables: Tables) -> DataFrame:
    """Return each account's state at the end of every complete ``month`` since its first contract.

    ``entry_tier`` and ``entry_month`` come from the first contract. ``held_tier`` is the tier of
    the most recently started active contract, and ``contracted_seats`` and ``mrr`` are summed over
    all active contracts. These three columns are null when no contract is active.
    """
    (start_month, end_month), cutoff_month = month_end_span(), _first_incomplete_month(
        tables
    )
    sort_key = F.struct(
        "contract_start_date", entry_order().alias("entry"), "contract_tier"
    )
    intervals = (
        tables.deals.where(is_contract() & (start_month < cutoff_month))
        .groupBy("account_id", start_month.alias("first"), end_month.alias("stop"))
        .agg(
            F.min(sort_key).alias("oldest"),
            F.max(sort_key).alias("newest"),
            F.sum("contracted_seats").alias("seats"),
            F.sum(mrr()).alias("mrr"),
        )
        .withColumn("entry", F.min("oldest").over(Window.partitionBy("account_id")))
    )
    # Extend the first contract's interval to the cutoff so months with no active contract get a row.
    exclusive_end = F.when(F.col("oldest") == F.col("entry"), cutoff_month).otherwise(
        F.least("stop", cutoff_month)
    )
    months = F.when(
        F.col("first") < exclusive_end, F.sequence("first", exclusive_end - 1)
    )

    def when_active(name: str) -> Column:
        return F.when(F.col("month") < F.col("stop"), F.col(name))

    return (
        intervals.withColumn("month", F.explode(months))
        .groupBy(
            "account_id",
            F.col("entry.contract_tier").alias("entry_tier"),
            month_ordinal("entry.contract_start_date").alias("entry_month"),
            "month",
        )
        .agg(
            F.max(when_active("newest"))["contract_tier"].alias("held_tier"),
            F.sum(when_active("seats")).alias("contracted_seats"),
            F.sum(when_active("mrr")).alias("mrr"),
        )
    )


def compute_tier_migration(tables: Tables) -> DataFrame:
    """Compute the distribution of accounts across tiers, by entry tier and months since entry."""
    cohort_size = F.sum("accounts").over(
        Window.partitionBy("entry_tier", "month_index")
    )
    return (
        get_month_end_tiers(tables)
        .groupBy(
            "entry_tier",
            (F.col("month") - F.col("entry_month")).alias("month_index"),
            F.coalesce("held_tier", F.lit(NO_TIER)).alias("held_tier"),
        )
        .agg(F.count("*").alias("accounts"), money_sum("mrr").alias("mrr"))
        .withColumn("share", safe_divide("accounts", cohort_size))
    )


def _sum_upsells_won_within(deals: DataFrame, horizon_months: int) -> DataFrame:
    """Sum expansion and upgrade value won in the next ``horizon_months``, per account and month."""
    close_month = month_ordinal("close_date")
    return (
        deals.where(is_won() & F.col("deal_type").isin(*UPSELL_DEAL_TYPES))
        .withColumn(
            "month",
            F.explode(F.sequence(close_month - horizon_months, close_month - 1)),
        )
        .groupBy("account_id", "month")
        .agg(F.sum("realized_price").alias("won"))
    )


def backtest_expansion_signal(
    tables: Tables, policy: ExpansionPolicy = ExpansionPolicy(), horizon_months: int = 3
) -> DataFrame:
    """Compare subsequent upsells for accounts flagged as ready at a month end against the rest.

    Each month end uses point-in-time contracts and snapshots to avoid look-ahead bias, and is
    included only once its full horizon has elapsed.
    """
    recorded_date = F.col("recorded_date")
    snapshot = F.struct(*USAGE_MEASURES)
    account_window = Window.partitionBy("account_id").orderBy(recorded_date)
    snapshots = tables.usage_snapshots.select(
        "account_id",
        F.when(
            recorded_date == F.last_day(recorded_date), month_ordinal(recorded_date)
        ).alias("month"),
        snapshot.alias("latest"),
        F.lag(snapshot).over(account_window).alias("previous"),
        F.row_number().over(account_window).alias("snapshots"),
    ).where(F.col("month") + horizon_months < _first_incomplete_month(tables))
    month_end_tiers = get_month_end_tiers(tables).withColumnRenamed(
        "held_tier", "contract_tier"
    )

    scores = {name: usage_score(F.col(name), policy) for name in ("latest", "previous")}
    has_enough_history = F.col("snapshots") >= policy.min_snapshots
    is_ready = (
        has_enough_history & is_at_capacity("latest") & is_at_capacity("previous")
    ).eqNullSafe(True)
    join_keys = ["account_id", "month"]
    return (
        snapshots.join(month_end_tiers.dropna(subset="contract_tier"), join_keys)
        .join(_sum_upsells_won_within(tables.deals, horizon_months), join_keys, "left")
        .join(tables.tiers, "contract_tier", "left")
        .withColumns(scores)
        .groupBy(
            month_end_of("month").alias("month_end"),
            "contract_tier",
            is_ready.alias("ready"),
        )
        .agg(
            F.count("*").alias("accounts"),
            F.count("won").alias("expanded"),
            money_sum("won").alias("won_acv"),
        )
        .withColumn("expansion_rate", safe_divide("expanded", "accounts"))
    )
