"""Compute recurring revenue over time without expanding to a row per contract and date.

Time is indexed by integer *ticks*: months, days, or any ascending list of dates. A contract is
active over a range of ticks, so it reduces to two events: its value is added at the first tick
and subtracted at the tick after the last. Events are pre-aggregated by account and tick before
the shuffle, leaving at most one row per account and tick regardless of the contract count. A
running sum over those rows gives *steps*: intervals ``[tick, until)`` over which the account's
balances are constant. Cost scales with the number of contracts, not the number of ticks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.frames import sum_by
from seatwise.functions.columns import alias_columns
from seatwise.functions.dates import month_ordinal
from seatwise.functions.deals import is_ever_live, is_live, mrr

# The half-open tick interval [start, stop) in which a contract contributes to a balance.
# Contracts with a null or empty span are ignored.
Span = tuple[Column, Column]


def contracts(deals: DataFrame) -> DataFrame:
    """Return the deals that are active on at least one day, with their ``mrr``."""
    return deals.where(is_ever_live()).withColumn("mrr", mrr())


def contracts_between(
    deals: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Return the :func:`contracts` that are active on any day of an inclusive date range."""
    overlaps = (F.col("contract_start_date") <= end_date) & (
        F.col("contract_end_date") > start_date
    )
    return contracts(deals.where(overlaps))


def month_end_span() -> Span:
    """Return the span of month ordinals in which a contract is active at month end."""
    return month_ordinal("contract_start_date"), month_ordinal("contract_end_date")


def _balance_amounts(monthly_revenue: Column) -> dict[str, Column]:
    return {
        "mrr": monthly_revenue,
        "contracts": F.lit(1),
        "seats": F.col("contracted_seats"),
    }


def _accumulate_events(
    events: DataFrame, keys: Sequence[str], end: Column
) -> DataFrame:
    """Accumulate signed events into steps. A window partition holds at most one row per tick."""
    deltas = sum_by(events.where(F.col("tick") < end), [*keys, "tick"])
    tick_window = Window.partitionBy(*keys).orderBy("tick")
    amount_columns = deltas.columns[len(keys) + 1 :]
    return deltas.select(
        *keys,
        "tick",
        F.coalesce(F.lead("tick").over(tick_window), end).alias("until"),
        *[F.sum(name).over(tick_window).alias(name) for name in amount_columns],
    )


def _signed_amount(amount: Column) -> Column:
    """Return the amount for interval starts (even edges), negated for ends (odd edges)."""
    return F.when(F.col("edge") % 2 == 0, amount).otherwise(-amount)


def build_balance_steps(
    contracts_df: DataFrame, keys: Sequence[str], spans: Mapping[str, Span], end: Column
) -> DataFrame:
    """Build balance steps per ``keys`` from :func:`contracts`, up to tick ``end`` (exclusive).

    Each span gives three balances: ``<name>_mrr``, ``<name>_contracts`` and ``<name>_seats``.
    Pass multiple spans to get several balances in one row, such as current and prior year.
    """
    edges = [
        F.when(start < stop, tick)
        for start, stop in spans.values()
        for tick in (start, stop)
    ]
    deltas = {
        f"{name}_{metric}": F.when(
            F.col("edge").isin(2 * index, 2 * index + 1), _signed_amount(amount)
        )
        for index, name in enumerate(spans)
        for metric, amount in _balance_amounts(F.col("mrr")).items()
    }
    events = contracts_df.select(
        "*", F.posexplode(F.array(*edges)).alias("edge", "tick")
    ).select(
        *keys,
        "tick",
        *[delta.otherwise(0).alias(name) for name, delta in deltas.items()],
    )
    return _accumulate_events(events, keys, end)


def balances_on(as_of_dates: Mapping[str, Column]) -> dict[str, Column]:
    """Return aggregates over deals for the :func:`build_balance_steps` balances on each date."""
    return {
        f"{name}_{metric}": F.sum(F.when(is_live(as_of_date), amount).otherwise(0))
        for name, as_of_date in as_of_dates.items()
        for metric, amount in _balance_amounts(mrr()).items()
    }


def explode_ticks(steps: DataFrame) -> DataFrame:
    """Explode each step into one row per tick, keeping its first tick as ``step_start``."""
    ticks = F.explode(F.sequence("step_start", F.col("until") - 1))
    return (
        steps.withColumnRenamed("tick", "step_start")
        .withColumn("tick", ticks)
        .drop("until")
    )


def totals_per_tick(
    steps: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column], end: Column
) -> DataFrame:
    """Sum ``metrics`` over steps by ``keys`` and tick, with no gaps after each key's first tick.

    Steps are converted back to events, so only the totals are exploded to individual ticks.
    Metrics must be integers or decimals so that start and end events cancel exactly.
    """
    edges = steps.select(
        *keys,
        F.posexplode(F.array("tick", "until")).alias("edge", "tick"),
        *alias_columns(
            {name: F.zeroifnull(metric) for name, metric in metrics.items()}
        ),
    )
    events = edges.select(
        *keys, "tick", *[_signed_amount(F.col(name)).alias(name) for name in metrics]
    )
    if keys:
        return explode_ticks(_accumulate_events(events, keys, end)).drop("step_start")
    # A single series is small enough to explode each tick's net delta across all later ticks.
    deltas = sum_by(events.where(F.col("tick") < end), ["tick"]).withColumn(
        "until", end
    )
    return sum_by(explode_ticks(deltas).drop("step_start"), ["tick"])
