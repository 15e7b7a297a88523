"""Incremental processing cycles: ingest deal changes and usage, then propose expansion deals."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.frames import stack, sum_by
from seatwise.functions.dates import date_literal
from seatwise.functions.deals import is_live, is_open, mrr, weighted_value
from seatwise.functions.numeric import MONEY, WEIGHTED_MONEY
from seatwise.jobs import feeds, layout
from seatwise.operators.expansion import propose_expansions
from seatwise.policy import Policy
from seatwise.session import run_concurrently
from seatwise.sources.scratch import materialise
from seatwise.sources.store import Release
from seatwise.sources.tables import Tables, empty_table

_CYCLE_METRIC_TYPES = {
    "ledger_deals": "bigint",
    "snapshots": "bigint",
    "api_calls": "bigint",
    "active_mrr": MONEY,
    "weighted_forecast": WEIGHTED_MONEY,
    "proposals": "bigint",
    "proposed_acv": MONEY,
}


def read_cycle_history(release: Release) -> DataFrame:
    """Return the metrics of all completed cycles."""
    if layout.CYCLES.name in release:
        return release.read(layout.CYCLES.name)
    return empty_table(
        release.spark,
        {"cycle_end": "date", "as_of_date": "date", **_CYCLE_METRIC_TYPES},
    )


def _with_pending_proposals(release: Release, tables: Tables) -> Tables:
    """Add proposals not yet synced back from the CRM as open expansion deals."""
    if layout.CRM_PROPOSALS.name not in release:
        return tables
    pending = release.unseen(layout.DEALS, release.read(layout.CRM_PROPOSALS.name))
    pending_deals = pending.select("account_id", "deal_id", "deal_type", "deal_stage")
    return tables.replacing(deals=stack([tables.deals, materialise(pending_deals)]))


def _compute_cycle_metrics(
    cycle_end: date, tables: Tables, proposals: DataFrame
) -> DataFrame:
    as_of_date = date_literal(tables.reporting_date)
    aggregates = [
        tables.deals.agg(
            F.count("*").alias("ledger_deals"),
            F.sum(F.when(is_live(as_of_date), mrr())).alias("active_mrr"),
            F.sum(F.when(is_open(), weighted_value())).alias("weighted_forecast"),
        ),
        tables.usage_snapshots.agg(
            F.count("*").alias("snapshots"), F.sum("api_calls_count").alias("api_calls")
        ),
        proposals.agg(
            F.count("*").alias("proposals"), F.sum("list_price").alias("proposed_acv")
        ),
    ]
    return sum_by(stack(aggregates), []).select(
        date_literal(cycle_end).alias("cycle_end"),
        as_of_date.alias("as_of_date"),
        *[
            F.zeroifnull(name).cast(dtype).alias(name)
            for name, dtype in _CYCLE_METRIC_TYPES.items()
        ],
    )


def run_cycle(
    spark: SparkSession,
    warehouse: str,
    cycle_end: date,
    deal_changes: DataFrame,
    readings: DataFrame,
    policy: Policy = Policy(),
) -> DataFrame:
    """Apply one cycle's new feed records, propose expansions, and return the cycle's metrics.

    The ledger, usage, CRM outputs, error outputs, log and metrics are published in one release,
    so each cycle is atomic. A cycle that has already completed is skipped.
    """
    release = Release(spark, warehouse)
    is_current_cycle = F.col("cycle_end") == date_literal(cycle_end)
    if read_cycle_history(release).where(is_current_cycle).isEmpty():
        run_concurrently(
            spark,
            lambda: feeds.write_changes_with_guardrails(
                release, deal_changes, policy.discounts
            ),
            lambda: feeds.write_readings(release, readings),
        )
        tables = Tables(release.read)
        tables_with_pending = _with_pending_proposals(release, tables)
        proposals = materialise(
            propose_expansions(tables_with_pending, policy.expansion)
        )
        metrics_write = layout.CYCLES.append(
            _compute_cycle_metrics(cycle_end, tables, proposals)
        )
        feeds.write_proposals(release, proposals).write(metrics_write).publish()
    return read_cycle_history(release).where(is_current_cycle)


def backfill_cycles(
    spark: SparkSession,
    warehouse: str,
    start: date | None,
    deal_changes: DataFrame,
    readings: DataFrame,
    policy: Policy = Policy(),
) -> DataFrame:
    """Run monthly cycles from ``start`` through the latest arrival and return the cycle history.

    The first cycle also ingests records that arrived before its month. A previous call may have
    run its last cycle before the month ended, so the next cycle's input includes that month again.
    """
    first_cycle_end = F.last_day(date_literal(start))

    def assign_cycle(arrival_col: str) -> Column:
        return F.greatest(
            F.last_day(F.col(arrival_col).cast("date")), first_cycle_end
        ).alias("cycle")

    def arrived_between(
        arrival_col: str, first_month: date, last_month: date
    ) -> Column:
        """Filter on constant bounds to avoid per-row date arithmetic in every cycle."""
        arrived_at = F.col(arrival_col)
        period_start = F.trunc(date_literal(first_month), "month")
        before_period_end = arrived_at < F.date_add(date_literal(last_month), 1)
        if first_month == cycle_ends[0]:
            return F.isnull(arrived_at) | before_period_end
        return (arrived_at >= period_start) & before_period_end

    inputs = [(deal_changes, "polled_at"), (readings, "received_at")]
    last_cycle_end = F.coalesce(F.max("cycle"), first_cycle_end)
    months = F.sequence(
        F.trunc(first_cycle_end, "month"), last_cycle_end, F.expr("interval 1 month")
    )
    arrival_cycles = stack(
        df.select(assign_cycle(arrival_col)) for df, arrival_col in inputs
    )
    cycle_ends = arrival_cycles.agg(F.transform(months, F.last_day)).first()[0] or []
    completed = {
        row.cycle_end for row in read_cycle_history(Release(spark, warehouse)).collect()
    }
    for previous_end, cycle_end in pairwise([None, *cycle_ends]):
        month_range = (
            previous_end if previous_end in completed else cycle_end
        ), cycle_end
        feed_dfs = [
            df.where(arrived_between(arrival_col, *month_range))
            for df, arrival_col in inputs
        ]
        run_cycle(spark, warehouse, cycle_end, *feed_dfs, policy)
    return read_cycle_history(Release(spark, warehouse))
