"""Single-scan ledger aggregation shared by the current-state reports by account or tier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.frames import sum_by
from seatwise.functions.columns import alias_columns
from seatwise.functions.dates import date_literal
from seatwise.functions.deals import is_live
from seatwise.measures import totals
from seatwise.measures.catalogue import Source, build_measure_columns
from seatwise.operators.balances import balances_on
from seatwise.sources.tables import Tables

_SOURCES = Source.NOW | Source.YEAR_AGO


def ledger_rollup(tables: Tables, *keys: str) -> DataFrame:
    """Sum bookings, current and year-ago balances and contracted seats by account and ``keys``."""
    agg_exprs = {
        name: F.sum(amount) for name, amount in totals.booking_amounts().items()
    }
    agg_exprs |= balances_on(
        totals.get_balance_dates(_SOURCES, date_literal(tables.reporting_date))
    )
    contracted_seats = F.when(
        is_live(date_literal(tables.snapshot_date)), F.col("contracted_seats")
    )
    agg_exprs["bought_seats"] = F.sum(contracted_seats)
    return tables.deals.groupBy("account_id", *keys).agg(*alias_columns(agg_exprs))


def account_totals(
    tables: Tables, account_rollup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Return each account's attributes and additive totals, given a rollup at account grain."""
    ledger_df = account_rollup_df.withColumns(totals.balance_terms(_SOURCES))
    accounts_df = totals.with_seats_in_use(tables.accounts, tables)
    return totals.join_by_account(accounts_df, ledger_df, how).withColumns(
        totals.capacity_terms()
    )


def compute_overall_measures(
    tables: Tables, accounts_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute grand-total measures from the output of :func:`account_totals`."""
    amount_exprs = (
        totals.booking_amounts()
        | totals.balance_terms(_SOURCES)
        | totals.capacity_terms()
    )
    totals_df = sum_by(accounts_df.select(*amount_exprs), [])
    dated_totals_df = totals_df.withColumn(
        "as_of_date", date_literal(tables.reporting_date)
    )
    return dated_totals_df.select(*build_measure_columns(measures))


def bookings_by(
    rollup_df: DataFrame, attribute: str, measures: Sequence[str]
) -> DataFrame:
    """Compute booking measures for each non-null value of ``attribute`` that has deals."""
    bookings_df = rollup_df.select(attribute, *totals.booking_amounts()).dropna(
        subset=[attribute, "deals"]
    )
    return sum_by(bookings_df, [attribute]).select(
        attribute, *build_measure_columns(measures)
    )
