"""Apply a request's grouping and filter attributes to the fact tables.

Account attributes apply to both deals and usage. Tier and deal attributes apply only to deals.
Calendar attributes refer to the close date for bookings and the as-of date for balances, and do
not affect capacity.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.dates import CALENDAR_ATTRIBUTES, date_literal
from seatwise.operators.calendar import calendar
from seatwise.sources.schemas import ACCOUNT_COLUMNS, TIER_COLUMNS
from seatwise.sources.tables import Tables

ACCOUNT_ATTRIBUTES = frozenset(ACCOUNT_COLUMNS)
TIER_ATTRIBUTES = frozenset(TIER_COLUMNS)
DEAL_ATTRIBUTES = frozenset(
    {"deal_type", "deal_stage", "pricing_variant", "contract_term_months"}
)
DATE_ATTRIBUTES = frozenset(CALENDAR_ATTRIBUTES)
ATTRIBUTES = ACCOUNT_ATTRIBUTES | TIER_ATTRIBUTES | DEAL_ATTRIBUTES | DATE_ATTRIBUTES

# The start is after the end, so this range contains no dates.
EMPTY_DATE_RANGE = (date.max, date.min)


def _build_filter_condition(name: str, filter_spec) -> Column:
    if callable(filter_spec):
        return filter_spec(F.col(name))
    if isinstance(filter_spec, Collection) and not isinstance(filter_spec, str):
        return F.col(name).isin(*filter_spec)
    return F.col(name).eqNullSafe(filter_spec)


def _cross_join_members(df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Cross join with the distinct members of a small dimension: tiers, deal attributes or periods.

    Warehouse validation bounds the cardinality of the first two; the date range bounds the third.
    """
    members_array = members_df.agg(
        F.collect_set(F.struct(*members_df.columns))
    ).scalar()
    return df.withColumn("_members", members_array).select(
        *df.columns, F.inline("_members")
    )


@dataclass(frozen=True)
class SliceContext:
    """The grouping and filters of one request, applied to one set of tables."""

    tables: Tables
    by: Sequence[str]
    where: Mapping[str, object]
    span: tuple[date, date] | None

    def keys(self, attributes: Collection[str]) -> list[str]:
        """Return the subset of ``attributes`` that the request groups by."""
        return [name for name in self.by if name in attributes]

    def uses(self, attributes: Collection[str]) -> list[str]:
        """Return the subset of ``attributes`` that the request groups or filters by."""
        return [
            name
            for name in dict.fromkeys([*self.by, *self.where])
            if name in attributes
        ]

    def filtered(self, df: DataFrame, attributes: Collection[str]) -> DataFrame:
        """Apply the request's filters on ``attributes`` to ``df``."""
        for name, filter_spec in self.where.items():
            if name in attributes:
                df = df.where(_build_filter_condition(name, filter_spec))
        return df

    @cached_property
    def deals(self) -> DataFrame:
        """Deals matching the tier, deal and account ID filters, with tier attributes if needed."""
        deals_df = self.tables.deals
        if self.uses(TIER_ATTRIBUTES - {"contract_tier"}):
            deals_df = deals_df.join(self.tables.tiers, "contract_tier")
        return self.filtered(
            deals_df, TIER_ATTRIBUTES | DEAL_ATTRIBUTES | {"account_id"}
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """Accounts matching the request's filters."""
        return self.filtered(self.tables.accounts, ACCOUNT_ATTRIBUTES)

    @cached_property
    def account_lookup(self) -> DataFrame | None:
        """Account attributes to join to facts on ``account_id``, or ``None`` if none are needed."""
        lookup_cols = self.uses(ACCOUNT_ATTRIBUTES - {"account_id"})
        return self.accounts.select("account_id", *lookup_cols) if lookup_cols else None

    def by_close_date(self, deals_df: DataFrame) -> DataFrame:
        """Add calendar attributes from ``close_date`` and apply the date range and date filters."""
        if self.span:
            deals_df = deals_df.where(
                F.col("close_date").between(*map(date_literal, self.span))
            )
        date_exprs = {
            name: CALENDAR_ATTRIBUTES[name]("close_date")
            for name in self.uses(DATE_ATTRIBUTES)
        }
        return self.filtered(deals_df.withColumns(date_exprs), DATE_ATTRIBUTES)

    @property
    def is_dated(self) -> bool:
        """Whether the request has a date range or uses a calendar attribute."""
        return bool(self.span or self.uses(DATE_ATTRIBUTES))

    @cached_property
    def periods(self) -> DataFrame:
        """Each period's calendar keys and ``as_of_date``, which is null for future periods."""
        reporting_date = self.tables.reporting_date
        date_range = self.span
        if date_range is None:
            first_signup = self.tables.first_signup
            date_range = (
                (first_signup.replace(day=1), reporting_date)
                if first_signup and reporting_date
                else EMPTY_DATE_RANGE
            )
        attributes = list(dict.fromkeys(["date_key", *self.uses(DATE_ATTRIBUTES)]))
        calendar_df = self.filtered(
            calendar(self.tables.deals.sparkSession, date_range, attributes),
            DATE_ATTRIBUTES,
        )
        cutoff_date = date_literal(reporting_date)
        as_of = F.when(
            F.min("date_key") <= cutoff_date, F.least(F.max("date_key"), cutoff_date)
        )
        return calendar_df.groupBy(*self.keys(DATE_ATTRIBUTES)).agg(
            as_of.alias("as_of_date")
        )

    def for_each_deal_slice(self, df: DataFrame) -> DataFrame:
        """Cross join rows that are independent of tier and deal keys with those keys' values."""
        for attributes, table_name in (
            (TIER_ATTRIBUTES, "tiers"),
            (DEAL_ATTRIBUTES, "deals"),
        ):
            if keys := self.keys(attributes):
                members_df = self.filtered(
                    getattr(self.tables, table_name), attributes
                ).select(*keys)
                df = _cross_join_members(df, members_df)
        return df

    def for_each_period(self, df: DataFrame) -> DataFrame:
        """Cross join date-independent rows with the request's periods."""
        keys = self.keys(DATE_ATTRIBUTES)
        return _cross_join_members(df, self.periods.select(*keys)) if keys else df
