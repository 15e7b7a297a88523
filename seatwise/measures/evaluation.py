"""Evaluate measures for a given grouping and set of filters."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.frames import stack, sum_by
from seatwise.functions.dates import date_literal
from seatwise.measures import totals
from seatwise.measures.catalogue import MEASURES, Source, build_measure_columns
from seatwise.measures.slicing import (
    ACCOUNT_ATTRIBUTES,
    ATTRIBUTES,
    DATE_ATTRIBUTES,
    SliceContext,
)
from seatwise.policy import PriceTestDesign
from seatwise.sources.tables import Tables


def evaluate(
    tables: Tables,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, object] | None = None,
    span: tuple[date, date] | None = None,
    keep_empty: bool = False,
    design: PriceTestDesign = PriceTestDesign(),
) -> DataFrame:
    """Compute the named measures, grouped by the ``by`` attributes.

    ``where`` maps an attribute to a value, a collection of values, or a function that builds a
    predicate from its column. ``span`` limits close dates and periods to an inclusive date range;
    without it, all close dates are included and periods run from the first signup month to the
    reporting date. ``keep_empty`` includes groups that have no data.

    Each fact source is aggregated separately before the totals are combined. This avoids join
    fan-out and keeps accounts that appear in only one source.
    """
    slice_ctx = SliceContext(tables, tuple(dict.fromkeys(by)), dict(where or {}), span)
    sources = _resolve_sources(measures, slice_ctx)

    aggregates = []
    if Source.BOOKINGS in sources:
        aggregates.append(totals.booking_totals(slice_ctx))
    if Source.EXPERIMENT in sources:
        aggregates.append(totals.experiment_totals(slice_ctx, design.strata))
    if sources & Source.BALANCES:
        aggregates.append(totals.balance_totals(slice_ctx, sources))
    if Source.CAPACITY in sources:
        aggregates.append(totals.capacity_totals(slice_ctx))
    # Capacity totals are built from all accounts, so they already cover every group.
    if (keep_empty and Source.CAPACITY not in sources) or not aggregates:
        aggregates.append(_build_dimension_grid(slice_ctx))

    totals_df = (
        aggregates[0]
        if len(aggregates) == 1
        else sum_by(stack(aggregates), slice_ctx.by)
    )
    if (
        Source.CAPACITY in sources
        and len(aggregates) > 1
        and slice_ctx.keys(DATE_ATTRIBUTES)
        and not span
    ):
        totals_df = totals.fill_capacity_periods(totals_df, slice_ctx)
    totals_df = _with_context(totals_df, slice_ctx, sources, design)
    return totals_df.select(*slice_ctx.by, *build_measure_columns(measures))


def _resolve_sources(measures: Sequence[str], slice_ctx: SliceContext) -> Source:
    """Return the sources that the measures require. Raises ``ValueError`` for invalid requests."""
    if not measures:
        raise ValueError("name at least one measure")
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(f"unknown measures {unknown}; choose from {sorted(MEASURES)}")
    if unknown := [
        name for name in [*slice_ctx.by, *slice_ctx.where] if name not in ATTRIBUTES
    ]:
        raise ValueError(
            f"unknown attributes {unknown}; choose from {sorted(ATTRIBUTES)}"
        )

    sources = reduce(or_, (MEASURES[name].sources for name in measures))
    if slice_ctx.uses({"deal_stage"}) and set(measures) != {"deal_count"}:
        raise ValueError(
            "only deal_count can be sliced by deal_stage; the others fix the stage"
        )
    if slice_ctx.uses({"pricing_variant"}) and Source.EXPERIMENT in sources:
        raise ValueError("pricing_variant cannot slice measures that compare the arms")
    return sources


def _build_dimension_grid(slice_ctx: SliceContext) -> DataFrame:
    if keys := slice_ctx.keys(ACCOUNT_ATTRIBUTES):
        grid_df = slice_ctx.accounts.select(*keys).distinct()
    else:
        grid_df = slice_ctx.tables.deals.sparkSession.range(1, numPartitions=1).drop(
            "id"
        )
    return slice_ctx.for_each_period(slice_ctx.for_each_deal_slice(grid_df))


def _with_context(
    totals_df: DataFrame,
    slice_ctx: SliceContext,
    sources: Source,
    design: PriceTestDesign,
) -> DataFrame:
    """Add the constants and as-of dates that formulas need besides the aggregated totals."""
    tables = slice_ctx.tables
    constants = {"adopt_at": F.lit(design.adopt_at)}
    if Source.MEAN_CARD_PRICE in sources:
        price = F.col("annual_list_price_per_seat").cast("double")
        constants["mean_card_price"] = tables.tiers.agg(F.avg(price)).scalar()
    if Source.REPORTING_DATE in sources:
        constants["reporting_date"] = date_literal(tables.snapshot_date)
    if sources & Source.BALANCES:
        if keys := slice_ctx.keys(DATE_ATTRIBUTES):
            totals_df = totals_df.join(slice_ctx.periods, keys, "left")
        elif slice_ctx.is_dated:
            constants["as_of_date"] = slice_ctx.periods.scalar()
        else:
            constants["as_of_date"] = date_literal(tables.reporting_date)
    return totals_df.withColumns(constants)
