"""Evaluate a table of saved measure requests written by report users."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seatwise.frames import stack
from seatwise.measures.evaluation import evaluate
from seatwise.measures.slicing import DATE_ATTRIBUTES
from seatwise.policy import CALENDAR_SPAN
from seatwise.session import run_concurrently
from seatwise.sources.tables import Tables, empty_table

# Limit the batch size because each request gets its own query plan.
MAX_REQUESTS = 200

RESPONSE_COLUMNS = {
    "request_id": "bigint",
    "group_values": "array<string>",
    "measure": "string",
    "value": "string",
    "error": "string",
}

# Users reference measures as ``report.column``. These columns differ from their measure's name.
_MEASURE_ALIASES = {
    "experiment_measures.opportunities": "experiment_opps",
    "price_test_matrix.margin_uplift": "relative_margin_uplift",
    "dashboard_refresh.as_of_date": "reporting_date",
}


def _drop_nulls(values: Sequence | None) -> list:
    return [value for value in values or () if value is not None]


def _to_string_or_empty(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _is_allowed_value(allowed: set[str], value: Column) -> Column:
    return _to_string_or_empty(value).isin(sorted(allowed))


def _evaluate_request(tables: Tables, request: Row) -> DataFrame:
    measure_by_label = {
        label: _MEASURE_ALIASES.get(label, label.rpartition(".")[2])
        for label in _drop_nulls(request.measures)
    }
    group_keys = _drop_nulls(request.group_by)
    allowed = {}
    for attribute, values in _drop_nulls(request.filters):
        allowed[attribute] = allowed.get(attribute, set(_drop_nulls(values))) & set(
            _drop_nulls(values)
        )
    filters = {
        attribute: partial(_is_allowed_value, values)
        for attribute, values in allowed.items()
    }
    date_range = (
        CALENDAR_SPAN if DATE_ATTRIBUTES.intersection([*group_keys, *filters]) else None
    )
    request_id = F.lit(request.request_id).cast("bigint").alias("request_id")
    try:
        result_df = evaluate(
            tables,
            sorted(set(measure_by_label.values())),
            group_keys,
            filters,
            date_range,
        )
    except ValueError as exc:
        single_row_df = tables.deals.sparkSession.range(1, numPartitions=1)
        return single_row_df.select(request_id, F.lit(str(exc)).alias("error"))
    values = F.array(
        *[F.col(name).cast("string") for name in measure_by_label.values()]
    )
    return result_df.select(
        request_id,
        F.array(*[_to_string_or_empty(F.col(name)) for name in group_keys]).alias(
            "group_values"
        ),
        F.explode(F.map_from_arrays(F.lit(list(measure_by_label)), values)).alias(
            "measure", "value"
        ),
    )


def evaluate_requests(tables: Tables, requests_df: DataFrame) -> DataFrame:
    """Return one row per request, group and measure, with ``value`` cast to string.

    Each request has ``measures``, ``group_by`` and ``filters``. Filters compare attributes as
    strings and treat null as an empty string. An invalid request produces a single row with
    ``error`` set and does not affect the other requests.
    """
    request_rows = requests_df.limit(MAX_REQUESTS + 1).collect()
    if len(request_rows) > MAX_REQUESTS:
        raise ValueError(f"answer at most {MAX_REQUESTS} requests at a time")
    spark = requests_df.sparkSession
    response_dfs = run_concurrently(
        spark,
        *[partial(_evaluate_request, tables, request) for request in request_rows],
    )
    return stack([empty_table(spark, RESPONSE_COLUMNS), *response_dfs])
