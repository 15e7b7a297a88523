"""Forecast each account's active seats a quarter ahead with a damped growth trend.

A linear trend is fitted to each account's log seats over the past year. Three global
hyperparameters control the forecast: the weight on the account's own slope, a common growth
rate, and how far the latest observation reverts to the trend. They are selected by grid search
to minimise the absolute error of the same forecast made one quarter earlier.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.columns import literal_array
from seatwise.functions.dates import date_literal, month_ordinal
from seatwise.functions.numeric import clamp, round_half_up
from seatwise.sources.scratch import materialise
from seatwise.sources.tables import Tables

HORIZON_MONTHS = 3
MIN_SNAPSHOTS = 4

# (slope weight, common monthly growth, reversion weight). The first entry is the naive forecast.
PARAM_GRID = list(
    product((0, 0.25, 0.5, 0.75), (0, 0.005, 0.01, 0.02, -0.01), (0, 0.5))
)

# Log-scale limits: observations this far from the account's mean are excluded as metering
# errors, and implausibly large monthly slopes and deviations from the trend are clamped.
_FAULT, _MAX_SLOPE, _MAX_PULL = 0.9, 0.1, 0.2

_FOLDS = ("future", "backtest")


def _cutoff_date(reporting_date: Column, quarters_back: Column) -> Column:
    return F.least(
        F.last_day(F.add_months(reporting_date, -HORIZON_MONTHS * quarters_back)),
        reporting_date,
    )


def _fit_trends(
    usage: DataFrame, reporting_date: Column, history_months: int
) -> DataFrame:
    """Fit each account's trend at every fold's cutoff, plus one earlier cutoff for tuning."""
    day = F.col("recorded_date")
    seats = F.col("active_seats")
    cutoff = F.col("cutoff")
    is_observed = day <= cutoff
    month_offset = F.datediff(day, cutoff) / (365.25 / 12)
    log_seats = F.when(
        is_observed & (month_offset > -history_months) & (seats > 0), F.log(seats)
    )
    mean = F.avg(log_seats).over(Window.partitionBy("account_id", "quarters_back"))
    valid_log_seats = F.col("sound_log_seats")
    observed_day = F.when(is_observed, day)
    return (
        # Shuffle the snapshots once, before exploding them by cutoff.
        usage.repartition("account_id")
        .withColumn(
            "quarters_back", F.explode(literal_array(range(len(_FOLDS) + 1), "int"))
        )
        .withColumn("cutoff", _cutoff_date(reporting_date, F.col("quarters_back")))
        .withColumn("target_date", F.last_day(F.add_months(cutoff, HORIZON_MONTHS)))
        .withColumn(
            "sound_log_seats", F.when(F.abs(log_seats - mean) < _FAULT, log_seats)
        )
        .groupBy("account_id", "quarters_back", "cutoff", "target_date")
        .agg(
            F.count_if(is_observed).alias("snapshots"),
            F.max(observed_day).alias("last_day"),
            F.max_by(seats, observed_day).alias("last_seats"),
            F.max(F.when(day == F.col("target_date"), seats)).alias("actual_seats"),
            F.max_by(valid_log_seats, F.when(valid_log_seats.isNotNull(), day)).alias(
                "level"
            ),
            F.regr_slope(valid_log_seats, month_offset).alias("slope"),
            F.regr_intercept(valid_log_seats, month_offset).alias("line"),
        )
        .where(F.col("snapshots") >= MIN_SNAPSHOTS)
        .where(month_ordinal("last_day") == month_ordinal("cutoff"))
    )


def _forecast(param_index: Column) -> Column:
    """Return the forecast using the ``PARAM_GRID`` entry at ``param_index``."""
    slope_weight, growth, reversion = (
        literal_array(values, "double")[param_index] for values in zip(*PARAM_GRID)
    )
    level = F.col("level")
    slope = clamp(F.zeroifnull("slope"), -_MAX_SLOPE, _MAX_SLOPE)
    trend_gap = clamp(F.zeroifnull(F.col("line") - level), -_MAX_PULL, _MAX_PULL)
    projected_seats = F.exp(
        level + reversion * trend_gap + HORIZON_MONTHS * (slope_weight * slope + growth)
    )
    return F.coalesce(projected_seats, F.col("last_seats"))


def _select_best_params(trends: DataFrame) -> list[int]:
    """Return each fold's ``PARAM_GRID`` index with the lowest error in the preceding quarter."""
    # Sum errors as integer thousandths so the selection does not depend on summation order.
    error = F.abs(_forecast(F.col("setting")) - F.col("actual_seats")) * 1000
    search_results = (
        trends.where((F.col("quarters_back") > 0) & F.isnotnull("actual_seats"))
        .withColumn("setting", F.explode(literal_array(range(len(PARAM_GRID)), "int")))
        .groupBy("quarters_back", "setting")
        .agg(F.sum(error.cast("bigint")).alias("error"))
        .groupBy("quarters_back")
        .agg(F.min_by("setting", F.struct("error", "setting")))
    )
    best_indices = dict(search_results.collect())
    return [
        best_indices.get(quarters_back + 1, 0) for quarters_back in range(len(_FOLDS))
    ]


def forecast_seats(tables: Tables, history_months: int = 12) -> DataFrame:
    """Forecast seats as of the reporting date (``future``) and a quarter earlier (``backtest``).

    Each account's trend is fitted to the ``history_months`` before the forecast's cutoff date.
    """
    reporting_date = date_literal(tables.reporting_date)
    trends = materialise(
        _fit_trends(tables.usage_snapshots, reporting_date, history_months)
    )
    quarters_back = F.col("quarters_back")
    param_index = literal_array(_select_best_params(trends), "int")[quarters_back]
    return trends.where(quarters_back < len(_FOLDS)).select(
        F.lit(list(_FOLDS))[quarters_back].alias("fold"),
        "account_id",
        "target_date",
        "last_seats",
        "actual_seats",
        round_half_up(_forecast(param_index), 3).alias("forecast_seats"),
    )
