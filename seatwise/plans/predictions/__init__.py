"""Model prediction queries, each with a held-out fold for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.models import churn, seat_forecast, win_probability
from seatwise.sources.tables import Tables


def renewal_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that the account churns at each contract expiry."""
    return churn.predict_churn(Tables.from_folder(spark, folder))


def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each deal's win probability and the expected value of open deals."""
    return win_probability.predict_win_probabilities(Tables.from_folder(spark, folder))


def seat_usage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each account's active seats one quarter ahead, with a backtest."""
    return seat_forecast.forecast_seats(Tables.from_folder(spark, folder))
