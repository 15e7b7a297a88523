"""The date dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.frames import stack, sum_by
from seatwise.functions.dates import CALENDAR_ATTRIBUTES, date_literal
from seatwise.policy import CALENDAR_SPAN

# The eleven attributes that the warehouse stores.
CALENDAR_COLUMNS = tuple(
    name for name in CALENDAR_ATTRIBUTES if name != "quarter_start"
)


def calendar(
    spark: SparkSession,
    date_range: tuple[date, date] = CALENDAR_SPAN,
    attributes: Sequence[str] = CALENDAR_COLUMNS,
) -> DataFrame:
    """Build the date dimension with one row per day in the inclusive ``date_range``."""
    start_date, end_date = date_range
    offsets = spark.range(0, max((end_date - start_date).days + 1, 0), numPartitions=1)
    days = offsets.select(
        F.date_add(date_literal(start_date), F.col("id").cast("int")).alias("day")
    )
    return days.select(
        *[CALENDAR_ATTRIBUTES[name]("day").alias(name) for name in attributes]
    )


def build_calendar_activity(
    deals: DataFrame, usage: DataFrame, date_range: tuple[date, date] = CALENDAR_SPAN
) -> DataFrame:
    """Return the calendar with daily counts of closing deals and usage snapshots."""
    facts = stack(
        [
            deals.select(
                F.col("close_date").alias("date_key"), F.lit(1).alias("deals_closing")
            ),
            usage.select(
                F.col("recorded_date").alias("date_key"), F.lit(1).alias("snapshots")
            ),
        ]
    )
    in_range = F.col("date_key").between(*map(date_literal, date_range))
    return (
        calendar(deals.sparkSession, date_range)
        .join(sum_by(facts.where(in_range), ["date_key"]), "date_key", "left")
        .fillna(0, ["deals_closing", "snapshots"])
    )
