"""Reconstruct stage and forecast history from the deal change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.frames import partitions_for
from seatwise.functions.dates import month_end_of, month_ordinal
from seatwise.functions.deals import is_open, weighted_value
from seatwise.functions.numeric import MONEY, WEIGHTED_MONEY
from seatwise.operators.balances import totals_per_tick
from seatwise.operators.changes import EDIT_ORDER, normalised_crm_stage, precedence
from seatwise.operators.screening import is_valid
from seatwise.operators.skew import find_hot_keys, is_hot
from seatwise.sources.scratch import materialise

# Hot key threshold: a deal with fewer edits is never worth splitting across tasks.
MIN_HOT_EDITS = 10_000


def _build_stage_intervals(edits: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Collapse each group's deduplicated edits into numbered intervals of unchanged stage."""
    stage = F.col("stage")
    edit_window = Window.partitionBy(*group_keys).orderBy(*EDIT_ORDER)
    return (
        edits.withColumn(
            "stale", F.col("is_open") & ~F.bool_and("is_open").over(edit_window)
        )
        .where(~F.col("stale"))
        .withColumns(
            {
                "begins": ~stage.eqNullSafe(F.lag(stage).over(edit_window)),
                "ends": ~stage.eqNullSafe(F.lead(stage).over(edit_window)),
            }
        )
        .withColumn("spell_no", F.count_if("begins").over(edit_window))
        .groupBy(*group_keys, "spell_no", "stage")
        .agg(
            F.min("modified_at").alias("entered_at"),
            F.count("*").alias("change_count"),
            F.max(F.when(F.col("ends"), F.col("realized_price"))).alias(
                "realized_price"
            ),
        )
    )


def _build_regular_deal_intervals(edits: DataFrame, num_partitions: int) -> DataFrame:
    """Build stage intervals for non-skewed deals with a single shuffle on ``deal_id``."""
    intervals = _build_stage_intervals(
        edits.repartition(num_partitions, "deal_id").distinct(), ["deal_id"]
    )
    next_entered_at = F.lead("entered_at").over(
        Window.partitionBy("deal_id").orderBy("spell_no")
    )
    return intervals.withColumn("left_at", next_entered_at)


def _build_hot_deal_intervals(edits: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition edits by deal and time, build intervals per partition, then merge them.

    There are few hot deals, so both broadcasts are bounded: one row per deal, or per deal and range.
    """
    edits = materialise(edits.distinct())
    sort_key = F.struct(*EDIT_ORDER)
    first_closes = (
        edits.where(~F.col("is_open"))
        .groupBy("deal_id")
        .agg(F.min(sort_key).alias("first_close"))
    )
    is_stale = F.col("is_open") & (sort_key > F.col("first_close"))
    partitioned_edits = (
        edits.join(F.broadcast(first_closes), "deal_id", "left")
        .where(~is_stale.eqNullSafe(True))
        .repartitionByRange(num_partitions, "deal_id", *EDIT_ORDER)
        .withColumn("range", F.spark_partition_id())
    )
    partial_intervals = materialise(
        _build_stage_intervals(partitioned_edits, ["deal_id", "range"])
    )

    deal_window = Window.partitionBy("deal_id").orderBy("range")
    continues_previous = (
        F.col("opening").eqNullSafe(F.lag("closing").over(deal_window)).cast("int")
    )
    offsets = (
        partial_intervals.groupBy("deal_id", "range")
        .agg(
            F.max("spell_no").alias("pieces"),
            F.min_by("stage", "spell_no").alias("opening"),
            F.max_by("stage", "spell_no").alias("closing"),
        )
        .withColumn("begun", F.col("pieces") - continues_previous)
        .withColumn("offset", F.sum("begun").over(deal_window) - F.col("pieces"))
    )

    # Emit each partial interval twice: for its own interval, and to supply the previous one's end.
    interval_number = F.col("spell_no") + F.col("offset")
    is_current_interval = F.col("spells_back") == 0

    def when_current_interval(name: str) -> Column:
        return F.when(is_current_interval, F.col(name))

    return (
        partial_intervals.join(F.broadcast(offsets), ["deal_id", "range"])
        .select(
            "*",
            F.posexplode(F.array(interval_number, interval_number - 1)).alias(
                "spells_back", "spell"
            ),
        )
        .where(F.col("spell") > 0)
        .groupBy("deal_id", F.col("spell").alias("spell_no"))
        .agg(
            F.max(when_current_interval("stage")).alias("stage"),
            F.min(when_current_interval("entered_at")).alias("entered_at"),
            F.min(F.when(~is_current_interval, F.col("entered_at"))).alias("left_at"),
            F.sum(when_current_interval("change_count")).alias("change_count"),
            F.max_by("realized_price", when_current_interval("range")).alias(
                "realized_price"
            ),
        )
    )


def build_stage_history(
    screened_changes: DataFrame, min_hot_edits: int = MIN_HOT_EDITS
) -> DataFrame:
    """Build one row per interval that a deal spent in a CRM stage, from its valid changes.

    Open versions edited after the deal first closed are stale and ignored. The partition count
    scales with the feed, so task size stays bounded.
    """
    edits = screened_changes.where(is_valid()).select(
        "deal_id",
        *EDIT_ORDER,
        is_open().alias("is_open"),
        normalised_crm_stage().alias("stage"),
        "realized_price",
    )
    num_partitions = partitions_for(screened_changes)
    if hot_keys := find_hot_keys(
        screened_changes, ["deal_id"], min_hot_edits, num_partitions
    ):
        is_hot_deal = is_hot(["deal_id"], hot_keys)
        intervals = _build_regular_deal_intervals(
            edits.where(~is_hot_deal), num_partitions
        )
        intervals = intervals.unionByName(
            _build_hot_deal_intervals(edits.where(is_hot_deal), num_partitions)
        )
    else:
        intervals = _build_regular_deal_intervals(edits, num_partitions)
    return intervals.select(
        "deal_id",
        F.col("spell_no").cast("int"),
        "stage",
        "entered_at",
        "left_at",
        "change_count",
        "realized_price",
    )


def build_forecast_history(valid_changes: DataFrame) -> DataFrame:
    """Aggregate open deals by tier as of each month end, along with their eventual outcomes."""
    versions = valid_changes.select(
        "deal_id",
        month_ordinal("modified_at").alias("tick"),
        F.struct(
            precedence().alias("precedence"),
            "deal_stage",
            "contract_tier",
            "realized_price",
            weighted_value().alias("weighted"),
        ).alias("state"),
    )
    # Reduce to one row per deal and month, regardless of the number of edits.
    monthly_states = materialise(
        versions.groupBy("deal_id", "tick").agg(F.max("state").alias("state"))
    )
    end_month = F.lit(monthly_states.agg(F.max("tick") + 1).first()[0]).cast("int")

    running_window = Window.partitionBy("deal_id").orderBy("tick")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state_intervals = monthly_states.select(
        "tick",
        F.coalesce(F.lead("tick").over(running_window), end_month).alias("until"),
        F.max("state").over(running_window).alias("then"),
        F.max("state").over(unbounded_window).alias("final"),
    ).select("tick", "until", "then.*", "final")

    later_won = F.col("final.deal_stage") == "closed_won"
    measures = {
        "open_deals": F.lit(1),
        "open_acv": F.col("realized_price"),
        "weighted_forecast": F.col("weighted"),
        "later_won": later_won.cast("int"),
        "later_lost": (F.col("final.deal_stage") == "closed_lost").cast("int"),
        "later_won_acv": F.when(later_won, F.col("final.realized_price")),
    }
    return (
        totals_per_tick(
            state_intervals.where(is_open()), ["contract_tier"], measures, end_month
        )
        .where(F.col("open_deals") > 0)
        .select(
            month_end_of("tick").alias("month_end"),
            "contract_tier",
            "open_deals",
            F.col("open_acv").cast(MONEY),
            F.col("weighted_forecast").cast(WEIGHTED_MONEY),
            "later_won",
            "later_lost",
            F.col("later_won_acv").cast(MONEY),
        )
    )
