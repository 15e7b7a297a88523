"""Reweight the test arm to the control arm's distribution by iterative proportional fitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.frames import sum_by
from seatwise.functions.columns import alias_columns
from seatwise.functions.numeric import safe_divide, relative_change
from seatwise.operators import price_test
from seatwise.sources.scratch import materialise

# Up to this many cells, each tier is raked in a single task to avoid a shuffle per adjustment.
MAX_CELLS_WITHOUT_SHUFFLE = 1_000_000


def _rake(
    cells: DataFrame, margin_columns: Sequence[str], iterations: int, in_place: bool
) -> DataFrame:
    """Add a ``weight`` column with the raking weight per test deal in each cell."""
    weight = F.col("weight")
    cells = cells.withColumn("weight", F.lit(1.0))
    if in_place:
        cells = cells.repartition("contract_tier")
    for _ in range(iterations):
        for margin_column in margin_columns:
            margin_window = Window.partitionBy("contract_tier", margin_column)
            target_total = F.sum("control_opps").over(margin_window)
            current_total = F.sum(weight * F.col("test_opps")).over(margin_window)
            cells = cells.withColumn(
                "weight",
                weight * F.zeroifnull(safe_divide(target_total, current_total)),
            )
        if not in_place:
            cells = materialise(cells)
    return cells


def raked_price_test(
    deals: DataFrame,
    accounts: DataFrame,
    margin_columns: Sequence[str] = ("industry", "region", "deal_type"),
    iterations: int = 10,
    max_cells_without_shuffle: int = MAX_CELLS_WITHOUT_SHUFFLE,
) -> DataFrame:
    """Compare the arms per tier after raking the test arm to the control arm's marginal totals.

    Stratifying on all ``margin_columns`` would leave strata too sparse to match. Deals with the
    same values in these columns always have equal weights, so they are aggregated into cells
    once and the iterations run on the cells.
    """
    keys = ["contract_tier", *margin_columns]
    experiment_deals = price_test.join_deals_to_accounts(deals, accounts)
    cells = materialise(
        sum_by(
            experiment_deals.select(*keys, *alias_columns(price_test.arm_amounts())),
            keys,
        )
    )
    raked_cells = _rake(
        cells,
        margin_columns,
        iterations,
        in_place=cells.count() <= max_cells_without_shuffle,
    )

    weight = F.col("weight")
    test_weight = F.sum(weight * F.col("test_opps"))

    def control_mean(metric: str) -> Column:
        return safe_divide(
            F.sum(F.zeroifnull(f"control_{metric}")), F.sum("control_opps")
        )

    def test_mean(metric: str) -> Column:
        return safe_divide(F.sum(weight * F.zeroifnull(f"test_{metric}")), test_weight)

    sum_squared_weights = F.sum(weight * weight * F.col("test_opps"))
    return (
        raked_cells.groupBy("contract_tier")
        .agg(
            control_mean("margin").alias("control_gm_per_opp"),
            test_mean("margin").alias("test_gm_per_opp"),
            relative_change(test_mean("seats"), control_mean("seats")).alias(
                "quantity_change"
            ),
            safe_divide(test_weight * test_weight, sum_squared_weights).alias(
                "effective_test_opps"
            ),
            F.least(F.sum("control_opps"), F.sum("test_opps")).alias("smaller_arm"),
        )
        .where(F.col("smaller_arm") > 0)
        .drop("smaller_arm")
    )
