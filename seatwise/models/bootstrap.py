"""Poisson cluster bootstrap for the price test's elasticity.

Accounts are resampled rather than deals because they are the unit of assignment. When a tier's
accounts are sampled with replacement, each account's count converges to Poisson(1), and
independent Poisson weights need no coordination between tasks (Hanley and MacGibbon, 2006).
"""

from collections.abc import Callable, Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.frames import sum_by
from seatwise.functions.columns import alias_columns
from seatwise.functions.deals import ARMS, in_price_test
from seatwise.operators import price_test
from seatwise.policy import PriceTestDesign

# Minimum number of accounts a tier needs for a confidence interval.
MIN_ACCOUNTS = 100

_AMOUNT_COLUMNS = [f"{arm}_{name}" for arm in ARMS for name in ("opps", "seats", "acv")]


def _make_resampler(
    stratum_cols: list[str], amount_cols: list[str], num_resamples: int
) -> Callable:
    """Build a ``mapInPandas`` function that computes weighted partial sums per stratum and resample.

    Resample 0 is the observed sample, with every weight set to 1. Other weights are derived from a
    SplitMix64 hash of the account's ``draw_key`` and the resample index, so they are consistent
    across strata, tasks and retries. The returned function references nothing in this package, so
    executors do not need to import it.
    """
    poisson_cdf = np.cumsum([exp(-1) / factorial(count) for count in range(10)])
    uniform_grid = (np.arange(1 << 16) + 0.5) / (1 << 16)
    poisson_lookup = np.searchsorted(poisson_cdf, uniform_grid).astype(np.uint8)
    offsets = np.arange(num_resamples + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    accounts_per_block = max(1, (1 << 16) // len(offsets))

    def draw_weights(draw_keys: np.ndarray) -> np.ndarray:
        hashes = draw_keys.view(np.uint64)[:, None] + offsets
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
        weights = poisson_lookup[hashes >> np.uint64(48)].astype(np.float64)
        weights[:, 0] = 1
        return weights

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums_by_stratum = {}
        for batch in batches:
            for key, accounts_pdf in batch.groupby(stratum_cols):
                values = accounts_pdf[amount_cols].to_numpy()
                draw_keys = accounts_pdf["draw_key"].to_numpy()
                total = sums_by_stratum.setdefault(
                    key, np.zeros((len(offsets), len(amount_cols)))
                )
                for start in range(0, len(accounts_pdf), accounts_per_block):
                    block = slice(start, start + accounts_per_block)
                    total += draw_weights(draw_keys[block]).T @ values[block]
        for key, total in sums_by_stratum.items():
            key_values = dict(
                zip(stratum_cols, key), resample=np.arange(len(offsets), dtype=np.int32)
            )
            yield pd.DataFrame(total, columns=amount_cols).assign(**key_values)

    return resample_partition


def bootstrap_elasticity(
    deals_df: DataFrame,
    num_resamples: int = 2000,
    seed: int = 0,
    design: PriceTestDesign = PriceTestDesign(),
) -> DataFrame:
    """Estimate each tier's stratified elasticity with a 95% percentile confidence interval.

    Price, volume and stratum pairing are recomputed for each resample.
    """
    stratum_cols = [*price_test.TIER_SEGMENT, *design.strata]
    experiment_deals_df = deals_df.where(in_price_test())
    per_account_df = sum_by(
        experiment_deals_df.select(
            *stratum_cols, "account_id", *alias_columns(price_test.arm_amounts())
        ),
        [*stratum_cols, "account_id"],
    ).select(
        *[F.col(name).cast("string") for name in stratum_cols],
        F.xxhash64(F.lit(seed), "contract_tier", "account_id").alias("draw_key"),
        # Scale amounts to whole numbers so that sums of doubles are exact in any order.
        *[
            (F.zeroifnull(name) * 100).cast("double").alias(name)
            for name in _AMOUNT_COLUMNS
        ],
    )
    schema_fields = [f"{name} string" for name in stratum_cols] + [
        f"{name} double" for name in _AMOUNT_COLUMNS
    ]
    partial_sums_df = per_account_df.mapInPandas(
        _make_resampler(stratum_cols, _AMOUNT_COLUMNS, num_resamples),
        ", ".join([*schema_fields, "resample int"]),
    )
    paired_strata_df = sum_by(partial_sums_df, [*stratum_cols, "resample"]).where(
        price_test.is_paired()
    )
    outcomes_df = price_test.with_outcomes(paired_strata_df, ["seats", "acv"]).drop(
        *design.strata
    )

    estimate = price_test.elasticity()
    is_observed = F.col("resample") == 0
    estimates_df = (
        sum_by(outcomes_df, ["contract_tier", "resample"])
        .groupBy("contract_tier")
        .agg(
            F.max(F.when(is_observed, estimate)).alias("elasticity"),
            F.percentile(F.when(~is_observed, estimate), [0.025, 0.975]).alias(
                "interval"
            ),
        )
    )
    account_counts_df = experiment_deals_df.groupBy("contract_tier").agg(
        F.count_distinct("account_id").alias("account_count")
    )
    interval = F.when(F.col("account_count") >= MIN_ACCOUNTS, F.col("interval"))
    return estimates_df.join(account_counts_df, "contract_tier").select(
        "contract_tier",
        "account_count",
        "elasticity",
        interval[0].alias("ci_lo"),
        interval[1].alias("ci_hi"),
    )
