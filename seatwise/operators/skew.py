"""Mitigate data skew when one key, such as a reseller's account, dominates a table."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.frames import fits_broadcast, coalesce_for_sketches
from seatwise.session import shuffle_partitions
from seatwise.sources.scratch import materialise

# A single task merges all partial sketches, which limits how many keys they can track.
MAX_SKETCHED_KEYS = 1000


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that int and bigint join keys hash to the same value.
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = 0, partitions: int | None = None
) -> dict[int, int]:
    """Map each hot key's hash to its size, measured in quarters of a shuffle partition.

    A key is hot if it fills at least a quarter of a partition and has at least ``min_rows`` rows,
    so there are at most four hot keys per partition. Detection takes one pass over the key columns
    with a heavy-hitter sketch, falling back to exact counts when there are too many partitions for
    the sketch. ``partitions`` defaults to the session's shuffle partition count.
    """
    max_hot_keys = 4 * (partitions or shuffle_partitions(df.sparkSession))
    if max_hot_keys <= MAX_SKETCHED_KEYS:
        sketch_args = F.lit(max_hot_keys), F.lit(8 * max_hot_keys)
        sketch = F.call_function("approx_top_k", _key_hash(keys), *sketch_args)
        total, top_keys = coalesce_for_sketches(df).agg(F.count("*"), sketch).first()
    else:
        total, counts_df = df.count(), df.groupBy(_key_hash(keys)).count()
        top_keys = counts_df.where(F.col("count") >= total / max_hot_keys).collect()
    threshold = max(total / max_hot_keys, min_rows)
    return {
        key: math.ceil(n * max_hot_keys / total)
        for key, n in sorted(top_keys)
        if n >= threshold
    }


def is_hot(keys: Sequence[str], hot_keys: Iterable[int]) -> Column:
    """Return whether the row's key hash is in ``hot_keys``, as found by :func:`find_hot_keys`."""
    return _key_hash(keys).isin(*hot_keys)


def preaggregate_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, int],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pre-aggregate only the rows with hot keys, to avoid skew in a later shuffle on ``keys``."""
    if not hot_keys:
        return df
    return df.where(~is_hot(keys, hot_keys)).unionByName(
        aggregate(df.where(is_hot(keys, hot_keys)))
    )


def _salt_count(keys: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    """Return the number of salt buckets for the row's key, or 1 if the key is not hot.

    A hot key gets the next power of 16 above its size in quarter partitions, so each row needs
    only a few membership checks. Total buckets scale with the partition count, not data volume.
    """
    keys_by_salt_count = defaultdict(list)
    for key_hash, size in hot_keys.items():
        keys_by_salt_count[16 ** math.ceil(size.bit_length() / 4)].append(key_hash)
    cases = [
        F.when(is_hot(keys, hashes), count)
        for count, hashes in keys_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)).cast("bigint")


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    hot_keys: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df`` on ``keys``, salting each hot key according to its size.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate on the
    same key, so hot keys are salted explicitly. The salt is a hash of the ``spread_by`` column
    rather than a random number, which keeps partitioning deterministic across task retries.
    Pass ``hot_keys`` to skip hot key detection.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of salted lookup rows")
    hot_keys = find_hot_keys(fact_df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return fact_df.join(lookup_df, list(keys), how)

    salt_count = _salt_count(keys, hot_keys)
    salted_df = fact_df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, otherwise :func:`salted_join`.

    Intended for lookups that are usually small, such as keys that failed validation. The lookup
    is materialised and measured first; broadcasting it avoids shuffling the fact table.
    """
    lookup_df = materialise(lookup_df)
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(fact_df, lookup_df, keys, spread_by, how)
