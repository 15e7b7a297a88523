"""DataFrame helpers shared by operators, sources and jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from seatwise.session import shuffle_partitions

# Maximum estimated in-memory size of a broadcast lookup table.
MAX_BROADCAST_BYTES = 64 << 20

# Lower bound on the task count, as an autoscaling cluster may still be small at planning time.
MIN_SKETCHING_TASKS = 2000

# A task can sort or group this many feed or ledger rows within a few hundred megabytes.
ROWS_PER_TASK = 250_000


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with nulls."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def sum_by(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    value_columns = [name for name in frame.columns if name not in keys]
    return frame.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in value_columns]
    )


def first_row_per_key(
    frame: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark also applies the window group limit before the shuffle, leaving one row per key and
    input partition, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        frame.withColumn("_place", row_number)
        .where(F.col("_place") == 1)
        .drop("_place")
    )


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[f.name], f.dataType) for f in kind), F.lit(32)
        )
    if isinstance(kind, ArrayType | MapType):
        raise TypeError("a frame with arrays or maps cannot be measured")
    if isinstance(kind, StringType | BinaryType):
        return 16 + F.zeroifnull(F.octet_length(value))
    return F.lit(16)


def fits_broadcast(frame: DataFrame) -> bool:
    """Measure a stored or materialised frame against ``MAX_BROADCAST_BYTES``."""
    row_bytes = _estimate_size_bytes(F.struct(*frame.columns), frame.schema)
    return frame.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def partitions_for(frame: DataFrame) -> int:
    """Return a shuffle partition count that keeps task size bounded. Triggers a ``count()``."""
    return max(
        shuffle_partitions(frame.sparkSession), ceil(frame.count() / ROWS_PER_TASK)
    )


def coalesce_for_sketches(frame: DataFrame) -> DataFrame:
    """Coalesce to just enough partitions to keep the cluster busy, without a shuffle.

    Each task builds its own sketch, and a single task merges all sketches for a group. A very
    large table with a million input splits would overload that task.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.coalesce(max(3 * cores, MIN_SKETCHING_TASKS))
