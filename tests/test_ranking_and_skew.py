"""Tests that skew-aware joins match plain joins and keep partitions balanced."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from seatwise import frames
from seatwise.operators import skew
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def lopsided(spark):
    """Return skewed rows: a third share one key and half share one value. Some keys are null."""
    id_col = F.col("id")
    return spark.range(6000).select(
        "id",
        F.when(id_col % 3 == 0, 0)
        .when(id_col % 50 != 1, F.pmod(F.hash("id"), F.lit(900)))
        .alias("key"),
        F.when(id_col % 2 == 0, 0.0)
        .otherwise(F.hash("id", F.lit(1)) % 400 / 8)
        .alias("value"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, how):
    lookup_df = spark.range(0, 900, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    salted_df = skew.salted_join(lopsided, lookup_df, ["key"], "id", how)
    assert_same_rows(salted_df, lopsided.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(lopsided):
    joined_df = skew.salted_join(
        lopsided, lopsided.groupBy("key").count(), ["key"], "id", "inner"
    )
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert len(skew.find_hot_keys(lopsided, ["key"])) == 1
    assert max(size for _, size in partition_sizes) < 6000 / 4


def test_hot_key_threshold_scales_with_partition_count(spark, configure):
    configure({"spark.sql.shuffle.partitions": "300"})
    # A quarter of a partition is 20 rows. The smaller hot key has 22, under 0.1% of all rows.
    id_col = F.col("id")
    key_col = (
        F.when(id_col < 8000, -1).when(id_col < 8022, -2).otherwise(id_col).alias("key")
    )
    facts_df = spark.range(24_000).select("id", key_col)
    assert sorted(skew.find_hot_keys(facts_df, ["key"]).values()) == [2, 400]
    assert skew.find_hot_keys(facts_df.where(id_col < 0), ["key"]) == {}

    lookup_df = spark.createDataFrame(
        [(-1, "large"), (-2, "small"), (9000, "one")], ["key", "kind"]
    )
    joined_df = skew.salted_join(facts_df, lookup_df, ["key"], "id", "inner")
    row_partitions = joined_df.select("kind", F.spark_partition_id()).collect()
    assert Counter(kind for kind, _ in row_partitions) == {
        "large": 8000,
        "small": 22,
        "one": 1,
    }
    partition_counts = Counter(kind for kind, _ in set(row_partitions))
    assert partition_counts["large"] > 250 and 1 < partition_counts["small"] <= 16


def test_broadcasts_lookup_only_within_size_limit(lopsided, monkeypatch, capsys):
    lookup_df = lopsided.groupBy("key").count()
    for max_bytes, expect_broadcast in (
        (frames.MAX_BROADCAST_BYTES, True),
        (1000, False),
    ):
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_bytes)
        joined_df = skew.broadcast_or_salted_join(lopsided, lookup_df, ["key"], "id")
        joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast
        assert_same_rows(joined_df, lopsided.join(lookup_df, "key", "left"))
