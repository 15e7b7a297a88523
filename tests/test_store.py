"""Tests that published tables are updated atomically."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from seatwise.sources import store
from seatwise.sources.scratch import materialise
from seatwise.sources.store import ConcurrentPublishError, Release, Table

LEFT = Table("left", key=("id",), partition_by=("label",))
RIGHT = Table("right", key=("id",))


@pytest.fixture
def opened(spark, tmp_path):
    return lambda: Release(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda start, end, label: spark.range(start, end, 1, 1).withColumn(
        "label", F.lit(label)
    )


def content(release: Release, table: Table) -> str:
    return "".join(row.label for row in sorted(release.read(table.name).collect()))


def test_writes_are_invisible_until_published_and_readers_keep_their_snapshot(
    opened, rows
):
    opened().write(LEFT.replace(rows(0, 2, "a"))).publish()
    reader = opened()
    staged = opened().write(
        LEFT.replace(rows(0, 1, "b")), RIGHT.replace(rows(0, 1, "c"))
    )
    assert content(opened(), LEFT) == "aa" and "right" not in opened()
    staged.publish()
    assert (content(opened(), LEFT), content(opened(), RIGHT)) == ("b", "c")
    assert content(reader, LEFT) == "aa"
    assert opened().unused_paths() == reader.paths("left")


def test_failed_write_publishes_nothing(opened, rows):
    opened().write(LEFT.replace(rows(0, 2, "a"))).publish()
    failing_df = rows(0, 1, "x").withColumn(
        "label", F.raise_error("disk on fire").cast("string")
    )
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        opened().write(
            LEFT.replace(rows(0, 1, "b")), RIGHT.replace(failing_df)
        ).publish()
    assert content(opened(), LEFT) == "aa"


def test_second_concurrent_publish_raises_conflict(opened, rows):
    first_writer, second_writer = opened(), opened()
    first_writer.write(LEFT.replace(rows(0, 1, "a"))).publish()
    with pytest.raises(ConcurrentPublishError):
        second_writer.write(LEFT.replace(rows(0, 1, "b"))).publish()
    assert content(opened(), LEFT) == "a"


def test_job_retries_on_latest_release_after_publish_conflict(opened, rows):
    concurrent_writers = [opened().write(RIGHT.replace(rows(0, 1, "r")))]

    def run_job() -> Release:
        staged = opened().write(LEFT.replace(rows(0, 1, "l")))
        if concurrent_writers:
            concurrent_writers.pop().publish()
        return staged.publish()

    assert store.retry_on_publish_conflict(run_job).number == 2
    assert (content(opened(), LEFT), content(opened(), RIGHT)) == ("l", "r")


def test_opens_latest_release(opened):
    for release_number in range(20):
        assert opened().number == release_number
        opened().publish()


@pytest.fixture
def as_if_large(monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(store, "MAX_LOOSE_BYTES", 0)


@pytest.mark.parametrize("loose_bytes", [0, 1 << 20])
def test_upserts_overwrite_existing_keys_and_reads_use_single_scan(
    opened, rows, as_on_a_cluster, monkeypatch, capsys, loose_bytes
):
    monkeypatch.setattr(store, "MAX_LOOSE_BYTES", loose_bytes)
    steps = [
        (0, 4, "a", "aaaa"),
        (2, 5, "b", "aabbb"),
        (1, 3, "c", "accbb"),
        (4, 6, "d", "accbdd"),
    ]
    for start, end, label, expected in steps:
        opened().write(RIGHT.upsert(rows(start, end, label))).publish()
        assert content(opened(), RIGHT) == expected
    opened().read("right").explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "Join" not in plan


def test_small_batch_does_not_read_or_rewrite_unaffected_files(
    spark, opened, rows, as_if_large
):
    initial_df = spark.range(0, 800, 1, 8).withColumn("label", F.lit("a"))
    release = opened().write(RIGHT.replace(initial_df))
    assert release.lookup(RIGHT, rows(0, 0, "none")).isEmpty()
    files = sorted(map(Path, release.publish().paths("right")))
    # Temporarily corrupt all but the first and last files, so the batch fails if it reads them.
    backups = {file: file.read_bytes() for file in files[1:-1]}
    for file in backups:
        file.write_bytes(b"unreadable")

    batch_df = rows(99, 100, "b").union(rows(700, 701, "b")).union(rows(800, 801, "c"))
    assert sorted(opened().lookup(RIGHT, batch_df).collect()) == [(99, "a"), (700, "a")]
    assert opened().unseen(RIGHT, batch_df).collect() == [(800, "c")]
    opened().write(RIGHT.upsert(batch_df)).publish()

    for file, original_bytes in backups.items():
        file.write_bytes(original_bytes)
    assert content(opened(), RIGHT) == f"{'a' * 99}b{'a' * 600}b{'a' * 99}c"
    assert opened().unused_paths() == [str(files[0]), str(files[-1])]


@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        (
            "string",
            ["", " ", "A", "a", "a ", 'q"', "x,y", "é", "\uffff", "𝄞", "9", "10"],
        ),
        ("date", [date(2025, 12, 20) + timedelta(days=9 * n) for n in range(12)]),
        (
            "timestamp_ntz",
            [datetime(2026, 1, 1) + timedelta(microseconds=5**n) for n in range(12)],
        ),
    ],
)
def test_key_range_pruning_supports_each_key_type(
    spark, opened, as_if_large, kind, keys
):
    rng, expected = random.Random(0), {}
    for label in "abcd":
        batch = dict.fromkeys(rng.sample(keys, 6), label)
        updates_df = spark.createDataFrame(
            batch.items(), f"id {kind}, label string"
        ).coalesce(1)
        expected |= batch
        opened().write(RIGHT.upsert(materialise(updates_df))).publish()
    assert sorted(opened().read("right").collect()) == sorted(expected.items())


@pytest.mark.parametrize("loose_bytes", [0, 1 << 20])
def test_appending_unseen_rows_is_idempotent(opened, rows, monkeypatch, loose_bytes):
    monkeypatch.setattr(store, "MAX_LOOSE_BYTES", loose_bytes)
    monkeypatch.setattr(store, "MAX_LOOSE_FOLDERS", 2)
    for start, end, label in [(0, 2, "a"), (1, 3, "b"), (1, 3, "b")]:
        release = opened()
        release.write(
            RIGHT.append(release.unseen(RIGHT, rows(start, end, label)))
        ).publish()
    assert content(opened(), RIGHT) == "aab"
    assert len(opened().paths("right")) == (1 if loose_bytes else 3)


def test_delete_rewrites_only_files_with_matching_keys(
    spark, opened, rows, as_if_large
):
    even_ids_df = spark.range(0, 12, 2, 3).withColumn("label", F.lit("a"))
    release = (
        opened()
        .write(RIGHT.replace(even_ids_df))
        .write(RIGHT.withdraw(rows(1, 2, "absent")))
    )
    files = sorted(release.publish().paths("right"))
    opened().write(
        RIGHT.withdraw(rows(4, 5, "held").union(rows(9, 10, "absent")))
    ).publish()
    assert sorted(row.id for row in opened().read("right").collect()) == [
        0,
        2,
        6,
        8,
        10,
    ]
    assert len(files) == 3 and opened().unused_paths() == [files[1]]
