"""Tests that streams produce the same tables regardless of arrival order or interruptions."""

import random
import threading
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seatwise import Release, Tables
from seatwise.operators import metering
from seatwise.plans.definitions import sql_definitions
from seatwise.plans.working_copy import ensure_working_copy
from seatwise.sources.tables import read_table
from seatwise.streaming import deals, usage
from seatwise.streaming.feed import Feed, await_all_streams
from tests.builders import (
    account,
    arrow_table,
    change,
    deal,
    reading,
    snapshot,
    tables,
    write_input_folder,
)
from tests.comparison import assert_same_rows, connect
from tests.event_log import recorded


@pytest.fixture
def book(spark, awkward_folder):
    return Tables.from_folder(spark, awkward_folder)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def run_roughly(spark, awkward_folder, tmp_path, monkeypatch):
    """Deliver a table out of order in three overlapping files, running the stream after each.

    Inject a failure just before the second batch publishes and another just after the third does.
    """
    original_publish = Release.publish
    inbox = tmp_path / "inbox with spaces"

    def make_failing_publish(failure_point: str):
        def failing_publish(release):
            if threading.current_thread() is threading.main_thread():
                return original_publish(release)
            if failure_point == "after":
                original_publish(release)
            raise OSError("made-up outage")

        return failing_publish

    def run_with_failures(table: str, start_streams) -> None:
        rows = pq.read_table(f"{awkward_folder}/{table}.parquet")
        indices = random.Random(0).sample(range(len(rows)), len(rows))
        feed = Feed(spark, table, str(inbox))
        inbox.mkdir()
        for part, failure_point in enumerate([None, "before", "after"]):
            pq.write_table(
                rows.take(indices[part::3] + indices[:150]), inbox / f"{part}.parquet"
            )
            if failure_point:
                with monkeypatch.context() as patch:
                    patch.setattr(
                        Release, "publish", make_failing_publish(failure_point)
                    )
                    with pytest.raises(StreamingQueryException, match="made-up outage"):
                        await_all_streams(*start_streams(feed))
            await_all_streams(*start_streams(feed))

    return run_with_failures


@pytest.fixture
def assert_stored(spark, awkward_folder, target):
    """Compare a stored table with a SQL definition on their common columns."""

    def assert_table_matches(table: str, definition: str, where: str = "true") -> None:
        stored_df = Release(spark, target).read(table)
        expected = connect(awkward_folder).sql(
            f"{sql_definitions()[definition]} WHERE {where}"
        )
        common_columns = [
            name for name in expected.columns if name in stored_df.columns
        ]
        expected_rows = expected.select(*common_columns).fetchall()
        assert expected_rows
        assert_same_rows(stored_df.select(*common_columns), expected_rows)

    return assert_table_matches


def test_margin_guard(spark, awkward_folder, target, run_roughly, assert_stored):
    ensure_working_copy(spark, awkward_folder, target, "accounts", "tiers", "deals")
    run_roughly("deal_changes", lambda feed: [deals.start_margin_guard(feed, target)])
    assert_stored("deals", "upsert_deals")
    assert_stored("crm_feedback", "deal_margin_guard_stream", "change_seq IS NOT NULL")
    assert_stored("exception_log", "exception_log", "flow = 'margin_guard'")
    release = Release(spark, target)
    assert_same_rows(
        release.read("rejected_changes").select("change_seq"),
        release.read("exception_log").where("reason = 'rejected'").select("ref_id"),
    )


def test_change_landing(target, run_roughly, assert_stored):
    run_roughly("deal_changes", lambda feed: [deals.start_change_landing(feed, target)])
    assert_stored("deal_versions", "stream_change_landing")


def test_change_landing_into_large_table(
    target, run_roughly, assert_stored, monkeypatch
):
    monkeypatch.setattr("seatwise.sources.store.MAX_LOOSE_BYTES", 0)
    monkeypatch.setattr("seatwise.frames.MAX_BROADCAST_BYTES", 0)
    run_roughly("deal_changes", lambda feed: [deals.start_change_landing(feed, target)])
    assert_stored("deal_versions", "stream_change_landing")


def test_landing_shuffles_each_note_once_and_stores_it_intact(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr("seatwise.sources.store.MAX_LOOSE_BYTES", 0)
    # Use synthetic notes of random hex digits so shuffle compression cannot shrink them.
    notes = [random.Random(n).randbytes(5000).hex() for n in range(200)]
    rows = [change(n, f"D{n}", "demo", rep_note=note) for n, note in enumerate(notes)]
    (inbox := tmp_path / "inbox").mkdir()
    for part, batch in enumerate(
        [rows[:100], [*rows[100:], rows[0] | {"change_seq": 200}]]
    ):
        pq.write_table(arrow_table("deal_changes", batch), inbox / f"{part}.parquet")
    with recorded(spark) as metrics:
        feed = Feed(spark, "deal_changes", str(inbox), files_per_batch=1)
        await_all_streams(deals.start_change_landing(feed, target))
    stored_df = Release(spark, target).read("deal_versions")
    expected = [(n, note, 1 if n else 2) for n, note in enumerate(notes)]
    assert_same_rows(stored_df.select("change_seq", "rep_note", "deliveries"), expected)
    assert metrics.shuffled_bytes() < 1.3 * sum(map(len, notes))


def test_guard_counts(book, target, run_roughly, assert_stored):
    run_roughly(
        "deal_changes", lambda feed: [deals.start_guard_counts(feed, book, target)]
    )
    assert_stored("hourly_guard_counts", "stream_hourly_guard_counts")


def test_bookings(book, target, run_roughly, assert_stored):
    run_roughly("deal_changes", lambda feed: [deals.start_bookings(feed, book, target)])
    assert_stored("bookings", "stream_bookings")


def test_usage_snapshots(
    spark, awkward_folder, book, target, run_roughly, assert_stored
):
    accounts_df = book.accounts
    run_roughly(
        "meter_readings",
        lambda f: [usage.start_usage_snapshots(f, accounts_df, target)],
    )
    assert_stored("monthly_usage", "stream_usage_snapshots")
    readings_df = read_table(spark, awkward_folder, "meter_readings")
    validated_df = metering.validate_readings(readings_df, accounts_df)
    rejected_df = Release(spark, target).read("rejected_readings")
    assert_same_rows(rejected_df, metering.rejected_readings(validated_df))


def test_capacity_alerts(book, target, run_roughly, assert_stored):
    run_roughly(
        "usage_snapshots",
        lambda feed: [usage.start_capacity_alerts(feed, book, target)],
    )
    assert_stored("capacity_alerts", "stream_capacity_alerts")


def test_late_arriving_month_triggers_alerts_in_running_stream(spark, tmp_path, target):
    dataset = tables(spark, [account(1)], [deal(1)], as_of=date(2024, 6, 30))
    (inbox := tmp_path / "inbox").mkdir()
    feed = Feed(spark, "usage_snapshots", str(inbox), poll_every="200 milliseconds")
    query = usage.start_capacity_alerts(feed, dataset, target)
    try:
        for day, expected_alerts in [
            ("2024-06-30", 0),
            ("2024-04-30", 0),
            ("2024-05-31", 2),
        ]:
            staged_file = tmp_path / f"{day}.parquet"
            pq.write_table(
                arrow_table("usage_snapshots", [snapshot(1, day, 20)]), staged_file
            )
            staged_file.rename(inbox / staged_file.name)
            query.processAllAvailable()
            assert (
                Release(spark, target).read("capacity_alerts").count()
                == expected_alerts
            )
    finally:
        query.stop()


def test_archive_replays_in_multiple_batches_and_rerun_reads_no_rows(
    spark, small_folder, target
):
    feed = Feed.replaying(spark, small_folder, "deal_changes", arrival="polled_at")
    for expected_batches in (3, 0):
        query = deals.start_change_landing(feed, target)
        await_all_streams(query)
        assert (
            sum(batch.numInputRows > 0 for batch in query.recentProgress)
            == expected_batches
        )


def test_replay_splits_rows_with_same_arrival_time_evenly_across_files(spark, tmp_path):
    rows = [snapshot(1, "2026-04-30")] * 900 + [
        snapshot(n, "2026-05-31") for n in range(900)
    ]
    folder = write_input_folder(tmp_path, usage_snapshots=rows)
    feed = Feed.replaying(spark, folder, "usage_snapshots", arrival="recorded_date")
    rows_per_file = (
        spark.read.parquet(feed.inbox).groupBy("_metadata.file_name").count().collect()
    )
    assert (
        len(rows_per_file) == 9
        and max(row_count for _, row_count in rows_per_file) < 260
    )


@pytest.mark.parametrize("table", ["deal_changes", "meter_readings"])
def test_running_stream_deduplicates_burst_without_skew_or_state(
    spark, as_on_a_cluster, tmp_path, target, table
):
    dataset = tables(spark, [account(1)])
    (inbox := tmp_path / "inbox").mkdir()
    feed = Feed(spark, table, str(inbox), poll_every="200 milliseconds")
    if table == "deal_changes":
        rows = [change(n, "A", "won") for n in range(80)]
        count_expr = "sum(change_count)"
        query, sink = (
            deals.start_guard_counts(feed, dataset, target),
            "hourly_guard_counts",
        )
    else:
        rows = [reading(n, 1, "2026-05-01 10:00") for n in range(80)]
        count_expr = "sum(readings)"
        query, sink = (
            usage.start_usage_snapshots(feed, dataset.accounts, target),
            "monthly_usage",
        )
    try:
        pq.write_table(
            arrow_table(table, rows + rows[:1] * 5000), tmp_path / "flood.parquet"
        )
        with recorded(spark) as metrics:
            (tmp_path / "flood.parquet").rename(inbox / "flood.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert Release(spark, target).read(sink).selectExpr(count_expr).first()[0] == 80
    # Despite the 5,000 duplicates, no task reads more than the distinct rows plus the rate card.
    assert 0 < metrics.largest_shuffle_read() <= 80 + 3
    assert not any(batch.stateOperators for batch in query.recentProgress)
