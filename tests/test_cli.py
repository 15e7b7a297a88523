"""End-to-end CLI tests that follow a typical monthly operations workflow."""

from pathlib import Path

import pandas as pd
import pytest

from seatwise import Release
from seatwise.cli import main
from seatwise.sources.schemas import BUSINESS_COLUMNS
from seatwise.sources.tables import read_table
from tests.builders import (
    TIERS,
    account,
    change,
    deal,
    reading,
    rule_book,
    snapshot,
    write_input_folder,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, status: int = 0) -> str:
        assert main(command.split()) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def folder(tmp_path):
    days = ["2026-01-31", "2026-02-28", "2026-03-31", "2026-04-30"]
    return write_input_folder(
        tmp_path / "input",
        accounts=[account(1)],
        tiers=TIERS,
        deals=[deal(1)],
        usage_snapshots=[snapshot(1, day, seats=20) for day in days],
        deal_changes=[change(1, "Z", "won", list_price=2400)],
        meter_readings=[reading(1, 1, "2026-04-10 08:00", seats=20)],
        deal_csv_lines=[{"line_id": 1, "raw_line": "1,cut off"}],
        rule_books=[rule_book()],
    )


def test_dry_run_prints_summary_without_writing(run, folder, tmp_path):
    output = run(f"load {folder} --warehouse {tmp_path}/warehouse --dry-run")
    assert all(title in output for title in ("overview", "price test", "revenue base"))
    assert not (tmp_path / "warehouse").exists()
    with pytest.raises(SystemExit):
        run(f"load {folder} --warehouse {tmp_path}/warehouse --dry-run --load")


def test_load_fails_and_reports_foreign_key_violation(run, tmp_path):
    invalid_folder = write_input_folder(
        tmp_path / "input", tiers=TIERS, deals=[deal(1)]
    )
    output = run(
        f"load {invalid_folder} --warehouse {tmp_path}/warehouse --load", status=1
    )
    assert "deals break foreign_key 'account_id'" in output


def test_load_stream_sweep_close_and_report(spark, run, folder, tmp_path):
    warehouse = f"{tmp_path}/warehouse"
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "poll.parquet").write_bytes(
        Path(folder, "deal_changes.parquet").read_bytes()
    )

    run(
        f"load {folder} --warehouse {warehouse} --load --rules {folder} --csv-out {tmp_path}/csv"
    )
    assert "1 proposals" in run(f"sweep {warehouse}")
    assert "unused:" not in run(f"show {warehouse}")
    run(f"stream margin-guard {landing_dir} {warehouse}")
    run(f"stream bookings {landing_dir} {warehouse}")
    log = run(f"show {warehouse} exception_log")
    assert "expansion_proposed" in log and "discount_approval" in log
    assert "2400.00" in run(f"show {warehouse}/_streams/bookings bookings")
    assert "200.00" in run(
        f"measures {warehouse} active_mrr --by region --where year_number=2026"
    )
    assert (
        main(["sql", warehouse, "select assert_true(sum(mrr) = 200) from deals"]) == 0
    )
    assert "2026-04-30" in run(f"close {folder} {warehouse}")
    assert "cohorts" in run(
        f"reports {warehouse} {tmp_path}/reports --as-of 2026-03-31"
    )
    listing = run(f"show {warehouse}")
    assert f"unused: {warehouse}/deals/" in listing
    assert f"unused: {warehouse}/accounts/" not in listing

    run(f"load {folder} --warehouse {warehouse} --rebuild")
    rebuilt = Release(spark, warehouse)
    assert rebuilt.read("deals").isEmpty() and "exception_log" not in rebuilt
    assert f"unused: {warehouse}/accounts/" in run(f"show {warehouse}")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_loads_csv_files_written_by_other_tools(spark, run, folder, tmp_path, line_end):
    for name, columns in BUSINESS_COLUMNS.items():
        table = pd.read_parquet(f"{folder}/{name}.parquet", columns=list(columns))
        table.to_csv(f"{folder}/{name}.csv", index=False, lineterminator=line_end)
    run(f"load {folder} --format csv --load --warehouse {tmp_path}/warehouse")
    for name, columns in BUSINESS_COLUMNS.items():
        loaded = Release(spark, f"{tmp_path}/warehouse").read(name)
        assert_same_rows(
            loaded.select(*columns), read_table(spark, folder, name).select(*columns)
        )


def test_each_monitoring_stream_writes_its_sink_table(spark, run, folder, tmp_path):
    warehouse = f"{tmp_path}/warehouse"
    run(f"load {folder} --warehouse {warehouse} --load")
    for name, source_table, sink_table, expected_count in [
        ("change-landing", "deal_changes", "deal_versions", 1),
        ("guard-counts", "deal_changes", "hourly_guard_counts", 1),
        ("usage-snapshots", "meter_readings", "monthly_usage", 1),
        ("capacity-alerts", "usage_snapshots", "capacity_alerts", 3),
    ]:
        (landing_dir := tmp_path / name).mkdir()
        (landing_dir / "poll.parquet").write_bytes(
            Path(folder, f"{source_table}.parquet").read_bytes()
        )
        run(f"stream {name} {landing_dir} {warehouse}")
        assert (
            Release(spark, f"{warehouse}/_streams/{name}").read(sink_table).count()
            == expected_count
        )


def test_lists_queries_and_writes_query_results(spark, run, folder, tmp_path):
    assert "price_test_report" in run("list")
    run(f"query account_holdings {folder} --out {tmp_path}/holdings")
    assert spark.read.parquet(f"{tmp_path}/holdings").first().contracted_seats == 10
