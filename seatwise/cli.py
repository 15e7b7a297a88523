"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatwise.jobs import cycles, databases, exchange, feeds, load, reporting
from seatwise.measures import MEASURES, evaluate
from seatwise.operators.constraints import Batch
from seatwise.plans.definitions import queries
from seatwise.policy import Policy
from seatwise.session import build_session
from seatwise.sources import rulebook
from seatwise.sources.database import URL_VARIABLE, Database, LoadRefused
from seatwise.sources.store import Release, retry_on_publish_conflict
from seatwise.sources.tables import Tables, read_staged, read_table
from seatwise.streaming import deals as deal_streams
from seatwise.streaming import usage as usage_streams
from seatwise.streaming.feed import Feed, await_all_streams

Options = argparse.Namespace

# Input table for each stream.
_STREAM_INPUT_TABLES = {
    "margin-guard": "deal_changes",
    "change-landing": "deal_changes",
    "guard-counts": "deal_changes",
    "bookings": "deal_changes",
    "usage-snapshots": "meter_readings",
    "capacity-alerts": "usage_snapshots",
}


class UsageError(Exception):
    """Raised for an invalid combination of command-line options."""


def _read_rule_books(spark: SparkSession, options: Options) -> DataFrame | None:
    if not options.rules:
        return None
    if options.rules.endswith(".json"):
        return rulebook.read_rulebook_file(spark, options.rules)
    return read_table(spark, options.rules, "rule_books")


def _load_policy(spark: SparkSession, options: Options) -> Policy:
    return (
        rulebook.get_current_policy(_read_rule_books(spark, options))
        if options.rules
        else Policy()
    )


def _read_input_batch(spark: SparkSession, options: Options) -> Batch:
    return load.read_batch(
        spark, options.input, _read_rule_books(spark, options), options.format
    )


def _tables(spark: SparkSession, options: Options) -> Tables:
    """Return the source tables from a published warehouse or a plain input folder."""
    release = Release(spark, options.source)
    if release.number:
        return Tables(release.read, options.as_of)
    return Tables.from_folder(spark, options.source, options.as_of)


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows, truncate=False)


def _cmd_load(spark: SparkSession, options: Options) -> None:
    """Validate an input folder; load it, export it as CSV or summarise it."""
    modifies_warehouse = options.load or options.rebuild
    if options.dry_run and modifies_warehouse:
        raise UsageError("a dry run neither loads nor rebuilds")
    if modifies_warehouse and not options.warehouse:
        raise UsageError("--load and --rebuild need --warehouse")
    read_only = not (modifies_warehouse or options.csv_out)

    batch = _read_input_batch(spark, options)
    if options.load:
        release = load.load_warehouse(
            spark, batch, options.warehouse, options.rebuild, options.tolerate
        )
        load.totals_as_loaded(release).show()
    elif options.rebuild:
        load.create_warehouse(spark, options.warehouse)
    if options.csv_out:
        export = exchange.export_csv(spark, batch, options.csv_out)
        print(*(f"{name}: {export.paths(name)[0]}" for name in export.names), sep="\n")
    if options.summary or read_only:
        summary = reporting.summarise(
            Tables.from_frames(**batch), _load_policy(spark, options)
        )
        for title, table in summary.items():
            print(title)
            table.show(truncate=False)
    if options.dry_run or read_only:
        load.validate(batch, options.tolerate)


def _cmd_reload(spark: SparkSession, options: Options) -> None:
    """Replace the warehouse with the staged tables of an input folder."""
    staged = read_staged(spark, options.input)
    if options.quarantine:
        outcomes = load.load_with_quarantine(spark, staged, options.warehouse)
        outcomes.groupBy("table_name", "outcome").count().orderBy(
            "table_name", "outcome"
        ).show()
    else:
        load.load_warehouse(spark, staged, options.warehouse)


def _cmd_run(spark: SparkSession, options: Options) -> None:
    """Load an input folder, then publish the price test, expansion and cohort reports."""
    published = reporting.load_and_report(
        spark,
        _read_input_batch(spark, options),
        options.warehouse,
        options.target,
        _load_policy(spark, options),
        options.tolerate,
    )
    reporting.report_totals(published).show()


def _cmd_reports(spark: SparkSession, options: Options) -> None:
    """Publish the price test, expansion and cohort reports."""
    tables = _tables(spark, options)
    policy = _load_policy(spark, options)
    reporting.report_totals(
        reporting.write_reports(tables, options.target, policy)
    ).show()


def _cmd_dashboard(spark: SparkSession, options: Options) -> None:
    """Refresh the dashboard tables."""
    tables = _tables(spark, options)
    policy = _load_policy(spark, options)
    reporting.refresh_dashboard(tables, options.target, policy).read("headline").show(
        vertical=True
    )


def _cmd_sweep(spark: SparkSession, options: Options) -> None:
    """Daily: propose expansion deals for accounts that need more seats."""
    tables = Tables(Release(spark, options.warehouse).read)
    policy = _load_policy(spark, options)
    proposals = retry_on_publish_conflict(
        lambda: feeds.publish_expansion_proposals(
            tables, options.warehouse, policy.expansion
        )
    )
    print(proposals.count(), "proposals stand")


def _cmd_stream(spark: SparkSession, options: Options) -> None:
    """Hourly: process the files that have landed in an inbox since the last run."""
    feed = Feed(
        spark,
        _STREAM_INPUT_TABLES[options.name],
        options.inbox,
        options.files_per_batch,
        options.every,
    )
    tables = Tables(Release(spark, options.warehouse).read)
    policy = _load_policy(spark, options)
    target = options.target or f"{options.warehouse}/_streams/{options.name}"
    match options.name:
        case "margin-guard":
            await_all_streams(
                deal_streams.start_margin_guard(
                    feed, options.warehouse, policy.discounts
                )
            )
        case "change-landing":
            await_all_streams(deal_streams.start_change_landing(feed, target))
        case "guard-counts":
            await_all_streams(
                deal_streams.start_guard_counts(feed, tables, target, policy.discounts)
            )
        case "bookings":
            await_all_streams(deal_streams.start_bookings(feed, tables, target))
        case "usage-snapshots":
            await_all_streams(
                usage_streams.start_usage_snapshots(feed, tables.accounts, target)
            )
        case "capacity-alerts":
            await_all_streams(
                usage_streams.start_capacity_alerts(
                    feed, tables, target, policy.expansion
                )
            )


def _cmd_upsert(spark: SparkSession, options: Options) -> None:
    """Upsert deal changes from an input folder into the ledger."""
    feeds.upsert_deals(
        spark, options.warehouse, read_table(spark, options.input, "deal_changes")
    )


def _cmd_merge_usage(spark: SparkSession, options: Options) -> None:
    """Merge meter readings from an input folder into the usage table."""
    readings = read_table(spark, options.input, "meter_readings")
    feeds.merge_readings(spark, options.warehouse, readings)


def _cmd_close(spark: SparkSession, options: Options) -> None:
    """Monthly: apply deal changes and meter readings, and show the MRR restatement."""
    feed_dfs = [
        read_table(spark, options.input, name)
        for name in ("deal_changes", "meter_readings")
    ]
    _write_or_show(
        feeds.close_month(spark, options.warehouse, *feed_dfs).orderBy("month_end"),
        options,
    )


def _cmd_cycle(spark: SparkSession, options: Options) -> None:
    """Apply new deal changes and meter readings, then propose expansions, in one release."""
    feed_dfs = [
        read_table(spark, options.input, name)
        for name in ("deal_changes", "meter_readings")
    ]
    policy = _load_policy(spark, options)
    cycles.run_cycle(
        spark, options.warehouse, options.cycle_end, *feed_dfs, policy
    ).show(vertical=True)


def _cmd_drop_accounts(spark: SparkSession, options: Options) -> None:
    """Delete accounts from the warehouse, with all their usage and deals."""
    ids = spark.read.schema("account_id bigint").parquet(options.ids)
    load.warehouse_totals(load.drop_accounts(spark, options.warehouse, ids)).show()


def _cmd_ingest_csv(spark: SparkSession, options: Options) -> None:
    """Parse raw deal CSV lines from an input folder and quarantine malformed lines."""
    lines = read_table(spark, options.input, "deal_csv_lines")
    release = exchange.ingest_deal_lines(spark, lines, options.target)
    release.read(exchange.INGESTED_LINES.name).groupBy("malformed").count().show()


def _cmd_copy_to_database(spark: SparkSession, options: Options) -> None:
    """Copy the warehouse to a relational database atomically and verify the copy."""
    database = Database.from_environment(spark, options.url)
    if database is None:
        raise UsageError(f"give --url or set {URL_VARIABLE}")
    batch = databases.plain_tables(_tables(spark, options).by_name())
    if options.star:
        batch = databases.star_schema(batch)
        databases.define_tables(batch, database)
    elif options.refill:
        batch = databases.with_row_numbers(batch)
    in_place = options.star or options.refill
    (databases.refill_database if in_place else databases.copy_to_database)(
        batch, database
    )
    databases.verify_database_copy(
        batch, databases.read_database(database, batch)
    ).show()


def _cmd_measures(spark: SparkSession, options: Options) -> None:
    """Compute measures, grouped and filtered by any attributes."""
    filters = {}
    for attribute, _, value in (
        condition.partition("=") for condition in options.where
    ):
        filters.setdefault(attribute, []).append(value)
    tables = _tables(spark, options)
    design = _load_policy(spark, options).price_test
    result = evaluate(tables, options.measures, options.by, filters, design=design)
    _write_or_show(result.orderBy(*options.by) if options.by else result, options)


def _cmd_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on an input folder."""
    _write_or_show(queries()[options.name](spark, options.input), options)


def _cmd_sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL query on the warehouse's tables."""
    Release(spark, options.warehouse).create_views()
    _write_or_show(spark.sql(options.statement), options)


def _cmd_show(spark: SparkSession, options: Options) -> None:
    """Show a published table, or list a target's tables and unused paths."""
    release = Release(spark, options.target)
    if options.table:
        _write_or_show(release.read(options.table), options)
        return
    for name in release.names:
        print(f"{name}:", *release.paths(name))
    for path in release.unused_paths():
        print("unused:", path)


def _format_catalogue() -> str:
    query_docs = {
        name: query.__doc__.splitlines()[0] for name, query in queries().items()
    }
    measure_docs = {name: measure.meaning for name, measure in MEASURES.items()}
    return "\n".join(
        line
        for title, section in (("Queries", query_docs), ("Measures", measure_docs))
        for line in (title, *(f"  {name:30}{text}" for name, text in section.items()))
    )


# Argument definitions shared by all subcommands.
_ARGUMENTS = {
    "input": {"help": "folder with one <table>.parquet per input table"},
    "source": {"help": "a warehouse or an input folder"},
    "warehouse": {"help": "folder of the published warehouse"},
    "target": {"help": "folder in which results are published"},
    "inbox": {"help": "folder in which the feed's Parquet files land"},
    "ids": {"help": "Parquet file or folder with an account_id column"},
    "statement": {"help": "the query, such as 'select count(*) from deals'"},
    "cycle_end": {
        "type": date.fromisoformat,
        "help": "the last day of the cycle, which names it",
    },
    "table": {"nargs": "?"},
    "measures": {"nargs": "+", "choices": MEASURES, "metavar": "measure"},
    "--warehouse": {"help": "folder of the published warehouse"},
    "--target": {
        "help": "where to keep the stream's tables; by default under the warehouse"
    },
    "--format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "of the input",
    },
    "--rules": {"help": "a JSON rulebook, or an input folder with a rule_books table"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "report on this day, not the latest snapshot",
    },
    "--dry-run": {"action": "store_true", "help": "validate, and load nothing"},
    "--load": {"action": "store_true", "help": "replace the warehouse's five tables"},
    "--rebuild": {
        "action": "store_true",
        "help": "start from an empty warehouse, without logs",
    },
    "--summary": {
        "action": "store_true",
        "help": "print size, price test and revenue base",
    },
    "--csv-out": {"help": "also export the four tables as CSV under this folder"},
    "--tolerate-checks": {
        "dest": "tolerate",
        "action": "store_const",
        "const": ["check"],
        "default": [],
        "help": "load rows that fail a check, and publish the failures",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set bad rows aside instead of refusing all",
    },
    "--every": {"help": "keep running and poll at this interval, such as '1 hour'"},
    "--files-per-batch": {"type": int, "default": Feed.files_per_batch},
    "--url": {"help": f"JDBC URL; by default ${URL_VARIABLE}"},
    "--star": {
        "action": "store_true",
        "help": "add the calendar, derived columns and constraints",
    },
    "--refill": {
        "action": "store_true",
        "help": "keep the existing tables and replace their rows",
    },
    "--by": {"nargs": "+", "default": [], "metavar": "ATTRIBUTE"},
    "--where": {"nargs": "+", "default": [], "metavar": "ATTRIBUTE=VALUE"},
    "--out": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seatwise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, arguments: str, choices: Sequence[str] = ()
    ) -> None:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    load_flags = "--dry-run --load --rebuild --csv-out --summary --tolerate-checks"
    add_command("load", _cmd_load, f"input --warehouse --format --rules {load_flags}")
    add_command("reload", _cmd_reload, "input warehouse --quarantine")
    add_command(
        "run", _cmd_run, "input warehouse target --format --rules --tolerate-checks"
    )
    add_command("reports", _cmd_reports, "source target --rules --as-of")
    add_command("dashboard", _cmd_dashboard, "source target --rules --as-of")
    add_command("sweep", _cmd_sweep, "warehouse --rules")
    stream_flags = "--target --rules --every --files-per-batch"
    add_command(
        "stream",
        _cmd_stream,
        f"inbox warehouse {stream_flags}",
        list(_STREAM_INPUT_TABLES),
    )
    add_command("upsert", _cmd_upsert, "input warehouse")
    add_command("merge-usage", _cmd_merge_usage, "input warehouse")
    add_command("close", _cmd_close, "input warehouse --out --rows")
    add_command("cycle", _cmd_cycle, "input warehouse cycle_end --rules")
    add_command("drop-accounts", _cmd_drop_accounts, "ids warehouse")
    add_command("ingest-csv", _cmd_ingest_csv, "input target")
    add_command(
        "copy-to-database",
        _cmd_copy_to_database,
        "source --url --as-of --star --refill",
    )
    add_command(
        "measures",
        _cmd_measures,
        "source measures --by --where --rules --as-of --out --rows",
    )
    add_command("query", _cmd_query, "input --out --rows", list(queries()))
    add_command("sql", _cmd_sql, "warehouse statement --out --rows")
    add_command("show", _cmd_show, "target table --out --rows")
    commands.add_parser("list", help="List the queries and measures.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.run is None:
        print(_format_catalogue())
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("seatwise").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except UsageError as exc:
        parser.error(str(exc))
    except (load.ConstraintViolation, LoadRefused) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
