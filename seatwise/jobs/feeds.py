"""Apply the CRM and metering feeds to the warehouse, and publish expansion proposals to the CRM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.frames import stack
from seatwise.jobs import layout
from seatwise.operators import changes, expansion, governance, metering
from seatwise.operators.restatement import compute_mrr_restatement
from seatwise.operators.screening import is_valid
from seatwise.policy import DiscountPolicy, ExpansionPolicy
from seatwise.session import run_concurrently
from seatwise.sources.scratch import materialise
from seatwise.sources.store import Release, Table, Write
from seatwise.sources.tables import Tables

VALID_CHANGES = Table("valid_changes", key=("change_seq",))


def _append_new_rows(release: Release, table: Table, df: DataFrame) -> Write:
    return table.append(release.unseen(table, df))


def _validate_changes(tables: Tables, raw_changes: DataFrame) -> DataFrame:
    return changes.validate_changes(raw_changes, tables.accounts, tables.tiers)


def _strip_error_only_fields(validated: DataFrame) -> DataFrame:
    """On valid rows, null out the fields only the error output needs, mainly the long notes."""
    error_cols = {"rep_note", "as_delivered"}.intersection(validated.columns)
    return validated.withColumns(
        {name: F.when(~is_valid(), F.col(name)) for name in error_cols}
    )


def _compute_ledger_updates(release: Release, validated: DataFrame) -> DataFrame:
    latest = materialise(changes.get_latest_changes(changes.valid_changes(validated)))
    return materialise(
        changes.build_ledger_updates(release.lookup(layout.DEALS, latest), latest)
    )


def _write_changes(release: Release, raw_changes: DataFrame) -> DataFrame:
    """Write the ledger and the rejected changes, and return the ledger's changed rows."""
    validated = _validate_changes(Tables(release.read), raw_changes)
    updates = _compute_ledger_updates(release, validated)
    release.write(
        layout.DEALS.upsert(updates),
        _append_new_rows(
            release, layout.REJECTED_CHANGES, changes.rejected_changes(validated)
        ),
    )
    return updates


def write_monthly_usage(
    release: Release, readings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add new readings to the monthly totals and quarantine invalid ones, without publishing.

    Returns the totals for every account and month with a valid reading in ``readings``.
    """
    validated = materialise(metering.validate_readings(readings, accounts))
    valid = metering.valid_readings(validated)
    new_readings = release.unseen(layout.VALID_READINGS, valid)
    snapshots = [metering.to_snapshots(new_readings)]
    if layout.MONTHLY_USAGE.name in release:
        affected_keys = (
            metering.to_snapshots(valid).select(*layout.MONTHLY_USAGE.key).distinct()
        )
        snapshots.append(release.lookup(layout.MONTHLY_USAGE, affected_keys))
    monthly_usage = materialise(metering.merge_snapshots(stack(snapshots)))
    release.write(
        layout.MONTHLY_USAGE.upsert(monthly_usage),
        layout.VALID_READINGS.append(new_readings),
        _append_new_rows(
            release, layout.REJECTED_READINGS, metering.rejected_readings(validated)
        ),
    )
    return monthly_usage


def write_readings(release: Release, readings: DataFrame) -> Release:
    """Stage the writes for :func:`merge_readings` without publishing them."""
    snapshots = write_monthly_usage(release, readings, release.read("accounts"))
    updates = metering.build_usage_updates(
        release.lookup(layout.USAGE, snapshots), snapshots
    )
    return release.write(layout.USAGE.upsert(materialise(updates)))


def write_changes_with_guardrails(
    release: Release, raw_changes: DataFrame, policy: DiscountPolicy
) -> Release:
    """Stage the writes for :func:`upsert_with_guardrails` without publishing them."""
    validated = materialise(
        _strip_error_only_fields(_validate_changes(Tables(release.read), raw_changes))
    )

    def update_deals() -> None:
        updates = _compute_ledger_updates(release, validated)
        feedback = governance.get_approval_routing(updates, policy)
        release.write(
            layout.DEALS.upsert(updates), layout.CRM_FEEDBACK.upsert(feedback)
        )

    def write_rejects_and_exceptions() -> None:
        release.write(
            _append_new_rows(
                release, layout.REJECTED_CHANGES, changes.rejected_changes(validated)
            ),
            _append_new_rows(
                release,
                layout.EXCEPTION_LOG,
                governance.build_guard_exceptions(validated, policy),
            ),
        )

    run_concurrently(release.spark, update_deals, write_rejects_and_exceptions)
    return release


def write_proposals(release: Release, proposals: DataFrame) -> Release:
    """Upsert materialised proposals into the CRM output and exception log, without publishing."""
    return release.write(
        layout.CRM_PROPOSALS.upsert(proposals),
        layout.EXCEPTION_LOG.upsert(governance.build_sweep_exceptions(proposals)),
    )


def split_changes(tables: Tables, raw_changes: DataFrame, target: str) -> Release:
    """Publish deduplicated changes: valid ones as ledger rows, invalid ones to an error output."""
    validated = _validate_changes(tables, raw_changes)
    release = Release(raw_changes.sparkSession, target)
    return release.write(
        VALID_CHANGES.replace(changes.valid_changes(validated).distinct()),
        layout.REJECTED_CHANGES.replace(changes.rejected_changes(validated)),
    ).publish()


def upsert_deals(
    spark: SparkSession, warehouse: str, raw_changes: DataFrame
) -> Release:
    """Upsert valid CRM changes into the ledger, and write invalid ones to an error output."""
    release = Release(spark, warehouse)
    _write_changes(release, raw_changes)
    return release.publish()


def upsert_with_guardrails(
    spark: SparkSession,
    warehouse: str,
    raw_changes: DataFrame,
    policy: DiscountPolicy = DiscountPolicy(),
) -> Release:
    """Upsert like :func:`upsert_deals`, route changed deals for approval and log every exception.

    All four outputs are published in one release. Replayed changes add no rows to any of them.
    """
    return write_changes_with_guardrails(
        Release(spark, warehouse), raw_changes, policy
    ).publish()


def log_exceptions(spark: SparkSession, warehouse: str, entries: DataFrame) -> Release:
    """Append entries to the exception log, skipping those already logged."""
    release = Release(spark, warehouse)
    return release.write(
        _append_new_rows(release, layout.EXCEPTION_LOG, entries)
    ).publish()


def merge_readings(spark: SparkSession, warehouse: str, readings: DataFrame) -> Release:
    """Aggregate readings into month-end snapshots, upsert them, and quarantine invalid readings.

    Each snapshot covers all of its month's readings so far, so arrival order and batching do not
    affect the result.
    """
    return write_readings(Release(spark, warehouse), readings).publish()


def _compute_close_id(raw_changes: DataFrame, readings: DataFrame) -> str:
    """Derive a deterministic close id from the row count and checksum of both feeds."""
    hashes = stack(
        feed.select(F.xxhash64("*").alias("hash")) for feed in (raw_changes, readings)
    )
    count, checksum = hashes.agg(
        F.count("*"), F.sum(F.col("hash").cast("decimal(28)"))
    ).first()
    return f"{count}:{checksum}"


def close_month(
    spark: SparkSession, warehouse: str, raw_changes: DataFrame, readings: DataFrame
) -> DataFrame:
    """Apply both feeds and return the resulting MRR restatement for each month.

    The restatement is published together with the tables. The close is idempotent: a rerun changes
    nothing and returns the restatement from the first run.
    """
    release = Release(spark, warehouse)
    table_name = layout.RESTATEMENTS.name
    ledger_before = release.read("deals")
    updates, _, close_id = run_concurrently(
        spark,
        lambda: _write_changes(release, raw_changes),
        lambda: write_readings(release, readings),
        lambda: _compute_close_id(raw_changes, readings),
    )
    close_filter = F.col("close_id") == close_id
    is_rerun = (
        table_name in release
        and not release.read(table_name).where(close_filter).isEmpty()
    )
    if not (is_rerun and updates.isEmpty()):
        restatement = compute_mrr_restatement(ledger_before, Tables(release.read))
        restatement = materialise(restatement.withColumn("close_id", F.lit(close_id)))
        release.write(layout.RESTATEMENTS.upsert(restatement))
    return release.publish().read(table_name).where(close_filter).drop("close_id")


def publish_expansion_proposals(
    tables: Tables, target: str, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Publish expansion proposals to the CRM, log them, and return all current proposals.

    Proposals written by an earlier run are updated, never duplicated. The log holds the latest
    proposal for each account.
    """
    proposals = materialise(expansion.propose_expansions(tables, policy))
    write_proposals(Release(proposals.sparkSession, target), proposals).publish()
    return proposals
