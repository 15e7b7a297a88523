"""Streaming queries over the CRM deal change feed.

Changes are accepted no matter how late they arrive, so a watermark could never evict Spark state.
These queries are stateless instead: each batch does key-range lookups in the published tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwise.frames import partitions_for, stack, sum_by
from seatwise.functions.deals import is_lost, is_open, is_won, weighted_value
from seatwise.functions.numeric import MONEY, WEIGHTED_MONEY
from seatwise.jobs import feeds
from seatwise.operators import changes, governance
from seatwise.operators.skew import (
    find_hot_keys,
    preaggregate_hot_keys,
    broadcast_or_salted_join,
)
from seatwise.policy import DiscountPolicy
from seatwise.session import run_concurrently
from seatwise.sources.schemas import SCHEMAS
from seatwise.sources.scratch import materialise, spooled
from seatwise.sources.store import Release, Table, retry_on_publish_conflict
from seatwise.sources.tables import Tables, empty_table
from seatwise.streaming.feed import Feed

VERSIONS = Table(
    "deal_versions", key=("modified_at", "version_id"), sort_by=("modified_at",)
)
DELIVERIES = Table("deliveries", key=("change_seq",))
HOURLY_COUNTS = Table("hourly_guard_counts", key=("hour_start",))
BOOKINGS = Table("bookings", key=("month_start", "contract_tier"))
COUNTED_DEALS = Table("counted_deals", key=("deal_id",))

POLLING_INTERVAL = "1 hour"

_CONTENT_COLUMNS = [
    name for name in SCHEMAS["deal_changes"] if name not in ("change_seq", "polled_at")
]
_EDIT_KEY = ("modified_at", "deal_id")
_BOOKING_COLUMNS = (
    "close_date",
    "contract_tier",
    "deal_stage",
    "realized_price",
    "win_probability",
)
_COUNTED_DEAL_COLUMNS = ("deal_id", *_BOOKING_COLUMNS, *changes.EDIT_ORDER)


def _empty_changes(feed: Feed) -> DataFrame:
    return empty_table(feed.spark, SCHEMAS["deal_changes"])


def start_margin_guard(
    feed: Feed, warehouse: str, policy: DiscountPolicy = DiscountPolicy()
) -> StreamingQuery:
    """Run ``jobs.feeds.upsert_with_guardrails`` on each micro-batch. State is kept in the ledger."""

    def process_batch(batch_df: DataFrame) -> None:
        retry_on_publish_conflict(
            lambda: feeds.upsert_with_guardrails(
                feed.spark, warehouse, batch_df, policy
            )
        )

    return feed.for_each_batch(feed.read(), process_batch, warehouse, "margin_guard")


def _version_id() -> Column:
    """Return a 128-bit hash of a change's content columns."""
    # Cast to string first: JSON's timestamp format would drop the microseconds.
    content = F.to_json(
        F.array(*[F.col(name).cast("string") for name in _CONTENT_COLUMNS])
    )
    return F.unhex(F.sha2(content, 256)).substr(1, 16).alias("version_id")


def _to_versions(deliveries_df: DataFrame) -> DataFrame:
    """Map each delivery to a version row with a delivery count of 1."""
    return deliveries_df.select(
        *_CONTENT_COLUMNS,
        "change_seq",
        F.col("polled_at").alias("first_polled_at"),
        F.lit(1).cast("bigint").alias("deliveries"),
    )


def _merge_versions(versions: DataFrame) -> DataFrame:
    """Merge versions with identical content into one row, counting duplicate rows once."""
    return (
        versions.distinct()
        .groupBy(*_CONTENT_COLUMNS)
        .agg(
            F.min("change_seq").alias("change_seq"),
            F.min("first_polled_at").alias("first_polled_at"),
            F.sum("deliveries").alias("deliveries"),
        )
    )


def _to_stored_versions(versions: DataFrame) -> DataFrame:
    deadline = F.col("modified_at") + F.expr(f"interval {POLLING_INTERVAL}")
    return versions.select(
        _version_id(), "*", (F.col("first_polled_at") > deadline).alias("late")
    )


def _deduplicate_deliveries(release: Release, batch_df: DataFrame) -> DataFrame:
    """Return changes not seen in earlier batches. Duplicates are also dropped before the shuffle."""
    return release.unseen(DELIVERIES, batch_df.dropDuplicates(["change_seq"]))


def _land_changes(release: Release, batch_df: DataFrame) -> Release:
    """Upsert a batch's deal versions, incrementing the delivery count of existing versions.

    Existing records are identified from key columns alone. Full rows, including their notes, are
    shuffled only once, into the edit-time range partitions in which they are merged and written.
    """
    keys_df = batch_df.select(*_EDIT_KEY, _version_id(), "change_seq")
    with spooled(keys_df) as spooled_keys_df:
        num_partitions = partitions_for(spooled_keys_df)
        hot_keys = find_hot_keys(spooled_keys_df, _EDIT_KEY, partitions=num_partitions)
        lookup_keys_df = preaggregate_hot_keys(
            spooled_keys_df, _EDIT_KEY, hot_keys, lambda df: df.distinct()
        )
        seen_deliveries_df, existing_keys_df = run_concurrently(
            release.spark,
            lambda: materialise(release.lookup(DELIVERIES, lookup_keys_df)),
            lambda: materialise(
                release.lookup(VERSIONS, lookup_keys_df).select(*VERSIONS.key)
            ),
        )

        def drop_seen_deliveries(df: DataFrame) -> DataFrame:
            return broadcast_or_salted_join(
                df, seen_deliveries_df, DELIVERIES.key, "change_seq", "left_anti"
            )

        incoming_df = _to_versions(drop_seen_deliveries(batch_df))
        existing_df = release.lookup(VERSIONS, existing_keys_df).select(
            *incoming_df.columns
        )
        combined_df = preaggregate_hot_keys(
            stack([incoming_df, existing_df]), _EDIT_KEY, hot_keys, _merge_versions
        )
        versions = _to_stored_versions(
            _merge_versions(combined_df.repartitionByRange(num_partitions, *_EDIT_KEY))
        )
        release.write(
            VERSIONS.withdraw(existing_keys_df),
            DELIVERIES.append(
                drop_seen_deliveries(lookup_keys_df.select("change_seq")).distinct()
            ),
        )
        return release.write(VERSIONS.append(versions)).publish()


def start_change_landing(feed: Feed, target: str) -> StreamingQuery:
    """Maintain one row per deal version, handling duplicate and late deliveries."""
    release = Release(feed.spark, target)
    empty_df = _empty_changes(feed)
    release.ensure(VERSIONS, _to_stored_versions(_to_versions(empty_df)))
    release.ensure(DELIVERIES, empty_df.select("change_seq"))
    return feed.for_each_batch(
        feed.read(),
        lambda batch_df: _land_changes(Release(feed.spark, target), batch_df),
        target,
        "change_landing",
    )


def start_guard_counts(
    feed: Feed, tables: Tables, target: str, policy: DiscountPolicy = DiscountPolicy()
) -> StreamingQuery:
    """Maintain margin guard counts by hour of edit, including late-arriving changes."""

    def compute_hourly_counts(changes_df: DataFrame) -> DataFrame:
        validated_df = changes.validate_changes(
            changes_df, tables.accounts, tables.tiers
        )
        return governance.hourly_guard_counts(validated_df, policy)

    def process_batch(batch_df: DataFrame) -> None:
        release = Release(feed.spark, target)
        new_changes_df = materialise(_deduplicate_deliveries(release, batch_df))
        deltas_df = materialise(compute_hourly_counts(new_changes_df))
        totals_df = sum_by(
            stack([deltas_df, release.lookup(HOURLY_COUNTS, deltas_df)]),
            HOURLY_COUNTS.key,
        )
        release.write(
            HOURLY_COUNTS.upsert(materialise(totals_df)),
            DELIVERIES.append(new_changes_df.select("change_seq")),
        ).publish()

    Release(feed.spark, target).ensure(
        HOURLY_COUNTS, compute_hourly_counts(_empty_changes(feed))
    )
    return feed.for_each_batch(
        feed.read().drop("rep_note"), process_batch, target, "hourly_guard_counts"
    )


def _booking_deltas(deals_df: DataFrame, sign: int) -> DataFrame:
    def signed_amount(condition: Column, amount: Column | int) -> Column:
        return sign * F.when(condition, amount).otherwise(0)

    return deals_df.select(
        F.trunc("close_date", "month").alias("month_start"),
        "contract_tier",
        signed_amount(is_won(), 1).alias("deals_won"),
        signed_amount(is_lost(), 1).alias("deals_lost"),
        signed_amount(is_open(), 1).alias("deals_open"),
        signed_amount(is_won(), F.col("realized_price")).alias("booked_acv"),
        signed_amount(is_open(), weighted_value()).alias("weighted_forecast"),
    )


def _aggregate_bookings(*delta_dfs: DataFrame) -> DataFrame:
    won_count, lost_count, open_count = map(
        F.col, ("deals_won", "deals_lost", "deals_open")
    )
    forecast = F.when(open_count > 0, F.col("weighted_forecast")).cast(WEIGHTED_MONEY)
    return (
        sum_by(stack(delta_dfs), BOOKINGS.key)
        .where(won_count + lost_count + open_count > 0)
        .withColumn(
            "booked_acv", F.when(won_count > 0, F.col("booked_acv")).cast(MONEY)
        )
        .withColumn("weighted_forecast", forecast)
    )


def _update_bookings(release: Release, tables: Tables, batch_df: DataFrame) -> Release:
    """Update the totals incrementally: add each newer deal version and retract the one it replaces.

    The totals are published atomically with the versions they include, so replaying a batch is
    idempotent: it finds no changes to apply.
    """
    validated_df = changes.validate_changes(batch_df, tables.accounts, tables.tiers)
    latest_df = materialise(
        changes.get_latest_changes(
            changes.valid_changes(validated_df).select(*_COUNTED_DEAL_COLUMNS)
        )
    )
    existing_df = release.lookup(COUNTED_DEALS, latest_df)
    updates_df = materialise(
        changes.select_changes_to_apply(
            existing_df, latest_df, recalled=_BOOKING_COLUMNS
        )
    )
    superseded_df = updates_df.dropna(subset="previous").select("previous.*")
    totals_df = _aggregate_bookings(
        release.read(BOOKINGS.name),
        _booking_deltas(updates_df, 1),
        _booking_deltas(superseded_df, -1),
    )
    return release.write(
        BOOKINGS.replace(totals_df), COUNTED_DEALS.upsert(updates_df.drop("previous"))
    ).publish()


def start_bookings(feed: Feed, tables: Tables, target: str) -> StreamingQuery:
    """Maintain bookings and the weighted forecast by close month and tier.

    The first run bootstraps from ``tables.deals``; the ledger is never re-aggregated after that.
    """
    release = Release(feed.spark, target)
    if BOOKINGS.name not in release:
        ledger_df = tables.deals
        ledger_df = (
            ledger_df
            if "change_seq" in ledger_df.columns
            else changes.to_ledger(ledger_df)
        )
        release.write(
            COUNTED_DEALS.replace(ledger_df.select(*_COUNTED_DEAL_COLUMNS)),
            BOOKINGS.replace(_aggregate_bookings(_booking_deltas(ledger_df, 1))),
        ).publish()
    return feed.for_each_batch(
        feed.read().drop("rep_note"),
        lambda batch_df: _update_bookings(
            Release(feed.spark, target), tables, batch_df
        ),
        target,
        "bookings",
    )
