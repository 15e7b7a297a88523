"""Streaming queries over meter readings and usage snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seatwise.jobs import feeds, layout
from seatwise.operators import metering, usage
from seatwise.policy import ExpansionPolicy
from seatwise.sources.schemas import SCHEMAS
from seatwise.sources.scratch import materialise
from seatwise.sources.store import Release, Table
from seatwise.sources.tables import Tables, empty_table
from seatwise.streaming.feed import Feed

ALERTS = Table("capacity_alerts", key=layout.USAGE.key)
ENTITLEMENTS = Table("entitlements", key=("account_id",))

_LIMIT_COLUMNS = (
    "contracted_seats",
    "included_api_calls",
    "included_storage_gb",
    "capacity_threshold_pct",
)


def start_usage_snapshots(
    feed: Feed, accounts_df: DataFrame, target: str
) -> StreamingQuery:
    """Maintain each account's monthly snapshot, routing invalid readings to an error output.

    A reading counts towards the month it was taken in, no matter how late it arrives. State is
    kept in the published tables.
    """

    def process_batch(readings_df: DataFrame) -> None:
        release = Release(feed.spark, target)
        feeds.write_monthly_usage(release, readings_df, accounts_df)
        release.publish()

    empty_df = metering.to_snapshots(empty_table(feed.spark, SCHEMAS["meter_readings"]))
    Release(feed.spark, target).ensure(layout.MONTHLY_USAGE, empty_df)
    return feed.for_each_batch(feed.read(), process_batch, target, "usage_snapshots")


def start_capacity_alerts(
    feed: Feed, tables: Tables, target: str, policy: ExpansionPolicy = ExpansionPolicy()
) -> StreamingQuery:
    """Write an alert as soon as two consecutive month-end snapshots show an account at capacity.

    Each run first stores the paying accounts' limits so that micro-batches never read the ledger.
    The state store holds only month ends that are at capacity or follow one that is.
    """
    limits_df = usage.get_paying_accounts(tables).select("account_id", *_LIMIT_COLUMNS)
    release = (
        Release(feed.spark, target).write(ENTITLEMENTS.replace(limits_df)).publish()
    )
    entitlements_df = release.read(ENTITLEMENTS.name)
    empty_df = empty_table(feed.spark, SCHEMAS["usage_snapshots"])
    release.ensure(ALERTS, usage.capacity_alerts(empty_df, entitlements_df, policy))

    def append_new_alerts(batch_df: DataFrame) -> None:
        # Skip alerts already stored: a duplicate snapshot makes Spark emit its alert again.
        current_release = Release(feed.spark, target)
        current_release.write(
            ALERTS.append(current_release.unseen(ALERTS, materialise(batch_df)))
        ).publish()

    alerts_df = usage.capacity_alerts(feed.read(), entitlements_df, policy)
    return feed.for_each_batch(alerts_df, append_new_alerts, target, "capacity_alerts")
