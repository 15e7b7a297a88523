"""Validation and upsert helpers shared by the CRM and metering feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.frames import fits_broadcast
from seatwise.operators.skew import broadcast_or_salted_join
from seatwise.sources.scratch import materialise


def is_valid() -> Column:
    """Return whether a row passed validation."""
    return F.col("outcome") == "valid"


def reject_unknown_accounts(
    df: DataFrame, raw_batch: DataFrame, accounts: DataFrame, id_col: str
) -> DataFrame:
    """Set ``outcome`` to ``unknown_reference`` for valid rows whose account is unknown.

    Only the distinct account IDs in ``raw_batch`` are looked up. If there are few enough to
    broadcast, neither ``df`` nor ``accounts`` is shuffled.
    """
    join_keys = ["account_id"]
    account_ids = materialise(raw_batch.select(*join_keys).distinct())
    if fits_broadcast(account_ids):
        known_ids = accounts.select(*join_keys).join(
            F.broadcast(account_ids), join_keys, "left_semi"
        )
        joined = df.join(
            F.broadcast(known_ids.withColumn("known", F.lit(True))), join_keys, "left"
        )
        is_unknown = F.isnull("known")
    else:
        unknown_ids = account_ids.join(accounts, join_keys, "left_anti").withColumn(
            "stranger", F.lit(True)
        )
        joined = broadcast_or_salted_join(df, unknown_ids, join_keys, id_col)
        is_unknown = F.col("stranger")
    outcome = F.when(is_valid() & is_unknown, "unknown_reference").otherwise(
        F.col("outcome")
    )
    return joined.withColumn("outcome", outcome).select(*df.columns)


def origin_after_upsert(previous_origin: Column) -> Column:
    """Derive a row's ``origin`` after an upsert from its previous value.

    Rows from the initial load are ``kept`` until an upsert marks them ``replaced``. All other rows
    are ``inserted`` and keep that value through later updates.
    """
    return F.when(previous_origin.isin("kept", "replaced"), "replaced").otherwise(
        "inserted"
    )
