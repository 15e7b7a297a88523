"""Validate the CRM's deal change feed and upsert it into the ledger.

Versions of a deal are ranked by status (closed over open), then modification time, then sequence
number. The ledger keeps the highest-ranked version, so the merge is idempotent and independent
of arrival order and batching.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.frames import first_row_per_key
from seatwise.functions.columns import first_matching_label
from seatwise.functions.deals import derive_deal_economics, is_lost, is_open, is_won
from seatwise.operators.constraints import has_failed_check, has_missing_value
from seatwise.operators.screening import (
    is_valid,
    origin_after_upsert,
    reject_unknown_accounts,
)
from seatwise.policy import CRM_STAGES
from seatwise.sources.schemas import DEAL_COLUMNS

NORMALISED_COLUMNS = ("win_probability", "contract_start_date", "contract_end_date")
EDIT_ORDER = ("modified_at", "change_seq")


def normalised_crm_stage() -> Column:
    """Return the CRM stage, trimmed and lowercased."""
    return F.lower(F.trim("crm_stage"))


def precedence() -> Column:
    """Return a version's sort key. Loaded rows have a null ``modified_at``, which sorts lowest."""
    return F.struct((~is_open()).alias("closed"), *EDIT_ORDER)


def normalise_changes(
    changes: DataFrame, stages: Mapping[str, str] = CRM_STAGES
) -> DataFrame:
    """Map the CRM stage to ``deal_stage`` and normalise probability and contract dates to match.

    Closed deals get probability 1 or 0, and only won deals keep their contract dates. No other
    values are corrected.
    """
    stage_map = F.create_map(
        *[F.lit(stage) for pair in stages.items() for stage in pair]
    )
    probability = (
        F.when(is_won(), 1).when(is_lost(), 0).otherwise(F.col("win_probability"))
    )
    return changes.withColumn(
        "deal_stage", F.try_element_at(stage_map, normalised_crm_stage())
    ).withColumns(
        {
            "win_probability": probability.cast(DEAL_COLUMNS["win_probability"]),
            "contract_start_date": F.when(is_won(), F.col("contract_start_date")),
            "contract_end_date": F.when(is_won(), F.col("contract_end_date")),
        }
    )


def validate_changes(
    changes: DataFrame,
    accounts: DataFrame,
    tiers: DataFrame,
    stages: Mapping[str, str] = CRM_STAGES,
) -> DataFrame:
    """Normalise each change and add its validation ``outcome``. Duplicates are retained.

    Split the result with :func:`valid_changes` and :func:`rejected_changes`.
    """
    known_tiers = tiers.select("contract_tier", F.lit(True).alias("known_tier"))
    outcome = first_matching_label(
        {
            "unknown_stage": F.isnull("deal_stage"),
            "missing_value": has_missing_value("deals"),
            "failed_check": has_failed_check("deals"),
            "unknown_reference": F.isnull("known_tier"),
        },
        otherwise="valid",
    )
    normalised = normalise_changes(
        changes.withColumn("as_delivered", F.struct(*NORMALISED_COLUMNS)), stages
    )
    validated = normalised.join(known_tiers, "contract_tier", "left").select(
        *normalised.columns, outcome.alias("outcome")
    )
    return reject_unknown_accounts(validated, changes, accounts, "change_seq")


def valid_changes(validated: DataFrame) -> DataFrame:
    """Return valid changes with writable ledger columns, modification time and sequence number."""
    return validated.where(is_valid()).select(*DEAL_COLUMNS, *EDIT_ORDER)


def rejected_changes(validated: DataFrame) -> DataFrame:
    """Return deduplicated rejected changes with their original values and ``outcome``."""
    original_values = {name: F.col("as_delivered")[name] for name in NORMALISED_COLUMNS}
    rejected = validated.where(~is_valid()).withColumns(original_values)
    return rejected.drop("deal_stage", "as_delivered").distinct()


def to_ledger(deals: DataFrame) -> DataFrame:
    """Convert loaded deals to the ledger schema, adding economics and default change metadata."""
    return deals.withColumns(
        {
            **derive_deal_economics(),
            "modified_at": F.lit(None).cast("timestamp_ntz"),
            "change_seq": F.lit(None).cast("bigint"),
            "origin": F.lit("kept"),
        }
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate valid changes, keeping the one with the highest :func:`precedence` per deal."""
    return first_row_per_key(changes, ["deal_id"], precedence().desc())


def select_changes_to_apply(
    ledger: DataFrame, latest_changes: DataFrame, recalled: Sequence[str]
) -> DataFrame:
    """Filter :func:`get_latest_changes` output to new deals and changes superseding a ledger row.

    The ``previous`` struct holds the superseded row's ``recalled`` columns, or null for new deals.
    """
    current_versions = ledger.select(
        "deal_id", precedence().alias("to_beat"), F.struct(*recalled).alias("previous")
    )
    return (
        latest_changes.join(current_versions, "deal_id", "left")
        .where(F.isnull("to_beat") | (precedence() > F.col("to_beat")))
        .drop("to_beat")
    )


def build_ledger_updates(ledger: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Build the ledger rows to upsert from the latest changes, recomputing deal economics."""
    return (
        select_changes_to_apply(
            ledger, latest_changes, recalled=["transaction_id", "origin"]
        )
        .withColumns(
            {
                **derive_deal_economics(),
                "transaction_id": F.col("previous.transaction_id"),
                "origin": origin_after_upsert(F.col("previous.origin")),
            }
        )
        .select(*ledger.columns)
    )
