"""Predict the probability that an account churns when its contracts expire."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.frames import stack
from seatwise.functions.columns import first_matching_label, alias_columns
from seatwise.functions.dates import date_literal
from seatwise.functions.deals import RENEWING_TYPES, is_ever_live, is_won
from seatwise.functions.numeric import clamp
from seatwise.models.logistic import fit_logistic, round_to_step
from seatwise.operators.usage import usage_score
from seatwise.policy import ExpansionPolicy
from seatwise.sources.schemas import USAGE_MEASURES
from seatwise.sources.scratch import materialise
from seatwise.sources.tables import Tables


def _build_expiry_features(tables: Tables) -> DataFrame:
    """Build one row per account and expiry date, with point-in-time features as of the prior day.

    Contract starts, contract ends and usage snapshots are unioned into a timeline with one row per
    account and day. Lookbacks then use a window over a few rows instead of joining contracts to
    snapshots.
    """
    seats = F.when(is_ever_live(), F.col("contracted_seats"))
    contract_struct = F.struct(
        "realized_price", "contract_term_months", "contract_tier", "deal_type"
    )
    start_events_df = tables.deals.where(is_ever_live()).select(
        "account_id",
        F.col("contract_start_date").alias("day"),
        seats.alias("seat_change"),
        F.col("contract_end_date").alias("covered_until"),
    )
    end_events_df = tables.deals.where(
        is_won() & F.isnotnull("contract_end_date")
    ).select(
        "account_id",
        F.col("contract_end_date").alias("day"),
        (-seats).alias("seat_change"),
        F.lit(True).alias("is_expiry"),
        F.when(is_ever_live(), contract_struct).alias("main_contract"),
    )
    snapshots_df = tables.usage_snapshots.select(
        "account_id",
        F.col("recorded_date").alias("day"),
        F.struct(*USAGE_MEASURES).alias("snapshot"),
    )
    max_agg_cols = ("covered_until", "is_expiry", "main_contract", "snapshot")
    timeline_df = (
        stack([start_events_df, end_events_df, snapshots_df])
        .groupBy("account_id", "day")
        .agg(
            F.sum("seat_change").alias("seat_change"),
            *[F.max(name).alias(name) for name in max_agg_cols],
        )
    )

    cumulative_window = Window.partitionBy("account_id").orderBy("day")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    is_covered, is_already_covered = (
        (F.max("covered_until").over(window) > F.col("day")).eqNullSafe(True)
        for window in (cumulative_window, preceding_window)
    )
    return timeline_df.select(
        "account_id",
        F.col("day").alias("expiry_date"),
        "is_expiry",
        "main_contract.*",
        (~is_covered).alias("lapsed"),
        is_already_covered.alias("already_covered"),
        F.sum("seat_change").over(preceding_window).alias("contracted_seats"),
        F.last("snapshot", ignorenulls=True).over(preceding_window).alias("snapshot"),
    ).where("is_expiry")


def predict_churn(
    tables: Tables, holdout_months: int = 6, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Predict the probability that each expiry leaves the account without an active contract.

    The model is trained only on expiries before the last ``holdout_months`` (fold ``train``).
    Expiries in the holdout period are ``test`` and future ones are ``score``. An account already
    covered by a longer contract cannot churn, so that expiry gets probability 0 and is excluded
    from training.
    """
    reporting_date = date_literal(tables.reporting_date)
    expiry_date = F.col("expiry_date")
    fold = first_matching_label(
        {
            "train": expiry_date <= F.add_months(reporting_date, -holdout_months),
            "test": expiry_date <= reporting_date,
        },
        "score",
    )
    score = F.col("score")
    term_months = F.col("contract_term_months")
    numeric_features = {
        "usage_score": score,
        "usage_over_contract": F.greatest(score - 1, F.lit(0)),
        "unmetered": score.isNull().cast("int"),
        "log_term": round_to_step(F.log(term_months), 0.25),
        "rolls_monthly": (term_months == 1).cast("int"),
        "renewed_before": F.col("deal_type").isin(*RENEWING_TYPES).cast("int"),
    }
    features_df = materialise(
        _build_expiry_features(tables)
        .join(tables.tiers, "contract_tier", "left")
        .withColumn("score", usage_score(F.col("snapshot"), policy))
        .withColumn("score", round_to_step(clamp(score, 0, 2), 0.05))
        .select(
            "account_id",
            "expiry_date",
            fold.alias("fold"),
            F.when(expiry_date <= reporting_date, F.col("lapsed")).alias("churned"),
            "already_covered",
            "contract_tier",
            *alias_columns(numeric_features),
        )
    )
    is_at_risk = ~F.col("already_covered")
    train_df = features_df.where(is_at_risk & (F.col("fold") == "train"))
    model = fit_logistic(train_df, "churned", list(numeric_features), ["contract_tier"])
    return features_df.select(
        "account_id",
        "expiry_date",
        "fold",
        "churned",
        F.when(is_at_risk, model.probability())
        .otherwise(0.0)
        .alias("churn_probability"),
    )
