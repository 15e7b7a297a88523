"""Train a win probability model on closed deals, independently of the CRM's own estimate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import first_matching_label, alias_columns
from seatwise.functions.dates import date_literal
from seatwise.functions.deals import discount_given, is_open, is_won
from seatwise.functions.numeric import safe_divide
from seatwise.models.logistic import fit_logistic, round_to_step
from seatwise.operators.skew import salted_join
from seatwise.sources.scratch import materialise
from seatwise.sources.tables import Tables

# The price test arm is deliberately excluded. Before the test began, only mislabelled deals have
# an arm, and the effect learned from them would be applied to every deal in the test.
_CATEGORICAL_FEATURES = ("contract_tier", "deal_type", "industry", "region")

# Knots of the piecewise linear discount effect, in percent.
_DISCOUNT_KNOTS = (0, 10, 20, 30)


def predict_win_probabilities(
    tables: Tables, holdout_months: int = 6, num_buckets: int = 4096
) -> DataFrame:
    """Predict the win probability of every deal and the expected value of open deals.

    The model is fitted only on deals closed before the last ``holdout_months`` (fold ``train``).
    Later closed deals are held out for evaluation (``test``), and open deals are fold ``score``.
    Each categorical feature, such as industry or region, is hashed into ``num_buckets`` buckets.
    """
    train_cutoff = F.add_months(date_literal(tables.reporting_date), -holdout_months)
    discount_pct = round_to_step(100 * safe_divide(discount_given(), "list_price"), 1)
    numeric_features = {
        **{
            f"discount_over_{knot}": F.greatest(discount_pct - knot, F.lit(0))
            for knot in _DISCOUNT_KNOTS
        },
        "log_seats": round_to_step(F.log("contracted_seats"), 0.5),
        "log_headcount": round_to_step(F.log("employee_count"), 0.5),
    }
    fold = first_matching_label(
        {"score": is_open(), "train": F.col("close_date") <= train_cutoff}, "test"
    )
    examples = materialise(
        salted_join(
            tables.deals, tables.accounts, ["account_id"], spread_by="deal_id"
        ).select(
            "deal_id",
            fold.alias("fold"),
            F.when(~is_open(), is_won()).alias("won"),
            "realized_price",
            *_CATEGORICAL_FEATURES,
            *alias_columns(numeric_features),
        )
    )
    training_data = examples.where(F.col("fold") == "train")
    model = fit_logistic(
        training_data, "won", list(numeric_features), _CATEGORICAL_FEATURES, num_buckets
    )
    expected_acv = F.col("predicted_probability") * F.col("realized_price")
    return examples.withColumn("predicted_probability", model.probability()).select(
        "deal_id",
        "fold",
        "won",
        "predicted_probability",
        F.when(F.col("fold") == "score", expected_acv).alias("expected_acv"),
    )
