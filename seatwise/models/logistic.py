"""Logistic regression that is fitted by MLlib and applied as a plain column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import literal_array
from seatwise.sources.scratch import materialise

# Round weights to this many decimals to remove noise from floating-point summation order.
WEIGHT_PLACES = 6


@dataclass(frozen=True)
class LogisticModel:
    """Log-odds coefficients: an intercept, numeric slopes and categorical hash bucket weights."""

    intercept: float
    slopes: Mapping[str, float] = field(default_factory=dict)
    slot_weights: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def probability(self) -> Column:
        """Return the predicted probability for any DataFrame with the feature columns."""
        terms = [slope * _numeric_feature(name) for name, slope in self.slopes.items()]
        for name, weights in self.slot_weights.items():
            terms.append(
                literal_array(weights, "double")[_hash_bucket(name, len(weights))]
            )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def _numeric_feature(name: str) -> Column:
    return F.zeroifnull(name).cast("double")


def _hash_bucket(name: str, num_buckets: int) -> Column:
    return F.pmod(F.hash(name), F.lit(num_buckets))


def fit_logistic(
    examples: DataFrame,
    label_column: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    num_buckets: int = 4096,
) -> LogisticModel:
    """Fit a logistic regression for a boolean label. Null numeric features are treated as 0.

    Categorical columns use feature hashing: every value, however rare, maps to one of the
    column's ``num_buckets`` buckets. Use many more buckets than values to limit collisions.

    Identical examples are aggregated into one weighted row before fitting. If the numeric
    columns are discretised, the optimiser therefore iterates over a small table. The L2
    penalty decreases as the number of examples grows.
    """
    example_counts = materialise(
        examples.groupBy(label_column, *numeric_columns, *categorical_columns).count()
    )
    label_counts = dict(example_counts.groupBy(label_column).sum("count").collect())
    total = sum(label_counts.values())
    positives = label_counts.get(True, 0)
    if positives in (0, total):
        return LogisticModel(log((positives + 1) / (total - positives + 1)))

    nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_buckets}}
    training_data = example_counts.select(
        array_to_vector(F.array(*map(_numeric_feature, numeric_columns))).alias(
            "numbers"
        ),
        *[
            _hash_bucket(name, num_buckets).alias(name, metadata=nominal_metadata)
            for name in categorical_columns
        ],
        F.col(label_column).cast("double").alias("label"),
        F.col("count").cast("double").alias("weight"),
    )
    one_hot_columns = [f"{name}_flags" for name in categorical_columns]
    stages = [
        OneHotEncoder(
            inputCols=list(categorical_columns),
            outputCols=one_hot_columns,
            dropLast=False,
        ),
        VectorAssembler(inputCols=["numbers", *one_hot_columns], outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-3 + 5 / total),
    ]
    model = Pipeline(stages=stages).fit(training_data).stages[-1]
    weights = model.coefficients.toArray().round(WEIGHT_PLACES)
    return LogisticModel(
        round(model.intercept, WEIGHT_PLACES),
        dict(zip(numeric_columns, weights.tolist())),
        dict(
            zip(
                categorical_columns,
                weights[len(numeric_columns) :].reshape(-1, num_buckets).tolist(),
            )
        ),
    )


def round_to_step(value: Column, step: float) -> Column:
    """Round a feature to a multiple of ``step``."""
    return F.rint(value.cast("double") / step) * step
