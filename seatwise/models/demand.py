"""Order-size elasticity from least-squares regressions that control for deal type and headcount."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import all_of, alias_columns
from seatwise.functions.deals import is_won
from seatwise.functions.numeric import safe_divide, snap_to_zero
from seatwise.operators.price_test import join_deals_to_accounts

# Predictors are treated as collinear when their correlation matrix determinant is below this.
_SINGULARITY_TOLERANCE = 1e-11


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_demand_curve(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate each tier's treatment effects on log seats and log seat price, and their ratio.

    A single aggregation computes all covariances. Centring eliminates the intercept, so each
    regression is a system of three equations, solved in the query plan with Cramer's rule.
    """
    predictors = {
        "tested": (F.col("pricing_variant") == "test").cast("double"),
        "new_business": (F.col("deal_type") == "new_business").cast("double"),
        "headcount": F.log("employee_count"),
    }
    variables = predictors | {
        "seats": F.log("contracted_seats"),
        "price": F.log(safe_divide("realized_price", "contracted_seats")),
    }

    def get_cov_name(*pair: str) -> str:
        return "_".join(["cov", *sorted(pair)])

    moments = (
        join_deals_to_accounts(deals.where(is_won()), accounts)
        .select("contract_tier", *alias_columns(variables))
        .groupBy("contract_tier")
        .agg(
            F.count("*").alias("deal_count"),
            all_of(F.min(name) < F.max(name) for name in predictors).alias("all_vary"),
            *[
                F.covar_pop(*pair).alias(get_cov_name(*pair))
                for pair in combinations_with_replacement(variables, 2)
            ],
        )
    )

    def compute_cov_determinant(columns: Sequence[str]) -> Column:
        return _determinant(
            [[F.col(get_cov_name(row, col)) for col in columns] for row in predictors]
        )

    determinant = compute_cov_determinant(list(predictors))
    var_1, var_2, var_3 = (F.col(get_cov_name(name, name)) for name in predictors)
    is_solvable = F.col("all_vary") & (
        determinant > _SINGULARITY_TOLERANCE * var_1 * var_2 * var_3
    )

    def solve_coefficient(predictor: str, response: str) -> Column:
        numerator_columns = [
            response if name == predictor else name for name in predictors
        ]
        return F.when(
            is_solvable,
            safe_divide(compute_cov_determinant(numerator_columns), determinant),
        )

    return moments.select(
        "contract_tier",
        "deal_count",
        solve_coefficient("tested", "seats").alias("quantity_effect"),
        solve_coefficient("tested", "price").alias("price_effect"),
        solve_coefficient("headcount", "seats").alias("headcount_slope"),
    ).withColumn(
        "elasticity",
        safe_divide("quantity_effect", snap_to_zero(F.col("price_effect"), 1e-12)),
    )
