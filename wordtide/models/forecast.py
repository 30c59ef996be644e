"""Forecast each topic's next-minute volume by ridge regression on lagged per-minute counts.

All topics are fitted at once from aggregated sums, entirely in Spark. An all-zero training example adds nothing
to any sum, so idle minutes are only counted and never materialized as rows.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sqrt,
    timestamp_seconds,
    when,
    zeroifnull,
)

from wordtide.functions.clock import SECONDS_PER_MINUTE, bucket_number

N_LAGS = 3
RIDGE_PENALTY = 1.0
LAGS = range(1, N_LAGS + 1)


def forecast_volume(messages: DataFrame) -> DataFrame:
    """Return each topic's ``forecast`` row count for the minute after the log ends, and its training ``rmse``.

    The model is an intercept plus a weighted sum of the previous three minutes. Only the weights are regularized.
    Returns no rows if the log spans fewer than four minutes.
    """
    minute = bucket_number(col("arrived_at"), SECONDS_PER_MINUTE)
    first_minute, last_minute = messages.agg(
        zeroifnull(F.min(minute)), zeroifnull(F.max(minute))
    ).first()
    n_examples = last_minute - first_minute + 1 - N_LAGS
    features = _build_lag_features(
        messages.groupBy("topic", minute.alias("minute")).count()
    ).filter(lit(n_examples > 0))
    is_training_row = col("minute").between(first_minute + N_LAGS, last_minute)

    predicted = col("constant") + sum(
        col(f"weight_{lag}") * col(f"count_{lag}") for lag in LAGS
    )
    idle_sse = (n_examples - count_if(is_training_row)) * F.max("constant") ** 2
    total_sse = (
        zeroifnull(F.sum(when(is_training_row, (col("count_0") - predicted) ** 2)))
        + idle_sse
    )
    return (
        features.join(
            _fit_ridge_regression(features, is_training_row, n_examples), "topic"
        )
        .groupBy("topic")
        .agg(
            timestamp_seconds(lit((last_minute + 1) * SECONDS_PER_MINUTE)).alias(
                "minute_ts"
            ),
            coalesce(
                F.max(when(col("minute") == last_minute + 1, predicted)),
                F.max("constant"),
            ).alias("forecast"),
            sqrt(total_sse / n_examples).alias("rmse"),
        )
    )


def _build_lag_features(counts: DataFrame) -> DataFrame:
    """Build the lagged counts ``count_0`` to ``count_3`` per topic and minute, omitting all-zero rows."""
    all_lags = [0, *LAGS]
    lag_columns = [
        F.sum(when(col("lag") == lag, col("count")).otherwise(0)).alias(f"count_{lag}")
        for lag in all_lags
    ]
    exploded = counts.withColumn("lag", explode(lit(all_lags)))
    return exploded.groupBy("topic", (col("minute") + col("lag")).alias("minute")).agg(
        *lag_columns
    )


def _fit_ridge_regression(
    features: DataFrame, is_training_row: Column, n_examples: int
) -> DataFrame:
    """Fit each topic's intercept (``constant``) and weights from the normal equations of the centered counts."""
    # Decimals keep the centering exact; doubles suffer catastrophic cancellation on large, near-constant counts.
    counts = [
        when(is_training_row, col(f"count_{lag}")).otherwise(0).cast("decimal(13,0)")
        for lag in (0, *LAGS)
    ]
    means = [
        (F.sum(count).cast("double") / n_examples).alias(f"mean_{i}")
        for i, count in enumerate(counts)
    ]
    products = [
        (
            (F.sum(a * b) * n_examples - F.sum(a) * F.sum(b)).cast("double")
            / n_examples
        ).alias(f"product_{i}_{j}")
        for (i, a), (j, b) in combinations_with_replacement(enumerate(counts), 2)
    ]

    def get_product(i: int, j: int) -> Column:
        return col(f"product_{min(i, j)}_{max(i, j)}")

    equations = [
        [get_product(i, j) + RIDGE_PENALTY * (i == j) for j in LAGS]
        + [get_product(i, 0)]
        for i in LAGS
    ]
    weights = {
        f"weight_{lag}": weight
        for lag, weight in zip(LAGS, _solve_linear_system(equations), strict=True)
    }
    intercept = col("mean_0") - sum(
        col(f"weight_{lag}") * col(f"mean_{lag}") for lag in LAGS
    )
    moments = features.groupBy("topic").agg(*means, *products)
    return moments.withColumns(weights).select(
        "topic", *weights, intercept.alias("constant")
    )


def _solve_linear_system(equations: list[list[Column]]) -> list[Column]:
    """Solve by Gaussian elimination on columns. The penalty makes the matrix positive definite, so no pivot is 0."""
    if not equations:
        return []
    (pivot, *pivot_row), *other_rows = equations
    pivot_row = [coef / pivot for coef in pivot_row]
    solution = _solve_linear_system(
        [
            [a - factor * b for a, b in zip(row, pivot_row, strict=True)]
            for factor, *row in other_rows
        ]
    )
    return [
        pivot_row[-1]
        - sum(
            coef * value for coef, value in zip(pivot_row[:-1], solution, strict=True)
        ),
        *solution,
    ]
