"""Per-group ridge regression, fitted with a single aggregation entirely in Spark SQL.

Each group is reduced to its means and covariances, which support partial aggregation across tasks.
The small linear system in each resulting row is then solved with column expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def fit_ridge_by_group(
    df: DataFrame,
    keys: Sequence[str],
    weight_col_by_feature: Mapping[str, str],
    target: str,
    penalty: float,
) -> DataFrame:
    """Fit a model per key that minimises squared error plus ``penalty`` times the squared weights.

    ``weight_col_by_feature`` maps each feature to the output column for its weight. The result also
    has ``examples``, the unpenalised ``intercept`` and the training ``rmse``. Inputs must not be null.
    """
    variables = [*weight_col_by_feature, target]
    weight_cols = list(weight_col_by_feature.values())
    n_features = len(weight_col_by_feature)
    upper_triangle = [
        (i, j) for i in range(n_features + 1) for j in range(i, n_features + 1)
    ]
    # The centred normal equations, with the target as their last row and column.
    scatter = [
        f"covar_pop({variables[i]}, {variables[j]}) * count(*) "
        f"+ {penalty if i == j < n_features else 0}D AS m_{i}_{j}"
        for i, j in upper_triangle
    ]
    means = [f"avg({variable}) AS mean_{i}" for i, variable in enumerate(variables)]
    system = df.groupBy(*keys).agg(
        *map(expr, ["count(*) AS examples", *means, *scatter])
    )

    # A positive penalty makes the matrix positive definite, so Gaussian elimination needs no pivoting.
    for p in range(n_features):
        reduced = {
            f"m_{i}_{j}": expr(f"m_{i}_{j} - m_{p}_{i} * m_{p}_{j} / m_{p}_{p}")
            for i, j in upper_triangle
            if i > p
        }
        system = system.withColumns(reduced)
    for i in reversed(range(n_features)):
        solved_terms = "".join(
            f" - m_{i}_{j} * {weight_cols[j]}" for j in range(i + 1, n_features)
        )
        system = system.withColumn(
            weight_cols[i], expr(f"(m_{i}_{n_features}{solved_terms}) / m_{i}_{i}")
        )

    # After elimination, the bottom-right entry holds the minimum of the penalised loss.
    squared_weights = " + ".join(f"{name} * {name}" for name in weight_cols)
    squared_errors = (
        f"greatest(m_{n_features}_{n_features} - {penalty}D * ({squared_weights}), 0)"
    )
    mean_terms = "".join(f" - {name} * mean_{i}" for i, name in enumerate(weight_cols))
    return system.selectExpr(
        *keys,
        "examples",
        f"mean_{n_features}{mean_terms} AS intercept",
        *weight_cols,
        f"sqrt({squared_errors} / examples) AS rmse",
    )
