"""Logistic regression on low-cardinality features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PATTERNS = 200_000


def fit_logistic(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float = 1.0,
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as an expression over ``feature_cols``.

    A single aggregation counts the rows and positive labels for each combination of feature values. These counts
    are sufficient statistics, so the data is scanned once instead of once per iteration, and the model is
    independent of partitioning. The ridge (L2) ``penalty`` keeps the coefficients finite when the training data
    is small, homogeneous or empty.
    """
    counts = (
        training_df.groupBy(*feature_cols)
        .agg(F.count("*"), F.count_if(label_col))
        .limit(MAX_PATTERNS + 1)
        .collect()
    )
    if len(counts) > MAX_PATTERNS:
        raise ValueError(
            f"the features have more than {MAX_PATTERNS} combinations; bin them more coarsely"
        )
    table = np.array(sorted(counts), dtype=float).reshape(-1, len(feature_cols) + 2)
    design_matrix = np.column_stack([np.ones(len(table)), table[:, :-2]])
    intercept, *coefficients = _fit_newton_raphson(
        design_matrix, table[:, -2], table[:, -1], penalty
    ).tolist()
    logit = sum(
        (
            F.col(name).cast("double") * coef
            for name, coef in zip(feature_cols, coefficients)
        ),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-logit))


def _fit_newton_raphson(
    design_matrix: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            trials @ np.logaddexp(0, logits)
            - successes @ logits
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (trials * probs - successes) + penalty * weights
        hessian = (
            design_matrix.T * (trials * probs * (1 - probs))
        ) @ design_matrix + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
