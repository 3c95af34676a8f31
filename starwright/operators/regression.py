"""Ridge logistic regression for a small number of features, solved to machine precision.

When weights are reported rather than only used for ranking, Newton's method is a better fit than
MLlib's L-BFGS: it needs a few scans instead of dozens and converges to the exact optimum.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SCANS = 100
_MIN_STEP = 1e-7


@dataclass(frozen=True)
class _ObjectiveState:
    """The loss, gradient and Hessian at a given weight vector."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    @property
    def newton_step(self) -> np.ndarray:
        return np.linalg.solve(self.hessian, self.gradient)


def fit_logistic_weights(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], l2_penalty: float
) -> dict[str, float] | None:
    """Fit weights that minimize mean log loss plus `l2_penalty` times their sum of squares.

    Returns None unless both classes are present, since the unregularized intercept otherwise has
    no finite optimum. `df` is scanned once per iteration and should be materialized.
    """
    positive_rate = df.agg(F.avg(label_col)).first()[0]
    if positive_rate in (None, 0, 1):
        return None
    initial_weights = np.array(
        [np.log(positive_rate / (1 - positive_rate)), *np.zeros(len(feature_cols))]
    )
    state = _evaluate_objective(
        df, label_col, feature_cols, l2_penalty, initial_weights
    )
    step = state.newton_step
    for _ in range(MAX_SCANS):
        if np.abs(step).max() < _MIN_STEP:
            return dict(zip(feature_cols, (state.weights - step)[1:].tolist()))
        candidate = _evaluate_objective(
            df, label_col, feature_cols, l2_penalty, state.weights - step
        )
        if candidate.loss <= state.loss + 1e-12:
            state, step = candidate, candidate.newton_step
        else:
            step = step / 2
    raise ArithmeticError(f"no convergence after {MAX_SCANS} scans")


def _evaluate_objective(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    l2_penalty: float,
    weights: np.ndarray,
) -> _ObjectiveState:
    terms = ["1D", *feature_cols]
    margin = " + ".join(
        f"({weight!r}D) * {term}" for weight, term in zip(weights.tolist(), terms)
    )
    upper_indices = np.triu_indices(len(terms))
    gradient_sql = ", ".join(f"avg((p - y) * {term})" for term in terms)
    hessian_sql = ", ".join(
        f"avg(p * (1 - p) * {terms[i]} * {terms[j]})" for i, j in zip(*upper_indices)
    )
    loss, gradient, upper_triangle = (
        df.selectExpr(*feature_cols, f"{label_col} as y", f"{margin} as margin")
        .withColumn("p", F.expr("1 / (1 + exp(-margin))"))
        .selectExpr(
            "avg(greatest(margin, 0) + log1p(exp(-abs(margin))) - y * margin) as loss",
            f"array({gradient_sql}) as gradient",
            f"array({hessian_sql}) as triangle",
        )
        .first()
    )
    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
    penalties = np.array([0, *[l2_penalty] * len(feature_cols)])
    return _ObjectiveState(
        weights,
        loss + penalties @ weights**2,
        np.array(gradient) + 2 * penalties * weights,
        hessian + np.diag(2 * penalties),
    )
