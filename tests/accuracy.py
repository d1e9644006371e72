"""Reference implementations of holdout evaluation metrics and logistic regression."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from candlemill.schemas import PROBABILITY_COLUMNS


def rank_correlation(left: pd.Series, right: pd.Series) -> float:
    return left.rank().corr(right.rank())


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


def macro_recall(predictions: pd.DataFrame, labels: pd.Series) -> float:
    """Return the macro recall of the argmax class, after asserting that each row is a probability distribution."""
    probabilities = predictions[list(PROBABILITY_COLUMNS)].to_numpy()
    assert probabilities.min() >= 0 and np.allclose(probabilities.sum(axis=1), 1)
    return (labels == probabilities.argmax(axis=1)).groupby(labels).mean().mean()


def fit_reference_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit a class-balanced, L2-regularised logistic regression on standardised features using Newton's method."""
    feature_std = np.where(features.std(axis=0) > 0, features.std(axis=0), 1)

    def build_design_matrix(samples: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(samples)), (samples - features.mean(axis=0)) / feature_std]
        )

    def predict_proba(samples: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-build_design_matrix(samples) @ coefficients))

    design = build_design_matrix(features)
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty, coefficients = np.diag([0.0] + [1.0] * features.shape[1]), np.zeros(
        design.shape[1]
    )
    for _ in range(50):
        probabilities = predict_proba(features)
        hessian = (
            design.T
            @ (design * (weights * probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        coefficients -= np.linalg.solve(
            hessian,
            design.T @ (weights * (probabilities - labels)) + penalty @ coefficients,
        )
    return predict_proba


def relative_mae(forecasts: pd.DataFrame) -> float:
    """Return the MAE of the price forecasts divided by that of a naive baseline that predicts today's close."""
    mae = (
        forecasts[["predicted_close", "close"]]
        .sub(forecasts.target_close, axis=0)
        .abs()
        .mean()
    )
    return mae["predicted_close"] / mae["close"]
