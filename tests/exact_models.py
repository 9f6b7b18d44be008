"""Reference implementations that minimise the Spark models' objectives on dense matrices."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

TIME_FEATURES = ["hour", "day", "month"]
NUMERIC_FEATURES = ["price", *TIME_FEATURES]


def load_labelled_rows(data_dir, table_name, event_types=None):
    df = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    df = df.dropna(subset=["event_type", "brand", "category", *NUMERIC_FEATURES])
    df = df[np.isfinite(df.price)]
    if event_types is None:
        return df
    df = df[df.event_type.isin(event_types)]
    return df.assign(label=df.event_type.map(event_types.index))


@dataclass
class Design:
    """Design matrix terms derived from training data, with the intercept last."""

    terms: list

    @classmethod
    def of(cls, train_df, numbers):
        terms = [
            (name, value)
            for name in ("brand", "category")
            for value in set(train_df[name])
        ]
        return cls([*terms, *[(name, "") for name in numbers], ("intercept", "")])

    def matrix(self, df):
        df = df.assign(intercept=1)
        columns = [
            df[name] == value if name in ("brand", "category") else df[name]
            for name, value in self.terms
        ]
        return np.column_stack(columns).astype(float)


def _free_column_indices(matrix):
    return np.append(np.flatnonzero(np.ptp(matrix, axis=0)), matrix.shape[1] - 1)


def predict_ridge(train_df, test_df, penalty=0.1):
    design = Design.of(train_df, TIME_FEATURES)
    free_cols = _free_column_indices(design.matrix(train_df))
    x = design.matrix(train_df)[:, free_cols]
    y = train_df.price.to_numpy()
    ridge = np.diag(len(y) * penalty / y.std() * x.var(axis=0))
    return design.matrix(test_df)[:, free_cols] @ np.linalg.solve(
        x.T @ x + ridge, x.T @ y
    )


@dataclass
class ReferenceLogisticRegression:
    """Minimises L2-regularised log loss by Newton's method. If binary, class 0 has zero weights."""

    design: Design
    weights: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, train_df, classes=2, penalty=0.1, numbers=NUMERIC_FEATURES):
        design = Design.of(train_df, numbers)
        x_full = design.matrix(train_df)
        free_cols = _free_column_indices(x_full)
        x = x_full[:, free_cols]
        y_one_hot = np.eye(classes)[train_df.label.to_numpy()]
        ridge = penalty * x.var(axis=0, ddof=1)
        model = cls(
            design, np.zeros((classes, x_full.shape[1])), x_full.std(axis=0, ddof=1)
        )
        fit_classes = [1] if classes == 2 else list(range(classes))
        for _ in range(8):
            p = model._chances(x_full)
            weights = model.weights[np.ix_(fit_classes, free_cols)]
            gradient = (p - y_one_hot)[:, fit_classes].T @ x / len(x) + ridge * weights
            blocks = [
                [x.T * (p[:, a] * ((a == b) - p[:, b])) @ x for b in fit_classes]
                for a in fit_classes
            ]
            hessian = np.block(blocks) / len(x) + np.diag(
                np.tile(ridge, len(fit_classes)) + 1e-12
            )
            step = np.linalg.solve(hessian, gradient.ravel()).reshape(weights.shape)
            model.weights[np.ix_(fit_classes, free_cols)] = weights - step
        return model

    def _chances(self, matrix):
        exp_logits = np.exp(matrix @ self.weights.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def chances(self, df):
        return self._chances(self.design.matrix(df))


def roc_auc(labels, scores):
    """Return the fraction of (purchase, cart) pairs ranked correctly, counting ties as 0.5."""
    diffs = np.subtract.outer(
        np.asarray(scores[labels == 1]), np.asarray(scores[labels == 0])
    )
    return ((diffs > 0).sum() + (diffs == 0).sum() / 2) / diffs.size
