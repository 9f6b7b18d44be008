"""Warnings for iterative fits that reach their iteration limit without converging."""

import warnings


class ConvergenceWarning(RuntimeWarning):
    """The fit did not converge and kept the best model so far. Treat as an error to reject it."""


def warn_not_converged(model_name: str, iterations: int) -> None:
    warnings.warn(
        f"{model_name} has not converged in {iterations} iterations",
        ConvergenceWarning,
        3,
    )
