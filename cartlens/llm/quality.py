"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over ``document_statistics``. Good prose is
fairly homogeneous while junk varies widely, so each class has its own covariance. Each covariance
is shrunk towards the pooled covariance and the overall variances, which keeps it invertible even
with few or near-identical examples. Scores are derived from the difference in log-densities.

Training uses all labelled rows. Aggregation runs on the workers and only the moments are collected.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.arrays import list_array
from cartlens.llm.document_statistics import STATISTICS, document_statistics
from cartlens.llm.workers import with_kernel_columns
from cartlens.operators.joins import unique_column_name

# The weights of the pooled covariance and of the overall variances in each class's covariance.
POOLING = 0.1
SHRINKAGE = 0.1
# Added to every overall variance to handle features that are constant in the training data.
VARIANCE_FLOOR = 1e-4
MIN_SCORE = 0.5

_UPPER_TRIANGLE_INDICES = np.triu_indices(len(STATISTICS))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``statistics`` feature vector for each full text, ordered as in ``STATISTICS``."""

    def compute_statistics(texts: pa.Array) -> list:
        values = document_statistics(texts).ravel()
        return [list_array(values, np.arange(0, len(values) + 1, len(STATISTICS)))]

    return with_kernel_columns(
        docs, compute_statistics, "statistics array<double>", text
    )


@dataclass(frozen=True)
class Gaussian:
    """The example count and multivariate normal distribution of one class."""

    examples: int
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def _cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self._cholesky).T

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return ``log(density * examples)``, up to a constant shared by all classes."""
        mahalanobis = np.square((points - self.mean) @ self._whitening).sum(axis=1)
        return (
            math.log(self.examples)
            - np.log(self._cholesky.diagonal()).sum()
            - mahalanobis / 2
        )


def _fit_class_gaussians(examples: DataFrame, label: str) -> dict[int, Gaussian]:
    features = [f"statistics[{i}]" for i in range(len(STATISTICS))]
    terms = [
        *features,
        *(f"{features[i]} * {features[j]}" for i, j in zip(*_UPPER_TRIANGLE_INDICES)),
    ]
    moments = (
        examples.filter(F.col(label).isin(0, 1))
        .groupBy(F.col(label).cast("int"))
        .agg(F.count("*"), *[F.expr(f"avg({term})") for term in terms])
    )
    classes = {}
    for class_label, count, *means in moments.collect():
        mean = np.array(means[: len(features)])
        products = np.zeros((len(features), len(features)))
        products[_UPPER_TRIANGLE_INDICES] = products.T[_UPPER_TRIANGLE_INDICES] = means[
            len(features) :
        ]
        classes[class_label] = Gaussian(count, mean, products - np.outer(mean, mean))
    return classes


@dataclass(frozen=True)
class QualityModel:
    """Regularised distributions for the labels seen in training: 0 is bad and 1 is good."""

    classes: dict[int, Gaussian]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label: str = "quality",
        pooling: float = POOLING,
        shrinkage: float = SHRINKAGE,
    ) -> "QualityModel":
        """Fit on the output of ``with_statistics``. Labels other than 0 and 1 are ignored."""
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        classes = _fit_class_gaussians(examples, label)
        if len(classes) < 2:
            return cls(classes)
        bad, good = classes[0], classes[1]
        good_prior = good.examples / (good.examples + bad.examples)
        pooled_cov = good_prior * good.covariance + (1 - good_prior) * bad.covariance
        between_class_var = (
            good_prior * (1 - good_prior) * np.square(good.mean - bad.mean)
        )
        diagonal_cov = np.diag(
            pooled_cov.diagonal() + between_class_var + VARIANCE_FLOOR
        )

        def regularise(gaussian: Gaussian) -> Gaussian:
            blended_cov = (1 - pooling) * gaussian.covariance + pooling * pooled_cov
            return Gaussian(
                gaussian.examples,
                gaussian.mean,
                (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov,
            )

        return cls({0: regularise(bad), 1: regularise(good)})

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row.

        If either class had no examples, return the Laplace-smoothed prior (0.5 if neither had any).
        """
        if len(self.classes) < 2:
            n_bad, n_good = (
                self.classes[label].examples if label in self.classes else 0
                for label in (0, 1)
            )
            return np.full(len(statistics), (n_good + 1) / (n_good + n_bad + 2))
        log_odds = self.classes[1].log_density(statistics) - self.classes[
            0
        ].log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))


def score_statistics(df: DataFrame, model: QualityModel) -> DataFrame:
    """Add the same ``score`` as ``score_quality``, using precomputed ``statistics``."""

    def score_batch(statistics: pa.Array) -> list:
        return [
            model.scores(statistics.flatten().to_numpy().reshape(-1, len(STATISTICS)))
        ]

    return with_kernel_columns(df, score_batch, "score double", F.col("statistics"))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a ``score`` in [0, 1]: the probability that the text is high quality.

    The score depends only on the row's full text, which is never truncated; null is scored as empty
    text. Duplicates are preserved and empty input stays empty. Other columns pass through unless
    they are named ``score``.
    """

    def score_batch(texts: pa.Array) -> list:
        return [model.scores(document_statistics(texts))]

    return with_kernel_columns(docs, score_batch, f"{score} double", text)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, preserving all columns."""
    score = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, text, score)
        .filter(F.col(score) >= min_score)
        .drop(score)
    )
