"""Test the quality model against a reference Gaussian discriminant and on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cartlens.llm import jobs
from cartlens.llm.document_statistics import STATISTICS
from cartlens.llm.quality import VARIANCE_FLOOR, QualityModel
from cartlens.sources.literals import create_literal_df

EXAMPLES_SCHEMA = "statistics array<double>, quality int"


def _is_held_out(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(3)
    num_features = len(STATISTICS)
    class_samples = [
        rng.normal(0.2, 1.3, (40, num_features)),
        rng.normal(size=(90, num_features)),
    ]
    rows = [
        (sample.tolist(), label)
        for label, samples in enumerate(class_samples)
        for sample in samples
    ]
    model = QualityModel.fit(
        create_literal_df(spark, rows, EXAMPLES_SCHEMA), pooling=0.3, shrinkage=0.2
    )

    all_samples = np.vstack(class_samples)
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 130
    )
    shrinkage_target = np.diag(all_samples.var(axis=0) + VARIANCE_FLOOR)

    def compute_weighted_density(samples):
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + 0.2 * shrinkage_target
        centered = all_samples - samples.mean(0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            len(samples)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    bad_density, good_density = map(compute_weighted_density, class_samples)
    assert model.scores(all_samples) == pytest.approx(
        good_density / (good_density + bad_density)
    )
