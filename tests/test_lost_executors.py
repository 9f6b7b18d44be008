"""Test that iterative jobs do not depend on executor-local state."""

import pytest

from cartlens.plans import evaluation, mining, recommendations
from tests.helpers import assert_matches_sql
from tests.statements import REFERENCE_QUERIES


@pytest.mark.parametrize(
    "job",
    [
        mining.session_sequences,
        recommendations.co_purchase_groups,
        evaluation.roc_curve,
    ],
    ids=lambda job: job.__name__,
)
def test_job_recovers_from_executor_loss(spark, awkward_dir, losses, job):
    assert assert_matches_sql(
        job(spark, awkward_dir), REFERENCE_QUERIES[job], awkward_dir
    )
    assert losses
