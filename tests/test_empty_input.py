"""Test that jobs without a reference SQL query handle empty input tables."""

import pytest

from cartlens.cli import get_all_jobs
from tests.statements import REFERENCE_QUERIES

EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_counts": 5,
    "basket_size_stats": 1,
    "evaluate_recommender": 2,
    "preparation_report": 18,
    "price_model_weights": 1,
    "purchase_input_importance": 6,
}
JOBS_WITHOUT_REFERENCE_QUERY = [
    name for name, job in get_all_jobs().items() if job not in REFERENCE_QUERIES
]


@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE_QUERY)
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert len(
        get_all_jobs()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
