"""Compare results on single-file and partitioned input for jobs without a reference SQL query."""

import pytest

from cartlens.cli import get_all_jobs
from cartlens.workspace import map_concurrently
from tests.helpers import collect_rows
from tests.statements import REFERENCE_QUERIES

JOBS_WITHOUT_REFERENCE_QUERY = [
    name for name, job in get_all_jobs().items() if job not in REFERENCE_QUERIES
]
# MLlib samples rows for each tree per partition, so only the logistic models are comparable.
COMPARISON_FILTERS = {"compare_purchase_models": "model_name like '%logistic%'"}


def _format_rounded_row(row):
    return [
        f"{value + 0.0:.4e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _approx_if_float(value):
    return (
        pytest.approx(value, abs=1e-6, nan_ok=True)
        if isinstance(value, float)
        else value
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE_QUERY)
def test_results_are_independent_of_input_partitioning(
    spark, awkward_dir, partitioned_dir, name
):
    def run_job(data_dir):
        result_df = get_all_jobs()[name](spark, data_dir).filter(
            COMPARISON_FILTERS.get(name, "true")
        )
        return [
            tuple(result_df.columns),
            *sorted(collect_rows(result_df), key=_format_rounded_row),
        ]

    single_file_rows, partitioned_rows = map_concurrently(
        spark, run_job, [awkward_dir, partitioned_dir]
    )
    assert partitioned_rows == [
        tuple(map(_approx_if_float, row)) for row in single_file_rows
    ]
