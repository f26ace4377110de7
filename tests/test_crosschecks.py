"""Tests that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from fleetloom.catalog import JOBS
from fleetloom.crosscheck import list_crosscheck_jobs
from tests.support.compare import describe_first_difference, compute_expected_rows


@pytest.fixture(scope="module")
def verdicts(request, spark, awkward, sample_data):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    dataset_paths = {"awkward": awkward, "sample": f"{sample_data}/sf0.01"}

    def compare(job: str, data: str) -> str:
        result = JOBS[job](spark, dataset_paths[data]).toArrow()
        return describe_first_difference(
            result, compute_expected_rows(job, dataset_paths[data])
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "verdicts" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(compare, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward", "sample"])
@pytest.mark.parametrize("job", list_crosscheck_jobs())
def test_job_matches_reference_sql(verdicts, job, data):
    assert verdicts[job, data].result() == ""


@pytest.mark.parametrize(
    "other",
    [
        {"name": ["a", "a", None], "share": [0.5, 0.5, 1.001]},
        {"name": ["a", "a", ""], "share": [0.5, 0.5, 1.0]},
        {"name": ["a", None, None], "share": [0.5, 1.0, 1.0]},
        {"name": ["a", "a"], "share": [0.5, 0.5]},
        {"share": [0.5, 0.5, 1.0], "name": ["a", "a", None]},
    ],
)
def test_comparison_detects_differences(other):
    result = pa.table({"name": ["a", "a", None], "share": [0.5, 0.5, 1.0]})
    assert describe_first_difference(result, pa.table(other))
