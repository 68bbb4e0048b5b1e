"""Tests that every exact job matches its reference SQL on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cellweek.errors import ValidationError
from tests.exact_jobs import EXACT_JOBS
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql, settings

SETTINGS = {"small_data": {}, "awkward_data": CLUSTER_LIKE_SETTINGS, "empty_data": {}}
JOBS_REQUIRING_TRAINING_ROWS = {
    "fit_feature_encoder",
    "encode_features",
    "standardize",
    "one_hot_encode",
}


@pytest.fixture(scope="module", params=SETTINGS)
def data_name(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, data_name):
    """Return a future with the comparison result for each selected job.

    Jobs run concurrently because a single small job leaves most cores idle.
    """
    data_dir = request.getfixturevalue(data_name)
    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)

    def compare(job):
        assert_matches_sql(job(spark, data_dir), data_dir, EXACT_JOBS[job])

    with settings(spark, SETTINGS[data_name]), ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(compare, job) for job in selected_jobs}


@pytest.mark.parametrize("job", EXACT_JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, data_name, job):
    if data_name == "empty_data" and job.__name__ in JOBS_REQUIRING_TRAINING_ROWS:
        with pytest.raises(ValidationError, match="no training rows"):
            comparisons[job].result()
    else:
        comparisons[job].result()
