"""Test every deterministic job against its SQL or brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.expected import JOBS, assert_matches_reference
from tests.helpers import LARGE_DATA_SETTINGS, settings

# These jobs are tested against their guarantees in test_estimates.py and test_models.py instead.
NONDETERMINISTIC_JOBS = {
    "approx_distinct_schools",
    "approx_enrolment_quantiles",
    "approx_heavy_keys",
    "audit_sample",
    "closure_risk",
    "cluster_school_profiles",
    "impute_internet_flag",
    "score_suspect_loads",
    "suggest_header_aliases",
}
DETERMINISTIC_JOBS = sorted(JOBS.keys() - NONDETERMINISTIC_JOBS)


def check(spark, name, folder):
    assert_matches_reference(JOBS[name](spark, folder), name, folder)


@pytest.fixture(scope="class")
def outcomes(request, spark):
    """Check the class's selected jobs on four threads, since query planning dominates small jobs."""
    folder = request.getfixturevalue(request.cls.dataset)
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with settings(spark, request.cls.settings), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check, spark, name, folder) for name in job_names}


@pytest.mark.parametrize("name", DETERMINISTIC_JOBS)
class JobResultsBase:
    def test_result(self, outcomes, name):
        outcomes[name].result()


class TestSampleCensus(JobResultsBase):
    dataset = "sample_dir"
    settings = {}


class TestAwkwardCensusOnTheLargeTablePaths(JobResultsBase):
    dataset = "awkward_dir"
    settings = {**LARGE_DATA_SETTINGS, "spark.sql.session.timeZone": "America/New_York"}


class TestEmptyTables(JobResultsBase):
    dataset = "empty_dir"
    settings = {}


@pytest.mark.parametrize("name", sorted(NONDETERMINISTIC_JOBS))
def test_nondeterministic_jobs_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
