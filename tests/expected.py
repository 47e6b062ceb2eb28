"""Expected job results, from reference SQL if available or else a brute-force implementation."""

import importlib
import importlib.util

from rollcall.jobs import discover_jobs
from tests import brute_force
from tests.helpers import assert_matches_sql, assert_same_rows

JOBS = discover_jobs()

# These jobs return unrounded floats and need a tolerance. All others must match exactly.
UNROUNDED_JOBS = {
    "connectivity_projection",
    "forecast_enrolment",
    "impute_class_counts",
}


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def assert_matches_reference(df, job_name, folder):
    if query := get_reference_sql(job_name):
        assert_matches_sql(
            df, folder, query, tolerance=1e-6 if job_name in UNROUNDED_JOBS else 0.0
        )
    else:
        assert_same_rows(df.toArrow().to_pylist(), brute_force.JOBS[job_name](folder))
