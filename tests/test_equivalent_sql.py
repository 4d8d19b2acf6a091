"""Compare each job against its equivalent SQL, where available, on realistic, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_equals_sql
from tunemart.equivalent_sql import sql_file
from tunemart.jobs import all_jobs

JOBS = {name: job for name, job in all_jobs().items() if sql_file(job).exists()}
# These jobs assign the fact table's surrogate keys in arbitrary order.
JOBS_WITH_ARBITRARY_IDS = (
    "star_full_load",
    "fact_songplays",
    "append_songplays",
    "stream_star_load",
)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            assert_equals_sql,
            JOBS[case["name"]],
            spark,
            request.getfixturevalue(case["folder"]),
            ["songplay_id"] if case["name"] in JOBS_WITH_ARBITRARY_IDS else [],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(comparisons, name, folder):
    comparisons[name, folder].result()
