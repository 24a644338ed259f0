"""Test every job against its reference SQL and documented columns, using sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from crossledger import plain_sql
from crossledger.jobs import discover_jobs
from tests.support import assert_same_rows, run_reference_sql

# add_version needs additional CSV inputs and is tested separately.
JOBS = {name: job for name, job in discover_jobs().items() if name != "add_version"}
JOBS_WITH_SQL = [name for name in JOBS if name in plain_sql.names()]
RESULTS_DOC = (Path(__file__).parents[1] / "docs" / "results.md").read_text(
    encoding="utf-8"
)

# Together, these jobs cover every code path for tables that are too large to broadcast.
JOBS_WITH_LARGE_LOOKUPS = [
    "backcast_leading_gaps",
    "common_regions",
    "merge_revisions",
    "override_audit",
    "regional_accounts",
    "revision_history",
    "stream_regional_totals",
    "stream_release_counts",
    "stream_revision_alerts",
]


@pytest.fixture(scope="module")
def results(request):
    """Yield a future of the job result per selected case. Jobs run concurrently, as one job leaves most cores idle."""

    def run_job(name, session, input_dir):
        return JOBS[name](session, input_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (case["name"], case["session"], case["tables"]) for case in selected_params
    )
    with ThreadPoolExecutor(5) as pool:
        yield {
            case: pool.submit(run_job, case[0], *map(request.getfixturevalue, case[1:]))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "session", "tables"),
    [
        *(
            (name, "spark", tables)
            for tables in ("sample", "awkward", "empty")
            for name in JOBS_WITH_SQL
        ),
        *((name, "cramped_spark", "awkward") for name in JOBS_WITH_LARGE_LOOKUPS),
    ],
)
def test_job_matches_reference_sql(request, results, name, session, tables):
    expected = run_reference_sql(request.getfixturevalue(tables), name)
    assert_same_rows(results[name, session, tables].result(), expected)


@pytest.mark.parametrize(
    ("name", "session", "tables"),
    [(name, "spark", tables) for tables in ("awkward", "empty") for name in JOBS],
)
def test_job_has_documented_columns_and_unique_non_null_keys(
    results, name, session, tables
):
    (doc_row,) = re.findall(rf"^\| `{name}` \|(.*)\|(.*)\|$", RESULTS_DOC, re.MULTILINE)
    key_columns, value_columns = (re.findall(r"`(\w+)`", cell) for cell in doc_row)
    result = results[name, session, tables].result()
    assert {
        column for column in result.column_names if not column.startswith("yr")
    } == {*key_columns, *value_columns}
    assert (
        result.group_by(key_columns).aggregate([]).drop_null().num_rows
        == result.num_rows
    )
