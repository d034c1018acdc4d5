"""Every job matches its SQL definition, if it has one, and handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ebbline.cli import get_jobs
from ebbline.plans import sql
from tests.support import Definitions, assert_results_equal, definitions

SQL_DEFINED_JOBS = [name for name in get_jobs() if name in sql.definitions()]
# Expected row counts for jobs that generate rows from the calendar or a fixed list.
EMPTY_INPUT_ROW_COUNTS = {
    "portfolio_snapshots": 262,
    "backtest_diagnostics": 11,
    "backtest_summary": 1,
    "backtest_run_modes": 7,
    "backtest_resume": 261,
    "compounded_equity": 261,
    "backtest_equity_curve": 525_121,
    "backtest_page": 3,
    "backtest_tear_sheet": 1628,
    "stop_target_grid": 16,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield result futures for the selected tests, keyed by dataset and job name.

    Small jobs spend most of their time waiting, so they run concurrently.
    """

    def run_job(name, data_dir):
        return get_jobs()[name](spark, data_dir).toArrow()

    selected_tests = request.session.items
    cases = [
        item.callspec.params
        for item in selected_tests
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
@pytest.mark.parametrize(
    "data", ["awkward", pytest.param("sample", marks=pytest.mark.sample)]
)
def test_job_matches_sql_definition(request, results, data, name):
    expected = definitions(request.getfixturevalue(data)).rows(name)
    assert expected
    assert_results_equal(results.pop((data, name)).result().to_pylist(), expected)


@pytest.mark.parametrize("name", get_jobs())
@pytest.mark.parametrize("data", ["empty"])
def test_job_handles_empty_tables(results, data, name):
    assert len(results.pop((data, name)).result()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_build_statement_includes_all_dependencies(awkward):
    actual = Definitions(awkward).query(sql.build_statement("independent_trades"))
    assert_results_equal(actual, definitions(awkward).rows("independent_trades"))
