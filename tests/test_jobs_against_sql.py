"""Compare each job that has an equivalent SQL query against that query on the sample tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import lakewarden
from lakewarden.cli import discover_jobs
from lakewarden.plans.sql import load_equivalent_sql
from tests.helpers import bag, get_physical_plan

EQUIVALENT_SQL_STATEMENTS = load_equivalent_sql(Path(lakewarden.__file__).parent)


@pytest.fixture(scope="module")
def reports(spark, data_dir, request):
    """Run the selected jobs concurrently, each in its own session, to use the available cores."""

    def execute_job(name, session):
        report_df = discover_jobs()[name](session, data_dir)
        return report_df.columns, bag(report_df), get_physical_plan(report_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(execute_job, name, spark.newSession())
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EQUIVALENT_SQL_STATEMENTS)
def test_job_matches_equivalent_sql(reports, duck, name):
    expected = duck.sql(EQUIVALENT_SQL_STATEMENTS[name])
    columns, rows, plan = reports[name].result()
    assert rows, "an empty result proves nothing"
    assert columns == list(expected.columns)
    assert rows == bag(expected.fetchall())
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert expensive_operator not in plan
