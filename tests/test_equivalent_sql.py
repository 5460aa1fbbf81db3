"""Check that every job with a SQL equivalent matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.dashboards.definition import DefinitionError
from tallyhouse.registry import get_equivalent_sql, get_deterministic_jobs
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    append_source_file,
    connect_duckdb,
    operators_run,
)

JOBS_WITH_EQUIVALENT_SQL = {
    name: job
    for name, job in get_deterministic_jobs().items()
    if get_equivalent_sql(job)
}

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
}

# Disable broadcasting so every join takes its large-table path, and use a time zone far from UTC.
ADVERSARIAL_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, sample_tables, tmp_path_factory):
    """Run the selected jobs on one dataset and return a DuckDB connection, job futures and executed operators."""
    session, data_dir = spark.newSession(), sample_tables
    if request.param != "sample":
        data_dir = tmp_path_factory.mktemp(request.param)
        for table, rows in generate_edge_case_tables(seed=1).items():
            for batch in (
                (rows[::2], rows[1::2]) if request.param == "awkward" else ([],)
            ):
                append_source_file(data_dir, table, batch)
    if request.param == "awkward":
        for key, value in ADVERSARIAL_CONF.items():
            session.conf.set(key, value)

    def run_job(name):
        result_df = JOBS_WITH_EQUIVALENT_SQL[name](session, str(data_dir))
        return result_df.columns, result_df.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param and "name" in params
    ]
    with operators_run(spark) as operators, ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_job, name) for name in job_names}
    return connect_duckdb(data_dir), futures, operators


@pytest.mark.parametrize("name", JOBS_WITH_EQUIVALENT_SQL)
def test_job_matches_equivalent_sql(outcomes, name):
    connection, futures, _ = outcomes
    if (
        name == "dashboard_parameter_control"
        and not connection.sql("FROM dim_product").fetchall()
    ):
        # With no products, the category this job selects is not a valid dropdown option.
        assert isinstance(futures[name].exception(), DefinitionError)
        return
    columns, rows = futures[name].result()
    expected = connection.sql(get_equivalent_sql(JOBS_WITH_EQUIVALENT_SQL[name]))
    assert columns == expected.columns
    assert_rows_equal(rows, expected.fetchall())


def test_jobs_avoid_unscalable_operators(outcomes):
    _, futures, operators = outcomes
    assert bool(operators) >= bool(futures)
    assert UNSCALABLE_OPERATORS.isdisjoint(operators)
