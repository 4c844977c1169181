"""Test each query against its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, collect_rows
from tillbook.plans.analyses import ANALYSES
from tillbook.queries.catalog import catalog
from tillbook.queries.inputs import stored
from tillbook.queries.model import UNNUMBERED_FACT_SQL, fact_transactions
from tillbook.schemas import TABLE_SCHEMAS

QUERIES = catalog()
SESSIONS = {"small_dir": "spark", "awkward_dir": "unusual_spark", "empty_dir": "spark"}
FORBIDDEN_IN_PLANS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


def check(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    result_df = query.run(spark, data_dir)
    if query.sql:
        assert_matches_sql(result_df, query.sql, data_dir)
    else:
        collect_rows(result_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_IN_PLANS if operator in plan]


@pytest.fixture(scope="module")
def outcomes(request) -> dict[tuple[str, str], Future]:
    """Run the selected checks concurrently, since tiny Spark jobs spend most of their time idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.originalname == test_query.__name__
    ]
    fixtures = {
        name: request.getfixturevalue(name)
        for pair in SESSIONS.items()
        for name in pair
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, folder): pool.submit(
                check, fixtures[SESSIONS[folder]], name, fixtures[folder]
            )
            for name, folder in selected_cases
        }


@pytest.mark.parametrize("folder", SESSIONS)
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, folder):
    outcomes[name, folder].result()


def test_fact_matches_sql_and_has_consecutive_ids_from_one(unusual_spark, awkward_dir):
    fact_df = fact_transactions(unusual_spark, awkward_dir)
    assert_matches_sql(
        fact_df.drop("transaction_line_id"), UNNUMBERED_FACT_SQL, awkward_dir
    )
    line_ids = sorted(row[0] for row in collect_rows(fact_df))
    assert line_ids == list(range(1, len(line_ids) + 1))


def test_analyses_on_stored_warehouse_match_reference_sql(spark, awkward_dir):
    warehouse = stored(spark, awkward_dir, *TABLE_SCHEMAS)

    def compare(name: str) -> None:
        assert_matches_sql(
            ANALYSES[name].run(warehouse), QUERIES[name].sql, awkward_dir
        )

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(compare, name) for name in ANALYSES if QUERIES[name].sql
        }
    assert {
        name: fut.exception() for name, fut in futures.items() if fut.exception()
    } == {}
