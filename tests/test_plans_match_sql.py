"""Tests that every plan with a DuckDB reference query returns exactly the same rows as that query."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from firmlake.__main__ import discover_plans
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_rows, run_sql, force_large_data_paths


def statement_for(plan):
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, tables, tmp_path_factory):
    """Yield the input directory: unmodified sample tables, or edge-case tables with all hot-key code paths enabled."""
    if request.param == "sample":
        yield tables
        return
    edge_case_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(edge_case_dir)
    with pytest.MonkeyPatch.context() as patch:
        force_large_data_paths(patch)
        yield edge_case_dir


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected plans concurrently, since a single plan leaves most cores idle on such small inputs."""

    def run_plan(plan):
        return plan(spark.builder.getOrCreate(), folder).toArrow()

    selected = {
        item.callspec.params["plan"]: None
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield {plan: pool.submit(run_plan, plan) for plan in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "plan",
    [*filter(statement_for, discover_plans().values())],
    ids=lambda plan: plan.__name__,
)
def test_plan_matches_reference_sql(folder, results, plan):
    expected = run_sql(folder, statement_for(plan))
    assert expected.num_rows > 0
    assert_same_rows(results[plan].result(), expected)
