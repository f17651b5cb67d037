"""Check that every predefined query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.plans.audits import queries as audits
from orderloom.plans.definitions import list_defined_results, load_definition
from orderloom.plans.ingest import queries as ingest
from orderloom.plans.jobs import queries as jobs
from orderloom.plans.reports import queries as reports
from orderloom.plans.streams import queries as streams
from tests.damage import write_fuzzed_copy
from tests.support import assert_matches_sql, get_data_dir


def compare(spark, name, folder):
    (query_fn,) = (
        getattr(module, name)
        for module in (audits, ingest, jobs, reports, streams)
        if hasattr(module, name)
    )
    assert_matches_sql(query_fn(spark, folder), load_definition(name), folder)


@pytest.fixture(scope="module")
def comparisons(spark, request, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because one alone leaves most cores idle."""
    data_dirs = {
        "sample": get_data_dir("sf0.01"),
        "damaged": str(tmp_path_factory.mktemp("damaged")),
    }
    write_fuzzed_copy(data_dirs["sample"], data_dirs["damaged"])
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, spark, case["name"], data_dirs[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_defined_results())
@pytest.mark.parametrize("tables", ["sample", "damaged"])
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
