"""Cross-check queries against their DuckDB reference SQL on sample, adversarial and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundloom import crosscheck
from fundloom.catalog import discover_queries
from fundloom.plans.warehouse.reports import STANDARD_REPORTS
from tests.helpers import (
    assert_rows_equal,
    run_duckdb_query,
    write_raw_folder,
    collect_rows,
)
from tests.hostile_data import AdversarialDataGenerator

QUERIES = discover_queries()
ORDERED_QUERIES = {
    *(report.__name__ for report in STANDARD_REPORTS),
    "top_funds_by_latest_aum",
    "sip_growth_by_year",
    "codes_missing_nav",
}


@pytest.fixture(scope="module", params=["sample", "hostile", "empty"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.001")
    tables = (
        AdversarialDataGenerator(seed=1).tables() if request.param == "hostile" else {}
    )
    return write_raw_folder(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected query. Queries run concurrently because planning dominates on small tables."""

    def run_query(name):
        df = QUERIES[name](spark, folder)
        return df.columns, collect_rows(df)

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name) for name in QUERIES if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in crosscheck.names()]
)
def test_query_matches_reference_sql(results, folder, name):
    expected_columns, expected_rows = run_duckdb_query(
        folder, crosscheck.statement(name)
    )
    columns, rows = results[name].result()
    assert columns == expected_columns
    assert_rows_equal(rows, expected_rows, ordered=name in ORDERED_QUERIES)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in crosscheck.names()]
)
def test_query_without_reference_sql_returns_no_nan(results, name):
    _, rows = results[name].result()
    assert all(value == value for row in rows for value in row)
