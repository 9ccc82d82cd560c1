"""Every query with reference SQL returns exactly the same rows and columns as that SQL.

Each query runs on the sample tables with edge-case rows added, on empty tables, and on skewed
tables with the query plans it would use at scale.
"""

import pytest

from outturn.catalog import all_queries, has_statement
from tests.support import assert_same_table, running_ahead, run_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
SESSION_BY_DATASET = {
    "odd_tables": "spark",
    "empty_tables": "spark",
    "skewed_tables": "as_if_large",
}


@pytest.fixture(scope="module", params=SESSION_BY_DATASET)
def run(request):
    folder = request.getfixturevalue(request.param)
    session = request.getfixturevalue(SESSION_BY_DATASET[request.param])
    with running_ahead(request, QUERIES, session, folder) as futures:
        yield folder, futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(run, name):
    folder, futures = run
    assert_same_table(futures[name].result(), run_reference_sql(folder, name))
