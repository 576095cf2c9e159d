"""Check that every query with a SQL definition returns the same result as that SQL.

Each query runs on the sample archive with default settings, and on the edge-case archive with
thresholds low enough that groups are split into slices and nothing is broadcast.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.compare import assert_matches_sql
from tickloom.catalog import QUERIES
from tickloom.definitions import SQL_FILES, load_sql_definition

QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_FILES]

# A near-zero stddev is the square root of a rounding error, so allow a millionth of the price.
TOLERANCES = {"rolling_price_bands": 1e-4}


@pytest.fixture(scope="module")
def markets(spark, cramped_spark, data_folder, odd_archive):
    return {
        "sample": (spark, str(data_folder / "sf0.001")),
        "odd": (cramped_spark, odd_archive),
    }


@pytest.fixture(scope="module")
def results(request, markets):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name, market):
        return QUERIES[name](*markets[market]).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["market"])
        for item in selected
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, market): pool.submit(
                inheritable_thread_target(markets[market][0])(run_query), name, market
            )
            for name, market in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("market", ["sample", "odd"])
def test_query_matches_sql_definition(results, markets, name, market):
    _, archive = markets[market]
    tolerance = TOLERANCES.get(name, 1e-10)
    assert_matches_sql(
        results[name, market].result(), archive, load_sql_definition(name), tolerance
    )
