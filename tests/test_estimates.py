"""Test approximate aggregates against exact results, including on tables that exceed the sketches' capacity."""

from itertools import combinations

import pytest

from kithwork.plans import estimates
from tests.support import collect_rows, fetch_sql_rows, write_tables

pytestmark = pytest.mark.parametrize(
    "data", ["medium_data", "awkward_data", "empty_data", "crowd"], indirect=True
)

VALID_ACCESSES_SQL = (
    "(SELECT * FROM access_logs WHERE access_id IS NOT NULL AND what_page IS NOT NULL)"
)


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Write a skewed dataset: 500,000 possible visitors, two hot pages, a long tail, and a busy page with only null visitors."""
    data_dir = tmp_path_factory.mktemp("crowd")
    write_tables(
        data_dir,
        {"profiles": [(person_id,) for person_id in range(50_000)]},
        leave_out="access_logs",
    )
    spark.range(900_000, numPartitions=6).selectExpr(
        "id as access_id",
        "if(id % 50 = 9, null, pmod(xxhash64(id), 500000)) as by_who",
        "if(id % 50 = 9, -1, if(id % 5 < 2, id % 5, bigint(exp(pmod(xxhash64(id, 1), 120000) / 1e4)))) as what_page",
        "'view' as access_type",
        "timestamp_ntz '2024-01-01' + make_dt_interval(int(id % 23) * 2) as access_time",
    ).write.parquet(str(data_dir / "access_logs.parquet"))
    return str(data_dir)


@pytest.fixture
def data(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, n_key_columns=1):
    return {tuple(row[:n_key_columns]): tuple(row[n_key_columns:]) for row in rows}


def test_page_reach(spark, data):
    estimated = index_by_key(collect_rows(estimates.approx_page_reach(spark, data)))
    query = "SELECT what_page, count(*), count(DISTINCT by_who) FROM access_logs WHERE what_page NOT NULL GROUP BY 1"
    exact = index_by_key(fetch_sql_rows(data, query))
    assert estimated.keys() == exact.keys()
    for page, (accesses, visitors) in exact.items():
        assert estimated[page] == (accesses, pytest.approx(visitors, rel=0.05))


def test_frequent_pages(spark, data):
    estimated = dict(collect_rows(estimates.approx_frequent_pages(spark, data)))
    exact = dict(
        fetch_sql_rows(
            data, f"SELECT what_page, count(*) FROM {VALID_ACCESSES_SQL} GROUP BY 1"
        )
    )
    error_bound = 0.001 * sum(exact.values())
    assert {
        page for page, count in exact.items() if count >= 2 * error_bound
    } <= estimated.keys()
    assert all(
        exact[page] >= error_bound and abs(count - exact[page]) <= error_bound
        for page, count in estimated.items()
    )


def test_activity_quantiles(spark, data):
    estimated = index_by_key(
        collect_rows(estimates.approx_activity_quantiles(spark, data)), 2
    )
    measures = {
        "friends_listed": "friends WHERE person_id",
        "listed_by": "friends WHERE my_friend",
        "accesses_made": "access_logs WHERE by_who",
        "accesses_received": "access_logs WHERE what_page",
    }
    people_sql = "SELECT DISTINCT person_id AS id FROM profiles WHERE id IS NOT NULL"
    for measure, source_sql in measures.items():
        counts = sorted(
            fetch_sql_rows(
                data,
                f"SELECT (SELECT count(*) FROM {source_sql} = id) FROM ({people_sql})",
            )
        )
        for percentile in (25, 50, 75, 90, 99) if counts else ():
            rank_tolerance, target_rank = (
                0.001 * len(counts) + 1,
                len(counts) * percentile / 100,
            )
            allowed_values = [
                count
                for rank, count in enumerate(counts, 1)
                if abs(rank - target_rank) <= rank_tolerance
            ]
            assert estimated.pop((measure, percentile)) in allowed_values
    assert not estimated


def test_rolling_active_people(spark, data):
    query = """
        WITH visits AS (SELECT DISTINCT by_who, access_time::DATE AS seen FROM access_logs WHERE by_who NOT NULL)
        SELECT today, count(DISTINCT by_who) FILTER (seen = today),
               count(DISTINCT by_who) FILTER (seen > today - 7), count(DISTINCT by_who)
        FROM (SELECT DISTINCT seen AS today FROM visits) JOIN visits ON seen BETWEEN today - 29 AND today
        GROUP BY today
    """
    exact = {
        day: pytest.approx(counts, rel=0.05)
        for day, counts in index_by_key(fetch_sql_rows(data, query)).items()
    }
    assert (
        index_by_key(collect_rows(estimates.approx_rolling_active_people(spark, data)))
        == exact
    )


def test_audience_overlap(spark, data):
    estimated = index_by_key(
        collect_rows(estimates.approx_audience_overlap(spark, data)), 2
    )
    query = f"SELECT what_page, list(by_who) FROM {VALID_ACCESSES_SQL} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10"
    audiences = {
        page: set(visitors) - {None} for page, visitors in fetch_sql_rows(data, query)
    }
    assert estimated.keys() == set(combinations(sorted(audiences), 2))
    for (page_a, page_b), counts in estimated.items():
        intersection_size = len(audiences[page_a] & audiences[page_b])
        union_size = len(audiences[page_a] | audiences[page_b])
        assert counts == pytest.approx(
            (intersection_size, union_size), abs=0.02 * union_size
        )
