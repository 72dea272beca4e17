"""Test that each query with a reference SQL statement returns the same columns, types and rows as that SQL."""

from importlib.resources import files

from farelake.queries import analytics, marts, quality, sql
from tests.queries.cases import parametrize_queries
from tests.support.compare import assert_same_rows

QUERIES_WITH_SQL = [
    query
    for module in (marts, quality, analytics)
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and files(sql).joinpath(f"{name}.sql").is_file()
]

# Query name -> (sort columns, descending), for queries with ordered output.
SORT_ORDERS = {
    "fact_rides": (["pickup_datetime"], True),
    "location_dimension": (["latitude", "longitude"], False),
    "daily_metrics": (["pickup_date"], True),
    "borough_report": (["rides"], True),
}


@parametrize_queries(*QUERIES_WITH_SQL)
def test_query_matches_reference_sql(query, result, data):
    expected = data.sql_table(query.__name__)

    assert [(f.name, f.type.id) for f in result.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_same_rows(result, expected)
    if query.__name__ in SORT_ORDERS:
        sort_cols, descending = SORT_ORDERS[query.__name__]
        sort_keys = [
            tuple(row.values()) for row in result.select(sort_cols).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys, reverse=descending)
