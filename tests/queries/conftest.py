from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support.samples import make_edge_case_tables
from tests.support.snapshot import Snapshot


@pytest.fixture(scope="package")
def datasets(data_dir, tmp_path_factory) -> dict[str, Snapshot]:
    return {
        "typical": Snapshot(data_dir / "sf0.01"),
        "awkward": Snapshot.create(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": Snapshot.create(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="package")
def started_queries(request, spark, datasets) -> Iterator[dict[tuple, Future]]:
    """Submit the queries for all selected tests and yield their futures, keyed by (query, dataset).

    Queries run concurrently because a single query on a small dataset leaves most cores idle.
    """

    def run_query(query, dataset: str) -> pa.Table:
        return query(spark, datasets[dataset].folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    unique_cases = dict.fromkeys((case["query"], case["dataset"]) for case in cases)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data(datasets, dataset) -> Snapshot:
    return datasets[dataset]


@pytest.fixture
def result(started_queries, query, dataset) -> pa.Table:
    """Return the output for the query and dataset selected by ``parametrize_queries``."""
    return started_queries[query, dataset].result(timeout=900)
