import pytest

NON_EMPTY_DATASETS = ("typical", "awkward")


def parametrize_queries(*queries, on=(*NON_EMPTY_DATASETS, "empty")):
    """Parametrize a test over every combination of query and dataset.

    The ``result`` fixture provides the query output and the ``data`` fixture provides the dataset.
    """
    cases = [
        pytest.param(query, dataset, id=f"{query.__name__}-{dataset}")
        for query in queries
        for dataset in on
    ]
    return pytest.mark.parametrize(("query", "dataset"), cases)
