"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.compare import dataset_path
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    save_dataset,
    with_clashing_columns,
)


@pytest.fixture
def odd_docs(spark):
    """Return the edge-case documents with extra columns whose names collide with the operators' own columns."""
    return with_clashing_columns(corpus(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [
        (1, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (6, 1),
        (7, 0),
        (7, 1),
        (11, 0),
        (13, 0),
        (404, 1),
    ]
    return save_dataset(tmp_path_factory.mktemp("odd_corpus"), edge_case_rows(), labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return save_dataset(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["sample", "odd", "empty"])
def any_corpus(request) -> str:
    """Parametrize a test over the sample, edge-case and empty dataset directories."""
    return (
        dataset_path("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_corpus")
    )
