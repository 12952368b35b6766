"""Corpus fixtures for comparing each operator with its brute-force reference implementation."""

import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session", params=["recorded", "odd", "empty"])
def corpus(request, tables_of, tmp_path_factory) -> str:
    """Return the path to a folder of documents and labels."""
    if request.param == "recorded":
        return tables_of("sf0.01")
    folder = tmp_path_factory.mktemp("corpus")
    if request.param == "empty":
        return write_corpus(folder, [])
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (None, 0, 1),
        (5, 0, 1),
        (7, None, None),
        (99, 0, 0),
    ]
    return write_corpus(folder, EDGE_CASE_DOCUMENTS, labels)
