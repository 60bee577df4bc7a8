import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    EDGE_CASE_PAGES,
    write_corpus_folder,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus_folder(
        tmp_path_factory.mktemp("odd"),
        EDGE_CASE_DOCUMENTS,
        EDGE_CASE_LABELS,
        EDGE_CASE_PAGES,
    )


@pytest.fixture(scope="session")
def sample_corpus(data_root) -> str:
    return str(data_root / "sf0.01")
