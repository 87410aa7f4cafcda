"""Corpus fixtures for the LLM query tests."""

import os

import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus
from tests.support import Record, read_table_rows


@pytest.fixture(scope="session")
def corpora(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    documents = make_edge_case_documents()
    labels = [{"doc_id": row["doc_id"], "quality": 1} for row in documents[:40]]
    labels += [{"doc_id": documents[40]["doc_id"]}, {"quality": 0}, labels[0]]
    page = {
        "page_id": 1,
        "url": "https://example.org/",
        "html": "<nav>Home</nav><p>Kari, to.",
    }
    pages = [page, page, {"page_id": 2}, {"html": ""}]
    edge_case_tables = {"documents": documents, "labels": labels, "pages": pages}
    return {
        "given": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_corpus(tmp_path_factory.mktemp("odd_corpus"), **edge_case_tables),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus")),
    }


@pytest.fixture(params=["given", "odd", "empty"])
def corpus(request: pytest.FixtureRequest, corpora: dict[str, str]) -> str:
    return corpora[request.param]


@pytest.fixture
def documents(corpus: str) -> list[Record]:
    return read_table_rows(corpus, "documents")
