"""Corpus fixtures shared by the operator tests."""

from __future__ import annotations

import pytest

from tests.llm.support import edge_case_documents, generate_text, write_corpus


@pytest.fixture(scope="session")
def documents() -> list[tuple]:
    sources = ["web", "web", "books", "news", "code"]
    regular_docs = [
        (7 * n, generate_text(n, 30 + 9 * n), "en", sources[n % 5]) for n in range(40)
    ]
    return regular_docs + edge_case_documents()


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory: pytest.TempPathFactory, documents: list[tuple]) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=documents)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))
