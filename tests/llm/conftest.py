import pytest

from stopreach.llm import tasks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_unique_text,
    sample_rows,
    write_corpus,
)


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Write the smallest sample corpus, two copies of each edge-case text, and one host's pages sharing a long footer."""
    footer = make_unique_text("footer", 45)
    pages = [
        f"{make_unique_text(n, 5 * n)}\nPage {n % 10} {footer.upper() if n == 7 else footer}"
        for n in range(20)
    ]
    extra_docs = [(text, None) for text in 2 * EDGE_CASE_TEXTS] + [
        (page, "shop") for page in pages
    ]
    rows = [
        (10**6 + n, text, None, source, None)
        for n, (text, source) in enumerate(extra_docs)
    ]
    edge_case_items = [
        (100, None),
        (101, "!?"),
        (102, "ONE."),
        (102, "to AND fro"),
        (None, "again and"),
        (99, "don t"),
    ]
    directory = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        directory,
        sample_rows("documents") + rows,
        sample_rows("benchmark") + edge_case_items,
    )


@pytest.fixture
def small_chunks(monkeypatch):
    """Shrink chunks to a few short texts so that duplicates must be detected across chunks."""
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 1000)
