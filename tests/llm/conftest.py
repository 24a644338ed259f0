"""Shared corpus fixtures."""

import pytest

from tests.llm.support import make_edge_case_rows, generate_prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    labels = [
        (0, 1, 0),
        (4, None, None),
        (5, 0, 1),
        (5, 0, 1),
        (6, 1, 0),
        (6, 0, 1),
        (None, 1, 1),
        (999, 7, 7),
    ]
    benchmark = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, generate_prose(60, "no id")),
        (4, generate_prose(60, "no id")),
        (None, generate_prose(30, 0)),
    ]
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\n é", "é\r\n\r\n"),
        (None, "x", "é\r\n\r\n"),
    ]
    pages += [(7, "http://a/", generate_prose(60_000, "page"))] * 2
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        make_edge_case_rows(),
        labels,
        benchmark,
        pages,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def planted(spark, tmp_path_factory) -> str:
    """Return a corpus with a test case for every pipeline stage. The toxic terms and email address are synthetic."""
    texts = {i: generate_prose(150, i) for i in range(200)}
    texts |= {
        i: f"{generate_prose(40, i)} zorkx {generate_prose(9, -i)} quux {generate_prose(40, -i - 1)}"
        for i in range(200, 241)
    }
    texts |= {
        300: texts[1],
        301: texts[2] + " Extra words.",
        302: f"{generate_prose(90, 302)} {generate_prose(40, 'item')}",
    }
    texts[303] = f"{generate_prose(90, 303)} Write to ann@example.org today."
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id in range(20, 240)]
    documents = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    pages = [
        (i, f"http://site{i % 7}.example/", generate_prose(30, i % 40))
        for i in range(100)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents,
        labels,
        [(1, generate_prose(40, "item"))],
        pages,
    )
