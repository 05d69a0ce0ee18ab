import math

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    long_page = "<nav><a>Home</a></nav><article><p>" + LONG_TEXT.replace("\n", "<p>")
    duplicate_page = (4, "u", "<article><p>Twice &amp; again 🎶")
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        CONFLICTING_COLUMNS,
        documents=EDGE_CASE_DOCUMENTS,
        pages=[
            (1, None, None),
            (2, "u", ""),
            (3, "u", "<"),
            duplicate_page,
            duplicate_page,
            (None, "u", long_page),
        ],
        labels=[(1, 1), (2, 0), (3, None), (4, 0), (4, 1), (None, 1), (99, 1)],
        embeddings=[
            (0, [1, 0]),
            (0, [1, 0]),
            (1, [2, 0]),
            (2, [2, 0]),
            (3, None),
            (20, [0, 0]),
            (40, [math.nan, 1]),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
