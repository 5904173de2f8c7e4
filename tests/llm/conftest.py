import pytest

from tallygrove.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tests.llm.support import make_edge_case_rows
from tests.support import Tables, write_table

# Synthetic URLs and pages.
EDGE_CASE_PAGES = [
    (0, None, None),
    (1, "", ""),
    (2, "example.org/es/", "<"),
    (3, "HTTP://WWW.Example.ORG/es/Á?q=/de/#x", "<html lang='ES-mx'><p>the theron</p>"),
    (3, "HTTP://WWW.Example.ORG/es/Á?q=/de/#x", "<html lang='ES-mx'><p>the theron</p>"),
    (None, "https://example.org/en/12\n", "<script>" * 20_000),
    (5, "https://badexample.org/es/", "<" * 100_000),
    (6, "https://example.org?next=http://a.com/de/", "<html lang=xx>"),
    (7, "ftp://É.com/de/" + "x/" * 50_000, "&amp;" * 10),
    (8, "x://" + "a." * 50_000 + "com/fr/", "<!-- never closed"),
    (9, "https://user@shop.com:8080/de/", "plain thing"),
    (10, "://org/", None),
    (11, "file:///de/", None),
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> Tables:
    data_dir = tmp_path_factory.mktemp("corpus")
    write_table(data_dir, DOCUMENTS, make_edge_case_rows())
    write_table(data_dir, PAGES, EDGE_CASE_PAGES)
    write_table(
        data_dir,
        LABELS,
        [
            *((doc_id, 1, 0) for doc_id in (*range(14, 30), 15, 999)),
            (None, 1, 0),
            (3, None, None),
        ],
    )
    return Tables(str(data_dir))


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in DOCUMENTS, PAGES, LABELS:
        write_table(data_dir, table, [])
    EMBEDDINGS.empty(spark).write.parquet(EMBEDDINGS.path(data_dir))
    return str(data_dir)
