"""Fixtures for the sample, edge-case and empty corpus directories."""

import pytest

from tests.llm.corpora import make_edge_case_documents, generate_text, write_corpus


@pytest.fixture(scope="session")
def corpora(spark, shops, tmp_path_factory):
    page = f"<p>{generate_text('page', 300)}</p>"
    short_page = "<p>é</p>"
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=make_edge_case_documents(),
        labels=[
            (6, 1, 0),
            (6, 1, 0),
            (8, 1, None),
            (9, 0, 0),
            (1, None, 0),
            (None, 0, 0),
        ],
        benchmark=[
            (1, generate_text("twice", 20)),
            (2, generate_text("twice", 20).upper()),
            (None, generate_text(("long", 999), 30)),
            (3, "two words"),
            (4, None),
            (5, " ? "),
        ],
        pages=[
            *(
                (page_id, "https://a.example/", page)
                for page_id in (None, 1, 1, 2, 3, 3)
            ),
            *((page_id, None, short_page) for page_id in (4, 5)),
            (6, "https://a.example/\r\nWARC-Type: revisit", None),
            (7, "", ""),
            (8, "https://a.example/é", "\r\n\r\nWARC/1.1\r\n" * 200_000),
        ],
    )
    empty_dir = write_corpus(tmp_path_factory.mktemp("no-corpus"))
    return {"sample": shops["medium"], "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, corpora):
    return corpora[request.param]


@pytest.fixture
def session(corpus, corpora, spark, spark_at_scale):
    """Select the session for a corpus, using large-table query plans for the edge-case corpus."""
    return spark_at_scale if corpus == corpora["odd"] else spark
