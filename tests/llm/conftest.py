import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_documents, generate_text

COLUMNS = {
    "documents": ("doc_id", "text", "lang"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
}


def write_corpus(output_dir, **tables):
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            {
                column: pa.int64() if column.endswith("_id") else pa.string()
                for column in columns
            }
        )
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in tables.get(name, [])], schema
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["clash"] * len(table), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    large_html, small_html = "é" * 500, "e" * 999
    # The URLs and the headers injected into them are synthetic test data.
    pages = [
        *(
            (page_id, f"https://a.example/{page_id == 2}", large_html)
            for page_id in (1, 2, 2, 9, 9, None)
        ),
        *((page_id, "https://b.example/", small_html) for page_id in (3, 4)),
        (5, None, None),
        (6, "", ""),
        (
            7,
            "http://c.example/\r\nWARC-Type: revisit\r\n\r\n é",
            "WARC/1.1\r\n\r\n\x00" * 20_000,
        ),
        (None, "::not a url::", "z" * 2000),
        (None, "::not a url::", "z" * 2000),
    ]
    benchmark = [
        (1, generate_text(4, 96)[50:250]),
        (1, generate_text(4, 96)[50:250]),
        (2, None),
        (3, ""),
        (None, generate_text("unused")),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=edge_case_documents(),
        pages=pages,
        benchmark=benchmark,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no_documents"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def documents(corpus_dir):
    """Return (doc_id, text) for each document in `corpus_dir`, replacing null text with an empty string."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return [
        (row["doc_id"], row["text"] or "")
        for row in table.select(["doc_id", "text"]).to_pylist()
    ]
