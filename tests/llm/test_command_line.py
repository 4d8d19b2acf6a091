from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.conftest import write_corpus
from tests.llm.corpus import library, packed
from tests.support.compare import rows
from tunemart.llm import __main__ as command_line
from tunemart.llm import jobs
from tunemart.llm.token_files import read_token_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)


def test_write_job_persists_output_files_and_report(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "Two words", "en")])
    command_line.main(
        [
            "store_token_ids",
            data_dir,
            f"{data_dir}/report",
            "--target",
            f"{data_dir}/tokens",
        ]
    )
    ids = [*library(jobs.WORD_VOCABULARY)("Two words"), jobs.END_ID]
    assert rows(spark.read.parquet(f"{data_dir}/report"), "doc_id", "n_tokens") == [
        (1, len(ids))
    ]
    assert rows(read_token_files(spark, f"{data_dir}/tokens"), "ids") == [
        (packed(ids),)
    ]


def test_write_job_requires_target(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["archive_pages", "data", "report"])
    assert "--target" in capsys.readouterr().err


def test_filter_urls_applies_url_lists_from_data_dir(spark, tmp_path):
    # The pages and the blocklist are synthetic test data.
    before, effective_at, after = (
        datetime(2024, month, 1, tzinfo=UTC) for month in (1, 2, 3)
    )
    pages = {
        "page_id": [1, 2],
        "url": ["https://a.example/"] * 2,
        "fetched_at": [before, after],
    }
    entries = {
        "list_name": ["spam"],
        "pattern": ["a.example"],
        "action": ["block"],
        "effective_at": [effective_at],
    }
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")
    pq.write_table(pa.table(entries), tmp_path / "url_lists.parquet")
    command_line.main(["filter_urls", str(tmp_path), str(tmp_path / "report")])
    assert rows(spark.read.parquet(str(tmp_path / "report")), "page_id", "blocked") == [
        (1, False),
        (2, True),
    ]
