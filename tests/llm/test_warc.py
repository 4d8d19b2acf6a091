import gzip
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, configured, rows
from tunemart.equivalent_sql import equivalent_sql
from tunemart.llm import jobs, warc
from tunemart.llm.files import TaskFolder
from tunemart.llm.urls import to_surt_key
from tunemart.llm.warc_records import (
    CorruptRecordError,
    build_capture_record,
    gzip_member,
    parse_capture,
)

HOSTS = [
    "example.com",
    "blog.example.com",
    "example.com:8080",
    "example.community",
    "example-shop.com",
    "other.org",
]


def test_all_pages_round_trip_through_index(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{corpus_dir}/pages.parquet'")
        expected = connection.sql(equivalent_sql(jobs.archive_pages)).to_arrow_table()
    assert_same_rows(jobs.archive_pages(spark, corpus_dir).toArrow(), expected)


def test_surt_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "HTTPS://me@WWW.Blog.Example.com:443/A/b/?z=1&a=2#top": "com,example,blog)/a/b?a=2&z=1",
        "http://example.com": "com,example)/",
        "example.com:8080/x y": "com,example:8080)/x%20y",
        "http://10.0.0.1/": "10.0.0.1)/",
        "http://[::1]:81/": "[::1]:81)/",
        "": ")/",
        None: "-",
    }
    df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(rows(df, "url", to_surt_key(F.col("url")))) == expected_keys


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Archive 600 pages across multiple WARC files and index blocks. Every third page has the same URL."""
    fetched_at = datetime(2024, 11, 3, 8, 30, tzinfo=UTC)
    urls = [
        f"http://{HOSTS[i // 3 % 6]}/{i}" if i % 3 else "http://hot.net/"
        for i in range(600)
    ]
    pages = [
        (page_id, url, f"<p>{page_id}</p>", fetched_at)
        for page_id, url in enumerate(urls)
    ]
    archive_dir = tmp_path_factory.mktemp("archive")
    df = spark.createDataFrame(pages, ["page_id", "url", "html", "at"])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warc.write_archive(
            df, str(archive_dir), fetched_at="at", file_bytes=10_000, lines_per_block=7
        )
    return archive_dir, urls


def fetch_captures(spark, archive_dir, lookup_fn, column, *values):
    entries_df = lookup_fn(
        spark.createDataFrame([(value,) for value in values], f"{column} string"),
        str(archive_dir),
    )
    return rows(
        warc.read_captures(entries_df, str(archive_dir)), "page_id", "date", "payload"
    )


def test_url_and_domain_lookups_find_all_captures_across_blocks_and_partitions(
    spark, archive
):
    archive_dir, urls = archive

    def get_expected_rows(*hosts):
        page_ids = (
            page_id for page_id, url in enumerate(urls) if url.split("/")[2] in hosts
        )
        return [
            (page_id, "2024-11-03T08:30:00Z", f"<p>{page_id}</p>".encode())
            for page_id in page_ids
        ]

    assert len(list((archive_dir / "index/blocks").glob("*.idx"))) == 8
    assert fetch_captures(
        spark, archive_dir, warc.find_urls, "url", "https://www.hot.net", "absent.net"
    ) == get_expected_rows("hot.net")
    assert fetch_captures(
        spark,
        archive_dir,
        warc.find_domains,
        "domain",
        "example.com",
        "blog.example.com",
    ) == get_expected_rows(*HOSTS[:3])


def test_output_files_are_standard_gzipped_warc(archive):
    contents = [
        gzip.decompress(path.read_bytes()) for path in (archive[0] / "warc").iterdir()
    ]
    assert len(contents) > 8 and all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    assert sum(content.count(b"WARC-Type: response\r\n") for content in contents) == 600


def test_lookup_reads_only_index_block_containing_key(spark, tmp_path):
    pages_df = spark.range(100, 200).selectExpr(
        "id AS page_id", "'http://a.org/' || id AS url", "'text' AS html"
    )
    warc.write_archive(pages_df, str(tmp_path), lines_per_block=10)
    (cdx_path,) = (tmp_path / "index/blocks").glob("*.cdx.gz")
    # Corrupt the first block so that any lookup that reads it fails.
    cdx_path.write_bytes(bytes(40) + cdx_path.read_bytes()[40:])
    assert [
        row[0]
        for row in fetch_captures(
            spark, tmp_path, warc.find_urls, "url", "http://a.org/110"
        )
    ] == [110]
    with pytest.raises(PythonException, match="damaged"):
        fetch_captures(spark, tmp_path, warc.find_urls, "url", "http://a.org/109")


def test_revisit_references_response_and_corrupt_payload_is_detected():
    capture = {"url": "http://a.org/", "date": "2024-01-01T00:00:00Z", "key": "org,a)/"}
    original, duplicate = ({"page_id": page_id, **capture} for page_id in (0, 1))
    response = build_capture_record(original, None, b"same")
    revisit = build_capture_record(duplicate, original, b"same")
    record_id = gzip.decompress(response).split(b"WARC-Record-ID: ")[1].split()[0]
    assert b"WARC-Refers-To: " + record_id in gzip.decompress(
        revisit
    ) and b"same" not in gzip.decompress(revisit)
    assert parse_capture(revisit)["refers_to"] == 0
    with pytest.raises(CorruptRecordError):
        parse_capture(gzip_member(gzip.decompress(response).replace(b"same", b"sane")))


def test_resolves_revisit_payloads_across_urls(spark, tmp_path):
    # These URLs are synthetic.
    original_urls = [None, "", " http://b.example/x\r\ny ", "http://b.example/"]
    target_pages = [(i, "http://a.example/", str(i % 4) * 1000) for i in range(8)]
    target_pages += [
        (8, "http://a.example/", "small"),
        (None, "http://a.example/", "0" * 1000),
    ]
    original_pages = [
        (10 + i, url, str(i) * 1000) for i, url in enumerate(original_urls)
    ] * 2
    pages_df = spark.createDataFrame(
        target_pages + original_pages, "page_id bigint, url string, html string"
    )
    warc.write_archive(pages_df, archive_dir := str(tmp_path))

    captures_df = warc.read_captures(
        warc.find_urls(pages_df.filter("page_id = 0"), archive_dir), archive_dir
    )
    resolved_df = warc.resolve_revisits(captures_df, archive_dir)
    assert resolved_df.columns == captures_df.columns
    actual = rows(resolved_df, "page_id", "payload", "refers_to_url")
    assert len(actual) == len(target_pages)
    assert {page_id: payload.decode() for page_id, payload, _ in actual} == {
        page[0]: page[2] for page in target_pages
    }
    refers_to_urls = [url for page_id, _, url in actual if page_id in range(4)]
    assert refers_to_urls == [
        None,
        "",
        "%20http://b.example/x%0D%0Ay%20",
        "http://b.example/",
    ]


def test_retried_and_failed_task_attempts_do_not_corrupt_output(spark, tmp_path):
    task_folder = TaskFolder(spark, str(tmp_path))
    for content in (b"one", b"one", b"another"):
        with task_folder.create("part", ".bin") as writer:
            writer.append(content)
    with pytest.raises(OSError), task_folder.create("part", ".bin") as writer:
        writer.append(b"half")
        raise OSError("the executor is lost")
    assert sorted(path.read_bytes() for path in tmp_path.iterdir()) == [
        b"another",
        b"one",
    ]
