"""Tests for WARC archives and the capture index."""

import gzip
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crossledger.llm.capture_index import build_capture_index, merge_runs, url_key
from crossledger.llm.warc import (
    format_record,
    parse_record,
    read_archives,
    write_archives,
)
from tests.support import to_sorted_rows, make_df

CRAWL_TIME = datetime(2025, 3, 1, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string, captured_at timestamp"


def test_pages_round_trip_and_records_are_readable_by_offset(spark, tmp_path):
    archive_dir = tmp_path / "with space %41"
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    pages = [
        (1, "http://a/ b\r\n", edge_case_html),
        (5, "http://b/", edge_case_html),
        (2, None, None),
        (3, "http://c/", "x" * 10**6),
    ]
    manifest_df = write_archives(
        make_df(spark, PAGES_SCHEMA, pages), str(archive_dir), CRAWL_TIME
    )
    records_df = read_archives(spark, str(archive_dir))
    assert sum(count for _, count in manifest_df.collect()) == 4
    assert to_sorted_rows(
        records_df,
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload",
    ) == [
        (1, "http://a/%20b%0D%0A", "revisit", 5, 17, None),
        (2, None, "response", None, 0, b""),
        (3, "http://c/", "response", None, 10**6, b"x" * 10**6),
        (5, "http://b/", "response", None, 17, edge_case_html.encode()),
    ]
    for page_id, archive, offset, length in to_sorted_rows(
        records_df, "page_id", "archive", "offset", "length"
    ):
        gzip_member = (archive_dir / archive).read_bytes()[offset : offset + length]
        assert parse_record(gzip.decompress(gzip_member))["page_id"] == page_id
    with pytest.raises(FileExistsError):
        write_archives(
            make_df(spark, PAGES_SCHEMA, pages), str(archive_dir), CRAWL_TIME
        )


def test_revisit_references_original_record():
    response, revisit = (
        format_record(page_id, "http://a/", 0, b"same", 2) for page_id in (2, 1)
    )
    assert (
        f"WARC-Refers-To: {parse_record(response)['record_id']}\r\n".encode() in revisit
    )
    assert b"same" not in revisit


def test_truncated_archive_raises(spark, tmp_path):
    Path(tmp_path, "cut.warc.gz").write_bytes(
        gzip.compress(format_record(1, "http://a/", 0, b"page", None))[:-9]
    )
    with pytest.raises(Exception, match="ends inside the record"):
        read_archives(spark, str(tmp_path)).collect()


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs([iter(run) for run in runs])) == sorted(
        value for run in runs for value in run
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://user@WWW.Example.com:443/A/?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://blog.example.com:8080", "com,example,blog:8080)/"),
        ("example.com/a b", "com,example)/a%20b"),
        (None, "-"),
    ],
)
def test_url_key_canonicalizes_url(url, key):
    assert url_key(url) == key


@given(st.text(":/?#@.[]a1 \n"))
@settings(deadline=None)
def test_url_key_is_non_empty_and_has_no_whitespace(url):
    assert url_key(url).split() == [url_key(url)]


@pytest.mark.parametrize(("run_length", "fan_in"), [(1500, 8), (250, 3)])
def test_capture_index_is_globally_sorted_with_skewed_url(
    cramped_spark, output, run_length, fan_in
):
    def make_page(i: int) -> tuple:
        url = (
            "http://hot.example/" if i % 2 else f"https://www.é{i % 37}.example/{i % 5}"
        )
        return (
            i,
            url,
            f"edition {i % 3 and i % 400}",
            CRAWL_TIME - timedelta(days=i * 7919 % 500 * 50),
        )

    write_archives(
        make_df(cramped_spark, PAGES_SCHEMA, map(make_page, range(6000))).repartition(
            2
        ),
        output,
        CRAWL_TIME,
    )
    index_pdf = build_capture_index(
        read_archives(cramped_spark, output).coalesce(2), run_length, fan_in
    ).toPandas()
    index_pdf = index_pdf.sort_values(["url_key", "captured_at", "archive", "offset"])
    assert index_pdf.position.tolist() == list(range(1, 6001))
    assert (
        index_pdf.capture_number.tolist()
        == (index_pdf.groupby("url_key").cumcount() + 1).tolist()
    )
    assert Counter(index_pdf.record_type) == {"response": 400, "revisit": 5600}


def test_capture_index_preserves_duplicates_across_blocks(spark, output):
    write_archives(
        make_df(spark, PAGES_SCHEMA, [(i, f"http://a/{i}", "page") for i in range(3)]),
        output,
        CRAWL_TIME,
    )
    records_df = read_archives(spark, output).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(700)))
    )
    index_df = build_capture_index(records_df.coalesce(1), run_length=500, fan_in=3)
    expected = [(i + 1, i // 700, i % 700 + 1) for i in range(2100)]
    assert to_sorted_rows(index_df, "position", "page_id", "capture_number") == expected
