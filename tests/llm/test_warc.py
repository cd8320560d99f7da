"""Test WARC archives against a standard-library reader and their index against a reference sort."""

import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewear.llm import queries, warc
from platewear.llm.capture_index import ORDER, build_capture_histories, merge_runs
from tests.building import table
from tests.comparing import records
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING, seen TIMESTAMP"

# Synthetic pages, one of which has a forged WARC record in its payload.
SHARED, SMALL = "é" * 50, "x" * 99
FORGED_WARC_RECORD = (
    "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n\x00"
)
EDGE_CASE_PAGES = [
    (5, "http://a.example/5", SHARED, None),
    (-2, "http://b.example/", SHARED, None),
    (None, "http://c.example/", SHARED, None),
    (7, "http://d.example/", SHARED, None),
    (7, "http://d.example/", SHARED, None),
    (8, None, SMALL, None),
    (9, "", SMALL, None),
    (10, "http://e.example/a b\r\nWARC-Type: revisit", None, None),
    (11, "http://[broken", FORGED_WARC_RECORD, None),
    (0, "https://ü.example:8080/", "🛢" * 500_000, None),
]


def read_warc_reference(folder) -> list[tuple]:
    warc_records = []
    for path in folder.glob("*.warc.gz"):
        with gzip.open(path) as archive:
            while archive.readline() == b"WARC/1.1\r\n":
                headers = BytesHeaderParser().parsebytes(
                    b"".join(iter(archive.readline, b"\r\n"))
                )
                block = archive.read(int(headers["Content-Length"]))
                assert archive.read(4) == b"\r\n\r\n"
                warc_records.append((headers, block.partition(b"\r\n\r\n")[2]))
    return warc_records


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-5, 5)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(chain(*runs))


def test_url_key_canonicalizes_urls():
    assert (
        warc.url_key("https://www.Example.com:443/a/?y=2&x=1#top")
        == "com,example)/a?x=1&y=2"
    )
    assert warc.url_key("http://me@m.example.com:81") == "com,example,m:81)/"
    assert [warc.url_key(invalid_url) for invalid_url in ("No URL", "http://x:y")] == [
        "no url",
        "http://x:y",
    ]


def test_to_arrow_uri_converts_hadoop_paths():
    assert warc.to_arrow_uri("s3a://bucket/crawl") == "s3://bucket/crawl"
    assert warc.to_arrow_uri("hdfs://names:8020/a b") == "hdfs://names:8020/a%20b"


def test_output_path_with_scheme_supports_special_characters(spark, tmp_path):
    pages_df = table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES[:1])
    manifest_df = warc.ArchiveWriter().write(pages_df, f"file:{tmp_path}/ü 100% #1?")
    assert (
        len(read_warc_reference(tmp_path / "ü 100% #1?"))
        == build_capture_histories(manifest_df).count()
        == 1
    )


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES), "digest", "page", "original"
    )
    index = build_capture_histories(
        warc.ArchiveWriter().write(pages_df, str(tmp_path))
    ).collect()

    def build_expected_entry(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == SHARED and page_id != -2
        type_and_ref = ("revisit", -2) if is_revisit else ("response", None)
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref

    assert Counter(
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in index
    ) == Counter(
        build_expected_entry(page_id, html) for page_id, _, html, _ in EDGE_CASE_PAGES
    )
    (forged_entry,) = (row for row in index if row.page_id == 11)
    assert (
        warc.read_payload(forged_entry.archive, forged_entry.offset)
        == FORGED_WARC_RECORD.encode()
    )

    warc_records = read_warc_reference(tmp_path)
    payloads = {headers["WARC-Record-ID"]: payload for headers, payload in warc_records}
    resolved_payloads = [
        payloads[headers["WARC-Refers-To"] or headers["WARC-Record-ID"]]
        for headers, _ in warc_records
    ]
    assert sorted(resolved_payloads) == sorted(
        (html or "").encode() for _, _, html, _ in EDGE_CASE_PAGES
    )
    assert sum(payload == SHARED.encode() for _, payload in warc_records) == 1


def test_hot_url_history_continues_across_range_partitions(
    spark, tmp_path, many_slices
):
    pages = [
        (
            n,
            "https://www.hot.example/" if n % 3 else f"http://{n % 7}.example/{n % 4}",
            f"version {n // 40} " * 20,
            datetime(2020, 3, 8, n // 60 + 5, n % 60, tzinfo=UTC),
        )
        for n in range(300)
    ]
    writer = warc.ArchiveWriter(archive_bytes=9000, time_column="seen")
    manifest_df = writer.write(
        table(spark, PAGES_SCHEMA, pages).repartition(3), str(tmp_path)
    )
    index = sorted(build_capture_histories(manifest_df, task_captures=20).collect())
    assert manifest_df.count() > 9
    assert [row.position for row in index] == list(range(300))
    assert index == sorted(index, key=lambda row: [row[name] for name in ORDER])
    capture_counts, last_digests = Counter(), {}
    for row in index:
        capture_counts[row.url_key] += 1
        assert row.timestamp == f"{pages[row.page_id][3]:%Y%m%d%H%M%S}"
        assert row.capture_no == capture_counts[row.url_key]
        assert row.changed == (last_digests.get(row.url_key) != row.payload_digest)
        last_digests[row.url_key] = row.payload_digest
    assert capture_counts["example,hot)/"] == 200


def test_truncated_archive_raises(spark, tmp_path):
    manifest_df = warc.ArchiveWriter().write(
        table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES[:1]), f"{tmp_path}/a b"
    )
    (path,) = (tmp_path / "a b").iterdir()
    path.write_bytes(path.read_bytes()[:-3])
    with pytest.raises(ValueError, match="cut short"):
        list(warc.read_captures(manifest_df.first().archive))


def test_empty_input_writes_no_files(spark, tmp_path):
    manifest_df = warc.ArchiveWriter().write(
        table(spark, PAGES_SCHEMA, []), str(tmp_path)
    )
    assert (
        build_capture_histories(manifest_df).collect(),
        list(tmp_path.iterdir()),
    ) == ([], [])


def test_archived_pages_query_round_trips_every_page(spark, data_dir):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    actual_df = queries.archived_pages(spark, data_dir).select(
        "page_id", "payload_digest"
    )
    assert records(actual_df) == records(
        pages_df.selectExpr("page_id", "sha2(html, 256)")
    )
