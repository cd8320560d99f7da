"""Write web pages to WARC archives and read captures from them.

Executors stream files to and from any directory that ``pyarrow.fs`` supports (file, HDFS, S3,
GCS). Each task attempt writes uniquely named files, and only those in the returned manifest are
considered committed. Failed or retried tasks therefore neither drop nor duplicate records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    make_dt_interval,
    sha2,
    struct,
    substring,
    translate,
    unix_seconds,
)

from platewear.llm.tables import column, join_lookup
from platewear.llm.texts import clean_text_column
from platewear.llm.warc_records import (
    Record,
    compress_record,
    message,
    parse_message,
    read_records,
)
from platewear.sources import files
from platewear.workspace import materialize

# The profile that the WARC standard defines for a revisit with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST_SCHEMA = "archive STRING, records BIGINT, bytes BIGINT"

_DIGEST_PREFIX = "sha256:"
_UNKNOWN_URL = "about:blank"
_DEFAULT_PORTS = {"http": 80, "https": 443}
_HADOOP_S3_SCHEME = re.compile(r"\As3[an](?=:)")
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7F]")
_WRITE_BUFFER_BYTES = 1 << 20


class Capture(NamedTuple):
    """An archive index entry. The first five fields form a unique sort key."""

    url_key: str
    timestamp: str
    record_id: str
    archive: str
    offset: int
    length: int
    url: str
    record_type: str
    page_id: int | None
    refers_to: int | None
    payload_bytes: int
    payload_digest: str


CAPTURE_SCHEMA = """
    url_key STRING, timestamp STRING, record_id STRING, archive STRING, offset BIGINT,
    length BIGINT, url STRING, record_type STRING, page_id BIGINT, refers_to BIGINT,
    payload_bytes BIGINT, payload_digest STRING
"""


@dataclass(frozen=True)
class ArchiveWriter:
    """Writes one record per page, rolling over to a new file at about ``archive_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
    stored as a response and its duplicates as revisit records. Timestamps come from
    ``time_column`` (UTC), falling back to ``crawl_time`` when it is unset or null.
    """

    min_revisit_bytes: int = 100
    archive_bytes: int = 256 << 20
    compression_level: int = 1
    crawl_time: str = "2000-01-01T00:00:00Z"
    id_column: str = "page_id"
    url_column: str = "url"
    html_column: str = "html"
    time_column: str | None = None

    def write(self, pages: DataFrame, output_dir: str) -> DataFrame:
        """Write new archives to ``output_dir`` and return their manifest (``MANIFEST_SCHEMA``).

        Existing files are never overwritten. Null HTML becomes an empty payload, and payloads are
        never truncated. A null or empty URL becomes ``about:blank``; spaces and control characters
        in URLs are percent-encoded. When choosing the original among duplicates, null ids sort
        last and ties are broken by time and URL. Duplicate rows produce duplicate records. Empty
        input writes no files.
        """
        uri = to_arrow_uri(files.qualify_path(pages.sparkSession, output_dir))
        df = self._with_originals(pages)
        return materialize(
            df.mapInArrow(partial(self._write_partition, uri), MANIFEST_SCHEMA)
        )

    def _with_originals(self, pages: DataFrame) -> DataFrame:
        """Join pages to their originals by digest, using a lookup of duplicated payloads only."""
        page_id = column(self.id_column).cast("bigint")
        page = struct(
            page_id.isNull().alias("unnamed"),
            page_id.alias("page_id"),
            self._date(pages).alias("date"),
            clean_text_column(self.url_column).alias("url"),
        )
        payload = coalesce(column(self.html_column).cast("binary"), lit(b""))
        df = pages.select(page.alias("page"), payload.alias("payload"))
        df = df.withColumn("digest", sha2("payload", 256))
        originals = materialize(
            df.filter(F.length("payload") >= self.min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
            .filter("copies > 1")
            .drop("copies")
        )
        return join_lookup(df, originals, "digest", "page")

    def _date(self, pages: DataFrame) -> Column:
        if self.time_column is None:
            return lit(self.crawl_time)
        timestamp = column(self.time_column)
        if pages.select(timestamp).dtypes[0][1] == "timestamp":
            epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
            timestamp = epoch + make_dt_interval(secs=unix_seconds(timestamp))
        timestamp_str = substring(timestamp.cast("timestamp_ntz").cast("string"), 1, 19)
        iso_timestamp = concat(translate(timestamp_str, " ", "T"), lit("Z"))
        return coalesce(iso_timestamp, lit(self.crawl_time))

    def _write_partition(
        self, output_uri: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        records = (
            self._record(**row) for batch in batches for row in batch.to_pylist()
        )
        file_system, path = FileSystem.from_uri(output_uri)
        for first_record in records:
            name = f"{uuid.uuid4().hex}.warc.gz"
            count = 0
            size = 0
            file_system.create_dir(path)
            temp_path = f"{path}/{name}.open"
            with file_system.open_output_stream(
                temp_path, None, _WRITE_BUFFER_BYTES
            ) as archive:
                for record in chain([first_record], records):
                    count, size = count + 1, size + archive.write(record)
                    if size >= self.archive_bytes:
                        break
            file_system.move(temp_path, f"{path}/{name}")
            yield pa.record_batch(
                {
                    "archive": [f"{output_uri}/{name}"],
                    "records": [count],
                    "bytes": [size],
                }
            )

    def _record(
        self, digest: str, page: dict, payload: bytes, original: dict | None
    ) -> bytes:
        warc_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page, digest),
            "WARC-Date": page["date"],
            "WARC-Target-URI": _escape_target_uri(page["url"]),
            "WARC-Payload-Digest": _DIGEST_PREFIX + digest,
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        if original is not None and original != page:
            payload = b""
            warc_headers |= {
                "WARC-Type": "revisit",
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(original, digest),
                "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
                "WARC-Refers-To-Date": original["date"],
                "Refers-To-Page-ID": original["page_id"],
            }
        response = message("HTTP/1.1 200 OK", http_headers, payload)
        return compress_record(warc_headers, response, self.compression_level)


def to_arrow_uri(path: str) -> str:
    """Convert a fully qualified Spark path to a ``pyarrow.fs`` URI.

    Spark paths are not percent-encoded and use the Hadoop ``s3a``/``s3n`` schemes for S3.
    """
    return quote(_HADOOP_S3_SCHEME.sub("s3", path), safe="/:@")


def read_captures(archive: str) -> Iterator[Capture]:
    """Yield an archive's responses and revisits, raising on a payload digest mismatch."""
    file_system, path = FileSystem.from_uri(archive)
    with file_system.open_input_file(path) as stream:
        for record in read_records(stream):
            if record.fields["warc-type"] in ("response", "revisit"):
                yield _parse_capture(archive, record)


def read_payload(archive: str, offset: int) -> bytes:
    """Read the payload of the response record at a byte ``offset`` taken from the index."""
    file_system, path = FileSystem.from_uri(archive)
    with file_system.open_input_file(path) as stream:
        stream.seek(offset)
        return parse_message(next(read_records(stream)).block)[1]


def url_key(url: str) -> str:
    """Canonicalize a URL to a sortable SURT key.

    ``https://www.Example.com:443/a/?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``. Invalid URLs
    and URLs without a host are only lowercased.
    """
    try:
        parts = urlsplit(url.lower())
        host, port = parts.hostname, parts.port
    except ValueError:
        return url.lower()
    if not host:
        return url.lower()
    key = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    if port not in (None, _DEFAULT_PORTS.get(parts.scheme)):
        key += f":{port}"
    query = "&".join(sorted(filter(None, parts.query.split("&"))))
    return f"{key}){parts.path.rstrip('/') or '/'}{'?' if query else ''}{query}"


def _parse_capture(archive: str, record: Record) -> Capture:
    warc_headers, (http_headers, payload) = record.fields, parse_message(record.block)
    header_digest = warc_headers.get("warc-payload-digest", "")
    if warc_headers["warc-type"] == "revisit":
        size = int(http_headers.get("content-length", 0))
        digest = header_digest.removeprefix(_DIGEST_PREFIX)
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if (
            header_digest.startswith(_DIGEST_PREFIX)
            and header_digest != _DIGEST_PREFIX + digest
        ):
            raise ValueError(
                f"The payload at byte {record.offset} of {archive} fails its digest"
            )
    page_id = warc_headers.get("page-id")
    refers_to = warc_headers.get("refers-to-page-id")
    return Capture(
        url_key=url_key(warc_headers["warc-target-uri"]),
        timestamp=re.sub(r"\D", "", warc_headers["warc-date"])[:14],
        record_id=warc_headers["warc-record-id"],
        archive=archive,
        offset=record.offset,
        length=record.length,
        url=warc_headers["warc-target-uri"],
        record_type=warc_headers["warc-type"],
        page_id=page_id and int(page_id),
        refers_to=refers_to and int(refers_to),
        payload_bytes=size,
        payload_digest=digest,
    )


def _escape_target_uri(url: str) -> str:
    return (
        _UNSAFE_FIELD_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)
        or _UNKNOWN_URL
    )


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {page['date']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
