"""Write web pages to WARC archives and read archives back into pages.

Large records are split into segments: the first keeps the record type, and the rest are continuation
records that reference it as their origin. Segments can span files, so the reader shuffles segmented
records (and only those) by origin ID, sorts them, validates the declared total length and reassembles
them. HTTP chunked encoding is decoded after reassembly because a segment boundary can fall inside a chunk.
"""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import repartition_and_sort, materialize
from riskloom.llm.tasks import create_file, locate, map_rows
from riskloom.llm.warc_format import (
    format_record,
    format_response,
    parse_records,
    response_payload,
)
from riskloom.operators.skew import hot_keys_from_counts, salted_join

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_URL_PUNCTUATION = "%!#$&'()*+,/:;=?@[]"
_PAGE_TYPES = ("response", "revisit")


@dataclass(frozen=True)
class ArchiveLayout:
    """Sizes in bytes for HTTP chunks, segment blocks, compressed files and the smallest payload to deduplicate."""

    chunk_bytes: int = 4096
    segment_bytes: int = 16_384
    file_bytes: int = 10**9
    revisit_bytes: int = 1000


class _Record(NamedTuple):
    """A parsed WARC record. Before decoding, `payload` is the raw block and `payload_digest` is the declared digest."""

    record_id: str
    segment: int | None = None
    total_length: int | None = None
    record_type: str | None = None
    page_id: int | None = None
    url: str | None = None
    original_id: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    problem: str | None = None
    payload: bytes | None = None


_RECORD_SCHEMA = (
    "record_id string, segment long, total_length long, record_type string, page_id long, url string,"
    " original_id string, payload_digest string, payload_bytes long, problem string, payload binary"
)


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _build_page_records(
    page: tuple, layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    page_id, url, payload, is_revisit, original = page
    digest = _format_digest(hashlib.sha1(payload).digest())
    record_id = _record_id(page_id, url, digest)
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, _URL_PUNCTUATION),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Payload-Digest": digest,
    }
    headers |= {"Page-ID": page_id, "Content-Type": "application/http;msgtype=response"}
    if is_revisit:
        original_id = _record_id(original["page_id"], original["url"], digest)
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": original_id,
        }
    block = format_response(None if is_revisit else payload, layout.chunk_bytes)

    offsets = range(0, len(block), layout.segment_bytes)
    for segment, offset in enumerate(offsets, 1):
        if segment > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(record_id, segment),
                **common_headers,
            }
            headers["WARC-Segment-Origin-ID"] = record_id
            headers["WARC-Segment-Total-Length"] = (
                len(block) if segment == len(offsets) else None
            )
        headers["WARC-Segment-Number"] = segment if len(offsets) > 1 else None
        yield format_record(headers, block[offset : offset + layout.segment_bytes])


def _write_files(
    pages: Iterator[tuple], folder: str, layout: ArchiveLayout, date: str
) -> Iterator[tuple]:
    records = chain.from_iterable(
        _build_page_records(page, layout, date) for page in pages
    )
    for first_record in records:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        bytes_written = 0
        with create_file(path) as file:
            for record in chain([first_record], records):
                # Write one gzip member per record so that other tools can seek to any record.
                bytes_written += file.write(
                    zlib.compress(record, level=1, wbits=16 + zlib.MAX_WBITS)
                )
                record_count += 1
                if bytes_written >= layout.file_bytes:
                    break
        yield path, record_count, bytes_written


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive `page_id`, `url` and `html` rows in `folder`. Return a file manifest: `path`, `records`, `bytes`.

    Payloads of at least `layout.revisit_bytes` are deduplicated: the page with the largest ID is stored in
    full, and the others become revisit records that refer to it. Null HTML becomes an empty payload, null IDs
    sort first, and a missing URL becomes `about:blank`. Duplicate rows are each written with the same record ID.

    Each task attempt writes its own files, and the manifest lists only those from successful attempts.
    Read the files in the manifest instead of scanning the folder.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    is_large = F.length("payload") >= layout.revisit_bytes
    # Small payloads are not deduplicated, so use the page ID as their join key to avoid skew from duplicates.
    join_key = F.when(is_large, F.sha1("payload")).otherwise(
        F.col("page_id").cast("string")
    )
    df = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    ).withColumn("digest", join_key)
    duplicates = (
        df.filter(is_large)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    duplicates = materialize(duplicates, "repeated-payloads")
    joined = salted_join(
        df,
        duplicates,
        ["digest"],
        "left",
        hot_keys_from_counts(duplicates, ["digest"], "copies"),
    )
    is_revisit = F.isnotnull("original") & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    manifest = map_rows(
        joined.select(
            "page_id", "url", "payload", is_revisit.alias("is_revisit"), "original"
        ),
        partial(_write_files, folder=folder, layout=layout, date=date),
        "path string, records long, bytes long",
    )
    return materialize(manifest, "archive-list")


def _mark_failed(record: _Record, reason: str) -> _Record:
    return record._replace(problem=reason, payload=None, payload_digest=None)


def _decode_record(record: _Record) -> _Record:
    if record.record_type == "revisit":
        return record._replace(payload=None, payload_digest=None)
    try:
        payload = response_payload(record.payload)
    except ValueError as error:
        return _mark_failed(record, str(error))
    sha1 = hashlib.sha1(payload).digest()
    expected = (record.payload_digest or "").lower()
    if expected.startswith("sha1:") and expected not in (
        _format_digest(sha1).lower(),
        f"sha1:{sha1.hex()}",
    ):
        return _mark_failed(record, "the payload does not match its digest")
    return record._replace(
        payload=payload, payload_bytes=len(payload), payload_digest=sha1.hex()
    )


def _record_from_headers(headers: dict[str, str], block: bytes) -> _Record:
    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return _Record(
        record_id=headers.get("warc-segment-origin-id")
        or headers.get("warc-record-id", ""),
        segment=get_int_header("warc-segment-number"),
        total_length=get_int_header("warc-segment-total-length"),
        record_type=headers.get("warc-type"),
        page_id=get_int_header("page-id"),
        url=headers.get("warc-target-uri"),
        original_id=headers.get("warc-refers-to"),
        payload_digest=headers.get("warc-payload-digest"),
        payload=block,
    )


def _read_files(paths: Iterator[tuple]) -> Iterator[_Record]:
    for (path,) in paths:
        filesystem, fs_path = locate(path)
        with filesystem.open_input_stream(fs_path, compression=None) as file:
            stream = (
                gzip.GzipFile(fileobj=file)
                if path.endswith(".gz")
                else io.BufferedReader(file)
            )
            try:
                for headers, block in parse_records(stream):
                    if (
                        headers.get("warc-type") in _PAGE_TYPES
                        or "warc-segment-number" in headers
                    ):
                        record = _record_from_headers(headers, block)
                        yield (
                            _decode_record(record) if record.segment is None else record
                        )
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                yield _Record(
                    path, problem=f"the rest of {path} is unreadable: {error}"
                )


def _reassemble_segments(rows: Iterator[tuple]) -> Iterator[_Record]:
    for _, group in groupby(map(_Record._make, rows), attrgetter("record_id")):
        segments, copy_count = {}, 0
        for record in group:
            segments.setdefault(record.segment, record)
            copy_count += record.segment == 1
        first = segments[min(segments)]
        last = segments[max(segments)]
        assembled = first._replace(
            payload=b"".join(segment.payload for segment in segments.values())
        )
        if copy_count and first.record_type not in _PAGE_TYPES:
            continue
        if (
            list(segments) != list(range(1, len(segments) + 1))
            or last.total_length is None
        ):
            assembled = _mark_failed(assembled, "a segment is missing")
        elif last.total_length != len(assembled.payload):
            assembled = _mark_failed(
                assembled, "the segments do not add up to the total length"
            )
        else:
            assembled = _decode_record(assembled)
        yield from [assembled] * max(copy_count, 1)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read response and revisit records from the plain or gzipped WARC files in the `path` column.

    Returns `page_id`, `url`, `record_type`, `payload`, `payload_bytes`, `payload_digest` (hexadecimal
    SHA-1), `refers_to` and `problem`. Revisits resolve to the payload of the original response, with that
    response's page ID in `refers_to`.

    Corrupt data is always reported and does not fail the job. A record with a missing segment, a length or
    digest mismatch, malformed chunks or a missing original response has `problem` set and a null payload.
    A truncated file adds one extra row of the same form. Duplicate records are preserved.
    """
    paths = archives.select("path").repartition(max(1, archives.count()))
    records = materialize(map_rows(paths, _read_files, _RECORD_SCHEMA), "records")
    segments = repartition_and_sort(
        records.filter(F.isnotnull("segment")), "record_id", ["segment"]
    )
    decoded = records.filter(F.isnull("segment")).union(
        materialize(map_rows(segments, _reassemble_segments, _RECORD_SCHEMA), "joined")
    )

    payload_cols = ["payload", "payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type").eqNullSafe("revisit") & F.isnull("problem")
    revisits = decoded.filter(is_revisit).drop(*payload_cols)
    referenced_ids = materialize(
        revisits.select(F.col("original_id").alias("record_id")).distinct(), "revisited"
    )
    originals = (
        decoded.filter(F.isnotnull("payload_digest"))
        .join(referenced_ids, "record_id", "left_semi")
        .dropDuplicates(["record_id"])
        .select(
            F.col("record_id").alias("original_id"),
            F.col("page_id").alias("refers_to"),
            *payload_cols,
        )
    )
    resolved = salted_join(revisits, originals, ["original_id"], "left").withColumn(
        "problem",
        F.when(F.isnull("payload_digest"), "the revisited response is missing"),
    )
    pages = decoded.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)
    return pages.select(
        "page_id", "url", "record_type", *payload_cols, "refers_to", "problem"
    )
