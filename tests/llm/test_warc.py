import gzip
import hashlib
import io
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.warc import ArchiveLayout, read_archives, write_archives
from riskloom.llm.warc_format import (
    format_record,
    format_response,
    parse_records,
    response_payload,
)
from riskloom.session import create_small_dataframe
from tests.llm.corpus import bag, generate_text

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_pages_df(spark, rows):
    conflicting_cols = dict.fromkeys(
        ["payload", "digest", "original", "copies", "path"], F.lit(1)
    )
    return (
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
        .withColumns(conflicting_cols)
        .repartition(2)
    )


@given(
    st.binary() | st.lists(st.sampled_from([b"\r\n", b"0", b"5;"])).map(b"".join),
    st.integers(1, 20),
)
def test_payload_round_trips_through_warc_and_chunked_encoding(payload, chunk_bytes):
    record = format_record(
        {"WARC-Type": "response"}, format_response(payload, chunk_bytes)
    )
    assert [
        response_payload(block) for _, block in parse_records(io.BytesIO(record * 2))
    ] == [payload] * 2


def test_parses_chunk_extensions_trailers_and_unchunked_bodies():
    assert (
        response_payload(
            CHUNKED_RESPONSE_HEADER
            + b"A;note=1\r\n0123456789\r\n01\r\n!\r\n0\r\nTrailer: x\r\n\r\n"
        )
        == b"0123456789!"
    )
    assert response_payload(b"HTTP/1.0 200 OK\r\n\r\n1\r\nx") == b"1\r\nx"


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"x\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(ValueError, match="chunked"):
        response_payload(CHUNKED_RESPONSE_HEADER + body)


def test_reassembles_pages_from_segments_across_files(spark, tmp_path):
    large = generate_text(400, 1)
    at_threshold = "é" * 500
    small = "é" * 499 + "x"
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate([large, at_threshold, small] * 3)
    ]
    rows += [(20, None, None), (21, "", "")]
    rows += [
        (22, "http://example.org/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n0\r\n")
    ]
    rows += [
        (23, "http://example.org/long", generate_text(150_000, 2)),
        (None, None, large),
        rows[0],
        rows[6],
    ]
    layout = ArchiveLayout(chunk_bytes=100, segment_bytes=700, file_bytes=100_000)
    archives_df = write_archives(make_pages_df(spark, rows), str(tmp_path), layout)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = {large: 6, at_threshold: 7}.get(html, page_id)
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                type_and_ref[0],
                payload,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                type_and_ref[1],
                None,
            )
        )
    assert bag(read_archives(archives_df).drop("url")) == bag(expected)

    file_count_by_origin = Counter()
    for (path,) in archives_df.select("path").collect():
        records = [
            headers
            for headers, _ in parse_records(
                io.BytesIO(gzip.decompress(Path(path).read_bytes()))
            )
        ]
        file_count_by_origin.update(
            {headers.get("warc-segment-origin-id") for headers in records} - {None}
        )
        assert all(
            int(headers["content-length"]) < 100
            for headers in records
            if headers["warc-type"] == "revisit"
        )
    assert max(file_count_by_origin.values()) > 2


def test_reports_corruption_per_record(spark, tmp_path):
    # These archives are synthetic, and most of their records are intentionally corrupted.
    block = format_response(b"0123456789" * 9, 25)

    def make_record(page_id, record_type="response", content=block, **headers):
        warc_headers = {
            f"WARC-{name.replace('_', '-')}": value for name, value in headers.items()
        }
        return format_record(
            {
                "WARC-Type": record_type,
                "WARC-Record-ID": page_id,
                "Page-ID": page_id,
                **warc_headers,
            },
            content,
        )

    def make_segments(page_id, total_length=len(block)):
        headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": page_id}
        return [
            make_record(page_id, content=block[:80], Segment_Number=1),
            format_record({**headers, "WARC-Segment-Number": 2}, block[80:150]),
            format_record(
                {
                    **headers,
                    "WARC-Segment-Number": 3,
                    "WARC-Segment-Total-Length": total_length,
                },
                block[150:],
            ),
        ]

    records = [
        *reversed(make_segments(1)),
        make_segments(1)[1],
        *make_segments(2)[::2],
        *make_segments(3)[:2],
        *make_segments(4, total_length=5),
    ]
    records += [
        make_record(5, Payload_Digest="sha1:WRONG"),
        make_record(6, "revisit", Refers_To=2),
        make_record(7, content=block[:-9]),
    ]
    records += [
        make_record(8, "revisit", Refers_To=1),
        make_record(9, "metadata"),
        *make_segments(10)[1:],
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_record(11)) + gzip.compress(make_record(12))[:40]
    )
    paths_df = create_small_dataframe(
        spark, [(str(path),) for path in tmp_path.iterdir()], "path string"
    )

    actual_df = read_archives(paths_df).select(
        "page_id", "payload_bytes", F.regexp_replace("problem", " of .*", "")
    )
    assert bag(actual_df) == bag(
        [
            *[(page_id, 90, None) for page_id in (1, 8, 11)],
            *[(page_id, None, "a segment is missing") for page_id in (2, 3, None)],
            (4, None, "the segments do not add up to the total length"),
            (5, None, "the payload does not match its digest"),
            (6, None, "the revisited response is missing"),
            (7, None, "the chunked framing is broken"),
            (None, None, "the rest"),
        ]
    )
