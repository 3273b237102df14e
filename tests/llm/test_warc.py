"""Tests for WARC round trips, standard-compliant parsing and corruption reporting.

All records, including the corrupt ones, are synthetic test data.
"""

import gzip
import hashlib

import pytest

from skyferry.llm.warc import read_warc, write_warc
from skyferry.llm.warc_format import WarcFormatError, decode_chunks
from skyferry.settings import BROADCAST_BYTES
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, sort_rows

PAGE_SCHEMA = "page_id long, url string, html string"
HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http; msgtype=response"
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    b"5;note=x\r\nHello\r\nA\r\n, archive!\r\n0\r\nEnd: y\r\n\r\n"
)


def build_warc_record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def segments(origin_id: str, total: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    continuation_headers = (
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: {origin_id}",
    )
    return [
        build_warc_record(
            CHUNKED_RESPONSE[:30],
            "WARC-Type: response",
            f"WARC-Record-ID: {origin_id}",
            "WARC-Segment-Number: 1",
            HTTP_CONTENT_TYPE_HEADER,
        ),
        build_warc_record(
            CHUNKED_RESPONSE[30:62], *continuation_headers, "WARC-Segment-Number: 2"
        ),
        build_warc_record(
            CHUNKED_RESPONSE[62:],
            *continuation_headers,
            "WARC-Segment-Number: 3",
            f"WARC-Segment-Total-Length: {total}",
        ),
    ]


@pytest.mark.parametrize("broadcast", [0, 2**20])
def test_round_trips_pages_segmented_across_files(
    spark, configure, tmp_path, broadcast
):
    configure(BROADCAST_BYTES, broadcast)
    large_html = "é" * 500
    warc_like_html = "0\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    responses = [*enumerate([*EDGE_CASE_TEXTS, warc_like_html, "y" * 999, "y" * 999])]
    responses += [(30, large_html), (30, large_html), (None, large_html), (20, "z")]
    revisits = [(20, large_html), (21, large_html), (21, large_html)]
    pages = [
        (page_id, "http://a.example/x y\r\n" if html else None, html)
        for page_id, html in responses + revisits
    ]
    output_dir = tmp_path / "web archives 100%"
    write_warc(
        create_df(spark, pages, PAGE_SCHEMA),
        str(output_dir),
        segment_bytes=700,
        chunk_bytes=333,
        file_bytes=4000,
    )
    records = read_warc(spark, str(output_dir)).collect()

    def build_expected_row(page_id, html, record_type):
        payload = (html or "").encode()
        payload_and_reference = (
            (payload, None) if record_type == "response" else (None, 30)
        )
        return (
            page_id,
            record_type,
            *payload_and_reference,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            None,
        )

    columns = "page_id record_type payload refers_to_page_id payload_bytes payload_digest fault".split()
    assert sort_rows([row[name] for name in columns] for row in records) == sort_rows(
        [
            *(build_expected_row(*page, "response") for page in responses),
            *(build_expected_row(*page, "revisit") for page in revisits),
        ]
    )
    assert {row.refers_to for row in records} == {None} | {
        row.record_id for row in records if row.page_id == 30
    }
    assert {row.url for row in records} == {
        "about:blank",
        "http://a.example/x%20y%0D%0A",
    }
    assert max(row.segments for row in records) > 100
    files = list(output_dir.iterdir())
    assert len(files) > 5
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: ")
        for file in files
    )


def test_reassembles_handwritten_segments_and_reports_corruption(spark, tmp_path):
    valid = segments("<good>")
    conflicting = segments("<conflict>")
    response_headers = ("WARC-Type: response", HTTP_CONTENT_TYPE_HEADER)
    raw_records = [
        *[
            valid[2],
            valid[1],
            valid[1],
            *segments("<gap>")[::2],
            *segments("<headless>")[1:],
            *segments("<endless>")[:2],
        ],
        *[
            *segments("<short>", total=5),
            *conflicting,
            conflicting[1].replace(b"note", b"NOTE"),
        ],
        build_warc_record(
            CHUNKED_RESPONSE.replace(b"A\r\n", b"B\r\n"),
            *response_headers,
            "WARC-Record-ID: <chunk>",
        ),
        build_warc_record(
            CHUNKED_RESPONSE,
            *response_headers,
            "WARC-Record-ID: <digest>",
            "WARC-Payload-Digest: sha1:" + "A" * 32,
        ),
        build_warc_record(
            b"HTTP/1.1 200 OK\r\n\r\nplain",
            *response_headers,
            "WARC-Record-ID: <plain>",
        ),
        build_warc_record(
            b"software: none", "WARC-Type: warcinfo", "WARC-Record-ID: <info>"
        ),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(raw_records) + build_warc_record(b"cut off")[:-8]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(valid[0]) + b"no gzip")
    (tmp_path / "c.warc").write_bytes(b"no archive")
    (tmp_path / "notes.txt").write_bytes(b"passed over")
    records_df = read_warc(spark, str(tmp_path)).select("record_id", "payload", "fault")
    assert sort_rows(records_df.collect()) == sort_rows(
        [
            ("<good>", b"Hello, archive!", None),
            ("<plain>", b"plain", None),
            ("<info>", b"software: none", None),
            *(
                (origin_id, None, "missing_segment")
                for origin_id in ("<gap>", "<headless>", "<endless>")
            ),
            ("<short>", None, "wrong_total_length"),
            ("<conflict>", None, "conflicting_segments"),
            ("<chunk>", None, "bad_chunk"),
            ("<digest>", None, "wrong_digest"),
            *(
                (None, None, fault)
                for fault in ("truncated_file", "bad_compression", "bad_record")
            ),
        ]
    )


def test_each_archive_is_parsed_once(spark, tmp_path):
    archive_path = tmp_path / "a.warc"
    archive_path.write_bytes(
        b"".join([build_warc_record(b"whole"), *segments("<split>")])
    )
    records_df = read_warc(spark, str(tmp_path))
    archive_path.write_bytes(b"overwritten, so that another pass would report a fault")
    assert {(row.payload, row.fault) for row in records_df.collect()} == {
        (b"whole", None),
        (b"Hello, archive!", None),
    }


def test_segments_without_origin_id_are_reported_individually(spark, tmp_path):
    orphan_segments = [
        build_warc_record(
            b"x", f"WARC-Segment-Number: {number}", "WARC-Segment-Total-Length: 2"
        )
        for number in (1, 2, 2)
    ]
    (tmp_path / "strays.warc").write_bytes(b"".join(orphan_segments))
    records = read_warc(spark, str(tmp_path)).collect()
    assert [(row.fault, row.payload) for row in records] == [
        ("missing_segment", None)
    ] * 3


def test_oversized_content_length_invalidates_only_rest_of_file(spark, tmp_path):
    corrupt_record = build_warc_record(b"text").replace(
        b"length: 4", b"length: %d" % 2**62
    )
    (tmp_path / "a.warc").write_bytes(build_warc_record(b"before") + corrupt_record)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(corrupt_record))
    records_df = read_warc(spark, str(tmp_path)).select("payload", "fault")
    assert sort_rows(records_df.collect()) == sort_rows(
        [(b"before", None), *[(None, "truncated_file")] * 2]
    )


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"4\r\nabc\r\n0\r\n\r\n", b"-1\r\n\r\n0\r\n\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(WarcFormatError, match="bad_chunk"):
        decode_chunks(body)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "archives"))
    assert read_warc(spark, str(tmp_path / "archives")).collect() == []
