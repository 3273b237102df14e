"""Write pages to WARC files and read them back, reassembling segmented records.

Tasks stream the files, so no file needs to fit in memory, and parse each once into a table in the shared scratch
folder. A record's segments may span several files. Only segments are shuffled: they are partitioned by origin id and
sorted by segment number.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from skyferry.llm import warc_format
from skyferry.llm.frames import size_aware_join, salted_join
from skyferry.llm.warc_format import WarcFormatError, number
from skyferry.operators.lookup import Lookup
from skyferry.operators.relational import aggregate
from skyferry.sources.filesystem import Folder
from skyferry.sources.scratch import checkpoint, materialize, scratch_path
from skyferry.sources.text_tasks import open_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "refers_to_page_id": pa.int64(),
        "segments": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "total_length": pa.int64(),
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_RECORD_OR_SEGMENT_SCHEMA = pa.unify_schemas([RECORD_SCHEMA, _SEGMENT_SCHEMA])
_BATCH_BYTES = 2**22


def write_warc(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 1000,
    segment_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
    file_bytes: int = 2**27,
) -> None:
    """Append gzipped WARC files to the folder ``path``, with one record per (page_id, url, html) row.

    Payloads of at least ``revisit_bytes`` are deduplicated: the copy with the largest page_id is stored, and the others
    get revisit records. Responses use chunked transfer encoding and are split into continuation records when they
    exceed ``segment_bytes``. Output rolls over to a new file after the record or segment that reaches ``file_bytes``.
    Files are published only after all tasks finish writing, so a failed attempt leaves no readable output.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and whitespace in a url is
    percent-encoded. Rows with a null page_id are always stored and never referenced by a revisit. Duplicate rows are
    written once per occurrence. Other columns are ignored, and empty input produces a folder with no files.
    """
    rows = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    # The payload hash distinguishes different rows that share a page_id.
    rows = rows.selectExpr("*", "xxhash64(payload) AS edition")
    candidates = rows.where(
        f"page_id IS NOT NULL AND length(payload) >= {revisit_bytes}"
    )
    digests = materialize(
        candidates.selectExpr(
            "page_id", "edition", "unhex(sha2(payload, 256)) AS digest"
        )
    )
    canonical_ids = aggregate(
        digests, ["digest"], "max(page_id) AS stored_id", "min(page_id) AS least_id"
    )
    revisits = salted_join(
        digests, canonical_ids.where("least_id < stored_id"), ["digest"], ["page_id"]
    )
    revisits = (
        revisits.where("page_id < stored_id")
        .select("page_id", "edition", "stored_id")
        .distinct()
    )
    rows_with_stored_id = size_aware_join(
        rows, Lookup.of(revisits), ["page_id", "edition"], "left"
    )

    folder = Folder(pages.sparkSession, path)
    with folder.workbench() as staging_dir:
        date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        writer = _WarcWriter(
            folder.path, staging_dir, date, segment_bytes, chunk_bytes, file_bytes
        )
        staged_files = checkpoint(
            rows_with_stored_id.mapInArrow(writer.write_drafts, "name string")
        )
        staged_files.mapInArrow(writer.publish, "name string").write.format(
            "noop"
        ).mode("append").save()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files under ``path`` into one ``RECORD_SCHEMA`` row per logical record.

    ``payload`` is the dechunked body for HTTP messages and the whole content block for other records. Its SHA-1 is
    returned in hex and verified if the record declares one. A revisit has no payload, but reports the length and digest
    of the referenced payload. Segments are deduplicated, and a record is emitted once per copy of its first segment.

    Corrupt data does not fail the job. A corrupt record has a null payload and a ``fault`` of missing_segment,
    conflicting_segments, wrong_total_length, bad_chunk or wrong_digest. If the rest of a file is unreadable, a row is
    emitted with only the file name and a ``fault`` of bad_record, truncated_file or bad_compression. A folder with no
    archives produces an empty DataFrame.
    """
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
    )
    files = reader.format("binaryFile").load(path).select("path")
    rows = _map_rows(files, _read_records_and_segments, _RECORD_OR_SEGMENT_SCHEMA)
    table_path = scratch_path(spark, "records")
    # Override the session's codec, as payloads should take no more space than they do in the archives.
    rows.write.parquet(table_path, compression="zstd")
    parsed = spark.read.schema(rows.schema).parquet(table_path)
    segments = parsed.where("origin IS NOT NULL").select(*_SEGMENT_SCHEMA.names)
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return (
        parsed.where("origin IS NULL")
        .select(*RECORD_SCHEMA.names)
        .union(_map_rows(sorted_segments, _reassemble_segments, RECORD_SCHEMA))
    )


@dataclass(frozen=True)
class _WarcWriter:
    root: str
    bench: str
    date: str
    segment_bytes: int
    chunk_bytes: int
    file_bytes: int

    def write_drafts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filesystem, folder = open_folder(self.root)
        # Compress each record as a separate gzip member so that other tools can seek to it.
        members = (
            gzip.compress(record, 1, mtime=0)
            for page in _rows(batches)
            for record in self._records(page)
        )
        for first_member in members:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with filesystem.open_output_stream(
                f"{folder}/{self.bench}/{name}", None, _BATCH_BYTES
            ) as file:
                bytes_written = 0
                for member in chain([first_member], members):
                    bytes_written += file.write(member)
                    if bytes_written >= self.file_bytes:
                        break
            yield pa.record_batch({"name": [name]})

    def publish(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = open_folder(self.root)
        for batch in batches:
            for name in batch["name"].to_pylist():
                # Skip files already moved by an earlier attempt of this task.
                if not filesystem.get_file_info(f"{folder}/{name}").is_file:
                    filesystem.move(f"{folder}/{self.bench}/{name}", f"{folder}/{name}")
            yield batch

    def _records(self, page: dict) -> Iterator[bytes]:
        payload = page["payload"]
        stored_id = page["stored_id"]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        origin_id = _make_record_id(
            page["page_id"], digest, self.segment_bytes, self.chunk_bytes
        )
        url = re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        )
        common_fields = {"WARC-Date": self.date, "WARC-Target-URI": url}
        fields = {
            "WARC-Type": "response" if stored_id is None else "revisit",
            "WARC-Record-ID": origin_id,
            **common_fields,
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http;msgtype=response",
        }
        if stored_id is not None:
            fields["WARC-Profile"] = REVISIT_PROFILE
            fields["WARC-Refers-To"] = _make_record_id(
                stored_id, digest, self.segment_bytes, self.chunk_bytes
            )
            fields["WARC-Refers-To-Page-ID"] = stored_id
            yield warc_format.format_record(
                fields,
                warc_format.format_response_header(f"Content-Length: {len(payload)}"),
            )
            return
        block = warc_format.format_chunked_response(payload, self.chunk_bytes)
        starts = range(0, len(block), self.segment_bytes)
        for segment, start in enumerate(starts, 1):
            if segment > 1:
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": _make_record_id(origin_id, segment),
                    **common_fields,
                }
                fields["WARC-Segment-Origin-ID"] = origin_id
                fields["WARC-Segment-Total-Length"] = (
                    len(block) if segment == len(starts) else None
                )
            fields["WARC-Segment-Number"] = segment if len(starts) > 1 else None
            yield warc_format.format_record(
                fields, block[start : start + self.segment_bytes]
            )


def _make_record_id(*parts: object) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a record written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"") + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    return rows.mapInArrow(
        lambda batches: _rows_to_batches(transform(_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def _read_file_records(file: str) -> Iterator[tuple[dict[str, str], bytes]]:
    filesystem, path = open_folder(file)
    with filesystem.open_input_stream(path, compression=None) as stream:
        raw = io.BufferedReader(stream, _BATCH_BYTES)
        try:
            yield from warc_format.read_records(
                gzip.GzipFile(fileobj=raw) if file.endswith(".gz") else raw
            )
        except EOFError as error:
            raise WarcFormatError("truncated_file") from error
        except (gzip.BadGzipFile, zlib.error) as error:
            raise WarcFormatError("bad_compression") from error


def _read_records_and_segments(files: Iterable[dict]) -> Iterator[dict]:
    """Yield final rows for unsegmented records and errors, plus segment rows. Only segments have an ``origin``."""
    for file in map(itemgetter("path"), files):
        try:
            for fields, block in _read_file_records(file):
                if "warc-segment-number" not in fields:
                    yield _build_logical_record(file, fields, [block])
                elif _origin(fields):
                    yield _build_segment(file, fields, block)
                else:
                    yield _build_logical_record(
                        file, fields, [block], "missing_segment"
                    )
        except WarcFormatError as error:
            yield {"file": file, "fault": str(error)}


def _build_segment(file: str, fields: dict[str, str], block: bytes) -> dict:
    segment_number = number(fields, "warc-segment-number")
    return {
        "origin": _origin(fields),
        "number": segment_number,
        "total_length": number(fields, "warc-segment-total-length"),
        "file": file,
        "fields": fields if segment_number == 1 else None,
        "payload": block,
    }


def _origin(fields: dict[str, str]) -> str | None:
    """Return a segment's grouping key. Segments without one are reported at read time instead of being shuffled."""
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _reassemble_segments(rows: Iterable[dict]) -> Iterator[dict]:
    """Reassemble segments into logical records. Input must be sorted by origin and segment number."""
    for origin_id, segments in groupby(rows, itemgetter("origin")):
        blocks = {}
        first_segments = []
        total_length = None
        fault = None
        for segment in segments:
            if (
                blocks.setdefault(segment["number"], segment["payload"])
                != segment["payload"]
            ):
                fault = "conflicting_segments"
            if segment["fields"]:
                first_segments.append((segment["file"], dict(segment["fields"])))
            file = segment["file"]
            total_length = segment["total_length"]
        if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
            fault = "missing_segment"
        elif sum(map(len, blocks.values())) != total_length:
            fault = fault or "wrong_total_length"
        for file, fields in first_segments or [(file, {"warc-record-id": origin_id})]:
            yield _build_logical_record(file, fields, list(blocks.values()), fault)


def _build_logical_record(
    file: str, fields: dict[str, str], blocks: list[bytes], fault: str | None = None
) -> dict:
    record = {
        "file": file,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": number(fields, "warc-page-id"),
        "refers_to": fields.get("warc-refers-to"),
        "refers_to_page_id": number(fields, "warc-refers-to-page-id"),
        "segments": len(blocks),
    }
    try:
        return record | (
            {"fault": fault} if fault else _extract_payload(fields, b"".join(blocks))
        )
    except WarcFormatError as error:
        return record | {"fault": str(error)}


def _extract_payload(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_fields, payload = warc_format.parse_response(block) if is_http else ({}, block)
    declared_digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    if fields.get("warc-type") == "revisit":
        return {
            "payload_bytes": number(http_fields, "content-length"),
            "payload_digest": declared_digest,
        }
    digest = hashlib.sha1(payload).hexdigest()
    if declared_digest not in (None, digest):
        raise WarcFormatError("wrong_digest")
    return {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    """Normalize a hex or Base32 SHA-1 digest to hex. Return ``None`` for other algorithms, which are not verified."""
    match = re.fullmatch(
        "sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", labelled_digest.lower()
    )
    return match and (match[2] or base64.b32decode(match[1], casefold=True).hex())
