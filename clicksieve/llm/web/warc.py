"""Read and write WARC files, and derive metadata and plain-text records from response records."""

from __future__ import annotations

import gzip
import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clicksieve.llm.common.batches import (
    ColumnBatch,
    derive_columns,
    map_batches,
    slice_batches,
)
from clicksieve.llm.web import warc_format
from clicksieve.llm.web.blocks import parse_attributes, parse_page
from clicksieve.llm.web.warc_format import BLANK_LINE, MalformedRecordError, Message
from clicksieve.session import map_concurrently
from clicksieve.sources import files

RECORD = "record"
MAX_PAYLOAD_BYTES = 2**28

DERIVATIVE_SCHEMA = f"""
    warc_type string, record_id string, refers_to string, target_uri string,
    payload_digest string, digests_match boolean, problem string, {RECORD} binary
"""

# Headers copied from a response record to its derivative records.
_INHERITED_HEADERS = (
    "WARC-Target-URI",
    "WARC-Date",
    "WARC-Warcinfo-ID",
    "WARC-Truncated",
)
_HTML_CONTENT_TYPES = ("", "text/html", "application/xhtml+xml")
_VERSION_PREFIX = b"WARC/"


class DerivativeRecord(NamedTuple):
    """A row of ``DERIVATIVE_SCHEMA``."""

    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    payload_digest: str | None = None
    digests_match: bool | None = None
    problem: str | None = None
    record: bytes | None = None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Stream plain or gzipped WARC files into ``record`` and ``file`` columns without loading whole files into memory.

    Files are split at apparent record boundaries, and the fragments are reassembled using Content-Length. Reassembly
    fails only when a payload embeds a WARC record right at an input split boundary of an uncompressed file.
    """
    raw_df = spark.read.option("lineSep", (BLANK_LINE + _VERSION_PREFIX).decode()).text(
        path
    )
    fragments_df = raw_df.select(
        col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start"
    )
    return map_batches(
        fragments_df, _reassemble_records, f"{RECORD} binary, file string"
    )


def write_warc(records_df: DataFrame, path: str, compress: bool = True) -> None:
    """Write non-null ``record`` values to a new directory, as one ``.warc`` or ``.warc.gz`` file per partition.

    Each record is compressed separately, as WARC indexes require for random access.
    """
    spark = records_df.sparkSession
    df = records_df.select(RECORD).filter(col(RECORD).isNotNull())
    if compress:
        df = derive_columns(
            df,
            RECORD,
            lambda batch: [list(map(_compress_record, batch.to_pylist()))],
            f"{RECORD} binary",
        )
    # The text writer passes raw bytes through. Strip each record's last byte, which the writer restores as lineSep.
    last_byte, suffix = ("\0", ".warc.gz") if compress else ("\n", ".warc")
    df.selectExpr(f"string(substr({RECORD}, 1, length({RECORD}) - 1))").write.text(
        path, lineSep=last_byte
    )
    part_files = [
        f"{path}/{name}"
        for name in files.list_names(spark, path)
        if name.endswith(".txt")
    ]
    map_concurrently(
        spark,
        lambda part: files.move(spark, part, part.removesuffix(".txt") + suffix),
        part_files,
    )


def build_derivatives(
    records_df: DataFrame,
    carry: Sequence[str] = (),
    max_payload_bytes: int = MAX_PAYLOAD_BYTES,
) -> DataFrame:
    """Build a metadata record and a plain-text conversion record for each response in the ``record`` column.

    Both reference the response via ``WARC-Refers-To`` and copy its URI, date and digests. The metadata record is JSON
    containing all WARC and HTTP headers, the page title and links, and the conversion record's ID. The conversion
    record contains the visible text, one block per line. IDs are deterministic, so reruns are byte-identical.

    Returns one row per derived record, with the ``carry`` passthrough columns followed by ``DERIVATIVE_SCHEMA``. No
    shuffle is required. Non-response records are skipped. A response that is not text, cannot be decoded or
    decompresses to more than ``max_payload_bytes`` yields only a metadata record, with ``problem`` set in the last two
    cases. A null, empty or malformed record yields one row with only ``problem`` set. Records are not deduplicated.
    """
    if conflicting_cols := set(carry) & set(DerivativeRecord._fields):
        raise ValueError(
            f"cannot carry columns named like results: {sorted(conflicting_cols)}"
        )
    input_df = records_df.select(*carry, RECORD)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in slice_batches(batches):
            results = [
                build_record_derivatives(record or b"", max_payload_bytes)
                for record in batch[RECORD].to_pylist()
            ]
            if source_indices := [
                i for i, derivatives in enumerate(results) for _ in derivatives
            ]:
                columns = map(
                    list,
                    zip(
                        *(
                            derivative
                            for derivatives in results
                            for derivative in derivatives
                        )
                    ),
                )
                yield [
                    *(column.take(source_indices) for column in batch.columns[:-1]),
                    *columns,
                ]

    return map_batches(
        input_df,
        process_batches,
        StructType([*input_df.schema[:-1], *StructType.fromDDL(DERIVATIVE_SCHEMA)]),
    )


def build_record_derivatives(
    data: bytes, max_payload_bytes: int = MAX_PAYLOAD_BYTES
) -> list[DerivativeRecord]:
    try:
        source = warc_format.parse_record(data)
    except MalformedRecordError as exc:
        return [DerivativeRecord(problem=str(exc))]
    if source.get("WARC-Type") != "response":
        return []
    source_id = source.get("WARC-Record-ID")
    uri = source.get("WARC-Target-URI")
    if not source_id:
        return [DerivativeRecord(target_uri=uri, problem="the record has no id")]
    payload = _read_payload(source, max_payload_bytes)
    block_digest = source.get("WARC-Block-Digest") or warc_format.compute_digest(
        source.body
    )
    payload_digest = source.get("WARC-Payload-Digest") or warc_format.compute_digest(
        payload.forms[0]
    )
    digests_match = _verify_digests(source, payload)
    common_headers = [
        ("WARC-Refers-To", source_id),
        *((name, value) for name in _INHERITED_HEADERS if (value := source.get(name))),
        ("Source-Block-Digest", block_digest),
        ("Source-Payload-Digest", payload_digest),
    ]

    def build_record(
        warc_type: str, content_type: str, content: str
    ) -> DerivativeRecord:
        record_id = (
            f"<{uuid5(NAMESPACE_URL, f'{source_id} {block_digest} {warc_type}').urn}>"
        )
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            *common_headers,
            ("Content-Type", content_type),
        ]
        record = warc_format.format_record(headers, content.encode(errors="replace"))
        return DerivativeRecord(
            warc_type,
            record_id,
            source_id,
            uri,
            payload_digest,
            digests_match,
            payload.problem,
            record,
        )

    conversions = (
        []
        if payload.text is None
        else [build_record("conversion", "text/plain; charset=utf-8", payload.text)]
    )
    metadata = {
        "warc_headers": source.headers,
        **payload.description,
        "digests_match": digests_match,
        "problem": payload.problem,
        "conversion_record": conversions[0].record_id if conversions else None,
    }
    return [
        build_record("metadata", "application/json", json.dumps(metadata)),
        *conversions,
    ]


class _Payload(NamedTuple):
    """A parsed payload. ``forms`` holds the dechunked and raw bodies, since crawlers may compute digests on either."""

    forms: tuple[bytes, ...]
    description: dict
    text: str | None = None
    problem: str | None = None


def _read_payload(source: Message, max_bytes: int) -> _Payload:
    body_variants, metadata = (source.body,), {}
    try:
        response = Message.parse(source.body)
        version, status, reason = warc_format.parse_status(response)
        body_variants = (warc_format.dechunk_body(response), response.body)
        metadata["http"] = {
            "version": version,
            "status": int(status),
            "reason": reason,
            "headers": response.headers,
        }
        metadata["payload_length"] = len(body_variants[0])
        media_type = (
            (response.get("Content-Type") or "").partition(";")[0].strip().lower()
        )
        if media_type not in (*_HTML_CONTENT_TYPES, "text/plain"):
            return _Payload(body_variants, metadata)
        text = warc_format.decode_text(response, body_variants[0], max_bytes)
    except MalformedRecordError as exc:
        return _Payload(body_variants, metadata, problem=str(exc))
    if media_type in _HTML_CONTENT_TYPES:
        page = parse_page(text)
        links = [
            link
            for anchor in page.anchors
            if (link := parse_attributes(anchor).get("href"))
        ]
        metadata["html"] = {"title": page.title, "links": links}
        text = "\n".join(block.text for block in page.blocks)
    return _Payload(body_variants, metadata, text)


def _verify_digests(source: Message, payload: _Payload) -> bool | None:
    """Return whether the record's declared digests match its content, or None if none can be verified."""
    expected_digest = source.get("WARC-Payload-Digest")
    payload_matches = warc_format.digest_matches(expected_digest, payload.forms[0])
    if payload_matches is False:
        payload_matches = warc_format.digest_matches(expected_digest, payload.forms[-1])
    results = {
        payload_matches,
        warc_format.digest_matches(source.get("WARC-Block-Digest"), source.body),
    } - {None}
    return all(results) if results else None


def _compress_record(record: bytes) -> bytes:
    """Gzip a record so that the output ends in a zero byte. Records of 16 MB or more need an extra empty member."""
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    parts, missing_bytes, current_split = [], 0, None

    def build_row() -> tuple[bytes, str]:
        record = b"".join(parts)
        return record + BLANK_LINE * (missing_bytes == 0), current_split[0]

    for batch in slice_batches(batches):
        rows = []
        for fragment, *split in zip(*(column.to_pylist() for column in batch.columns)):
            if missing_bytes > 0 and split == current_split:
                parts += (BLANK_LINE, _VERSION_PREFIX, fragment)
                missing_bytes -= len(BLANK_LINE) + len(_VERSION_PREFIX) + len(fragment)
                continue
            if parts:
                rows.append(build_row())
            is_file_start = split != current_split and split[1] == 0
            parts, current_split = [
                fragment if is_file_start else _VERSION_PREFIX + fragment
            ], split
            missing_bytes = _count_missing_bytes(parts[0])
        if rows:
            yield list(map(list, zip(*rows)))
    if parts:
        yield [[value] for value in build_row()]


def _count_missing_bytes(fragment: bytes) -> int:
    """Return the content bytes missing from a record's first fragment; negative if it is too long or not a record."""
    try:
        record = Message.parse(fragment)
        return warc_format.get_content_length(record) - len(record.body)
    except MalformedRecordError:
        return -1
