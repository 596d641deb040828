"""Derive a metadata record and a plain-text record from each response in a web archive.

Both reference the response in ``WARC-Refers-To`` and copy its URI and date. The metadata record's
JSON preserves all WARC and HTTP headers of the source with its digests, and lists the page's
title, meta tags and links. Records are converted within their partition, so conversion needs no
shuffle. IDs are derived from the source, so a retried task writes byte-identical output.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortyard.llm.frames import arrow_schema, ensure_parallelism, iter_text_blocks
from sortyard.llm.markup import parse_page_segments
from sortyard.llm.warc_records import (
    RECORD_END,
    SEGMENT_BYTES,
    MalformedRecordError,
    Message,
    iter_decoded_payload,
    digest_matches,
    compute_digest,
    format_record,
    parse_record,
    parse_response,
    split_records,
)
from sortyard.session import ship_package

METADATA, CONVERSION = "metadata", "conversion"

_CONTENT_TYPES = {METADATA: "application/json", CONVERSION: "text/plain; charset=utf-8"}
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_RECORD_SCHEMA = "path string, record binary"
_RECORDS_PER_BATCH = 64
_DERIVED_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, "
    "source_digest string, source_intact boolean, block_digest string, problem string, "
    "record binary"
)


def derive_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert each response in the binary ``record`` column, skipping other record types.

    Returns one row per derived record with ``passthrough_cols``, ``record_type``, ``record_id``,
    ``refers_to``, ``target_uri``, ``block_digest``, the source's payload digest, whether the
    source matches its own block digest (null if it has none), and the ``record`` itself.

    Every response produces a metadata record. HTML and plain-text responses, even empty ones, also
    produce a conversion record with their full text. Payload errors are reported in the metadata
    row's ``problem``. A null or malformed record produces one row with only ``problem`` set.
    Duplicate records produce identical rows, other input columns are dropped, and empty input
    produces no rows. Output columns overwrite passthrough columns of the same name.

    A truncated compressed payload is converted up to the truncation, with ``problem`` set. A
    payload that decompresses beyond ``SEGMENT_BYTES`` produces multiple conversion rows: the
    segments of one WARC record, all but the first with ``WARC-Type`` continuation.
    """
    schema = arrow_schema(_DERIVED_SCHEMA)
    passthrough_cols = [
        name for name in passthrough_cols if name.lower() not in schema.names
    ]
    ship_package(records.sparkSession)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (
                batch[row_slice] for row_slice in iter_text_blocks(batch["record"])
            ):
                for source_indices, rows in _derive_block(block["record"].to_pylist()):
                    passthrough = block.select(passthrough_cols).take(
                        pa.array(source_indices, pa.int32())
                    )
                    derived = pa.RecordBatch.from_pylist(rows, schema)
                    yield pa.record_batch(
                        passthrough.columns + derived.columns,
                        [*passthrough_cols, *schema.names],
                    )

    input_df = ensure_parallelism(
        records.select(*passthrough_cols, F.col("record").cast("binary"))
    )
    fields = [*input_df.schema[:-1], *StructType.fromDDL(_DERIVED_SCHEMA)]
    return input_df.mapInArrow(derive_batches, StructType(fields))


def read_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Read plain or gzipped WARC files matching ``pattern`` into ``path`` and ``record`` columns.

    Files are streamed rather than loaded into memory. Executors must be able to open them by URI.
    """
    ship_package(spark)
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            filesystem, path = FileSystem.from_uri(uri)
            with io.BufferedReader(filesystem.open_input_stream(path)) as stream:
                records = split_records(stream)
                while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                    yield pa.record_batch([[uri] * len(chunk), chunk], schema)

    files = spark.read.format("binaryFile").load(pattern).select("_metadata.file_path")
    return files.mapInArrow(read_files, _RECORD_SCHEMA)


def write_archives(derived: DataFrame, output_dir: str) -> None:
    """Write derived records as gzipped WARC files to a new directory, partitioned by ``record_type``."""
    content = F.substring(
        "record", F.lit(1), F.length("record") - len(RECORD_END)
    ).cast("string")
    output_df = derived.filter(F.col("record").isNotNull()).select(
        "record_type", content
    )
    output_df.write.partitionBy("record_type").text(
        output_dir, "gzip", lineSep=RECORD_END.decode()
    )


def _derive_block(
    records: list[bytes | None],
) -> Iterator[tuple[list[int], list[dict]]]:
    """Yield source indices and derived rows in batches of roughly ``SEGMENT_BYTES``."""
    source_indices, rows, batch_bytes = [], [], 0
    for source_index, record in enumerate(records):
        for row in _derive_from_record(record):
            if batch_bytes >= SEGMENT_BYTES:
                yield source_indices, rows
                source_indices, rows, batch_bytes = [], [], 0
            source_indices.append(source_index)
            rows.append(row)
            batch_bytes += len(row.get("record", b""))
    yield source_indices, rows


def _derive_from_record(record: bytes | None) -> Iterable[dict]:
    try:
        source = parse_record(record)
    except MalformedRecordError as error:
        return [{"problem": str(error)}]
    if source.get("WARC-Type") != "response":
        return []
    common_fields = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "source_digest": source.get("WARC-Payload-Digest"),
        "source_intact": digest_matches(source.get("WARC-Block-Digest"), source.body),
    }
    if not common_fields["refers_to"]:
        return [{"problem": "no WARC-Record-ID"}]
    return _derive_response(source, common_fields)


def _derive_response(source: Message, common_fields: dict) -> Iterator[dict]:
    metadata = {"warc": {"version": source.first_line, "headers": source.fields}}
    conversion_id = None
    try:
        response = parse_response(source.body)
        common_fields["source_digest"] = common_fields[
            "source_digest"
        ] or compute_digest(response.body)
        metadata["http"] = {
            "status_line": response.first_line,
            "headers": response.fields,
        }
        metadata["payload"] = {
            "length": len(response.body),
            "digest": common_fields["source_digest"],
        }
        for row in _build_conversion_records(
            _read_payload(response, metadata, common_fields), source, common_fields
        ):
            conversion_id = conversion_id or row["record_id"]
            yield row
    except MalformedRecordError as error:
        common_fields["problem"] = str(error)
    yield _record(
        METADATA,
        json.dumps(metadata, ensure_ascii=False).encode(),
        source,
        common_fields,
        conversion_id,
    )


def _read_payload(
    response: Message, metadata: dict, common_fields: dict
) -> Iterator[str]:
    """Yield the payload's text, if any, adding the HTML title, meta tags and links to ``metadata``."""
    media_type = (
        (response.get("Content-Type") or "text/html").partition(";")[0].strip().lower()
    )
    segments = iter_decoded_payload(
        response, lambda error: common_fields.update(problem=error)
    )
    metadata["html"] = None
    if media_type == "text/plain":
        yield from segments
    elif media_type in _HTML_TYPES:
        title, metas, links = None, [], []
        for part in parse_page_segments(segments):
            title = part.title if title is None else title
            metas += part.metas
            links += part.links
            metadata["html"] = {"title": title, "metas": metas, "links": links}
            yield part.text


def _build_conversion_records(
    texts: Iterator[str], source: Message, common_fields: dict
) -> Iterator[dict]:
    """Yield a conversion record, split into one segment per text if there are several."""
    origin_id, total_length = None, 0
    blocks = pairwise(chain(map(str.encode, texts), [None]))
    for segment_number, (block, next_block) in enumerate(blocks, start=1):
        total_length += len(block)
        segment = (
            {"WARC-Segment-Number": str(segment_number)}
            if origin_id or next_block is not None
            else {}
        )
        if origin_id:
            segment |= {
                "WARC-Type": "continuation",
                "Content-Type": None,
                "WARC-Refers-To": None,
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": (
                    str(total_length) if next_block is None else None
                ),
            }
        row = _record(CONVERSION, block, source, common_fields, segment=segment)
        origin_id = origin_id or row["record_id"]
        yield row


def _record(
    record_type: str,
    block: bytes,
    source: Message,
    common_fields: dict,
    concurrent_to: str | None = None,
    segment: dict | None = None,
) -> dict:
    segment_suffix = f" {segment['WARC-Segment-Number']}" if segment else ""
    digest = compute_digest(block)
    date = source.get("WARC-Date")
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL,
        f"{common_fields['refers_to']} {record_type} {digest}{segment_suffix}",
    )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_uuid.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": common_fields["target_uri"],
        "WARC-Refers-To": common_fields["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": digest,
        "Content-Type": _CONTENT_TYPES[record_type],
    }
    return common_fields | {
        "record_type": record_type,
        "record_id": headers["WARC-Record-ID"],
        "block_digest": digest,
        "record": format_record(headers | (segment or {}), block),
    }
