"""Convert legacy ARC archives to WARC 1.1 (ISO 28500) and read WARC files.

Python is only used to parse and compress records. IDs, timestamps, types, digests and headers use
built-in Spark expressions, and payloads are deduplicated across all files by digest. Each task holds
one raw file in memory (conventionally 100 MB for ARC) and streams its records.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bidloom.llm.arc import parse_arc_records
from bidloom.llm.archive_stream import open_archive, read_up_to
from bidloom.llm.batches import SLICE_BYTES, Batches
from bidloom.llm.binary_files import read_binary_files, write_binary_files
from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize

FILE_BYTES = 64 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_HTTP_HEAD = re.compile(rb"HTTP/.*?\r?\n\r?\n", re.DOTALL)
_HEADER_BYTES = 1024


def read_arc(files: DataFrame) -> DataFrame:
    """Parse ARC records from (path, content) rows, as produced by Spark's `binaryFile` source.

    The output columns are path, offset, url, ip, date (ISO 8601), media_type, truncated, http_head and
    payload. The last two make up the record's content block. See `parse_arc_records` for how corrupt
    files are handled. Null or empty files produce no records, and invalid dates become null.
    """

    def parse_rows(content: bytes) -> Iterator[tuple]:
        for record in parse_arc_records(content):
            date = record.captured_at and record.captured_at.isoformat().replace(
                "+00:00", "Z"
            )
            metadata = (
                record.offset,
                record.url,
                record.ip,
                date,
                record.media_type,
                record.truncated,
            )
            yield *metadata, *_split_http(record.block)

    return _parse_files(
        files,
        parse_rows,
        "offset long, url string, ip string, date string, media_type string, truncated boolean",
    )


def convert_arc(
    files: DataFrame,
    output: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write every record of the ARC `files` to `*.warc.gz` files in the new directory `output`.

    File descriptions become `warcinfo` records, captures with HTTP headers `response`, other captures
    `resource`, and corrupt bytes `metadata`. Each record ID is a UUIDv5 of the file path and offset, so
    IDs are stable across reruns. Digests are SHA-256, and unknown dates default to the Unix epoch.
    Each record is a gzip member, and files are limited to `file_bytes` unless a single record is larger.

    Non-truncated responses with identical payloads of at least `min_revisit_bytes` are deduplicated:
    the one with the lowest `precedence` is kept and the rest become `revisit` records that refer to it.
    `precedence` is an expression over the `read_arc` columns and defaults to the date. Nulls sort last,
    and ties are broken by record ID.

    Null or empty files are skipped, URLs and payloads are never truncated, and duplicate files are
    written again with the same IDs. Other columns are ignored, and empty input produces no records.
    """
    records = _to_warc_records(
        read_arc(files), F.col("date") if precedence is None else precedence
    )
    revisits = _find_revisits(records, min_revisit_bytes)
    serialised = records.join(revisits, "record_id", "left").select(
        _serialize_record().alias("record")
    )
    contents = serialised.mapInArrow(
        partial(_compress, file_bytes=file_bytes), "content binary"
    )
    write_binary_files(contents, output, ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` as (path, headers, http_head, payload) rows.

    `headers` maps lowercase field names to their values. A malformed file fails the job.
    """

    def parse_rows(content: bytes) -> Iterator[tuple]:
        stream = open_archive(content)
        for version_line in filter(bytes.strip, stream):
            lines = (
                line.decode(errors="replace").partition(":")
                for line in takewhile(bytes.strip, stream)
            )
            headers = {name.lower(): value.strip() for name, _, value in lines}
            length = int(headers.get("content-length", -1))
            block = read_up_to(stream, length)
            if not version_line.startswith(b"WARC/") or len(block) != length:
                raise ValueError(
                    f"malformed WARC record {headers.get('warc-record-id')}"
                )
            yield headers, *_split_http(block)

    files = read_binary_files(spark, path, ".warc", ".warc.gz")
    return _parse_files(files, parse_rows, "headers map<string, string>")


def list_captures(records: DataFrame, label: Column) -> DataFrame:
    """Return the responses and revisits in `read_warc` output, resolving each revisit to its response.

    The columns are record_id, record_type, label, refers_to, payload_bytes and payload_digest.
    `label` is any expression that names a capture, and `refers_to` is the referenced response's label.
    Size and SHA-256 are computed from the stored payload, and are null if the response is missing.
    """
    headers = F.col("headers")
    captures = records.where(headers["warc-type"].isin("response", "revisit")).select(
        headers["warc-record-id"].alias("record_id"),
        headers["warc-type"].alias("record_type"),
        label.alias("label"),
        headers["warc-refers-to"].alias("response_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    captures = materialize(captures, "captures")
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    response_lookup = responses.selectExpr(
        "record_id AS response_id",
        "label AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    resolved = lookup_join(
        revisits, response_lookup.dropDuplicates(["response_id"]), "response_id"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).drop("response_id")


def http_header(name: str) -> Column:
    """Extract a header value from the `http_head` column, or null if it is missing or empty."""
    pattern = rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.col("http_head").cast("string"), pattern, 1), F.lit("")
    )


def _parse_files(
    files: DataFrame, parse_rows: Callable[[bytes], Iterable[tuple]], fields_ddl: str
) -> DataFrame:
    schema = DataType.fromDDL(
        f"path string, {fields_ddl}, http_head binary, payload binary"
    )
    record_type = to_arrow_type(schema)

    def estimate_row_bytes(row: tuple) -> int:
        return _HEADER_BYTES + len(row[-2]) + len(row[-1])

    def parse_batches(batches: Batches) -> Batches:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for rows in _batch_by_size(
                    parse_rows(content.as_py() or b""), estimate_row_bytes, SLICE_BYTES
                ):
                    records = pa.array([(path, *row) for row in rows], record_type)
                    yield pa.RecordBatch.from_struct_array(records)

    return files.select("path", "content").mapInArrow(parse_batches, schema)


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], max_size: int
) -> Iterator[list]:
    """Yield items in order, in batches totalling at most `max_size`. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    head_match = _HTTP_HEAD.match(block)
    return (head_match[0], block[head_match.end() :]) if head_match else (b"", block)


def _to_warc_records(records: DataFrame, precedence: Column) -> DataFrame:
    record_type = (
        F.when(F.col("url").isNull(), "metadata")
        .when(
            F.col("url").startswith("filedesc:") & (F.length("http_head") == 0),
            "warcinfo",
        )
        .when(F.length("http_head") > 0, "response")
        .otherwise("resource")
    )
    return records.withColumns(
        {
            "record_id": _uuid5(F.concat_ws("#", "path", "offset")),
            "record_type": record_type,
            "payload_digest": _digest(F.col("payload")),
            "precedence": precedence,
        }
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return (record_id, original) for responses that duplicate the payload of a retained response."""
    original = F.struct(
        F.col("precedence").isNull().alias("last"),
        "precedence",
        "record_id",
        "url",
        "date",
    )
    complete_responses = records.where("record_type = 'response' AND NOT truncated")
    eligible = complete_responses.where(F.length("payload") >= min_bytes)
    digests = materialize(
        eligible.select("record_id", "payload_digest", original.alias("original")),
        "digests",
    )
    groups = digests.groupBy("payload_digest").agg(
        F.min("original").alias("original"), F.count("*").alias("n")
    )
    originals = materialize(groups.where("n > 1").drop("n"), "originals")
    duplicates = lookup_join(
        digests.drop("original"), originals, "payload_digest", "inner"
    )
    revisits = duplicates.where("record_id != original.record_id").select(
        "record_id", "original"
    )
    return materialize(revisits.dropDuplicates(["record_id"]), "revisits")


def _serialize_record() -> Column:
    """Serialise a complete WARC record, omitting header fields with null values."""
    is_revisit = F.col("original").isNotNull()
    record_type = F.col("record_type")
    is_capture = record_type.isin("response", "resource")
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    media_type = F.when(F.col("media_type").contains("/"), F.col("media_type"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(record_type),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.coalesce("date", F.lit(_UNKNOWN_DATE)),
        "WARC-Target-URI": F.when(is_capture, _escape_uri("url")),
        "WARC-IP-Address": F.when(
            is_capture & ~F.col("ip").isin("0.0.0.0", "-"), F.col("ip")
        ),
        "WARC-Truncated": F.when(F.col("truncated"), "unspecified"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": _escape_uri("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Payload-Digest": F.when(is_capture, F.col("payload_digest")),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": F.when(
            record_type == "response", "application/http; msgtype=response"
        ).otherwise(
            F.coalesce(
                F.translate(media_type, "\r", " "), F.lit("application/octet-stream")
            )
        ),
        "Content-Length": F.length(block),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    blank_line = F.lit(b"\r\n\r\n")
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, blank_line, block, blank_line)


def _escape_uri(column: str) -> Column:
    return F.replace(
        F.replace(column, F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
    )


def _digest(data: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(data, 256))


def _uuid5(name: Column) -> Column:
    """Return the UUIDv5 of `name` in the URL namespace (RFC 9562), formatted as a WARC record ID."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [
        digest.substr(1, 8),
        digest.substr(9, 4),
        digest.substr(14, 3),
        variant,
        digest.substr(18, 3),
    ]
    return F.format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts, digest.substr(21, 12)
    )


def _compress(batches: Batches, file_bytes: int) -> Batches:
    """Yield gzipped file contents, omitting the trailing zero byte that the writer appends.

    A gzip member ends with the most significant byte of its uncompressed size, which is 0 below 16 MiB.
    If a file's last member is larger, an empty member is appended so the file still ends in zero.
    """
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    compress = partial(gzip.compress, compresslevel=1, mtime=0)
    for members in _batch_by_size(
        map(compress, records), len, file_bytes - len(compress(b""))
    ):
        if not members[-1].endswith(b"\0"):
            members.append(compress(b""))
        yield pa.record_batch(
            {"content": [b"".join([*members[:-1], members[-1][:-1]])]}
        )
