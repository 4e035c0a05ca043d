"""Round-trip tests for ARC-to-WARC conversion using synthetic archives."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidloom.llm import binary_files
from bidloom.llm.arc import parse_arc_records
from bidloom.llm.warc import convert_arc, http_header, list_captures, read_warc
from tests.builders import make_df
from tests.compare import assert_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A non-UTF-8 payload containing bytes that look like ARC and WARC record headers.
ADVERSARIAL_PAYLOAD = (
    b"\nhttp://a.example/ 1.1.1.1 19990101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n"
    + bytes(range(256))
)


def record(url, block, version=1, date="19961104142103", media_type="text/html"):
    v2_fields = " 200 fac069150613fe55 - 209 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {media_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version):
    return record(
        "filedesc://old.arc",
        f"{version} 0 Crawler\nURL ...\n".encode(),
        version,
        media_type="text/plain",
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def convert_and_read_warc(spark, tmp_path, files, **options):
    arc_df = make_df(spark, "path string, content binary", files).withColumn(
        "record_id", F.lit("extra")
    )
    convert_arc(arc_df, str(tmp_path / "warc"), **options)
    return read_warc(spark, str(tmp_path / "warc"))


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parses_v1_and_v2_headers_and_respects_declared_lengths(version, pack):
    with_spaces = record(
        "http://a.example/a b",
        ADVERSARIAL_PAYLOAD,
        version,
        "199611041421",
        "text/html; charset=x",
    )
    content = b"".join(
        map(
            pack,
            [
                make_filedesc_record(version),
                with_spaces,
                record("dns:a.example", b"", version),
            ],
        )
    )
    _, first, second = parse_arc_records(content)
    assert (first.url, first.media_type) == (
        "http://a.example/a b",
        "text/html; charset=x",
    )
    assert (first.offset, first.block) == (
        len(make_filedesc_record(version)),
        ADVERSARIAL_PAYLOAD,
    )
    assert first.captured_at.isoformat() == "1996-11-04T14:21:00+00:00"
    assert (second.url, second.block) == ("dns:a.example", b"")


def test_corrupt_gzip_member_and_oversized_length_do_not_drop_other_records():
    members = [
        gzip.compress(part)
        for part in (
            make_filedesc_record(1),
            record("a:1", b"one"),
            record("a:2", b"two"),
        )
    ]
    bad_length_member = gzip.compress(
        b"a:3 - 19961104142103 no-type 99999999999999999\nrest"
    )
    records = list(
        parse_arc_records(
            members[0] + members[1][:10] + b"\xff" * 9 + members[2] + bad_length_member
        )
    )
    assert [(rec.url, rec.truncated) for rec in records[1:]] == [
        (None, False),
        ("a:2", False),
        ("a:3", True),
    ]
    assert [rec.block for rec in records[2:]] == [b"two", b"rest"]


def test_conversion_sets_record_types_ids_dates_and_digests(spark, tmp_path):
    parts = [
        make_filedesc_record(1),
        record("http://a.example/a b", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        record(
            "dns:a.example", b"192.0.2.1", date="19969999000000", media_type="text/dns"
        )[:-1],
        b"\nnot a header line\n",
        make_filedesc_record(2),
        record("http://b.example/", HTTP_HEADER + b"cut short", 2)[:-7],
    ]
    records = convert_and_read_warc(
        spark, tmp_path, [("a.arc", b"".join(parts)), (None, None), ("b.arc", b"")]
    ).collect()
    by_id = {row.headers["warc-record-id"]: row for row in records}
    offsets = [len(b"".join(parts[:i])) for i in range(len(parts))]
    rows = [
        by_id.pop(f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'a.arc#{offset}')}>")
        for offset in offsets
    ]
    assert not by_id
    expected_types = [
        "warcinfo",
        "response",
        "resource",
        "metadata",
        "warcinfo",
        "response",
    ]
    assert [row.headers["warc-type"] for row in rows] == expected_types
    assert all(
        row.headers["warc-block-digest"]
        == f"sha256:{sha256(row.http_head + row.payload)}"
        for row in rows
    )
    assert rows[1].payload == ADVERSARIAL_PAYLOAD
    assert rows[1].headers.items() >= {
        ("warc-date", "1996-11-04T14:21:03Z"),
        ("warc-target-uri", "http://a.example/a%20b"),
        ("warc-ip-address", "192.0.2.1"),
        ("warc-payload-digest", f"sha256:{sha256(ADVERSARIAL_PAYLOAD)}"),
        ("content-type", "application/http; msgtype=response"),
    }
    assert rows[2].headers.items() >= {
        ("warc-date", "1970-01-01T00:00:00Z"),
        ("content-type", "text/dns"),
    }
    assert (rows[5].payload, rows[5].headers["warc-truncated"]) == (
        b"cut",
        "unspecified",
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "warc").glob("*.warc.gz")
    )
    assert decompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: "
    ) and decompressed.endswith(b"\r\n\r\n")


def test_large_duplicate_payloads_become_revisits_of_earliest_capture(
    spark, tmp_path, no_broadcast
):
    large = b"x" * 100
    small = b"y" * 99
    huge = b"z" * 2**24
    captures = [("late", large, 2001), ("early", large, 1999), ("later", large, 2002)]
    captures += [
        ("small1", small, 1999),
        ("small2", small, 2000),
        ("empty", b"", 2000),
        ("huge", huge, 2000),
    ]
    files = [
        (
            url,
            make_filedesc_record(1)
            + record(url, HTTP_HEADER + body, date=f"{year}0101000000"),
        )
        for url, body, year in captures
    ]
    revisits = dict.fromkeys(["late", "later"], ("revisit", "early"))
    captures_df = list_captures(
        convert_and_read_warc(spark, tmp_path, [*files, files[0]]),
        F.col("headers")["warc-target-uri"],
    )
    expected = [
        (url, *revisits.get(url, ("response", None)), len(body), sha256(body))
        for url, body, _ in [*captures, captures[0]]
    ]
    assert_rows(
        captures_df.select(
            "label", "record_type", "refers_to", "payload_bytes", "payload_digest"
        ),
        expected,
    )


def test_long_malformed_header_is_parsed_as_corrupt_record():
    bad_header = b"x 192.0.2.1 19961104142103 " * 100_000 + b"no-length\n"
    records = parse_arc_records(
        make_filedesc_record(2) + bad_header + record("a:1", b"one", 2)
    )
    assert [(rec.url, rec.block.strip()) for rec in records][1:] == [
        (None, bad_header.strip()),
        ("a:1", b"one"),
    ]


def test_megabyte_urls_are_not_truncated(spark, tmp_path):
    urls = [
        "http://a.example/" + "x" * size for size in (2**20 - 100, 2**20, 3 * 2**20)
    ]
    files = [
        (
            f"{n}.arc",
            make_filedesc_record(1 + n % 2)
            + record(
                url,
                HTTP_HEADER + ADVERSARIAL_PAYLOAD,
                1 + n % 2,
                f"{2002 - n}0101000000",
            ),
        )
        for n, url in enumerate(urls)
    ]
    captures_df = list_captures(
        convert_and_read_warc(spark, tmp_path, files),
        F.col("headers")["warc-target-uri"],
    )
    assert dict(captures_df.select("label", "refers_to").collect()) == dict(
        zip(urls, [urls[2], urls[2], None])
    )


def test_sample_pages_match_reference_digests_and_respect_max_file_size(
    spark, tmp_path, data_dir
):
    table = pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id")
    contents = [make_filedesc_record(1), make_filedesc_record(2)]
    first_id_by_payload = {}
    expected = []
    for page_id, url, html in zip(
        *table.select(["page_id", "url", "html"]).to_pydict().values()
    ):
        payload = (html or "").encode()
        header = f"HTTP/1.0 200 OK\r\nPage: {page_id}\r\n\r\n".encode()
        contents[page_id % 2] += record(url, header + payload, 1 + page_id % 2)
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), sha256(payload), *type_and_ref))
    page_id_col = http_header("Page").cast("long")
    records_df = convert_and_read_warc(
        spark, tmp_path, zip("ab", contents), precedence=page_id_col, file_bytes=50_000
    )
    columns = ["label", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert_rows(list_captures(records_df, page_id_col).select(columns), expected)
    sizes = [file.stat().st_size for file in tmp_path.glob("warc/*.warc.gz")]
    assert len(sizes) > 4 and 40_000 < max(sizes) <= 50_000


def test_output_is_readable_when_files_cannot_be_renamed(spark, tmp_path):
    with mock.patch.object(
        binary_files, "_locate", side_effect=pa.ArrowInvalid("unknown file system")
    ):
        records_df = convert_and_read_warc(
            spark, tmp_path, [("a.arc", make_filedesc_record(1))]
        )
    assert records_df.count() == 1 and not list(tmp_path.glob("warc/*.warc.gz"))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert convert_and_read_warc(spark, tmp_path, []).isEmpty()
