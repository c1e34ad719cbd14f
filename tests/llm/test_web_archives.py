"""Test WACZ round trips on synthetic pages, and the ZIP reader against the standard library."""

import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from ridetide.equivalent_sql import get_equivalent_sql
from ridetide.llm import queries, warc_records, web_archives, zip_directory
from tests.llm.support import count_by_columns, generate_text, table
from tests.support import assert_same_rows

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LARGE, SMALL = "é" * 500, "x" * 999
THIRD_PARTY_WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"
)


def page(page_id, html, url="https://www.site.example/a?b#c") -> dict:
    return {"page_id": page_id, "url": url, "html": html}


EDGE_CASE_PAGES = [
    *(page(page_id, LARGE) for page_id in (3, 9, -4, None, 3)),
    *(page(page_id, SMALL) for page_id in (10, 11)),
    *[page(12, LARGE * 2)] * 2,
    page(13, None, None),
    page(14, "", ""),
    page(
        15,
        "\r\n\r\nWARC/1.1\r\n\x00PK\x05\x06",
        "https://ü.example/ x\r\nWARC-Type: revisit",
    ),
    page(16, generate_text(500_000, 16)),
]


def make_zip_package(members: dict[str, bytes], deflated=(), comment=b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(name, data, zipfile.ZIP_DEFLATED * (name in deflated))
    return buffer.getvalue()


def make_index_line(offset: int = 0, record: bytes = THIRD_PARTY_WARC_RECORD) -> bytes:
    fields = dict(url="u", filename="a.warc", offset=str(offset), length=len(record))
    return f"u 2025 {json.dumps(fields)}\n".encode()


def make_http_record(
    http_headers: str, body: bytes = b"", kind: str = "response", digest: str = "A"
) -> bytes:
    block = f"HTTP/1.1 404 Not Found\r\n{http_headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        f"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}"
    )
    return warc_header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_all_members_via_central_directory(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    lines = [b"%d" % i * 40 for i in range(20_000)]
    text = b"\n".join(lines)
    gzip_parts = (b"one\ntw", b"o\n")
    members = {"tiny": b"a", "plain/é": text, "packed": text}
    members["parts.gz"] = b"".join(map(gzip.compress, gzip_parts))
    content = make_zip_package(members, deflated=["packed"], comment=b"PK\x05\x06" * 9)
    assert (b"PK\x06\x06" in content) == zip64
    file = pa.BufferReader(content)
    directory = zip_directory.read_directory(file)
    actual = [list(zip_directory.read_lines(file, member)) for member in directory]
    assert [member.name for member in directory] == list(members)
    assert actual == [[b"a"], lines, lines, [b"one", b"two"]]


@pytest.mark.parametrize("kept", [0, 10, -1])
def test_rejects_truncated_zip(kept):
    with pytest.raises(ValueError, match="cut off"):
        zip_directory.read_directory(
            pa.BufferReader(make_zip_package({"a": b"b"})[:kept])
        )


def test_rejects_corrupted_index():
    corrupted = make_zip_package({"index": b"first\nsecond\n"}).replace(
        b"second", b"      "
    )
    file = pa.BufferReader(corrupted)
    with pytest.raises(ValueError, match="index is damaged"):
        list(zip_directory.read_lines(file, *zip_directory.read_directory(file)))


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"3;name=value\r\na\r\n\r\nA\r\n0123456789\r\n0\r\nLate: 1\r\n\r\n",
            b"a\r\n0123456789",
        ),
        (b"0\r\n\r\n", b""),
        (b"<p>joined by the writer</p>", None),
        (b"facade" * 9 + b"\r\nonly looks like a size", None),
    ],
)
def test_decodes_chunked_bodies_and_leaves_others_unchanged(body, payload):
    record = warc_records.parse_record(
        make_http_record("Transfer-Encoding: Chunked", body)
    )
    assert record.payload == (body if payload is None else payload)


def test_pages_round_trip_through_valid_packages(spark, tmp_path):
    folder = tmp_path / "the packages"
    pages_df = table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
    packages_df = web_archives.write_packages(pages_df, str(folder), package_records=3)
    ranges_df = web_archives.read_indexes(packages_df)
    result_df = web_archives.resolve_revisits(web_archives.read_records(ranges_df))
    expected = Counter(
        (row["page_id"], (row["html"] or "").encode()) for row in EDGE_CASE_PAGES
    )
    assert count_by_columns(result_df, "page_id", "payload") == expected
    filtered_df = web_archives.read_records(ranges_df.filter("url LIKE 'https://ü%'"))
    escaped_url = "https://ü.example/%20x%0D%0AWARC-Type:%20revisit"
    assert list(count_by_columns(filtered_df, "page_id", "record_type", "url")) == [
        (15, "response", escaped_url)
    ]

    warc_bytes = b""
    for file in folder.glob("*.wacz"):
        with zipfile.ZipFile(file) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
    assert warc_bytes.count(b"\r\n\r\n" + LARGE.encode() + b"\r\n\r\n") == 1


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []])
def test_query_matches_equivalent_sql(spark, folder_with, rows):
    folder = folder_with(rows, "pages", PAGES_SCHEMA)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        expected = connection.sql(get_equivalent_sql("archived_pages")).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, folder), expected)


@pytest.fixture
def read_package(spark, tmp_path):
    def read(content: bytes, columns=("record_type", "page_id", "payload")) -> Counter:
        (tmp_path / "other.wacz").write_bytes(content)
        packages_df = spark.createDataFrame(
            [((tmp_path / "other.wacz").as_uri(),)], "path string"
        )
        records_df = web_archives.read_records(web_archives.read_indexes(packages_df))
        return count_by_columns(web_archives.resolve_revisits(records_df), *columns)

    return read


def test_reads_only_indexed_ranges_of_third_party_package(read_package):
    junk = b"no record" * 20_000
    index = (
        b'!meta 0 {"format": "cdxj"}\n'
        + make_index_line()
        + make_index_line(len(THIRD_PARTY_WARC_RECORD + junk))
    )
    members = {
        "indexes/index.cdx.gz": gzip.compress(index),
        "archive/a.warc": THIRD_PARTY_WARC_RECORD + junk + THIRD_PARTY_WARC_RECORD,
    }
    assert read_package(make_zip_package(members)) == {
        ("resource", None, b"a\r\n\r\nb"): 2
    }


def test_resolves_third_party_revisits_by_payload_digest(read_package):
    http_headers = (
        "Content-Type: text/html;\r\n\tcharset=latin-1\r\nContent-Encoding: br"
    )
    responses = [make_http_record(http_headers, b"page")] * 2
    revisits = [
        make_http_record(http_headers, kind="revisit", digest=digest) for digest in "AB"
    ]
    archive, index = b"", b""
    for record in responses + revisits:
        archive, index = archive + record, index + make_index_line(len(archive), record)
    package = make_zip_package({"indexes/a.cdxj": index, "archive/a.warc": archive})
    columns = ("record_type", "payload", "status", "content_type", "content_encoding")
    http_metadata = (404, "text/html; charset=latin-1", "br")
    assert read_package(package, columns) == {
        ("response", b"page", *http_metadata): 2,
        ("revisit", b"page", *http_metadata): 1,
        ("revisit", None, *http_metadata): 1,
    }


@pytest.mark.parametrize(
    ("indexes", "deflated", "complaint"),
    [
        ({}, [], "has no index"),
        ({"indexes/a.cdxj": make_index_line(1)}, [], "points outside"),
        ({"indexes/a.cdxj": make_index_line()}, ["archive/a.warc"], "is compressed"),
    ],
)
def test_unreachable_records_raise_error(read_package, indexes, deflated, complaint):
    with pytest.raises(Exception, match=complaint):
        read_package(
            make_zip_package(
                {"archive/a.warc": THIRD_PARTY_WARC_RECORD} | indexes, deflated
            )
        )
