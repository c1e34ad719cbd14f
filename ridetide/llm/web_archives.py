"""Write pages as ZIP-packaged web archives (WACZ), and read records from them without extraction.

A package stores its WARC files uncompressed under ``archive/`` and CDXJ indexes under ``indexes/``.
Reading has two steps. ``read_indexes`` parses each package's directory and indexes into a DataFrame
of byte ranges, which callers can filter. ``read_records`` then fetches only those ranges,
splitting large packages across multiple tasks.
"""

import hashlib
import json
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    max_by,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ridetide.llm import warc_records, zip_directory
from ridetide.llm.execution import (
    attempt_file_name,
    content_digest,
    create_file,
    with_join_hint,
    prefilter_by_keys,
    open_file,
    ship_package,
    materialize,
    text_or_empty,
    write_table,
)
from ridetide.llm.warc_records import Capture
from ridetide.llm.words import rebatch_by_text_size
from ridetide.operators.joins import join_group_aggregates
from ridetide.sources.files import Folder

# Records that start in the same stripe of a package are coalesced into one range request, unless
# the gap between them exceeds MAX_GAP_BYTES.
STRIPE_BYTES = 2 << 20
MAX_GAP_BYTES = 64 << 10

STRIPES_PER_TASK, MAX_TASKS = 4, 1_000_000

_WARC_NAME = "data.warc.gz"
_RANGE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "original_record_id": pa.string(),
        "declared_digest": pa.string(),
        "status": pa.int32(),
        "content_type": pa.string(),
        "content_encoding": pa.string(),
        "payload": pa.binary(),
    }
)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    package_records: int = 100_000,
) -> DataFrame:
    """Write a WARC record for each row of ``pages`` (page_id, url, html) to a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest page_id
    stores the payload, and the others become revisit records. Null ids sort lowest, and all rows
    tied for the largest id store the payload. Null html is written as an empty payload. A null or
    empty URL is written as ``about:blank``, and spaces and control characters in URLs are
    percent-encoded. Other columns are ignored, and empty input produces no packages. Returns the
    package paths from ``list_packages``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    target = Folder(spark, folder)
    target.make("")
    location = target.location
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in rebatch_by_text_size(batches)
        )
        for first_row in rows:
            name = attempt_file_name(".wacz")
            with create_file(f"{location}/{name}") as file:
                _write_package(
                    file, chain([first_row], islice(rows, package_records - 1)), date
                )
            yield pa.record_batch({"file": [name]})

    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("text"),
        content_digest("html").alias("content"),
    )
    duplicates = (
        hashed_pages.where(F.length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    originals = with_join_hint(materialize(duplicates.drop("copies")), "original.url")
    joined = hashed_pages.join(originals, "content", "left")
    write_table(
        joined.mapInArrow(write_partition, "file string"), target.path("manifest")
    )
    return list_packages(spark, folder)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each package that ``write_packages`` completed in ``folder``."""
    source = Folder(spark, folder)
    manifest = spark.read.parquet(source.path("manifest"))
    return manifest.select(concat(lit(source.path("")), "file").alias("path"))


def read_indexes(packages: DataFrame) -> DataFrame:
    """Return the path, url, offset and length of each indexed record in ``packages``.

    Each ``path`` must include its scheme and be unescaped, as in Spark file listings.
    Packages from any writer are supported. Reading fails if a package is corrupt, has WARC files
    but no index, or stores them as compressed ZIP members, since some records would be unreachable.
    """
    ship_package(packages.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        entries = chain.from_iterable(map(_read_index_entries, paths))
        while entry_batch := list(islice(entries, 10_000)):
            yield pa.RecordBatch.from_pylist(entry_batch, _RANGE_SCHEMA)

    partitioned = packages.select("path").repartitionByRange(
        max(packages.count(), 1), "path"
    )
    return partitioned.mapInArrow(read_partition, from_arrow_schema(_RANGE_SCHEMA))


def read_records(ranges: DataFrame) -> DataFrame:
    """Fetch the WARC records for the given byte ranges from ``read_indexes``.

    Returns record_id, record_type, url, date, page_id, and the payload with its declared_digest and
    the HTTP status, content_type and content_encoding. Revisit records have an empty payload and
    may set ``original_record_id``. Missing fields are null.
    """
    ship_package(ranges.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for path, entries in groupby(range_rows, itemgetter("path")):
            with open_file(path) as file:
                for request in _coalesce_ranges(entries):
                    yield pa.RecordBatch.from_pylist(
                        _fetch_records(file, request), _RECORD_SCHEMA
                    )

    stripe = expr(f"offset DIV {STRIPE_BYTES}").alias("stripe")
    striped = materialize(ranges.select("path", "offset", "length", stripe))
    # Range rows are tiny compared to the data they reference, so Spark would start too few tasks.
    num_stripes = striped.select("path", "stripe").distinct().count()
    partitioned = striped.repartition(
        min(num_stripes // STRIPES_PER_TASK + 1, MAX_TASKS), "path", "stripe"
    )
    sorted_ranges = partitioned.sortWithinPartitions("path", "offset")
    return sorted_ranges.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit with its original's ``inherited_cols`` and page_id (as ``refers_to``).

    A revisit without an ``original_record_id`` resolves to the record with the same declared digest
    and the largest page_id. The columns are null if the original is not in ``records``. The input
    is scanned four times, so it should be materialized first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    join_key = sha2(coalesce("original_record_id", "declared_digest"), 256)
    revisits = (
        records.where(is_revisit)
        .withColumn("reference", join_key)
        .drop(*inherited_cols)
    )
    references = array_compact(
        array(sha2("record_id", 256), sha2("declared_digest", 256))
    )
    candidates = non_revisits.select(
        explode(references).alias("reference"),
        struct(col("page_id").alias("refers_to"), *inherited_cols).alias("original"),
    )
    originals = (
        prefilter_by_keys(candidates, revisits.select("reference").distinct())
        .groupBy("reference")
        .agg(max_by("original", struct("original.refers_to")).alias("original"))
        .select("reference", "original.*")
    )
    resolved = join_group_aggregates(revisits, originals, ["reference"], "left").drop(
        "reference"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _write_package(file: pa.NativeFile, rows: Iterable[dict], date: str) -> None:
    index: list[str] = []

    def serialize_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            page = Capture(row["page_id"], row["url"], row["content"])
            original = None
            if row["original"] and row["original"]["page_id"] != page.page_id:
                original = Capture(**row["original"], content=page.content)
            record = warc_records.format_record(page, row["text"], date, original)
            location = {"filename": _WARC_NAME, "offset": offset, "length": len(record)}
            mime = "warc/revisit" if original else "text/html"
            index.append(
                warc_records.format_index_line(page.uri, date, mime=mime, **location)
            )
            offset += len(record)
            yield record

    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        resources = [_add_member(package, f"archive/{_WARC_NAME}", serialize_records())]
        resources.append(
            _add_member(package, "indexes/index.cdxj", map(str.encode, sorted(index)))
        )
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(metadata).encode()])


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member of any size and return its resource entry for ``datapackage.json``."""
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _read_index_entries(path: str) -> Iterator[dict]:
    with open_file(path) as file:
        archives, indexes = {}, []
        for member in zip_directory.read_directory(file):
            section, _, name = member.name.partition("/")
            if section == "archive" and member.size:
                if member.method != zip_directory.STORED:
                    raise ValueError(
                        f"{member.name} in {path} is compressed, so it has no ranges"
                    )
                archives[name] = (
                    zip_directory.read_data_offset(file, member),
                    member.size,
                )
            elif section == "indexes" and name.removesuffix(".gz").endswith(
                (".cdx", ".cdxj")
            ):
                indexes.append(member)
        if archives and not indexes:
            raise ValueError(f"{path} has no index")
        lines = chain.from_iterable(
            zip_directory.read_lines(file, index) for index in indexes
        )
        for fields in filter(None, map(warc_records.parse_index_line, lines)):
            start, size = archives.get(
                fields["filename"].removeprefix("archive/"), (0, 0)
            )
            offset, length = int(fields["offset"]), int(fields["length"])
            if not 0 <= offset < offset + length <= size:
                raise ValueError(
                    f"the index of {path} points outside {fields['filename']}"
                )
            yield {
                "path": path,
                "url": fields["url"],
                "offset": start + offset,
                "length": length,
            }


def _coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    for _, stripe_entries in groupby(entries, itemgetter("stripe")):
        request, end = [], 0
        for entry in stripe_entries:
            if request and entry["offset"] - end > MAX_GAP_BYTES:
                yield request
                request = []
            request.append(entry)
            end = entry["offset"] + entry["length"]
        yield request


def _fetch_records(file: pa.NativeFile, request: list[dict]) -> list[dict]:
    start = request[0]["offset"]
    buffer = file.read_at(
        max(e["offset"] + e["length"] for e in request) - start, start
    )
    records = []
    for entry in request:
        pos = entry["offset"] - start
        raw_record = buffer[pos : pos + entry["length"]]
        headers, status, http_headers, payload = warc_records.parse_record(raw_record)
        page_id = headers.get("warc-page-id", "")
        records.append(
            {
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "page_id": (
                    int(page_id) if page_id.removeprefix("-").isdecimal() else None
                ),
                "original_record_id": headers.get("warc-refers-to"),
                "declared_digest": headers.get("warc-payload-digest"),
                "status": status,
                "content_type": http_headers.get("content-type"),
                "content_encoding": http_headers.get("content-encoding"),
                "payload": payload,
            }
        )
    return records
