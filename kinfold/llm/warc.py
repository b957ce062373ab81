"""Read ZIP-packaged web archives (WACZ) in parallel without extracting them.

A WACZ package stores its WARC files without ZIP compression, alongside CDXJ indexes that give each
record's offset and length. `read_index` converts these to byte ranges within the package. The result
is a regular DataFrame, so filtering it controls which records `read_records` fetches, and a large
package is split across many tasks. Tasks open files through pyarrow: local, HDFS, S3 or GCS.
"""

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnotnull, struct
from pyspark.sql.pandas.types import from_arrow_schema

from kinfold.llm import zip_directory
from kinfold.llm.batches import rows_to_batches
from kinfold.operators.joins import join_lookup
from kinfold.operators.ranking import latest_per_key
from kinfold.session import get_shuffle_partitions

GZIP_WBITS = 16 + zlib.MAX_WBITS

# Packages are divided into segments of this size. One task reads all records starting in a segment.
_RANGE_READ_BYTES = 2**20
_INDEX_NAME = re.compile(r"\.cdxj?(\.gz)?$")
_WARC_NAME = re.compile(r"\.warc(\.gz)?$")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")

_INDEX_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(("url", "timestamp", "mime", "digest"), pa.string())
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(("record_id", "record_type", "url", "refers_to"), pa.string())
    | dict.fromkeys(("headers", "http_headers"), pa.map_(pa.string(), pa.string()))
    | {"status": pa.int32(), "payload": pa.binary()}
)


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """List the paths of matching files in `folder` as an `archive` column."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.select(col("_metadata.file_path").alias("archive"))


def read_index(archives: DataFrame) -> DataFrame:
    """Read the index entries of each `archive`: offset, length, url, timestamp, mime and digest.

    Null paths and extra columns are ignored, duplicate paths are read once, and empty input returns
    no rows. Records are never skipped silently: a package that is corrupt, has WARC files but no
    index, or ZIP-compresses an indexed WARC file raises an error that includes its path.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["archive"].to_pylist())
        return rows_to_batches(
            (entry for path in paths for entry in _read_index_entries(path)),
            _INDEX_SCHEMA,
        )

    paths = archives.select("archive").dropna()
    distinct_paths = paths.repartition(
        get_shuffle_partitions(archives.sparkSession), "archive"
    ).distinct()
    return distinct_paths.mapInArrow(read_partition, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Read the record at each distinct byte range from `read_index`, with no size limit.

    Returns record_id, record_type, url, refers_to, the WARC `headers` and `http_headers` (both with
    lowercase names), the HTTP `status`, and the `payload`, which is empty for revisit records.
    """
    segment = floor(col("offset") / _RANGE_READ_BYTES)
    ranges = (
        index.select("archive", segment.alias("stretch"), "offset", "length")
        .repartition(get_shuffle_partitions(index.sparkSession), "archive", "stretch")
        .distinct()
        .sortWithinPartitions("archive", "offset")
    )
    return ranges.mapInArrow(
        lambda batches: rows_to_batches(_fetch_records(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record a revisit refers to, or null if none.

    `records` is scanned more than once, so materialize it first.
    """
    originals = records.where(col("record_type") != "revisit").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    # Force a sort-merge join: Spark estimates size from the small archive list and would broadcast.
    deduplicated = latest_per_key(originals, ["refers_to"], ["original"]).hint("merge")
    records = records.drop("original")
    has_reference = isnotnull("refers_to")
    resolved = join_lookup(records.where(has_reference), deduplicated, ["refers_to"])
    return resolved.unionByName(records.where(~has_reference), allowMissingColumns=True)


def resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style URI to a pyarrow filesystem and path."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    filesystem, path = resolve_filesystem(archive)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise ValueError(f"{archive}: {error}") from error


def _read_index_entries(archive: str) -> Iterator[tuple]:
    with _open_archive(archive) as file:
        members = zip_directory.read_directory(file)
        indexes = [member for member in members if _INDEX_NAME.search(member.name)]
        warcs = [member for member in members if _WARC_NAME.search(member.name)]
        if warcs and not indexes:
            raise ValueError("no CDXJ index")
        extents = {
            basename(member.name): (
                zip_directory.data_offset(file, member),
                member.stored_size,
            )
            for member in warcs
            if member.method == zip_directory.STORED
        }
        for index in indexes:
            chunks = zip_directory.read_member_chunks(file, index)
            is_gzipped = index.name.endswith(".gz")
            for line in _iter_lines(
                zip_directory.decompress_chunks(chunks, GZIP_WBITS)
                if is_gzipped
                else chunks
            ):
                if line.strip() and not line.startswith(b"!"):
                    yield archive, *_parse_index_line(line.decode(), extents)


def _parse_index_line(line: str, extents: dict[str, tuple[int, int]]) -> tuple:
    _, timestamp, json_block = line.split(" ", 2)
    entry = json.loads(json_block)
    name = basename(entry["filename"])
    offset = int(entry["offset"])
    length = int(entry["length"])
    start, size = extents.get(name, (0, 0))
    if not 0 <= offset < offset + length <= size:
        raise ValueError(
            f"{name} is not a stored member with bytes {offset} to {offset + length}"
        )
    metadata = (entry.get("url"), timestamp, entry.get("mime"), entry.get("digest"))
    return start + offset, length, *metadata


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the records at sorted byte ranges, issuing one range read per segment."""
    ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for archive, archive_ranges in groupby(ranges, itemgetter(0)):
        with _open_archive(archive) as file:
            for _, segment_ranges in groupby(archive_ranges, itemgetter(1)):
                spans = [
                    (offset, offset + length) for _, _, offset, length in segment_ranges
                ]
                read_start = spans[0][0]
                data = file.read_at(
                    max(end for _, end in spans) - read_start, read_start
                )
                yield from (
                    _parse_record(data[start - read_start : end - read_start])
                    for start, end in spans
                )


def _parse_record(record: bytes) -> tuple:
    if record.startswith(b"\x1f\x8b"):
        record = zlib.decompress(record, GZIP_WBITS)
    version, headers, body = _parse_message(record)
    size = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= size <= len(body):
        raise ValueError("an index entry does not point at a whole WARC record")
    payload = body[:size]
    http_headers = {}
    status = None
    if headers.get("content-type", "").startswith("application/http"):
        start_line, http_headers, payload = _parse_message(payload)
        if status_match := re.match(r"HTTP/\S+ (\d{3})", start_line):
            status = int(status_match[1])
        if "chunked" in http_headers.get("transfer-encoding", "").lower():
            payload = _decode_chunked(payload)
    warc_fields = map(
        headers.get,
        ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to"),
    )
    return *warc_fields, headers, http_headers, status, payload


def _parse_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a WARC record or HTTP message into its start line, headers and body."""
    separator = _BLANK_LINE.search(data)
    header_text = re.sub(
        r"\r?\n[ \t]+", " ", data[: separator.start()].decode(errors="replace")
    )
    start_line, *lines = header_text.split("\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    return start_line, headers, data[separator.end() :]


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Some crawlers decode it but keep the header."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        position = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : position])
    return body
