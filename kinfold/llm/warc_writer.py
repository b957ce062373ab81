"""Write pages to ZIP-packaged web archives (WACZ), deduplicating identical payloads."""

import json
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, length, lit, sha1

from kinfold.llm.batches import slice_batches, map_batches
from kinfold.llm.tables import materialize_lookup
from kinfold.llm.warc import GZIP_WBITS, resolve_filesystem
from kinfold.operators.joins import join_lookup
from kinfold.operators.staging import materialize

PAGE_ID_HEADER = "Page-ID"
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30

# Caps the size of a package's index, which is sorted in memory.
_MAX_ARCHIVE_RECORDS = 200_000
_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes
    digest: str
    original: int | None


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) and return an `archive` manifest.

    When pages share a payload of at least `min_revisit_bytes`, the one with the highest page_id gets
    a response record and the rest get revisit records. Each task attempt writes its own files, so
    read only those in the returned manifest, which is also saved as `<folder>/archives.parquet`.

    Null html becomes an empty payload, and payloads are never truncated. A null or empty url is
    written as about:blank, and whitespace in a url is percent-encoded. A null page_id sorts lowest.
    Duplicate rows produce duplicate records. Extra columns are ignored, and empty input produces
    no archives.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    keyed = rows.withColumn("capture", concat_ws(" ", "page_id", "digest"))
    is_large = length("payload") >= min_revisit_bytes
    large_pages = materialize(keyed.where(is_large).drop("url", "payload"))
    originals = large_pages.groupBy("digest").agg(F.max("page_id").alias("original"))
    revisits = materialize_lookup(
        join_lookup(large_pages, originals, ["digest"], "inner")
        .where(~col("page_id").eqNullSafe(col("original")))
        .select("capture", "original")
        .distinct()
    )
    with_originals = join_lookup(keyed, revisits, ["capture"])
    write_partition = partial(
        _write_packages, folder, captured_at.astimezone(UTC), archive_bytes
    )
    manifest = map_batches(
        with_originals.select(*_Page._fields),
        write_partition,
        "archive string, records bigint",
    )
    manifest.write.parquet(f"{folder}/archives.parquet")
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        f"{folder}/archives.parquet"
    )


def _write_packages(
    folder: str,
    captured_at: datetime,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        _Page(**row)
        for batch in slice_batches(batches, "payload")
        for row in batch.to_pylist()
    )
    for first_page in pages:
        (filesystem, path), name = resolve_filesystem(folder), f"{uuid4().hex}.wacz"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{name}") as file, ZipFile(
            file, "w"
        ) as package:
            count = _write_package(
                package, chain([first_page], pages), captured_at, archive_bytes
            )
        yield pa.record_batch({"archive": [f"{folder}/{name}"], "records": [count]})


def _write_package(
    package: ZipFile, pages: Iterator[_Page], captured_at: datetime, size_limit: int
) -> int:
    """Write pages until the package is full, add its index and manifest, and return the record count."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines, size, checksum = [], 0, sha256()
    with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
        for page in pages:
            url = re.sub(
                r"[\s\0-\x1f]", lambda match: quote(match[0]), page.url or "about:blank"
            )
            record = zlib.compress(
                _record(page, url, date), zlib.Z_BEST_SPEED, GZIP_WBITS
            )
            entry = {
                "url": url,
                "mime": "text/html" if page.original is None else "warc/revisit",
                "digest": f"sha1:{page.digest}",
                "filename": _WARC_NAME,
                "offset": size,
                "length": len(record),
            }
            index_lines.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n")
            checksum.update(record)
            size += warc.write(record)
            if size >= size_limit or len(index_lines) == _MAX_ARCHIVE_RECORDS:
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr("indexes/index.cdxj", index, ZIP_DEFLATED, zlib.Z_BEST_SPEED)
    resources = [
        {
            "path": member.filename,
            "bytes": member.file_size,
            "hash": f"sha256:{member_hash.hexdigest()}",
        }
        for member, member_hash in zip(package.infolist(), (checksum, sha256(index)))
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _record(page: _Page, url: str, date: str) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n" % len(page.payload)
    is_revisit = page.original is not None
    if not is_revisit:
        block += page.payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page.page_id, page.digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{page.digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page.original, page.digest) if is_revisit else None
        ),
        PAGE_ID_HEADER: page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (fields.encode(), block)


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID so a revisit can reference a record written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def _surt_key(url: str) -> str:
    """Convert a URL to a SURT key with the host reversed, e.g. `org,example)/path`."""
    host, path = re.match(
        r"(?:[^:/?#]+://)?(?:www\.)?([^/?#]*)([^#]*)", url.lower()
    ).groups()
    return f"{','.join(reversed(host.split('.')))}){path or '/'}"
