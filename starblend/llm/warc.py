"""Read and write indexed WARC 1.1 archives.

Each record is a separate gzip member, which allows random access. The index is a Parquet table with each record's
file, offset, length, URL and payload digest. Readers select index rows with any Spark filter or join. The selected
rows are sorted by position, and nearby records are coalesced into a single byte-range read.

Payloads are deduplicated: pages with a duplicate payload become `revisit` records that refer to the original response.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    sha1,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starblend.llm.storage import (
    PendingFile,
    create_output_folder,
    open_file,
    commit_files,
)
from starblend.llm.workers import Batches, map_batches
from starblend.operators.joins import lookup_join
from starblend.session import shuffle_partitions
from starblend.sources import files
from starblend.sources.scratch import materialize, temporary_tables, write_and_read

NO_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 3
INDEX_BATCH_ROWS = 10_000
# Files are divided into spans of this size, and all selected records in a span are read by the same task.
SPAN_BYTES = 64 << 20

INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def _format_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or NO_URL)


def _record_id(page: dict, digest: str) -> str:
    name = f"{_format_target_uri(page['url'])} {page['page_id']} {digest}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _format_record(page: dict, digest: str, date: str) -> bytes:
    """Serialize a page as a gzipped response, or a revisit if it has an `original`. Page ids go in extension fields."""
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(_format_header("WARC/1.1", fields) + block + _BLANK_LINE)
        + compressor.flush()
    )


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(gzip_member: bytes) -> dict:
    fields, body = _split_header(zlib.decompress(gzip_member, _GZIP_WBITS))
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != base64.b32decode(digest):
        raise OSError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": (
            None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _write_records(
    batches: Batches, folder_uri: str, date: str, file_bytes: int
) -> Iterator[tuple]:
    """Write records, rolling over to a new file at `file_bytes`, and yield each record's index row."""
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        with PendingFile(
            folder_uri, f"pages-{TaskContext.get().partitionId():06d}", ".warc.gz"
        ) as file:
            for page in chain([first_page], pages):
                digest, offset = (
                    base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
                    file.size,
                )
                file.write(_format_record(page, digest, date))
                record_type = "revisit" if page["original"] else "response"
                yield file.name, offset, file.size - offset, page["page_id"], page[
                    "url"
                ], record_type, digest
                if file.size >= file_bytes:
                    break


def _write_partition(batches: Batches, **settings) -> Batches:
    entries = _write_records(batches, **settings)
    while rows := list(islice(entries, INDEX_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*rows)), schema=INDEX_SCHEMA)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 10**9,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new folder, and return the index.

    The payload is the UTF-8 encoded HTML, or empty if null. Among duplicate payloads of at least `min_revisit_bytes`,
    the row with the smallest `page_id` becomes the response and the rest become revisits. Rows tied on that id are all
    responses, and null ids sort last. Records use `about:invalid` for a missing URL and percent-encode spaces and
    control characters in URLs; the index keeps the original URL. Payloads are shuffled only if there are too many
    duplicate digests to broadcast, in which case skewed keys are salted. Large pages are never split across records,
    other columns aren't read, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    folder_uri = create_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_partition, folder_uri=folder_uri, date=date, file_bytes=file_bytes
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    hashed_pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    ).withColumns(
        # SHA-1 is vulnerable to collision attacks, so duplicates must also match on a second hash.
        {
            "sha1": sha1("payload"),
            "check": xxhash64("payload"),
            "payload_bytes": F.length("payload"),
        }
    )
    original = F.min(
        struct(col("page_id").isNull().alias("nameless"), "page_id", "url")
    ).alias("original")
    by_payload = hashed_pages.where(col("payload_bytes") >= min_revisit_bytes).groupBy(
        "sha1", "check"
    )
    with temporary_tables(spark) as materialize_temp:
        duplicate_digests = materialize_temp(
            by_payload.agg(original, count("*").alias("n")).where("n > 1").drop("n")
        )
        with_originals = lookup_join(hashed_pages, duplicate_digests, ["sha1", "check"])
        is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
            col("original.page_id")
        )
        record_columns = {
            "original": when(is_revisit, col("original")),
            "payload": when(~is_revisit, col("payload")),
        }
        entries = map_batches(
            with_originals.withColumns(record_columns),
            write_partition,
            from_arrow_schema(INDEX_SCHEMA),
        )
        commit_files(
            write_and_read(entries, f"{folder}/pending-index", "error"), folder_uri
        )
    files.rename(spark, f"{folder}/pending-index", f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `file`, `offset`, `length`, `page_id`, `url`, `record_type` and `payload_digest`."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def coalesce_ranges(
    entries: Iterable[tuple[str, int, int]], max_gap: int, max_read: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Coalesce sorted (file, offset, length) entries into reads. Yield each read's file and (start, end) ranges."""
    current_file, ranges, n_bytes = None, [], 0
    for file_name, offset, length in entries:
        gap = offset - ranges[-1][1] if ranges else 0
        if ranges and (
            file_name != current_file
            or gap > max_gap
            or n_bytes + max(gap, 0) + length > max_read
        ):
            yield current_file, ranges
            ranges, n_bytes, gap = [], 0, 0
        current_file = file_name
        n_bytes = n_bytes + max(gap, 0) + length
        ranges.append((offset, offset + length))
    if ranges:
        yield current_file, ranges


def read_records(
    index_rows: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 2 << 20
) -> DataFrame:
    """Read the record for each index row into a DataFrame with `RECORD_SCHEMA`.

    A single read spans gaps of up to `max_gap` bytes and covers at most `max_read` bytes, or one oversized record.
    Revisits have the size and digest of the full payload, but a null `payload`. A digest mismatch fails the read.
    """
    folder_uri = files.qualify_path(index_rows.sparkSession, folder)

    def read_partition(batches: Batches) -> Batches:
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        for file_name, ranges in coalesce_ranges(entries, max_gap, max_read):
            base_offset = ranges[0][0]
            with open_file(folder_uri, file_name) as file:
                data = file.read_at(ranges[-1][1] - base_offset, base_offset)
            records = [
                _parse_record(data[start - base_offset : end - base_offset])
                for start, end in ranges
            ]
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    # Set the partition count explicitly, because Spark would size partitions by the small index rows, not the records.
    n_partitions = shuffle_partitions(index_rows.sparkSession)
    span_id = floor(col("offset") / SPAN_BYTES)
    entries = index_rows.select("file", "offset", "length").repartition(
        n_partitions, "file", span_id
    )
    return map_batches(
        entries.sortWithinPartitions("file", "offset"),
        read_partition,
        from_arrow_schema(RECORD_SCHEMA),
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Return `page_id`, `url` and `html` for each index row, resolving revisits and reading each payload once."""
    responses = read_index(index_rows.sparkSession, folder).where(
        col("record_type") == "response"
    )
    matched_responses = responses.join(
        index_rows.select("payload_digest"), "payload_digest", "left_semi"
    )
    payloads = read_records(
        matched_responses.dropDuplicates(["payload_digest"]), folder
    ).select("payload_digest", "payload")
    requested_pages = index_rows.select("page_id", "url", "payload_digest")
    pages = lookup_join(
        requested_pages, materialize(payloads, "payloads"), ["payload_digest"], "inner"
    )
    return pages.select("page_id", "url", col("payload").cast("string").alias("html"))
