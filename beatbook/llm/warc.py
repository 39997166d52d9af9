"""Indexed web archives (WARC 1.1) that support reading any subset of records by byte range.

A collection is a folder containing ``archives/``, whose files hold one gzip member per record, and
the Parquet table ``index/``. The index is the source of truth: Spark commits the index rows of only
one attempt per task, so orphaned files from a lost executor are never read.
"""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, length, lit
from pyspark.sql.pandas.types import from_arrow_schema

from beatbook.functions import to_aliased_columns
from beatbook.llm.columnar import slice_batches
from beatbook.llm.stages import MAX_TASKS, column, get_num_partitions
from beatbook.operators.joins import join_lookup
from beatbook.sources import files
from beatbook.sources.scratch import materialize

INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
BYTES_PER_READ_TASK = 16 * 2**20

_INDEX_ROWS_PER_BATCH = 4096
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per row into a new collection in ``folder``, and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    stored as a response and the rest as revisit records. A task rolls over to a new file once the
    current one reaches ``archive_bytes``. Executors must be able to access ``folder`` via PyArrow.

    Null HTML becomes an empty payload, a null id ranks lowest, and a null or empty URL is written
    as ``about:blank``; the index keeps the original URL. Duplicate rows produce duplicate records.
    Other columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    hashed_pages = pages.select(
        column(id_column, "bigint").alias("page_id"),
        column(url_column, "string").alias("url"),
        coalesce(column(html_column, "string"), lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumn("content", expr("unhex(sha2(payload, 256))"))
    duplicate_payloads = materialize(
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            *to_aliased_columns(original="max(struct(page_id, url))", pages="count(*)")
        )
        .where("pages > 1")
    )
    records = join_lookup(
        hashed_pages, duplicate_payloads, ["content"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(page_id <=> original.page_id, NULL, original) AS original",
    )
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    write = partial(
        _write_partition,
        folder=_resolve_archive_uri(spark, folder),
        date=captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ"),
        archive_bytes=archive_bytes,
    )
    records.mapInArrow(write, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a collection's index, one row per record. Filter it and pass it to ``read_records``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_records(
    index_rows: DataFrame, folder: str, max_gap: int = 2**16, max_read: int = 2**22
) -> DataFrame:
    """Fetch the record for each row of ``index_rows``; revisit records have a null ``payload``.

    Rows are sorted by archive and offset. Records at most ``max_gap`` bytes apart are coalesced
    into one range request of at most ``max_read`` bytes, unless a single record is larger. The job
    fails if a payload does not match the digest in its header.
    """
    byte_ranges = index_rows.select("archive", "offset", "length")
    num_partitions = min(
        get_num_partitions(
            byte_ranges.agg(F.sum("length")).first()[0], BYTES_PER_READ_TASK
        ),
        MAX_TASKS,
    )
    sorted_ranges = byte_ranges.repartitionByRange(
        num_partitions, "archive", "offset"
    ).sortWithinPartitions("archive", "offset")
    archive_uri = _resolve_archive_uri(index_rows.sparkSession, folder)
    read = partial(
        _read_partition, folder=archive_uri, max_gap=max_gap, max_read=max_read
    )
    return sorted_ranges.mapInArrow(read, from_arrow_schema(RECORD_SCHEMA))


def coalesce_reads(
    byte_ranges: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Coalesce byte ranges, sorted by archive and offset, into one group per read request."""
    group = []
    for byte_range in byte_ranges:
        if group and (
            byte_range["archive"] != group[0]["archive"]
            or byte_range["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(byte_range) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _end_offset(byte_range: dict) -> int:
    return byte_range["offset"] + byte_range["length"]


def _resolve_archive_uri(spark: SparkSession, folder: str) -> str:
    """Return the archive directory as a PyArrow-compatible URI."""
    scheme, _, rest = files.qualify_path(spark, f"{folder}/archives").partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    entries = _write_files(pages, folder, date, archive_bytes)
    while batch := list(islice(entries, _INDEX_ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, INDEX_SCHEMA)


def _write_files(
    pages: Iterator[dict], folder: str, date: str, archive_bytes: int
) -> Iterator[dict]:
    file_system, path = pyarrow.fs.FileSystem.from_uri(folder)
    file_system.create_dir(path)
    for first_page in pages:
        archive = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with file_system.open_output_stream(
            f"{path}/{archive}", compression=None
        ) as output:
            for page in chain([first_page], pages):
                entry = {
                    "page_id": page["page_id"],
                    "url": page["url"],
                    "payload_digest": _payload_digest(page["payload"]),
                    "record_type": "revisit" if page["original"] else "response",
                }
                member = gzip.compress(
                    _format_record(page | entry, date), compresslevel=3, mtime=0
                )
                output.write(member)
                yield entry | {
                    "archive": archive,
                    "offset": offset,
                    "length": len(member),
                }
                offset += len(member)
                if offset >= archive_bytes:
                    break


def _read_partition(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap: int, max_read: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = pyarrow.fs.FileSystem.from_uri(folder)
    byte_ranges = chain.from_iterable(batch.to_pylist() for batch in batches)
    for group in coalesce_reads(byte_ranges, max_gap, max_read):
        start = group[0]["offset"]
        with file_system.open_input_file(f"{path}/{group[0]['archive']}") as archive:
            data = archive.read_at(_end_offset(group[-1]) - start, start)
        members = (
            data[byte_range["offset"] - start : _end_offset(byte_range) - start]
            for byte_range in group
        )
        records = [_parse_record(gzip.decompress(member)) for member in members]
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _format_record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = page["payload_digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return _format_head("WARC/1.1", fields) + block + _BLANK_LINE


def _format_head(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, rest = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = rest[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if _payload_digest(payload) != digest:
            raise ValueError(
                f"The payload of record {fields['WARC-Record-ID']} is damaged."
            )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "target_uri": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload,
    }


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _target_uri(url: str | None) -> str:
    """Percent-encode any URL characters that could break a header line."""
    return quote(url or _PLACEHOLDER_URL, safe=string.punctuation)
