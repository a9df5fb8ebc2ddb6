"""WARC I/O: a writer that deduplicates payloads and a reader that splits large files.

Archives are ``.warc.gz`` files with one gzip member per record. Spark lists them; tasks open them
through Arrow file systems, which support mounted directories, HDFS, S3, GCS and Azure.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    least,
    length,
    lit,
    lpad,
    nullif,
    sequence,
    sha1,
    substring,
    translate,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from streamlayers.llm.tasks import SLICE_BYTES, prepare_tasks
from streamlayers.llm.warc_records import (
    BLANK_LINE,
    CorruptArchiveError,
    encode_record,
    labelled_digest,
    records_in_range,
)
from streamlayers.operators.skew import size_aware_lookup
from streamlayers.storage import Folder, materialize_as_parquet

RANGE_BYTES = 4 << 20
TASK_BYTES = 128 << 20
BUFFER_BYTES = 1 << 20
PAGE_ID_HEADER = "WARC-Page-ID"
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "compressed_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def _encode_page_record(page: dict, date: str) -> bytes:
    digest = labelled_digest(page["sha1"])
    original_page_id = page["revisits"]
    url = page["url"] or UNKNOWN_URL
    headers = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\s\x00-\x1f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    if original_page_id is None:
        return encode_record(headers, http_head + BLANK_LINE + page["payload"])
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_page_id, digest),
    }
    return encode_record(headers, http_head + BLANK_LINE)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write one archive to a hidden temp file and rename it, so task retries are idempotent."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, base_path = _resolve_file_system(folder)
    temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                stream.write(_encode_page_record(page, date))
            record_count += len(batch)
    fs.move(temp_path, f"{base_path}/part-{TaskContext.get().partitionId():06}.warc.gz")
    yield pa.record_batch({"records": [record_count]})


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``revisit_from_bytes`` are deduplicated: every row with the smallest ``page_id`` is written as a
    response, and the rest as revisit records referring to it. A null id is never the smallest, and
    a null or empty URL becomes ``about:blank``. Other columns are ignored. The folder must not
    already contain archives; empty input writes no files.
    """
    spark = pages.sparkSession
    prepare_tasks(spark)
    target = Folder(spark, folder)
    if target.find("*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives")
    target.create()

    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), unhex(sha1(payload)).alias("sha1")
    )
    by_digest = hashed_pages.where(length("payload") >= revisit_from_bytes).groupBy(
        "sha1"
    )
    digest_counts = by_digest.agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    )
    originals = materialize_as_parquet(digest_counts.where("pages > 1").drop("pages"))
    records = size_aware_lookup(hashed_pages, originals, "sha1").withColumn(
        "revisits", nullif(col("original"), col("page_id"))
    )
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    write = partial(
        _write_partition, folder=target.path, date=f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    )
    return (
        records.mapInArrow(write, "records BIGINT").agg(F.sum("records")).first()[0]
        or 0
    )


def _read_range(path: str, start: int, end: int, size: int) -> Iterator[dict]:
    fs, file_path = _resolve_file_system(path)
    with io.BufferedReader(fs.open_input_file(file_path), BUFFER_BYTES) as file:
        try:
            for record in records_in_range(file, start, end, size):
                http_head, payload = record.http_head_and_payload()
                yield {
                    "path": path,
                    "offset": record.offset,
                    "compressed_bytes": record.end - record.offset,
                    "record_type": record.headers["warc-type"],
                    "record_id": record.headers.get("warc-record-id"),
                    "url": record.headers.get("warc-target-uri"),
                    "headers": record.headers,
                    "http_head": http_head,
                    "payload": payload,
                }
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from None


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"]) + record["compressed_bytes"]
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = (byte_range for batch in batches for byte_range in batch.to_pylist())
    return _batch_records(
        record for byte_range in ranges for record in _read_range(**byte_range)
    )


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read each record in the archives under ``path`` exactly once, using ``RECORD_SCHEMA``.

    Files are split into ranges of ``range_bytes``. A task scans a range for the gzip magic bytes,
    validates each candidate by decoding it, and reads the records that start in that range. The
    result is independent of the range size. Empty files and folders produce no rows. A corrupt or
    truncated file fails the job with its path and the byte offset.
    """
    prepare_tasks(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    files = reader.load(path).selectExpr("path", "length AS size").where("size > 0")
    start_offsets = sequence(lit(0), col("size") - 1, lit(range_bytes))
    ranges = files.withColumn("start", explode(start_offsets)).withColumn(
        "end", least(col("start") + range_bytes, "size")
    )
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
    )
    return ranges.repartition(num_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase Base32, as in WARC headers after ``sha1:``."""
    hex_digest = sha1(payload)
    # Every ten hex digits convert to eight Base32 digits.
    parts = (
        lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    return translate(
        concat(*parts),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
