"""The pages and corrupted archives in this module are synthetic test data."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from streamlayers.llm.jobs import page_archive
from streamlayers.llm.warc import read_warc, write_warc
from streamlayers.llm.warc_records import (
    GZIP_MAGIC,
    CorruptArchiveError,
    encode_record,
    records_in_range,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def resource(block: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block)


def read_blocks_by_range(archive: bytes, range_bytes: int) -> list[bytes]:
    size = len(archive)
    return [
        record.block
        for start in range(0, size, range_bytes)
        for record in records_in_range(
            io.BytesIO(archive), start, min(start + range_bytes, size), size
        )
    ]


@pytest.mark.parametrize("step", [1, 2, 61, 1000, 8192, 10**6])
def test_records_are_read_exactly_once_with_nested_warc_payloads(step):
    rng = random.Random(19)
    nested = b"".join(resource(b"inner %d" % i) for i in range(20))
    blocks = [
        b"",
        GZIP_MAGIC * 50,
        nested,
        rng.randbytes(70_000),
        gzip.compress(b"a"),
        nested,
    ]
    archive = b"".join(
        gzip.compress(gzip.decompress(resource(block)), 0) for block in blocks
    )
    assert nested in archive
    assert read_blocks_by_range(archive, step) == blocks


@pytest.mark.parametrize("step", [5_000, 70_000, 10**6])
def test_corruption_is_detected_at_any_offset(step):
    rng = random.Random(20)
    archive = b"".join(resource(rng.randbytes(9_000)) for _ in range(25))
    bit_flipped = [
        archive[:offset] + bytes([archive[offset] ^ 0xFF]) + archive[offset + 1 :]
        for offset in range(0, len(archive), 17_001)
    ]
    for corrupted in [
        *bit_flipped,
        archive[:-3],
        gzip.compress(gzip.decompress(archive)),
    ]:
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(corrupted, step)


def make_edge_case_pages() -> list[tuple]:
    rng = random.Random(21)
    bodies = (
        [generate_text(rng, 300) for _ in range(30)]
        + ["<p>hot</p>"] * 20
        + EDGE_CASE_TEXTS
    )
    bodies += [
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        generate_text(rng, 200_000),
    ]
    pages = [
        (100 - i, f"http://example.org/{i}", html) for i, html in enumerate(bodies)
    ]
    return pages + [
        pages[0],
        (None, None, "<p>hot</p>"),
        (None, "", "lone"),
        (1, "a\r\nb: é", "c"),
    ]


def test_pages_round_trip_for_any_range_size(spark, tmp_path):
    output_dir = str(tmp_path / "a b%20c")
    pages = make_edge_case_pages()
    assert write_warc(
        make_df(spark, pages, PAGE_SCHEMA), output_dir, revisit_from_bytes=10**9
    ) == len(pages)
    unsplit, split = (
        read_warc(spark, output_dir, size).collect() for size in (10**9, 700)
    )
    assert sorted(split, key=lambda row: row[:2]) == sorted(
        unsplit, key=lambda row: row[:2]
    )
    normalized_urls = {
        None: "about:blank",
        "": "about:blank",
        "a\r\nb: é": "a%0D%0Ab:%20é",
    }
    assert Counter((row.url, row.payload.decode()) for row in split) == Counter(
        (normalized_urls.get(url, url), html or "") for _, url, html in pages
    )
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, pages, PAGE_SCHEMA), output_dir)


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    pages = make_edge_case_pages()
    make_df(spark, pages, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        min_id = min(
            (p[0] for p in pages if p[0] and (p[2] or "") == (html or "")), default=None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("response", None) if min_id == page_id else ("revisit", min_id)
        expected[(page_id, len(payload), digest, *type_and_ref)] += 1
    assert Counter(map(tuple, page_archive(spark, str(tmp_path)).collect())) == expected


def test_truncated_file_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "empty.warc.gz").touch()
    assert read_warc(spark, str(tmp_path)).count() == 0
    (tmp_path / "cut.warc.gz").write_bytes(resource(b"text")[:-1])
    with pytest.raises(PythonException, match="cut.warc.gz: no whole record"):
        read_warc(spark, str(tmp_path)).count()
