"""Tests that archives are valid WARC and that records round-trip exactly through the index."""

import base64
import gzip
import hashlib
import random
import re
from pathlib import Path

import pytest

from beatbook.llm.queries import archived_pages
from beatbook.llm.warc import coalesce_reads, read_index, read_records, write_archives
from tests.llm.corpus import generate_text, with_clashing_columns, write_corpus
from tests.support import create_df, collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, some of which mimic WARC record boundaries and header lines.
EDGE_CASE_PAGES = [
    (
        1,
        "http://a.example/é x\r\nWARC-Type: revisit",
        "<p>é😀</p>\r\n\r\nWARC/1.1\r\n\r\n",
    ),
    (2, None, None),
    (3, "", ""),
    (None, "http://b.example/", "copy"),
    (-4, "http://c.example/", "copy"),
    (5, "http://d.example/", "copy"),
    (5, "http://d.example/", "copy"),
    (6, "http://e.example/", "long " * 1_000_000),
]


def test_archived_pages_returns_sizes_digests_and_original_ids(spark, tmp_path):
    original_ids = [None, 3, None, 5, 5, None, None, None]
    expected = []
    for (page_id, _, html), original_id in zip(EDGE_CASE_PAGES, original_ids):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected.append((page_id, len(payload), digest, record_type, original_id))
    records = collect_sorted_rows(
        archived_pages(spark, write_corpus(tmp_path, pages=EDGE_CASE_PAGES))
    )
    assert sorted(records, key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory) -> tuple[Path, list[tuple]]:
    rng = random.Random(0)
    collection_dir = tmp_path_factory.mktemp("warc") / "a collection"
    pages = EDGE_CASE_PAGES + [
        (n, f"http://f.example/{n}", generate_text(rng, 50)) for n in range(10, 200)
    ]
    pages_df = with_clashing_columns(create_df(spark, SCHEMA, pages))
    write_archives(
        pages_df, str(collection_dir), min_revisit_bytes=1, archive_bytes=20_000
    )
    return collection_dir, pages


def test_archives_can_be_read_sequentially_without_index(collection):
    collection_dir, pages = collection
    archives = list(collection_dir.glob("archives/*.warc.gz"))
    record_types = []
    for archive in archives:
        data = gzip.decompress(archive.read_bytes())
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            assert re.fullmatch(rb"WARC/1\.1(\r\n[\w-]+: [ -~]+)+", header)
            record_types += re.findall(rb"\nWARC-Type: (\w+)", header)
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert data[length : length + 4] == b"\r\n\r\n"
            data = data[length + 4 :]
    assert len(archives) > 3 and (
        len(record_types),
        record_types.count(b"revisit"),
    ) == (len(pages), 2)


def test_reads_only_selected_records(spark, collection):
    collection_dir, pages = collection
    (collection_dir / "archives" / "left by a lost executor").write_bytes(
        b"half a record"
    )
    selected_df = read_index(spark, str(collection_dir)).filter(
        "page_id % 7 = 1 OR url IS NULL"
    )
    records_df = read_records(
        selected_df, str(collection_dir), max_gap=4000, max_read=9000
    )
    assert collect_sorted_rows(records_df, "page_id", "payload") == [
        (n, (html or "").encode())
        for n, url, html in pages
        if n and n % 7 == 1 or url is None
    ]


def test_corrupt_payload_raises(spark, tmp_path):
    index_df = write_archives(
        create_df(spark, SCHEMA, [(1, "http://a.example/", "same")]), str(tmp_path)
    )
    [archive] = tmp_path.glob("archives/*.warc.gz")
    corrupt_data = gzip.decompress(archive.read_bytes()).replace(b"same", b"sane")
    archive.write_bytes(gzip.compress(corrupt_data))
    selected_df = index_df.selectExpr(
        "archive", "offset", f"{archive.stat().st_size} AS length"
    )
    with pytest.raises(Exception, match="is damaged"):
        read_records(selected_df, str(tmp_path)).collect()


def test_coalesces_nearby_reads_up_to_max_read_size():
    offsets = [("a", 0), ("a", 10), ("a", 25), ("a", 35), ("a", 51), ("b", 61)]
    index_entries = [
        {"archive": name, "offset": offset, "length": 10} for name, offset in offsets
    ]
    batches = coalesce_reads(index_entries, max_gap=5, max_read=40)
    assert [[entry["offset"] for entry in batch] for batch in batches] == [
        [0, 10, 25],
        [35],
        [51],
        [61],
    ]
