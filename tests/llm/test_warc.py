"""Tests for WARC archives: round trip, file format and random access to frames."""

import hashlib
import io
import shutil
from datetime import datetime

import pytest
import zstandard

from fxspark.llm import warc
from fxspark.llm.seekable import list_frames, read_frame, build_seek_table
from tests.llm.corpora import generate_text

SCHEMA = "page_id long, url string, html string, record_id string"
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *(
        (page_id, f"https://example.com/{page_id}", generate_text(page_id, 150))
        for page_id in range(100, 160)
    ),
    (1, "https://example.com/a", LARGE),
    (9, "https://example.com/b", LARGE),
    (9, "https://example.com/b", LARGE),
    (None, None, LARGE),
    (2, "https://example.com/c", SMALL),
    (3, "https://example.com/d", SMALL),
    (4, None, None),
    # Crafted to mimic a record terminator followed by another record's headers.
    (
        5,
        "http://x.test/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (6, "https://example.com/long", "😀 long " * 400_000),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with blank"
    pages_df = spark.createDataFrame(
        [(*page, "clash") for page in PAGES], SCHEMA
    ).coalesce(2)
    warc.write_archive(
        pages_df,
        str(archive_dir),
        datetime(2024, 7, 1),
        frame_bytes=4000,
        bundle_bytes=10_000,
    )
    return archive_dir


def test_payloads_round_trip_and_large_duplicates_become_revisits_of_max_id(
    spark, archive
):
    summary_df = warc.payload_summary(warc.read_archive(spark, str(archive))).drop(
        "record_id"
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_target = ("revisit", 9) if page_id in (1, None) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_target)
        )
    assert sorted(map(tuple, summary_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_standard_zstd_decoder_reads_bundles_and_index_locates_records(spark, archive):
    index = warc.read_index(spark, str(archive)).collect()
    assert len(index) == len(PAGES)
    assert len({entry.bundle for entry in index}) > 2
    assert (
        max(entry.frame for entry in index) > 2
        and max(entry.offset for entry in index) > 0
    )
    for entry in index:
        with open(archive / "bundles" / entry.bundle, "rb") as file:
            frames = [read_frame(file, frame) for frame in list_frames(file)]
            file.seek(0)
            decompressed = (
                zstandard.ZstdDecompressor()
                .stream_reader(file, read_across_frames=True)
                .read()
            )
        assert decompressed == b"".join(frames)
        record = frames[entry.frame][entry.offset : entry.offset + entry.length]
        header, block = record.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: {entry.record_id}".encode() in header
        assert header.endswith(f"Content-Length: {len(block) - 4}".encode())


def test_fetch_reads_only_required_frames_and_full_scan_detects_corruption(
    spark, archive, tmp_path
):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    entries_df = warc.read_index(spark, str(archive_copy)).where(
        "frame = 1 AND offset > 0 AND page_id >= 100"
    )
    for bundle in {entry.bundle for entry in entries_df.collect()}:
        with open(archive_copy / "bundles" / bundle, "r+b") as file:
            file.seek(40)
            file.write(b"damage")
    fetched_rows = warc.fetch_records(entries_df, str(archive_copy)).collect()
    assert len(fetched_rows) == entries_df.count() > 0
    assert all(
        (row.page_id, row.url, row.payload.decode()) in PAGES for row in fetched_rows
    )
    with pytest.raises(Exception, match="ZstdError"):
        warc.read_archive(spark, str(archive_copy)).collect()


def test_ignores_orphaned_bundle_from_failed_task(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    shutil.copy(
        next(archive_copy.glob("bundles/*.zst")),
        archive_copy / "bundles" / "stray.warc.zst",
    )
    assert warc.read_archive(spark, str(archive_copy)).count() == len(PAGES)


@pytest.mark.parametrize("content", [b"", b"no table here", build_seek_table([(5, 9)])])
def test_rejects_file_with_missing_or_mismatched_seek_table(content):
    with pytest.raises(ValueError, match="seek table"):
        list_frames(io.BytesIO(content))


def test_seek_table_matches_zstd_seekable_format_spec():
    expected = "5e2a4d18 11000000 05000000 09000000 01000000 00 b1ea928f"
    assert build_seek_table([(5, 9)]) == bytes.fromhex(expected)
