"""Read and write web archives as seekable Zstandard bundles of WARC 1.1 records.

An archive is a directory. `bundles/` holds `.warc.zst` files, in which whole records are grouped
into independent frames. `index/` is a Parquet table that maps each record id to its bundle, its
frame and its offset in that frame. Spark serialises and parses the records; Python tasks only
compress and decompress the frames. They use PyArrow's file systems (local, HDFS, S3, GCS), since
Spark cannot read a byte range of a file.

Bundles are content-addressed and become visible only once Spark has committed their index rows.
Failed or re-executed tasks therefore neither lose nor duplicate records.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial

import zstandard
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    instr,
    lit,
    md5,
    regexp_replace,
    sha1,
    sha2,
    str_to_map,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)

from fxspark.llm.batches import map_groups, map_rows
from fxspark.llm.seekable import list_frames, read_frame, build_seek_table
from fxspark.llm.words import utf8
from fxspark.shipping import register_pickle_by_value
from fxspark.sources import storage
from fxspark.workspace import stage_as_parquet

register_pickle_by_value(__name__)

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)

_RAW_RECORD_SCHEMA = "head string, block binary"
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length: *([0-9]+)", re.IGNORECASE)
# The standard profile URI for a revisit with the same payload as the record it refers to.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    *,
    revisit_bytes: int = 1000,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**26,
    level: int = 3,
) -> None:
    """Write a record for each row of `page_id`, `url` and `html` to a new archive.

    Payloads of at least `revisit_bytes` are deduplicated: the page with the largest id is written
    as a response and the others as revisit records. Rows tied for that id are all responses, and
    null ids sort lowest. Exact duplicate rows produce identical records with the same record id.
    Null html becomes an empty payload, a null URL becomes `about:blank`, and line breaks in URLs
    are escaped. Other columns are ignored.

    Frames roll over after `frame_bytes` of records and bundles after `bundle_bytes` of frames;
    records are never split. `captured_at` is in UTC.
    """
    spark = pages.sparkSession
    folder = f"{location}/bundles"
    storage.make_directory(spark, folder)
    records = _with_originals(_build_captures(pages), revisit_bytes).select(
        "record_id", "page_id", _build_record(captured_at).alias("record")
    )
    write_partition = partial(
        _write_bundles, storage.to_uri(spark, folder), frame_bytes, bundle_bytes, level
    )
    map_rows(records, write_partition, INDEX_SCHEMA).write.parquet(f"{location}/index")


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive's index of record locations; see `INDEX_SCHEMA`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{location}/index")


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read all records of an archive. A corrupt bundle fails the read.

    Returns `record_id`, `record_type`, `page_id`, `url`, `payload_digest` (hex SHA-1, as declared
    in the header), and either `payload` or, for a revisit, `refers_to_record`.
    """
    folder = storage.to_uri(spark, f"{location}/bundles")
    first_entries = read_index(spark, location).where(
        (col("frame") == 0) & (col("offset") == 0)
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bundles = first_entries.select("bundle").repartition(num_partitions)
    return _parse_records(
        map_rows(bundles, partial(_scan_bundles, folder), _RAW_RECORD_SCHEMA)
    )


def fetch_records(record_ids: DataFrame, location: str) -> DataFrame:
    """Look up records by `record_id`, reading only their frames. Columns match `read_archive`."""
    spark = record_ids.sparkSession
    folder = storage.to_uri(spark, f"{location}/bundles")
    index_entries = read_index(spark, location).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    return _parse_records(
        map_groups(
            index_entries,
            ["bundle", "frame"],
            partial(_read_indexed_records, folder),
            _RAW_RECORD_SCHEMA,
        )
    )


def payload_summary(records: DataFrame) -> DataFrame:
    """Compute each record's payload size and SHA-1 from the stored bytes.

    A revisit gets the size and digest of its response, and that response's page id as `refers_to`.
    """
    payload_stats = struct(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    record_stats = stage_as_parquet(
        records.select(
            "record_id", "record_type", "refers_to_record", payload_stats.alias("own")
        )
    )
    responses = record_stats.where(col("record_type") == "response").select(
        col("record_id").alias("refers_to_record"), col("own").alias("stored")
    )
    revisits = record_stats.join(responses.distinct(), "refers_to_record")
    non_revisits = record_stats.where(col("refers_to_record").isNull()).withColumn(
        "stored", col("own")
    )
    return non_revisits.unionByName(revisits).select(
        "own.page_id",
        "stored.payload_bytes",
        "stored.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("stored.page_id")).alias("refers_to"),
        "record_id",
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    captures = pages.select(
        col("page_id").cast("long"),
        regexp_replace(regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
        utf8("html").alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    # Build a name-based UUID from an MD5 hash by overwriting the version and variant digits.
    md5_hex = md5(to_json(struct("page_id", "url", "content")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return captures.withColumn(
        "record_id",
        regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"),
    )


def _with_originals(captures: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add `original`: the capture that a revisit refers to, or null for a response."""
    originals = (
        captures.where(F.length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("last"),
            count("*").alias("n"),
        )
        .where(col("n") > 1)
    )
    # Staging gives Spark the table size, so it can broadcast if small or use a skew join if large.
    joined = captures.join(stage_as_parquet(originals), "content", "left")
    is_revisit = ~col("page_id").eqNullSafe(col("last.page_id"))
    return joined.withColumn("original", when(is_revisit, col("last")))


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialise a header section to bytes, omitting null fields."""
    lines = [concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()]
    text = concat_ws(_LINE_END, lit(first_line), *lines)
    return concat(text.cast("binary"), lit(_BLANK_LINE))


def _build_record(captured_at: datetime) -> Column:
    is_revisit = col("original").isNotNull()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": col("original.record_id"),
            "WARC-Refers-To-Target-URI": col("original.url"),
            "Page-ID": col("page_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.length(http_header) + F.length(body),
        },
    )
    return concat(warc_header, http_header, body, lit(_BLANK_LINE))


def _parse_records(raw_records: DataFrame) -> DataFrame:
    parsed = raw_records.select(
        str_to_map("head", lit(_LINE_END), lit(": ")).alias("field"),
        instr(col("block").cast("string"), _BLANK_LINE.decode()).alias("http_end"),
        "block",
    )
    headers = col("field")
    payload = substr("block", col("http_end") + len(_BLANK_LINE))
    return parsed.select(
        headers["WARC-Record-ID"].alias("record_id"),
        headers["WARC-Type"].alias("record_type"),
        headers["Page-ID"].cast("long").alias("page_id"),
        headers["WARC-Target-URI"].alias("url"),
        substring_index(headers["WARC-Payload-Digest"], ":", -1).alias(
            "payload_digest"
        ),
        when(headers["WARC-Type"] == "response", payload).alias("payload"),
        headers["WARC-Refers-To"].alias("refers_to_record"),
    )


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches `target_size`."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _compress_frames(
    rows: Iterator[dict], frame_bytes: int, level: int
) -> Iterator[tuple[bytes, list]]:
    """Yield each compressed frame with the record id, page id and length of its records."""
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    for batch in _batch_by_size(rows, lambda row: len(row["record"]), frame_bytes):
        compressed = compressor.compress(b"".join(row["record"] for row in batch))
        yield compressed, [
            (row["record_id"], row["page_id"], len(row["record"])) for row in batch
        ]


def _write_bundles(
    folder: str, frame_bytes: int, bundle_bytes: int, level: int, rows: Iterator[dict]
) -> Iterator[tuple]:
    fs, path = FileSystem.from_uri(folder)
    frames = _compress_frames(rows, frame_bytes, level)
    for bundle in _batch_by_size(frames, lambda frame: len(frame[0]), bundle_bytes):
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        digest = hashlib.sha256()
        frame_sizes = []
        with fs.open_output_stream(temp_path) as file:
            for compressed, records in bundle:
                file.write(compressed)
                digest.update(compressed)
                frame_sizes.append(
                    (len(compressed), sum(length for *_, length in records))
                )
            file.write(build_seek_table(frame_sizes))
        bundle_name = f"{digest.hexdigest()[:32]}.warc.zst"
        fs.move(temp_path, f"{path}/{bundle_name}")
        for frame_index, (_, records) in enumerate(bundle):
            offset = 0
            for record_id, page_id, length in records:
                yield record_id, page_id, bundle_name, frame_index, offset, length
                offset += length


def _open_bundle(folder: str, bundle_name: str) -> NativeFile:
    fs, path = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{path}/{bundle_name}")


def _split_records(content: bytes) -> Iterator[tuple[str, bytes]]:
    start = 0
    while start < len(content):
        header = content[start : content.index(_BLANK_LINE, start)]
        block_start = start + len(header) + len(_BLANK_LINE)
        block_end = block_start + int(_CONTENT_LENGTH.search(header)[1])
        yield header.decode(errors="replace"), content[block_start:block_end]
        start = block_end + len(_BLANK_LINE)


def _scan_bundles(folder: str, bundles: Iterator[dict]) -> Iterator[tuple[str, bytes]]:
    for row in bundles:
        with _open_bundle(folder, row["bundle"]) as file:
            for frame in list_frames(file):
                yield from _split_records(read_frame(file, frame))


def _read_indexed_records(
    folder: str, places: list[dict]
) -> Iterator[tuple[str, bytes]]:
    with _open_bundle(folder, places[0]["bundle"]) as file:
        content = read_frame(file, list_frames(file)[places[0]["frame"]])
    for entry in places:
        yield from _split_records(
            content[entry["offset"] : entry["offset"] + entry["length"]]
        )
