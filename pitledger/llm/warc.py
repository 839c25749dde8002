"""Read and write payload-deduplicated WARC archives, and resolve their revisit records.

Only headers are shuffled by payload digest. They are used to select one capture per payload as the
response; the others become revisit records that refer to it. Payloads are shuffled only by record
id, which avoids skew even if a single page makes up a third of a crawl.

Archives are read and written through Spark's text data source. It works on any file system that
Spark supports, streams one record at a time, and ensures task retries leave no duplicate files.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.llm.blocks import BLOCK_BYTES, map_partitions
from pitledger.llm.warc_format import (
    REVISIT_PROFILE,
    format_digest_field,
    digest_field_to_hex,
    parse_warc_records,
    serialize_record,
    split_http_block,
    format_uri_field,
)
from pitledger.operators.lookup import lookup
from pitledger.sources.files import get_file_system
from pitledger.sources.scratch import checkpoint_to_parquet

# Below this size, a revisit record would be barely smaller than the response it replaces.
MIN_REVISIT_BYTES = 1000

_COMPRESS_LEVEL = 5
_RECORD_START = "WARC/1."
_RECORD_FIELDS = (
    "file string, record_type string, record_id string, page_id string, url string, "
    "captured_at string, payload_digest string, http_head binary, payload binary"
)


def pages_to_captures(pages: DataFrame, captured_at: Column) -> DataFrame:
    """Convert pages (`page_id`, `url`, `html`) to captures with HTTP headers and UTF-8 payloads."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        "page_id",
        "url",
        captured_at.alias("captured_at"),
        F.format_string(header_template, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def plan_records(captures: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Assign each capture a `record_id`, replacing revisit payloads with an `original` reference."""
    empty_bytes = F.lit(b"")
    captured_at_utc = F.to_utc_timestamp(
        F.col("captured_at").cast("timestamp"), F.current_timezone()
    )
    date = F.date_format(captured_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    normalized = captures.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce(date, F.lit("1970-01-01T00:00:00Z")).alias("date"),
        F.coalesce("http_head", empty_bytes).alias("http_head"),
        F.coalesce("payload", empty_bytes).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    record_key = F.to_json(F.struct("page_id", "url", "date", "digest"))
    records = normalized.withColumn("record_id", F.md5(record_key))

    capture = F.struct("page_id", "record_id", "url", "date").alias("capture")
    headers = checkpoint_to_parquet(
        records.where(F.length("payload") >= min_bytes).select("digest", capture)
    )
    originals = (
        headers.groupBy("digest")
        .agg(F.max("capture").alias("original"), F.count("*").alias("captures"))
        .where("captures > 1")
    )
    revisits = checkpoint_to_parquet(
        lookup(headers, originals, "digest", how="inner")
        .where("capture.record_id <> original.record_id")
        .select("capture.record_id", "original")
        .distinct()
    )
    planned = records.dropDuplicates(["record_id"]).join(revisits, "record_id", "left")
    return planned.withColumn("payload", F.when(F.isnull("original"), F.col("payload")))


def _format_urn(record_id: str) -> str:
    return f"<{uuid.UUID(record_id, version=3).urn}>"


def _build_capture_record(row: dict) -> bytes:
    fields = {
        "WARC-Type": "revisit" if row["original"] else "response",
        "WARC-Record-ID": _format_urn(row["record_id"]),
        "WARC-Date": row["date"],
        "WARC-Target-URI": format_uri_field(row["url"]),
        "WARC-Payload-Digest": format_digest_field(bytes.fromhex(row["digest"])),
        "Page-ID": row["page_id"],
        "Content-Type": (
            "application/http; msgtype=response" if row["http_head"] else None
        ),
    }
    if original := row["original"]:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_urn(original["record_id"])
        fields["WARC-Refers-To-Target-URI"] = format_uri_field(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    return serialize_record(fields, row["http_head"] + (row["payload"] or b""))


def _build_warcinfo_record(first_row: dict) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _format_urn(
            hashlib.md5(first_row["record_id"].encode()).hexdigest()
        ),
        "WARC-Date": first_row["date"],
        "Content-Type": "application/warc-fields",
    }
    return serialize_record(
        fields, b"software: pitledger\r\nformat: WARC File Format 1.1\r\n"
    )


def _gzip_line(record: bytes) -> bytes:
    """Gzip a record and drop the last byte, which the text writer restores as its line separator.

    That byte is the most significant byte of the record's length, so it is zero below 16 MiB.
    Larger records are followed by an empty gzip member so that they also end in zero.
    """
    member = gzip.compress(record, _COMPRESS_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_archives(
    captures: DataFrame, output_dir: str, min_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write captures to a new directory as `.warc.gz` files with per-record compression.

    Captures have `page_id`, `url`, `captured_at`, `http_head` and `payload`; other columns are
    ignored. Among captures with identical payloads of at least `min_bytes`, the one with the
    largest page id becomes the response and the rest become revisits. Null ids sort lowest, and
    ties are broken by record id.

    Every record gets new headers and a deterministic, content-based id. Rows are deduplicated on
    page id, URL, timestamp (to the second) and payload. A null `payload` or `http_head` defaults
    to empty, a null URL to about:blank, and a null timestamp to the Unix epoch. Empty input
    produces no archives.
    """

    def serialize_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch_index, batch in enumerate(blocks):
            rows = batch.to_pylist()
            warcinfo = [] if batch_index else [_build_warcinfo_record(rows[0])]
            yield [
                list(map(_gzip_line, chain(warcinfo, map(_build_capture_record, rows))))
            ]

    gzip_members = map_partitions(
        plan_records(captures, min_bytes), serialize_partition, "line binary"
    )
    gzip_members.select(F.col("line").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    fs, path = get_file_system(captures.sparkSession, output_dir)
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".txt") and status.getLen():
            if not fs.rename(status.getPath(), path.suffix(f"/{name[:-4]}.warc.gz")):
                raise OSError(f"could not name the archive {name} in {output_dir}")


def _parse_files(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Reassemble each file's lines and parse them as a single WARC stream."""
    lines = (
        line
        for batch in blocks
        for line in zip(*batch.to_pydict().values(), strict=True)
    )
    for file, file_lines in groupby(lines, itemgetter(0)):
        chunks = (
            _RECORD_START.encode() * bool(i) + line
            for i, (_, line) in enumerate(file_lines)
        )
        rows, batch_bytes = [], 0
        for fields, block in parse_warc_records(chunks):
            http_head, payload = split_http_block(fields, block)
            digest_field = fields.get("warc-payload-digest")
            digest = (
                digest_field_to_hex(digest_field)
                if digest_field
                else hashlib.sha1(payload).hexdigest()
            )
            field_names = (
                "warc-type",
                "warc-record-id",
                "page-id",
                "warc-target-uri",
                "warc-date",
            )
            rows.append(
                (file, *map(fields.get, field_names), digest, http_head, payload)
            )
            if (batch_bytes := batch_bytes + len(file) + len(block)) >= BLOCK_BYTES:
                yield list(zip(*rows, strict=True))
                rows, batch_bytes = [], 0
        yield list(zip(*rows, strict=True))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all records from a directory's `.warc.gz` and `.warc` files, parsing each in one task.

    Returns `file`, `record_type`, `record_id`, the capture columns, and `payload_digest` (taken
    from the header, or computed if missing). Files of any size are streamed, but uncompressed
    files require a shuffle. A malformed or truncated archive fails the job.
    """

    def read_lines(pattern: str, *extra_columns: Column) -> DataFrame:
        text = spark.read.text(input_dir, pathGlobFilter=pattern, lineSep=_RECORD_START)
        return text.select(
            "_metadata.file_path", F.col("value").cast("binary"), *extra_columns
        )

    # Spark splits uncompressed files, but finding record boundaries requires reading from the start.
    sort_key = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("order")
    uncompressed = read_lines("*.warc", sort_key).repartition("file_path")
    reassembled = uncompressed.sortWithinPartitions("file_path", "order").drop("order")
    chunks = read_lines("*.warc.gz").union(reassembled)
    return map_partitions(chunks, _parse_files, _RECORD_FIELDS).withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "captured_at": F.col("captured_at").try_cast("timestamp"),
        }
    )


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Return responses and revisits, filling each revisit's `inherited_columns` from its original.

    The original is the response with the same `payload_digest` and the largest `page_id`, which is
    added as `refers_to`. If the original is not in `records`, the inherited columns are null.
    """
    is_capture = F.col("record_type").isin("response", "revisit")
    records = checkpoint_to_parquet(records.where(is_capture).drop("refers_to"))
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    revisit_digests = revisits.select("payload_digest").distinct()
    original = F.max(F.struct(F.col("page_id").alias("refers_to"), *inherited_columns))
    originals = (
        lookup(responses, revisit_digests, "payload_digest", how="left_semi")
        .groupBy("payload_digest")
        .agg(original.alias("original"))
        .select("payload_digest", "original.*")
    )
    resolved = lookup(revisits, originals, "payload_digest")
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Rewrite the captures in a directory of archives, deduplicating payloads across files.

    Raises `LookupError` before writing any output if a revisit's original is missing.
    """
    captures = checkpoint_to_parquet(resolve_revisits(read_archives(spark, input_dir)))
    if orphan_count := captures.where("payload IS NULL").count():
        raise LookupError(
            f"{orphan_count} revisit records in {input_dir} have no original there"
        )
    write_archives(captures, output_dir, min_bytes)
