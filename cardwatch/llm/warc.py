"""WARC 1.1 (ISO 28500) utilities for building and parsing headers and for reading and writing files.

Each record is split into a `head` and a `payload`. The head contains every byte before the payload: the WARC header
and, if the content block is an HTTP message, the HTTP header.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    get,
    lit,
    lpad,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    translate,
)

LINE_END = "\r\n"
RECORD_END = LINE_END * 2
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 8 << 20
WHOLE_FILE_BYTES = 64 << 20
READ_AHEAD_BYTES = 4 << 20

# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
EMPTY_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def hex_to_base32(hex_sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to the base32 form used in WARC files. Ten hex digits map to eight base32 digits."""
    chunks = (
        lpad(conv(substring(hex_sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(concat(*chunks), BASE32HEX_DIGITS, BASE32_DIGITS)


def build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws(LINE_END, lit(first_line), *lines, lit(LINE_END))


def extract_warc_header(record: Column) -> Column:
    """Extract the WARC header as a string from a full record or its head."""
    return substring_index(record.cast("string"), RECORD_END, 1)


def extract_header_field(header_text: Column, name: str) -> Column:
    """Return the value of a header field, or null if it is missing."""
    return get(
        regexp_extract_all(header_text, lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)")), 0
    )


def encode_target_uri(url: Column) -> Column:
    """Percent-encode characters that would break a header line. A null or empty URL becomes about:blank."""
    for character in "\t\n\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write the `record` column to a new directory as gzipped WARC files, one per partition."""
    without_terminator = expr(
        f"CAST(substring(record, 1, length(record) - {len(RECORD_END)}) AS string)"
    )
    records.select(without_terminator).write.text(
        output_dir, compression="gzip", lineSep=RECORD_END
    )


def read_warc_files(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read plain or gzipped WARC files under `path` into one (file, position, head, payload) row per record.

    Each file is read by a single task. Spark loads files up to `whole_file_bytes` in full. Larger files are streamed
    through PyArrow filesystems, so task memory scales with the largest record rather than the largest file.
    Empty files yield no records. A corrupt file fails the job with an error giving the file name and record position.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, uri, content in zip(
                batch["path"].to_pylist(), batch["uri"].to_pylist(), batch["content"]
            ):
                with _open_warc_file(uri, content) as stream:
                    for position, (head, payload) in enumerate(
                        _iter_records(stream, file_path)
                    ):
                        rows.append(
                            {
                                "file": file_path,
                                "position": position,
                                "head": head,
                                "payload": payload,
                            }
                        )
                        buffered_bytes += len(head) + len(payload)
                        if buffered_bytes >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows)
                            rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    files = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("uri", col("_metadata.file_path"))
    )
    small_files = files.where(col("length") <= whole_file_bytes).select(
        "path", "uri", "content"
    )
    large_files = files.where(col("length") > whole_file_bytes).select("path", "uri")
    sources = small_files.unionByName(large_files, allowMissingColumns=True)
    return sources.mapInArrow(
        read_partition, "file string, position bigint, head binary, payload binary"
    )


@contextmanager
def _open_warc_file(uri: str, content: pa.BinaryScalar) -> Iterator[BinaryIO]:
    """Open a decompressed byte stream from `content` if Spark loaded the file, otherwise from `uri`."""
    if content.is_valid:
        source = pa.BufferReader(content.as_buffer())
    else:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://"), safe="%/:@")
        )
        source = filesystem.open_input_file(path)
    with io.BufferedReader(source, READ_AHEAD_BYTES) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(GZIP_MAGIC)
            else stream
        )


def _iter_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    position = 0
    try:
        while first_line := stream.readline():
            yield _read_record(first_line, stream)
            position += 1
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(
            f"{file_path}: record {position} is damaged or cut off"
        ) from error


def _read_record(head: bytes, stream: BinaryIO) -> tuple[bytes, bytes]:
    """Read the rest of the record whose first line is `head` and return (head, payload)."""
    terminator = RECORD_END.encode()
    if not head.startswith(b"WARC/"):
        raise ValueError("no version line")
    while not head.endswith(terminator) and (line := stream.readline()):
        head += line
    if not (length_match := CONTENT_LENGTH_PATTERN.search(head)):
        raise ValueError("no Content-Length")
    block = stream.read(int(length_match[1]))
    if stream.read(len(terminator)) != terminator:
        raise ValueError("the block does not end where Content-Length says")
    http_header_end = (
        EMPTY_LINE_PATTERN.search(block)
        if HTTP_CONTENT_TYPE_PATTERN.search(head)
        else None
    )
    payload_offset = http_header_end.end() if http_header_end else 0
    return head + block[:payload_offset], block[payload_offset:]
