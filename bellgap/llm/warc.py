"""Read, parse and build web archive records (WARC, ISO 28500)."""

import gzip
import io
import logging
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import islice
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    zip_with,
)

from bellgap.sources.locations import Location

log = logging.getLogger(__name__)

_CRLF = "\r\n"
_BLANK_LINE = _CRLF * 2
_HEADER_PATTERN = r"\n([^:\s]+):[ \t]*+([^\r\n]*)"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})\s")
_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 64
_BUFFER_BYTES = 1 << 23


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each `record` and its `file_path` from the `.warc` and `.warc.gz` files under `path`.

    Tasks stream the files through Arrow, so there is no size limit. If Arrow cannot access the
    file system, Spark loads each file in full, and it must be smaller than 2 GB. A corrupt file
    yields the records before the corruption, followed by one row with a null record.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, uri, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            with io.BufferedReader(
                _open_stream(uri.as_py(), content), _BUFFER_BYTES
            ) as stream:
                records = split_archive(stream)
                while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                    columns = [
                        pa.repeat(file_path, len(chunk)),
                        pa.array(chunk, pa.binary()),
                    ]
                    yield pa.record_batch(columns, names=["file_path", "record"])

    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    files_df = spark.read.format("binaryFile").options(**options).load(path)
    content = (
        lit(None).cast("binary")
        if _can_stream(Location(spark, path))
        else col("content")
    )
    return files_df.select(
        "path", "_metadata.file_path", content.alias("content")
    ).mapInArrow(read_partition, "file_path string, record binary")


def split_archive(stream: io.BufferedReader) -> Iterator[bytes | None]:
    """Split a stream into records by Content-Length. On corrupt input, yield None and stop."""
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for first_line in filter(bytes.strip, stream):
            lines = [first_line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header = b"".join(lines)
            length_match = first_line.startswith(
                b"WARC/"
            ) and _CONTENT_LENGTH_PATTERN.search(header)
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                raise EOFError
            yield header + block
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def parse_records(records_df: DataFrame, column: str = "record") -> DataFrame:
    """Parse a binary column of WARC records, returning one row per record.

    Returns `record_id`, `record_type`, `url`, `captured_at`, `profile`, `payload_digest` and
    `is_whole`, plus the `status`, `headers` and `payload` of the embedded HTTP message. Headers are
    an array of (`name`, `value`) structs, since names may repeat. Missing or malformed fields are
    null.
    """
    record = col("record")
    warc_header = col("head")
    block = col("block")

    def get_field(name: str) -> Column:
        value = regexp_extract(warc_header, rf"(?i)\n{name}:[ \t]*+<?([^\r\n>]*)", 1)
        return nullif(rtrim(value), lit(""))

    content_length = get_field("Content-Length").try_cast("int")
    is_partial = get_field("WARC-(?:Truncated|Segment-Number)").isNotNull()
    http_header = regexp_replace(
        decode(_extract_header_block(block), "ISO-8859-1"), r"\r\n[ \t]+", " "
    )
    names, values = (
        regexp_extract_all("http_head", lit(_HEADER_PATTERN), group) for group in (1, 2)
    )
    headers = zip_with(
        names, values, lambda name, value: make_header(name, rtrim(value))
    )
    return (
        records_df.select(col(column).alias("record"))
        .withColumn(
            "head", make_valid_utf8(_extract_header_block(record).cast("string"))
        )
        .withColumn("block", substring(_extract_body(record), 1, content_length))
        .withColumn("http_head", http_header)
        .select(
            get_field("WARC-Record-ID").alias("record_id"),
            lower(get_field("WARC-Type")).alias("record_type"),
            get_field("WARC-Target-URI").alias("url"),
            get_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
            get_field("WARC-Profile").alias("profile"),
            get_field("WARC-Payload-Digest").alias("payload_digest"),
            ((length(block) == content_length) & ~is_partial).alias("is_whole"),
            regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            headers.alias("headers"),
            _extract_body(block).alias("payload"),
        )
    )


def make_header(name: Column, value: Column) -> Column:
    """Build a (`name`, `value`) header struct."""
    return struct(name.alias("name"), value.alias("value"))


def get_header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null."""
    matches = F.filter(headers, lambda entry: lower(entry["name"]) == name.lower())
    return get(matches, 0)["value"]


def build_record(
    fields: Mapping[str, Column], status: Column, headers: Column, payload: Column
) -> Column:
    """Wrap an HTTP response in a WARC record with the given fields. Null values are omitted."""

    def format_header_block(first_line: Column, entries: Column) -> Column:
        lines = transform(
            entries, lambda entry: concat(entry["name"], lit(": "), entry["value"])
        )
        return concat(concat_ws(_CRLF, first_line, lines), lit(_BLANK_LINE))

    status_line = concat(lit("HTTP/1.1 "), status.cast("string"), lit(" "))
    block = concat(
        encode(format_header_block(status_line, headers), "ISO-8859-1"), payload
    )
    fields = {
        **fields,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block).cast("string"),
    }
    entries = array(*(make_header(lit(name), value) for name, value in fields.items()))
    warc_header = format_header_block(lit("WARC/1.1"), entries).cast("binary")
    return concat(warc_header, block, lit(_BLANK_LINE.encode()))


def _can_stream(location: Location) -> bool:
    try:
        fs, path = FileSystem.from_uri(location.qualified_uri())
        fs.get_file_info(path)
    except (pa.ArrowException, OSError) as error:
        log.warning("the archives in %s are read whole: %s", location.uri, error)
        return False
    return True


def _open_stream(uri: str, content: pa.BinaryScalar) -> pa.NativeFile:
    """Open a stream over a file's raw bytes, using `content` if Spark has already loaded it."""
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    # Spark has escaped the URI already, except for its non-ASCII characters.
    fs, path = FileSystem.from_uri(quote(uri, safe=punctuation))
    return fs.open_input_stream(path, compression=None)


def _extract_header_block(message: Column) -> Column:
    """Return the bytes before the first blank line. The casts copy bytes without decoding them."""
    return substring_index(message.cast("string"), _BLANK_LINE, 1).cast("binary")


def _extract_body(message: Column) -> Column:
    return substr(
        message, length(_extract_header_block(message)) + len(_BLANK_LINE) + 1
    )
