"""Read and write `.warc.gz` files (ISO 28500) on any file system that Spark supports.

All I/O uses Spark's text source, so writes are committed per task and survive executor loss, and
reads stream through files of any size.
"""

import gzip
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah.llm.batches import SLICE_BYTES, arrow_schema, map_rows, slices
from verandah.sources.folders import change_extension

BLANK_LINE = b"\r\n\r\n"
EXTENSION = ".warc.gz"

_RECORD_SCHEMA = "archive string, headers map<string,string>, payload binary"


def write_records(records: DataFrame, folder: str, level: int = 3) -> None:
    """Write one binary column of complete records to a new folder, one gzip member per record."""

    def compress(record: bytes) -> list[tuple[bytes]]:
        # Strip the member's trailing zero byte, since Spark writes it back as the line separator.
        # That byte is nonzero for records over 16 MiB, so append an empty member to those first.
        member = gzip.compress(record, level, mtime=0)
        if member[-1]:
            member += gzip.compress(b"", mtime=0)
        return [(member[:-1],)]

    members = map_rows(records, compress, "member binary").select(
        F.col("member").cast("string")
    )
    members.write.text(folder, compression="none", lineSep="\0")
    change_extension(records.sparkSession, folder, ".txt", EXTENSION)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all WARC records in a folder as `archive`, `headers` (lowercase keys) and `payload`.

    The payload of an HTTP message is its body. A corrupt or truncated archive fails the job.
    """
    schema = arrow_schema(_RECORD_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in slices(batch))
        rows = (
            row for part in parts for row in zip(*(c.to_pylist() for c in part.columns))
        )
        buffer, buffer_size = [], 0
        for archive, archive_rows in groupby(rows, itemgetter(0)):
            for headers, payload in _parse_records(
                archive, map(itemgetter(1), archive_rows)
            ):
                buffer.append((archive, headers, payload))
                buffer_size += len(payload) + sum(map(len, headers.values()))
                if buffer_size >= SLICE_BYTES:
                    yield pa.record_batch(list(zip(*buffer)), schema=schema)
                    buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    # Gzip is not splittable, so a single task reads all of a file's chunks in order.
    chunks = spark.read.text(
        folder, lineSep=BLANK_LINE.decode(), pathGlobFilter=f"*{EXTENSION}"
    )
    binary_chunks = chunks.select("_metadata.file_name", F.col("value").cast("binary"))
    return binary_chunks.mapInArrow(parse_batches, _RECORD_SCHEMA)


def _parse_records(
    archive: str, chunks: Iterable[bytes]
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Reassemble records from blank-line-delimited chunks using their Content-Length headers."""
    chunks = iter(chunks)
    for raw_header in filter(bytes.strip, chunks):
        version, *lines = raw_header.decode(errors="replace").lstrip().split("\r\n")
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        if (
            not version.startswith("WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"{archive}: no WARC header at {raw_header[:60]!r}")
        remaining = int(headers["content-length"]) + len(BLANK_LINE)
        block = []
        while remaining > 0 and (chunk := next(chunks, None)) is not None:
            block.append(chunk + BLANK_LINE)
            remaining -= len(block[-1])
            # A block's trailing CRLF may have been consumed as the first half of the delimiter.
            remaining = 0 if remaining == len(b"\r\n") else remaining
        if remaining:
            raise ValueError(
                f"{archive}: {headers.get('warc-record-id')} is not as long as stated"
            )
        content = b"".join(block)[: int(headers["content-length"])]
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, content.partition(BLANK_LINE)[2] if is_http else content
