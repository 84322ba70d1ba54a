"""Read and write standard WARC files for interoperability with other tools."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.llm.support.workers import resolve_file_system, prepare_workers

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_REVISIT_PATTERN = re.compile(rb"\r\nwarc-type:[ \t]*revisit\r\n", re.IGNORECASE)
_BATCH_BYTES = 8 << 20


def split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and payload. Raises ``ValueError`` if malformed or truncated."""
    while version := stream.readline():
        header = (
            version
            + b"".join(takewhile(lambda line: line != b"\r\n", stream))
            + b"\r\n"
        )
        if not (
            version.startswith(b"WARC/")
            and (length_match := _CONTENT_LENGTH_PATTERN.search(header))
        ):
            raise ValueError(f"this is no WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"a WARC record does not end where it says: {header[:200]!r}"
            )
        http_header, blank_line, body = block.partition(_BLANK_LINE)
        if _REVISIT_PATTERN.search(header):
            yield header + block, b""
        elif _HTTP_CONTENT_TYPE_PATTERN.search(header):
            yield header + http_header + blank_line, body
        else:
            yield header, block


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` into ``header`` and ``payload`` rows, ready to archive.

    Each file is streamed by a single task, and decompressed if its name ends in ``.gz``. Revisit
    records have an empty payload, since the file does not store one for them.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, file_path = resolve_file_system(uri)
            with io.BufferedReader(
                fs.open_input_stream(file_path, compression=None)
            ) as raw:
                for header, payload in split_records(
                    gzip.open(raw) if uri[-3:] == ".gz" else raw
                ):
                    records.append({"header": header, "payload": payload})
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records)
                        records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    prepare_workers(spark)
    paths_df = spark.read.format("binaryFile").load(path).select("path")
    return paths_df.mapInArrow(read_files, "header binary, payload binary")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write an archive's ``record`` column to a new directory as uncompressed WARC files."""
    # The text writer preserves raw bytes and restores each record's terminator through lineSep.
    unterminated = F.substr("record", F.lit(1), F.length("record") - len(_BLANK_LINE))
    records.select(unterminated.cast("string")).write.text(
        path, lineSep=_BLANK_LINE.decode()
    )
