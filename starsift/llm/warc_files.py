"""Read and write (``header``, ``payload``) records as standard WARC files for interoperability."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit

from starsift.llm.warc import RECORD_END

_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_TERMINATOR = b"\r\n\r\n"
_BATCH_BYTES = 8 << 20


def write_warc_files(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = 10_000,
    compression: str = "gzip",
) -> None:
    """Write records to a new directory. Each output file is a complete WARC file."""
    serialized = concat("header", coalesce("payload", lit(b""))).cast("string")
    writer = records.select(serialized).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression=compression, lineSep=RECORD_END.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC files at ``path``, whether uncompressed or gzipped per file or per record.

    Each task loads one file at a time, with a limit of 2 GB on disk per file. Malformed or
    truncated records raise an error. Empty files yield no records.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (content.as_py() for batch in batches for content in batch["content"])
        buffer, buffered_bytes = [], 0
        for header, payload in (
            record for file in files for record in _iter_records(_open_stream(file))
        ):
            buffer.append({"header": header, "payload": payload})
            buffered_bytes += len(header) + len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse_batches, "header binary, payload binary")


def _open_stream(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream


def _iter_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {header[:40]!r}")
        while not header.endswith(_HEADER_TERMINATOR) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"a WARC record has no length, or the wrong one: {header[:200]!r}"
            )
        if re.search(rb"(?i)\r\ncontent-type:[ \t]*application/http", header):
            http_header, blank_line, block = block.partition(_HEADER_TERMINATOR)
            header += http_header + blank_line
        yield header, block
