"""Decompress and validate downloaded CSV files. This code runs on executors, one file at a time."""

from __future__ import annotations

import codecs
import gzip
import io
import sys
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO

from pyspark import cloudpickle

# Serialize this module with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
MAX_HELD_BLOCKS = 64
_GZIP_MAGIC = b"\x1f\x8b"


@dataclass(frozen=True)
class ZippedCsv:
    """A zip archive containing the CSV file as a top-level member. The header is not validated."""

    columns: tuple[str, ...]
    member: str

    def open_body(self, content: bytes) -> BinaryIO:
        """Open the archive member and return a stream positioned after the header."""
        stream = zipfile.ZipFile(io.BytesIO(content)).open(self.member)
        _read_header(stream)
        return stream


@dataclass(frozen=True)
class GzippedCsv:
    """A gzipped or plain CSV with a fixed header. Gzip is detected by magic bytes, not by name."""

    columns: tuple[str, ...]

    def open_body(self, content: bytes) -> BinaryIO:
        """Open the file, validate its header and return a stream positioned after it."""
        stream = io.BytesIO(content)
        if content.startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        if _read_header(stream) != ",".join(self.columns):
            raise ValueError("The first line is not the expected header.")
        return stream


FileFormat = ZippedCsv | GzippedCsv


def data_blocks(packaging: FileFormat, content: bytes) -> Iterator[str]:
    """Decompress a file and yield its non-blank data lines in LF-joined blocks of about 1 MiB.

    Raises if the file is corrupt or not valid UTF-8, which may not be detected until end of file.
    """
    with packaging.open_body(content) as stream:
        while block := stream.read(BLOCK_BYTES) + stream.readline():
            lines = [
                line
                for line in block.replace(b"\r\n", b"\n").split(b"\n")
                if line.strip()
            ]
            if lines:
                yield b"\n".join(lines).decode("utf-8")


def intact_blocks(packaging: FileFormat, content: bytes) -> Iterable[str]:
    """Like :func:`data_blocks`, but return no blocks if any part of the file is unreadable.

    Blocks are buffered until the whole file has been read. Beyond ``MAX_HELD_BLOCKS``, the
    remaining blocks are only validated, and the file is then decompressed a second time.
    """
    blocks = data_blocks(packaging, content)
    try:
        buffered_blocks = list(islice(blocks, MAX_HELD_BLOCKS))
        overflow_count = sum(1 for _ in blocks)
    except MemoryError:
        raise
    except Exception:
        return []
    return data_blocks(packaging, content) if overflow_count else buffered_blocks


def inspect_content(
    packaging: FileFormat, content: bytes
) -> tuple[int | None, str | None]:
    """Fully decompress a download and return ``(data_line_count, None)`` or ``(None, error)``."""
    try:
        return (
            sum(block.count("\n") + 1 for block in data_blocks(packaging, content)),
            None,
        )
    except MemoryError:
        raise
    except Exception as error:
        # Each decompressor raises its own errors. A broad catch is safe as the input is in memory.
        return None, f"{type(error).__name__}: {error}"


def _read_header(stream: BinaryIO) -> str:
    line = stream.readline().removeprefix(codecs.BOM_UTF8)
    while line and not line.strip():
        line = stream.readline()
    return line.removesuffix(b"\n").removesuffix(b"\r").decode("utf-8")
