"""Streaming compression and decompression for files that tasks read and write directly."""

from __future__ import annotations

import bz2
import gzip
import io
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from enum import StrEnum
from typing import BinaryIO

_BLOCK_BYTES = 1 << 20


class Compression(StrEnum):
    """A file's compression codec. ``AUTO`` infers the codec from the file extension."""

    AUTO = "auto"
    NONE = "none"
    GZIP = "gzip"
    BZIP2 = "bzip2"
    ZIP = "zip"
    DEFLATE = "deflate"

    @property
    def ending(self) -> str:
        """The conventional file extension for this codec."""
        return {
            "gzip": ".gz",
            "bzip2": ".bz2",
            "zip": ".zip",
            "deflate": ".deflate",
        }.get(self.value, "")

    def of_file(self, file_name: str) -> Compression:
        """Return this codec, resolving ``AUTO`` from the file extension."""
        if self != Compression.AUTO:
            return self
        return next(
            (
                codec
                for codec in Compression
                if codec.ending and file_name.endswith(codec.ending)
            ),
            Compression.NONE,
        )


def open_decompressed(file: BinaryIO, compression: Compression) -> BinaryIO:
    """Open a seekable file as a decompressed stream. Zip archive members are concatenated."""
    match compression:
        case Compression.GZIP:
            return gzip.open(file)
        case Compression.BZIP2:
            return bz2.open(file)
        case Compression.ZIP:
            return as_stream(_iter_zip_blocks(file))
        case Compression.DEFLATE:
            return as_stream(_iter_inflated_blocks(file))
    return as_stream(_blocks(file))


def compress_blocks(
    blocks: Iterable[bytes], compression: Compression
) -> Iterator[bytes]:
    """Compress a sequence of blocks into one gzip, bzip2 or zlib stream."""
    match compression:
        case Compression.NONE:
            yield from blocks
            return
        case Compression.GZIP:
            compressor = zlib.compressobj(wbits=zlib.MAX_WBITS | 16)
        case Compression.DEFLATE:
            compressor = zlib.compressobj()
        case Compression.BZIP2:
            compressor = bz2.BZ2Compressor()
        case _:
            raise ValueError(f"cannot write with compression {compression}")
    yield from map(compressor.compress, blocks)
    yield compressor.flush()


def as_stream(blocks: Iterable[bytes]) -> BinaryIO:
    """Wrap an iterable of byte blocks in a readable file-like object."""
    return io.BufferedReader(_BlockReader(iter(blocks)), _BLOCK_BYTES)


class _BlockReader(io.RawIOBase):
    def __init__(self, blocks: Iterator[bytes]) -> None:
        self._blocks = filter(None, blocks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._blocks, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size] = self._rest[:size]
        self._rest = self._rest[size:]
        return size


def _blocks(file: BinaryIO) -> Iterator[bytes]:
    return iter(lambda: file.read(_BLOCK_BYTES), b"")


def _iter_zip_blocks(file: BinaryIO) -> Iterator[bytes]:
    with zipfile.ZipFile(file) as archive:
        for member in archive.infolist():
            with archive.open(member) as member_file:
                yield from _blocks(member_file)


def _iter_inflated_blocks(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed blocks from a deflate stream, with or without the two-byte zlib header."""
    header = file.read(2)
    file.seek(0)
    has_zlib_header = (
        len(header) == 2
        and header[0] & 0x0F == zlib.DEFLATED
        and int.from_bytes(header) % 31 == 0
    )
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
    )
    yield from map(decompressor.decompress, _blocks(file))
    if header and not decompressor.eof:
        raise EOFError("the deflate stream is cut short")
