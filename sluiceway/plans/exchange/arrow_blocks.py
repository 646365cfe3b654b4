"""A splittable file format that serves as a reference implementation for custom formats."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa

_MARKER_BYTES, _LENGTH_BYTES = 16, 8
_SEARCH_BYTES = 1 << 20


class ArrowBlockFormat:
    """A file format whose blocks each contain a random per-file sync marker, a length and a compressed Arrow stream.

    A reader that starts mid-file scans forward to the next sync marker.
    """

    suffix = ".blocks"
    splittable = True

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        """Encode each record batch as one block."""
        marker = uuid.uuid4().bytes
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write_batch(batch)
            block = sink.getvalue().to_pybytes()
            yield marker + len(block).to_bytes(_LENGTH_BYTES) + block

    def decode(
        self, file: BinaryIO, name: str, start: int, end: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield record batches from the blocks that start in the byte range ``[start, end)``."""
        marker = file.read(_MARKER_BYTES)
        file.seek(_find_sync_marker(file, marker, start, end))
        while file.tell() < end:
            if file.read(_MARKER_BYTES) != marker:
                raise ValueError(f"damaged block in {name}")
            yield from pa.ipc.open_stream(
                file.read(int.from_bytes(file.read(_LENGTH_BYTES)))
            )


def _find_sync_marker(file: BinaryIO, marker: bytes, start: int, end: int) -> int:
    """Return the offset of the first sync marker starting in ``[start, end)``, or at least ``end`` if there is none."""
    for offset in range(start, end, _SEARCH_BYTES):
        file.seek(offset)
        if (
            match_index := file.read(_SEARCH_BYTES + _MARKER_BYTES - 1).find(marker)
        ) >= 0:
            return offset + match_index
    return end
