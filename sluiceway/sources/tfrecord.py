"""Reading and writing TFRecord files: length-prefixed binary records with two checksums each."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.columns import ColumnOrName, as_column, value_or_raise
from sluiceway.sources.compression import (
    Compression,
    compress_blocks,
    open_decompressed,
)
from sluiceway.sources.crc32c import crc32c
from sluiceway.sources.formats import read_files, write_files

# Frame layout: length (8 bytes), length checksum (4), data, data checksum (4), all little-endian.
# A masked checksum is the CRC-32C rotated right by 15 bits, plus this constant.
_MASK_DELTA = 0xA282EAD8
_BATCH_BYTES = 8 << 20


def write_tfrecords(
    df: DataFrame,
    record_col: ColumnOrName,
    output_dir: str,
    shards: int | None = None,
    compression: Compression = Compression.NONE,
) -> None:
    """Write a binary column as TFRecord files in a new directory. A null record fails the job."""
    payload = as_column(record_col).cast("binary")
    records_df = df.select(
        value_or_raise(payload, payload.isNotNull(), "a TFRecord cannot be null").alias(
            "record"
        )
    )
    write_files(records_df, output_dir, TFRecordFormat(compression), shards)


def read_tfrecords(
    spark: SparkSession, pattern: str, compression: Compression = Compression.AUTO
) -> DataFrame:
    """Read ``record`` and its stored ``data_checksum``. A wrong checksum or a cut record fails the job."""
    return read_files(
        spark,
        pattern,
        TFRecordFormat(compression),
        "record binary, data_checksum bigint",
    )


@dataclass(frozen=True)
class TFRecordFormat:
    """The TFRecord file format. Files are not splittable because they have no sync markers."""

    compression: Compression
    splittable = False

    @property
    def suffix(self) -> str:
        """The extension for output files."""
        return ".tfrecord" + self.compression.ending

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterable[bytes]:
        """Serialize record batches into the contents of one file."""
        return compress_blocks(
            (_encode_frames(batch.column(0).to_pylist()) for batch in batches),
            self.compression,
        )

    def decode(
        self, file: BinaryIO, file_name: str, start: int, end: int
    ) -> Iterable[pa.RecordBatch]:
        """Yield all records in a file, verifying checksums batch by batch."""
        stream = open_decompressed(file, self.compression.of_file(file_name))
        while frames := _read_frames(stream, file_name):
            lengths, length_checksums, records, record_checksums = zip(*frames)
            stored_checksums = np.frombuffer(
                b"".join(length_checksums + record_checksums), "<u4"
            )
            if not np.array_equal(
                _compute_masked_checksums(lengths + records), stored_checksums
            ):
                raise ValueError(f"wrong checksum in {file_name}")
            data_checksums = stored_checksums[len(frames) :].astype(np.int64)
            yield pa.record_batch(
                {
                    "record": pa.array(records, pa.binary()),
                    "data_checksum": data_checksums,
                }
            )


def _compute_masked_checksums(values: Sequence[bytes]) -> np.ndarray:
    crc = crc32c(pa.array(values, pa.large_binary()))
    return (crc >> 15 | crc << 17) + np.uint32(_MASK_DELTA)


def _encode_frames(records: Sequence[bytes]) -> bytes:
    lengths = [struct.pack("<Q", len(record)) for record in records]
    frames = zip(
        lengths,
        _compute_masked_checksums(lengths).tolist(),
        records,
        _compute_masked_checksums(records).tolist(),
    )
    return b"".join(
        length
        + struct.pack("<I", length_checksum)
        + record
        + struct.pack("<I", record_checksum)
        for length, length_checksum, record, record_checksum in frames
    )


def _read_frames(
    stream: BinaryIO, file_name: str
) -> list[tuple[bytes, bytes, bytes, bytes]]:
    frames, bytes_read = [], 0
    while bytes_read < _BATCH_BYTES and (header := stream.read(12)):
        size = int.from_bytes(header[:8], "little")
        # Verify large lengths first so that a corrupt header cannot trigger a huge allocation.
        if (
            size > _BATCH_BYTES
            and _compute_masked_checksums([header[:8]]).astype("<u4").tobytes()
            != header[8:]
        ):
            raise ValueError(f"wrong checksum in {file_name}")
        body = stream.read(size + 4)
        if len(header) < 12 or len(body) < size + 4:
            raise EOFError(f"cut record in {file_name}")
        frames.append((header[:8], header[8:], body[:size], body[size:]))
        bytes_read += size + 16
    return frames
