"""Binary wire format primitives: encoders built from column expressions, and vectorized decoders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.columns import let

# JVM methods that return the raw IEEE 754 bits of a floating-point number, keyed by width in bytes.
_RAW_BITS_METHODS = {
    4: ("java.lang.Float", "floatToRawIntBits"),
    8: ("java.lang.Double", "doubleToRawLongBits"),
}


def varint(number: Column) -> Column:
    """Encode a 64-bit integer as a varint: little-endian 7-bit groups, with the high bit as the continuation bit."""

    def encode(value: Column) -> Column:
        def append_byte(acc: Column, shift: Column) -> Column:
            rest = F.call_function("shiftrightunsigned", value, shift)
            return F.concat(
                acc,
                _low_byte(
                    F.when(rest.between(0, 127), rest).otherwise(rest.bitwiseOR(128))
                ),
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(value)) - 1, F.lit(7)),
            F.lit(b""),
            append_byte,
        )

    return let(number.cast("long"), encode)


def signed_varint(number: Column) -> Column:
    """Encode an integer as a ZigZag :func:`varint` (0, -1, 1, -2, ...), which keeps small negative values short."""
    as_long = number.cast("long")
    return varint(F.shiftleft(as_long, 1).bitwiseXOR(F.shiftright(as_long, 63)))


def floating_point(number: Column, width: int) -> Column:
    """Encode a float (4 bytes) or double (8 bytes) in little-endian order."""
    bits = F.when(
        number.isNotNull(),
        F.java_method(*map(F.lit, _RAW_BITS_METHODS[width]), number).cast("long"),
    )
    return let(
        bits,
        lambda value: F.concat(
            *(_low_byte(F.shiftright(value, 8 * i)) for i in range(width))
        ),
    )


def concat_bytes(parts: Column) -> Column:
    """Concatenate an array of byte strings."""
    return F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part))


def _low_byte(number: Column) -> Column:
    return F.substring(
        F.lit(bytes(range(256))), number.bitwiseAND(255).cast("int") + 1, 1
    )


class Cursors:
    """Per-row read offsets into a shared buffer. Each read advances the cursors of all the given ``rows``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self.data = data
        self.places = starts.copy()
        self.ends = ends

    @classmethod
    def over(cls, payloads: pa.Array) -> Cursors:
        """Create a cursor at the start of each payload."""
        array = payloads.cast(pa.large_binary())
        _, offset_buffer, data = array.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(np.frombuffer(data or b"", np.uint8), offsets[:-1], offsets[1:])

    def unfinished(self) -> Iterator[np.ndarray]:
        """Yield the indices of rows with unread bytes until all rows are consumed."""
        rows = np.arange(len(self.places))
        while len(rows := rows[self.places[rows] < self.ends[rows]]):
            yield rows

    def skip(self, rows: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Advance the cursors by ``sizes`` bytes and return their previous offsets."""
        starts = self.places[rows]
        if np.any((sizes < 0) | (sizes > self.ends[rows] - starts)):
            raise ValueError("a payload is cut short or doesn't fit its schema")
        self.places[rows] = starts + sizes
        return starts

    def varints(self, rows: np.ndarray) -> np.ndarray:
        """Decode one :func:`varint` from each row."""
        values = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        for shift in range(0, 64, 7):
            current_bytes = self.data[self.skip(rows[pending], 1)]
            values[pending] |= (current_bytes & 127).astype(np.int64) << shift
            if not len(pending := pending[current_bytes > 127]):
                return values
        raise ValueError("a payload holds an integer of more than 64 bits")

    def signed_varints(self, rows: np.ndarray) -> np.ndarray:
        """Decode one :func:`signed_varint` from each row."""
        values = self.varints(rows)
        return (values.view(np.uint64) >> 1).view(np.int64) ^ -(values & 1)

    def floating_points(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Decode one :func:`floating_point` value from each row."""
        return (
            self.data[self.skip(rows, width)[:, None] + np.arange(width)]
            .ravel()
            .view(f"<f{width}")
        )

    def byte_strings(self, rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Read a byte string of the given size from each row."""
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        content = self.data[
            np.repeat(self.skip(rows, sizes) - offsets[:-1], sizes)
            + np.arange(offsets[-1])
        ]
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(rows),
            [None, pa.py_buffer(offsets), pa.py_buffer(content)],
        )
