"""Encode and decode typed records as Protocol Buffers and Avro payloads.

Spark's ``to_avro`` and ``to_protobuf`` require optional packages; these functions do not. Encoding is a column
expression built from the schema. Decoding is vectorized, reading one field at a time across an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from sluiceway.functions.columns import ColumnOrName, let
from sluiceway.functions.wire import (
    Cursors,
    floating_point,
    concat_bytes,
    signed_varint,
    varint,
)

# Protocol Buffers wire types and their value sizes in bytes: 0 for variable length, -1 for unused wire types.
_VARINT = 0
_EIGHT_BYTES = 1
_SIZED = 2
_FOUR_BYTES = 5
_WIRE_SIZES = np.array([0, 8, 0, -1, -1, 4, -1, -1])


class RecordType(Protocol):
    """The schema of a payload."""

    def spark_type(self) -> StructType:
        """Return the Spark schema of a decoded payload."""

    def write(self, record: Column) -> Column:
        """Encode a struct as a payload; return null if a required value is missing."""

    def read(self, payloads: pa.Array) -> pa.StructArray:
        """Decode an array of non-null payloads into records."""


def encode_payload(record: Column, record_type: RecordType) -> Column:
    """Encode a struct column as payloads, matching fields by name. A null in a required field fails the job."""
    missing_value_error = F.raise_error(
        "a record lacks a value that its schema requires"
    )
    return let(
        record,
        lambda value: F.when(
            value.isNotNull(), F.coalesce(record_type.write(value), missing_value_error)
        ),
    )


def decode_payload(payload: ColumnOrName, record_type: RecordType) -> Column:
    """Decode a payload column into structs, preserving nulls. A payload that violates the schema fails the job."""
    arrow_type = to_arrow_type(record_type.spark_type())

    def decode(payloads: pa.Array) -> pa.Array:
        records = record_type.read(payloads.drop_null()).cast(arrow_type)
        return _with_nulls(records, payloads.is_valid().to_numpy(zero_copy_only=False))

    return F.arrow_udf(decode, record_type.spark_type())(payload)


class _Codec(NamedTuple):
    """Encoder and decoder for a Spark type. The decoder reads from selected rows of :class:`Cursors`."""

    data_type: DataType
    write: Callable[[Column], Column]
    read: Callable[[Cursors, np.ndarray], pa.Array]


def _scalar_codec(data_type: DataType, write: Callable, read: Callable) -> _Codec:
    arrow_type = to_arrow_type(data_type)
    return _Codec(
        data_type,
        lambda value: write(value.cast(data_type)),
        lambda cursors, rows: pa.array(read(cursors, rows)).cast(arrow_type),
    )


def _length_prefixed_codec(
    data_type: DataType, write_size: Callable, read_sizes: Callable
) -> _Codec:
    def write(value: Column) -> Column:
        return F.concat(write_size(F.octet_length(value)), value.cast("binary"))

    def read(cursors: Cursors, rows: np.ndarray) -> pa.Array:
        return cursors.byte_strings(rows, read_sizes(cursors, rows)).cast(
            to_arrow_type(data_type)
        )

    return _Codec(data_type, write, read)


_BOOLEAN = _scalar_codec(BooleanType(), varint, Cursors.varints)
_SIGNED_INT = _scalar_codec(IntegerType(), signed_varint, Cursors.signed_varints)
_SIGNED_LONG = _scalar_codec(LongType(), signed_varint, Cursors.signed_varints)
_FLOAT = _scalar_codec(
    FloatType(),
    partial(floating_point, width=4),
    partial(Cursors.floating_points, width=4),
)
_DOUBLE = _scalar_codec(
    DoubleType(),
    partial(floating_point, width=8),
    partial(Cursors.floating_points, width=8),
)

# Scalar codecs for both formats, keyed by type name. Protocol Buffers entries also include the wire type.
_PROTO_SCALARS = {
    "bool": (_VARINT, _BOOLEAN),
    "int32": (_VARINT, _scalar_codec(IntegerType(), varint, Cursors.varints)),
    "int64": (_VARINT, _scalar_codec(LongType(), varint, Cursors.varints)),
    "sint32": (_VARINT, _SIGNED_INT),
    "sint64": (_VARINT, _SIGNED_LONG),
    "float": (_FOUR_BYTES, _FLOAT),
    "double": (_EIGHT_BYTES, _DOUBLE),
    "string": (_SIZED, _length_prefixed_codec(StringType(), varint, Cursors.varints)),
    "bytes": (_SIZED, _length_prefixed_codec(BinaryType(), varint, Cursors.varints)),
}
_AVRO_SCALARS = {
    "boolean": _BOOLEAN,
    "int": _SIGNED_INT,
    "long": _SIGNED_LONG,
    "float": _FLOAT,
    "double": _DOUBLE,
    "string": _length_prefixed_codec(
        StringType(), signed_varint, Cursors.signed_varints
    ),
    "bytes": _length_prefixed_codec(
        BinaryType(), signed_varint, Cursors.signed_varints
    ),
}


class ProtoField(NamedTuple):
    """A message field, optional unless ``repeated``. ``kind`` is a scalar type name or a nested message."""

    number: int
    name: str
    kind: str | ProtoMessage
    repeated: bool = False

    @property
    def tag(self) -> int:
        """The tag (field number and wire type) that precedes each encoded value."""
        return self.number << 3 | (
            _PROTO_SCALARS[self.kind][0] if isinstance(self.kind, str) else _SIZED
        )


@dataclass(frozen=True)
class ProtoMessage:
    """A Protocol Buffers message. Nulls are omitted; zeros and empty strings are written.

    Decoding accepts fields in any order, skips unknown fields and supports packed repeated fields. If a
    singular field occurs more than once, the last scalar value wins and nested messages are merged.
    """

    fields: Sequence[ProtoField]

    def spark_type(self) -> StructType:
        """Return the Spark schema of a decoded payload."""
        schema = StructType()
        for _, name, kind, repeated in self.fields:
            base_type = (
                _PROTO_SCALARS[kind][1].data_type
                if isinstance(kind, str)
                else kind.spark_type()
            )
            schema.add(name, ArrayType(base_type) if repeated else base_type)
        return schema

    def write(self, record: Column) -> Column:
        """Encode a struct as a payload, in field number order."""
        return F.concat(
            *(_write_field(field, record[field.name]) for field in sorted(self.fields))
        )

    def read(self, payloads: pa.Array) -> pa.StructArray:
        """Decode an array of non-null payloads into records."""
        return _read_messages(
            self, Cursors.over(payloads), np.arange(len(payloads)), len(payloads)
        )


def _write_field(field: ProtoField, value: Column) -> Column:
    def encode_with_tag(item: Column) -> Column:
        if isinstance(field.kind, str):
            content = _PROTO_SCALARS[field.kind][1].write(item)
        else:
            content = let(field.kind.write(item), _PROTO_SCALARS["bytes"][1].write)
        tag = F.lit(bytes([field.tag])) if field.tag < 128 else varint(F.lit(field.tag))
        return F.when(item.isNull(), F.lit(b"")).otherwise(F.concat(tag, content))

    return (
        F.coalesce(concat_bytes(F.transform(value, encode_with_tag)), F.lit(b""))
        if field.repeated
        else encode_with_tag(value)
    )


def _read_messages(
    message: ProtoMessage,
    cursors: Cursors,
    record_indices: np.ndarray,
    num_records: int,
) -> pa.StructArray:
    """Decode ``num_records`` records. ``record_indices`` maps each cursor's message fragment to its record."""
    span_batches = [np.empty((4, 0), np.int64)]
    for rows in cursors.unfinished():
        tags = cursors.varints(rows)
        starts = cursors.places[rows]
        wire_types = tags & 7
        sizes = _WIRE_SIZES[wire_types]
        sizes[wire_types == _SIZED] = cursors.varints(rows[wire_types == _SIZED])
        cursors.varints(rows[wire_types == _VARINT])
        span_batches.append(
            np.stack(
                [starts, cursors.skip(rows, sizes) + sizes, tags, record_indices[rows]]
            )
        )
    field_spans = np.hstack(span_batches)
    starts, ends, tags, parent_indices = field_spans[
        :, np.argsort(field_spans[0], kind="stable")
    ]

    columns = []
    for field in message.fields:
        is_packed = (
            (tags == field.number << 3 | _SIZED) & (tags != field.tag) & field.repeated
        )
        field_mask = (tags == field.tag) | is_packed
        field_cursors = Cursors(cursors.data, starts[field_mask], ends[field_mask])
        # Skip the length prefix of packed fields and nested messages; the cursors' end offsets already reflect it.
        field_cursors.varints(
            np.flatnonzero(is_packed[field_mask] | isinstance(field.kind, ProtoMessage))
        )
        columns.append(
            _read_field(field, field_cursors, parent_indices[field_mask], num_records)
        )
    return pa.StructArray.from_arrays(columns, [field.name for field in message.fields])


def _read_field(
    field: ProtoField, cursors: Cursors, parent_indices: np.ndarray, num_records: int
) -> pa.Array:
    if isinstance(field.kind, str):
        codec = _PROTO_SCALARS[field.kind][1]
        rows, items = _merge_in_row_order(
            [(rows, codec.read(cursors, rows)) for rows in cursors.unfinished()], codec
        )
        parent_indices = parent_indices[rows]
    elif field.repeated:
        items = _read_messages(
            field.kind, cursors, np.arange(len(parent_indices)), len(parent_indices)
        )
    else:
        parent_indices, record_indices = np.unique(parent_indices, return_inverse=True)
        items = _read_messages(field.kind, cursors, record_indices, len(parent_indices))
    offsets = np.searchsorted(parent_indices, np.arange(num_records + 1))
    if field.repeated:
        return pa.ListArray.from_arrays(offsets, items)
    return items.take(pa.array(offsets[1:] - 1, mask=np.diff(offsets) == 0))


@dataclass(frozen=True)
class AvroRecord:
    """A raw Avro record with no header. Its schema may use scalars, records, arrays and nullable unions."""

    schema: Mapping[str, Any]

    def spark_type(self) -> StructType:
        """Return the Spark schema of a decoded payload."""
        return _avro_codec(self.schema).data_type

    def write(self, record: Column) -> Column:
        """Encode a struct as a payload; return null if a required value is missing."""
        return _avro_codec(self.schema).write(record)

    def read(self, payloads: pa.Array) -> pa.StructArray:
        """Decode an array of non-null payloads into records."""
        return _avro_codec(self.schema).read(
            Cursors.over(payloads), np.arange(len(payloads))
        )


def _avro_codec(schema: Any) -> _Codec:
    match schema:
        case str(scalar) | {"type": str(scalar)} if scalar in _AVRO_SCALARS:
            return _AVRO_SCALARS[scalar]
        case ["null", value_schema] | [value_schema, "null"]:
            return _nullable_codec(_avro_codec(value_schema), schema.index("null"))
        case {"type": "array", "items": items}:
            return _array_codec(_avro_codec(items))
        case {"type": "record", "fields": fields}:
            return _record(
                {field["name"]: _avro_codec(field["type"]) for field in fields}
            )
    raise TypeError(f"unsupported Avro schema: {schema!r}")


def _nullable_codec(value_codec: _Codec, null_branch: int) -> _Codec:
    def write(value: Column) -> Column:
        null_prefix, value_prefix = (
            F.lit(bytes([2 * branch])) for branch in (null_branch, 1 - null_branch)
        )
        return F.when(value.isNull(), null_prefix).otherwise(
            F.concat(value_prefix, value_codec.write(value))
        )

    def read(cursors: Cursors, rows: np.ndarray) -> pa.Array:
        is_not_null = cursors.signed_varints(rows) != null_branch
        return _with_nulls(value_codec.read(cursors, rows[is_not_null]), is_not_null)

    return _Codec(value_codec.data_type, write, read)


def _array_codec(item_codec: _Codec) -> _Codec:
    """Build a codec for Avro arrays.

    Items are stored in count-prefixed blocks, terminated by a count of 0. A negative count is followed
    by the block's size in bytes.
    """

    def write(values: Column) -> Column:
        block = F.concat(
            signed_varint(F.size(values)),
            concat_bytes(F.transform(values, item_codec.write)),
        )
        return F.concat(
            F.when(F.size(values) == 0, F.lit(b"")).otherwise(block), F.lit(b"\0")
        )

    def read(cursors: Cursors, rows: np.ndarray) -> pa.Array:
        active = np.arange(len(rows))
        remaining = np.zeros(len(rows), np.int64)
        batches = []
        while len(active):
            at_block_start = active[remaining[active] == 0]
            counts = cursors.signed_varints(rows[at_block_start])
            cursors.varints(rows[at_block_start[counts < 0]])
            remaining[at_block_start] = np.abs(counts)
            active = active[remaining[active] > 0]
            batches.append((active, item_codec.read(cursors, rows[active])))
            remaining[active] -= 1
        parent_indices, items = _merge_in_row_order(batches, item_codec)
        return pa.ListArray.from_arrays(
            np.searchsorted(parent_indices, np.arange(len(rows) + 1)), items
        )

    return _Codec(ArrayType(item_codec.data_type), write, read)


def _record(field_codecs: Mapping[str, _Codec]) -> _Codec:
    def write(record: Column) -> Column:
        return F.when(
            record.isNotNull(),
            F.concat(
                *(codec.write(record[name]) for name, codec in field_codecs.items())
            ),
        )

    def read(cursors: Cursors, rows: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [codec.read(cursors, rows) for codec in field_codecs.values()],
            list(field_codecs),
        )

    fields = [
        StructField(name, codec.data_type) for name, codec in field_codecs.items()
    ]
    return _Codec(StructType(fields), write, read)


def _merge_in_row_order(
    batches: Sequence[tuple[np.ndarray, pa.Array]], item_codec: _Codec
) -> tuple[np.ndarray, pa.Array]:
    """Concatenate ``(rows, values)`` batches and stable-sort them so that each row's values are contiguous."""
    rows = np.concatenate([np.empty(0, np.int64), *(rows for rows, _ in batches)])
    values = pa.chunked_array(
        [values for _, values in batches], to_arrow_type(item_codec.data_type)
    ).combine_chunks()
    order = np.argsort(rows, kind="stable")
    return rows[order], values.take(order)


def _with_nulls(values: pa.Array, is_not_null: np.ndarray) -> pa.Array:
    return values.take(pa.array(np.cumsum(is_not_null) - 1, mask=~is_not_null))
