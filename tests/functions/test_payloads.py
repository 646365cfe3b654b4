import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluiceway.functions.payloads import (
    AvroRecord,
    ProtoField,
    ProtoMessage,
    decode_payload,
    encode_payload,
)
from sluiceway.sources.avro import write_avro
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows

PROTO = ProtoMessage(
    [
        ProtoField(1, "flag", "bool"),
        ProtoField(2, "ratio", "double"),
        ProtoField(3, "tags", "string", repeated=True),
        ProtoField(
            20,
            "inner",
            ProtoMessage(
                [ProtoField(1, "number", "sint64"), ProtoField(2, "data", "bytes")]
            ),
        ),
    ]
)
AVRO = AvroRecord(
    json.loads(
        """{"type": "record", "name": "outer", "fields": [
        {"name": "flag", "type": "boolean"},
        {"name": "ratio", "type": ["double", "null"]},
        {"name": "tags", "type": {"type": "array", "items": "string"}},
        {"name": "inner", "type": ["null", {"type": "record", "name": "inner", "fields": [
            {"name": "number", "type": "long"}, {"name": "data", "type": "bytes"}]}]}]}"""
    )
)
RECORDS = [
    (False, None, [], None),
    (True, 0.0, ["", "é" * 100], (-(2**63), b"")),
    (True, -1.5, ["a"], (2**63 - 1, b"\0")),
]


@pytest.mark.parametrize("record_type", [PROTO, AVRO], ids=["protobuf", "avro"])
def test_nested_records_round_trip(spark, record_type):
    payload = encode_payload(F.struct("*"), record_type).alias("payload")
    payloads = spark.createDataFrame(RECORDS, record_type.spark_type()).select(payload)
    assert_rows_equal(
        payloads.select(decode_payload("payload", record_type).alias("record")).select(
            "record.*"
        ),
        RECORDS,
    )


def test_avro_payloads_match_spark_avro_writer(spark, tmp_path):
    records = spark.createDataFrame(RECORDS, AVRO.spark_type()).coalesce(1)
    write_avro(records, f"{tmp_path}/out", "uncompressed", writer_schema=AVRO.schema)
    container = next(tmp_path.glob("out/*.avro")).read_bytes()
    assert all(
        payload in container
        for (payload,) in collect_rows(
            records.select(encode_payload(F.struct("*"), AVRO))
        )
    )


def test_avro_rejects_unsupported_schema_and_truncated_payload():
    with pytest.raises(TypeError):
        AvroRecord(
            {
                "type": "record",
                "fields": [{"name": "either", "type": ["int", "string"]}],
            }
        ).spark_type()
    # Synthetic input: a string with a length prefix of four but only two bytes, followed by a valid payload.
    with pytest.raises(ValueError, match="cut short"):
        AvroRecord(
            {"type": "record", "fields": [{"name": "text", "type": "string"}]}
        ).read(pa.array([b"\x08ab", b"\x02c"]))


def test_protobuf_encoding_matches_reference_library_without_python_udf(spark):
    descriptor_pb2 = pytest.importorskip("google.protobuf.descriptor_pb2")
    name_part_type = ProtoMessage(
        [ProtoField(1, "name_part", "string"), ProtoField(2, "is_extension", "bool")]
    )
    option_type = ProtoMessage(
        [
            ProtoField(5, "negative_int_value", "int64"),
            ProtoField(2, "name", name_part_type, repeated=True),
            ProtoField(6, "double_value", "double"),
            ProtoField(7, "string_value", "bytes"),
        ]
    )
    records = [
        {
            "negative_int_value": number,
            "name": [{"name_part": "é" * bits * 2, "is_extension": bits % 2 == 0}]
            * (bits % 3),
            "double_value": number / 7 if bits % 5 else None,
            "string_value": bytes(bits) if bits % 7 else None,
        }
        for bits in range(64)
        for number in (2**bits - 1, -(2**bits))
    ]
    expected = [
        descriptor_pb2.UninterpretedOption(**record).SerializeToString()
        for record in records
    ]
    payloads = spark.createDataFrame(records, option_type.spark_type()).select(
        encode_payload(F.struct("*"), option_type)
    )
    assert [payload for (payload,) in payloads.collect()] == expected
    assert "EvalPython" not in get_physical_plan(payloads)
    assert option_type.read(pa.array(expected)).to_pylist() == records


def test_protobuf_decoding_handles_packed_unknown_and_repeated_fields():
    pair_type = ProtoMessage(
        [ProtoField(1, "left", "int32"), ProtoField(2, "right", "float")]
    )
    message_type = ProtoMessage(
        [
            ProtoField(1, "last", "int32"),
            ProtoField(2, "many", "sint32", repeated=True),
            ProtoField(3, "pair", pair_type),
        ]
    )
    payload = bytes.fromhex(
        "0801 1203010203 4a02ffff 1004 1a020807 1200 0802 1a05150000c03f"
    )
    assert message_type.read(pa.array([b"", payload])).to_pylist() == [
        {"last": None, "many": [], "pair": None},
        {"last": 2, "many": [-1, 1, -2, 2], "pair": {"left": 7, "right": 1.5}},
    ]


def test_avro_decoding_handles_multi_block_arrays():
    record_type = AvroRecord(
        {
            "type": "record",
            "fields": [{"name": "many", "type": {"type": "array", "items": "int"}}],
        }
    )
    payloads = pa.array([bytes.fromhex("03040204 0206 00"), b"\0"])
    assert record_type.read(payloads).to_pylist() == [{"many": [1, 2, 3]}, {"many": []}]


def test_null_record_round_trips_and_missing_required_value_raises(spark):
    record_type = AvroRecord(
        {"type": "record", "fields": [{"name": "share", "type": "float"}]}
    )
    round_tripped = decode_payload(
        encode_payload(F.col("record"), record_type), record_type
    )["share"]
    schema = "record struct<share: float>"
    assert_rows_equal(
        spark.createDataFrame([(None,), ((0.25,),)], schema).select(round_tripped),
        [(None,), (0.25,)],
    )
    with pytest.raises(Exception, match="lacks a value"):
        spark.createDataFrame([((None,),)], schema).select(
            encode_payload(F.col("record"), record_type)
        ).collect()
