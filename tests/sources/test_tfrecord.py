import base64

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from sluiceway.sources.compression import Compression
from sluiceway.sources.crc32c import crc32c
from sluiceway.sources.tfrecord import read_tfrecords, write_tfrecords
from tests.comparison import assert_rows_equal

# A TFRecord file containing the single record "foo".
FOO_FILE = base64.b64decode("AwAAAAAAAACwmUkOZm9vYYq+/g==")


def bitwise_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked_checksum(data):
    crc = bitwise_crc32c(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=70) | st.binary(min_size=1).map(lambda chunk: chunk * 64),
        max_size=8,
    )
)
def test_crc32c_matches_bitwise_reference(values):
    sliced = pa.array([b"skipped", *values], pa.binary())[1:]
    assert crc32c(sliced).tolist() == list(map(bitwise_crc32c, values))


def test_crc32c_matches_standard_check_value():
    assert crc32c(pa.array([b"123456789"])).tolist() == [0xE3069283]


def test_written_bytes_match_reference_file(spark, tmp_path):
    write_tfrecords(
        spark.createDataFrame([("foo",)], "text string"),
        "text",
        f"{tmp_path}/out",
        shards=1,
    )
    assert (tmp_path / "out/part-00000-of-00001.tfrecord").read_bytes() == FOO_FILE


def test_zlib_round_trip_with_empty_shards(spark, tmp_path):
    records = [(b"",), (b"x" * 100_000,)]
    write_tfrecords(
        spark.createDataFrame(records, "data binary"),
        "data",
        f"{tmp_path}/out",
        5,
        Compression.DEFLATE,
    )
    assert len(list(tmp_path.glob("out/part-*-of-00005.tfrecord.deflate"))) == 5
    assert_rows_equal(
        read_tfrecords(spark, f"{tmp_path}/out/part-*").select("record"), records
    )


# These corruption cases are synthetic.
@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (FOO_FILE.replace(b"foo", b"fox"), "wrong checksum"),
        (FOO_FILE[:7] + b"\x7f" + FOO_FILE[8:], "wrong checksum"),
        (FOO_FILE[:-1], "cut record"),
        (FOO_FILE + FOO_FILE[:5], "cut record"),
    ],
    ids=["data", "length", "body", "header"],
)
def test_corrupt_file_fails_job(spark, tmp_path, content, problem):
    (tmp_path / "damaged").write_bytes(content)
    with pytest.raises(PythonException, match=problem):
        read_tfrecords(spark, str(tmp_path)).collect()
