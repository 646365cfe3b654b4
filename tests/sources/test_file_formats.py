import re
from zlib import crc32

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sluiceway.operators.assertions import ContentsMismatchError
from sluiceway.plans.exchange.arrow_blocks import ArrowBlockFormat
from sluiceway.session import default_settings
from sluiceway.sources.avro import read_avro, read_avro_metadata, write_avro
from sluiceway.sources.chunks import (
    parse_lines,
    read_stored_files,
    store_files,
    stream_parser,
)
from sluiceway.sources.formats import read_files, write_files
from sluiceway.sources.hadoop import SEQUENCE_FILES, InputFormat, read_pairs
from sluiceway.sources.xml import read_xml, write_xml
from tests.comparison import assert_rows_equal, collect_rows


def test_avro_round_trip_preserves_metadata(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    metadata = {"owner": "tests", "version": 2}
    write_avro(spark.range(3), output_dir, metadata=metadata)
    assert read_avro_metadata(spark, output_dir) == metadata
    assert_rows_equal(read_avro(spark, f"{output_dir}/*.avro"), [(0,), (1,), (2,)])
    assert all(b"deflate" in file.read_bytes() for file in tmp_path.glob("out/*.avro"))


@pytest.mark.parametrize("charset", ["UTF-8", "ISO-8859-1"])
def test_xml_validates_characters_and_root_element(spark, tmp_path, charset):
    output_dir = f"{tmp_path}/out"
    schema = "name string, cars array<string>"
    trains_df = spark.createDataFrame(
        [(" é<&> ", ["a", ""]), ("bell", ["\x07"])], schema
    )
    assert_rows_equal(
        write_xml(trains_df, output_dir, "trains", "train", charset),
        [("bell", ["\x07"], "forbidden_character")],
    )
    assert_rows_equal(
        read_xml(spark, output_dir, "trains", "train", schema, charset),
        [(" é<&> ", ["a", ""])],
    )
    with pytest.raises(ContentsMismatchError, match="root element"):
        read_xml(spark, output_dir, "boats", "train", schema, charset)


@pytest.mark.parametrize("split_bytes", [13, 700, 1 << 20])
def test_results_are_independent_of_split_size(spark, tmp_path, split_bytes):
    df = spark.range(500).withColumn(
        "text", F.when(F.col("id") > 0, F.repeat(F.lit("x"), F.col("id") % 3))
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        write_files(df, f"{tmp_path}/out", ArrowBlockFormat(), shards=2)
    assert_rows_equal(
        read_files(
            spark, f"{tmp_path}/out", ArrowBlockFormat(), df.schema, split_bytes
        ),
        collect_rows(df),
    )


def test_output_is_not_committed_if_any_writer_fails(spark, tmp_path):
    class FailingFormat(ArrowBlockFormat):
        def encode(self, batches):
            for batch in batches:
                yield from super().encode([batch])
                if 99 in batch["id"].to_pylist():
                    raise OSError("disk on fire")

    with pytest.raises(PySparkException, match="disk on fire"):
        write_files(
            spark.range(0, 100, numPartitions=4), f"{tmp_path}/out", FailingFormat()
        )
    assert not (tmp_path / "out").exists()


def test_reads_hadoop_input_formats_by_class_name(spark, tmp_path):
    (tmp_path / "pairs").write_text("a=1\nb=\n")
    hadoop_conf = {"mapreduce.input.keyvaluelinerecordreader.key.value.separator": "="}
    text_format = InputFormat(
        "org.apache.hadoop.mapreduce.lib.input.KeyValueTextInputFormat",
        "string",
        "string",
        hadoop_conf,
    )
    assert_rows_equal(
        read_pairs(spark, f"{tmp_path}/pairs", text_format, F.ascii, F.length),
        [(97, 1), (98, 0)],
    )
    spark.sparkContext.parallelize([(2**40, "x"), (2**41, "")]).saveAsSequenceFile(
        f"{tmp_path}/binary"
    )
    sequence_format = InputFormat(SEQUENCE_FILES, "bigint", "string")
    assert_rows_equal(
        read_pairs(spark, f"{tmp_path}/binary", sequence_format),
        [(2**40, "x"), (2**41, "")],
    )


@pytest.mark.parametrize("chunk_bytes", [1, 2, 5])
def test_reads_characters_and_line_endings_across_chunk_boundaries(
    spark, tmp_path, chunk_bytes
):
    texts = [
        "",
        "\n",
        "\r\n\r\r\n\n",
        "a\r\nbc\rdé\U0001f600\n\nlast",
        "a long line without an ending\r",
        None,
    ]
    files_df = spark.createDataFrame(enumerate(texts), "id long, text string")
    store_files(files_df, "id", "text", str(tmp_path), chunk_bytes)
    expected = [
        (file_id, line_number, line.rstrip("\r\n"))
        for file_id, text in enumerate(texts)
        for line_number, line in enumerate(
            re.findall(r"[^\r\n]*(?:\r\n|\r|\n)|.+", text or ""), 1
        )
    ]
    assert_rows_equal(
        read_stored_files(spark, str(tmp_path), parse_lines).drop("chunk_count"),
        expected,
    )
    whole_file_parser = stream_parser(
        lambda file: [(file.read().decode(),)], "text string"
    )
    assert_rows_equal(
        read_stored_files(spark, str(tmp_path), whole_file_parser),
        [pair for pair in enumerate(texts) if pair[1]],
    )


def test_chunks_large_binary_file_in_linear_time(spark, tmp_path):
    content = bytes(range(256)) * 20_000
    store_files(
        spark.createDataFrame([(1, content)], "id long, data binary"),
        "id",
        "data",
        str(tmp_path),
        64,
    )
    checksums_df = read_stored_files(
        spark,
        str(tmp_path),
        stream_parser(lambda file: [(crc32(file.read()),)], "crc long"),
    )
    assert_rows_equal(checksums_df, [(1, crc32(content))])


def test_line_numbers_are_consecutive_across_splits_of_large_file(spark, tmp_path):
    text = "".join(f"{number}\r\n" for number in range(1, 50_001))
    store_files(
        spark.createDataFrame([(1, text)], "id long, text string"),
        "id",
        "text",
        str(tmp_path),
        5,
    )
    lines_df = read_stored_files(spark, str(tmp_path), parse_lines).select(
        "line_number", "line"
    )
    assert_rows_equal(lines_df, [(number, str(number)) for number in range(1, 50_001)])


def test_reads_latest_version_of_rewritten_file(spark, tmp_path):
    for files in (
        [(1, "ab\ncd\nef"), (2, "kept"), (3, "emptied")],
        [(1, "ab\ncd"), (1, "ab\ncd"), (3, "")],
    ):
        store_files(
            spark.createDataFrame(files, "id long, text string"),
            "id",
            "text",
            str(tmp_path),
            2,
        )
    lines_df = read_stored_files(spark, str(tmp_path), parse_lines)
    assert_rows_equal(
        lines_df.select("file_id", "line"), [(1, "ab"), (1, "cd"), (2, "kept")]
    )
