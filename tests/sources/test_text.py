import bz2
import gzip
import io
import zipfile
import zlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sluiceway.session import default_settings
from sluiceway.sources.compression import Compression
from sluiceway.sources.paths import list_files
from sluiceway.sources.text import SINGLE_FILE, Sharding, read_text, write_text
from tests.comparison import assert_rows_equal, get_physical_plan

CONTENT = "header\r\none\n\ré two".encode()
LINES = ["one", "", "é two"]


def zipped(data):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("first", data[:7])
        archive.writestr("second", data[7:])
    return buffer.getvalue()


COMPRESSORS = {
    Compression.NONE: bytes,
    Compression.GZIP: gzip.compress,
    Compression.BZIP2: bz2.compress,
    Compression.ZIP: zipped,
    Compression.DEFLATE: zlib.compress,
}


def list_visible_files(directory):
    return {
        file.name: file for file in directory.iterdir() if not file.name.startswith(".")
    }


def test_infers_compression_from_file_extension(spark, tmp_path):
    for compression, compress in COMPRESSORS.items():
        (tmp_path / f"a b+%{compression.ending}").write_bytes(compress(CONTENT))
    expected_sizes = [
        (name, file.stat().st_size)
        for name, file in list_visible_files(tmp_path).items()
    ]
    assert_rows_equal(
        list_files(spark, f"{tmp_path}/a*").select("file_name", "size"), expected_sizes
    )
    lines_df = read_text(spark, f"{tmp_path}/a*", header_lines=1).select(
        "file_name", "line"
    )
    assert_rows_equal(
        lines_df,
        [(name, line) for name in list_visible_files(tmp_path) for line in LINES],
    )


@pytest.mark.parametrize(
    ("compression", "pack"),
    [
        *COMPRESSORS.items(),
        (Compression.DEFLATE, lambda data: zlib.compress(data, wbits=-15)),
    ],
)
def test_explicit_compression_overrides_file_extension(
    spark, tmp_path, compression, pack
):
    (tmp_path / "misnamed.bz2").write_bytes(pack(CONTENT))
    assert_rows_equal(
        read_text(spark, str(tmp_path), compression, 1).select("line"),
        [(line,) for line in LINES],
    )


@pytest.mark.parametrize(
    "compression", [Compression.NONE, Compression.GZIP, Compression.BZIP2]
)
def test_uses_native_reader_when_explicit_compression_matches_extension(
    spark, tmp_path, compression
):
    (tmp_path / f"file{compression.ending}").write_bytes(
        COMPRESSORS[compression](CONTENT)
    )
    lines_df = read_text(spark, str(tmp_path), compression).select("line")
    assert_rows_equal(lines_df, [(line,) for line in ["header", *LINES]])
    assert "Arrow" not in get_physical_plan(lines_df)


def test_skips_header_and_preserves_order_across_blocks(spark, tmp_path):
    lines = [f"{number:01000}" for number in range(3000)]
    (tmp_path / "long.zip").write_bytes(zipped("\r\n".join(lines).encode()))
    result_df = read_text(
        spark, str(tmp_path), Compression.ZIP, header_lines=1500
    ).orderBy("line_id")
    assert result_df.toArrow()["line"].to_pylist() == lines[1500:]


def test_keep_endings_preserves_line_endings(spark, tmp_path):
    (tmp_path / "file").write_bytes(CONTENT)
    rows = (
        read_text(spark, str(tmp_path), keep_endings=True).orderBy("line_id").collect()
    )
    assert "".join(row.line for row in rows).encode() == CONTENT


def test_skips_header_once_and_preserves_order_across_splits(spark, tmp_path):
    (tmp_path / "file").write_text("\n".join(map(str, range(2_000))))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = (
            read_text(spark, str(tmp_path), header_lines=2).orderBy("line_id").collect()
        )
    assert [int(row.line) for row in rows] == list(range(2, 2_000))
    assert len({row.line_id.split for row in rows}) > 5


def test_writes_empty_shards(spark, tmp_path):
    empty_df = spark.createDataFrame([], "line string")
    write_text(
        empty_df,
        f"{tmp_path}/framed",
        Sharding(2, ".S.N"),
        "top",
        "end",
        Compression.BZIP2,
    )
    write_text(empty_df, f"{tmp_path}/bare", SINGLE_FILE, compression=Compression.BZIP2)
    contents = {
        name: bz2.decompress(file.read_bytes())
        for name, file in list_visible_files(tmp_path).items()
    }
    assert contents == {
        "framed.0.2.bz2": b"top\nend\n",
        "framed.1.2.bz2": b"top\nend\n",
        "bare.bz2": b"",
    }


def test_failed_write_leaves_no_output_files(spark, tmp_path):
    failing_df = spark.range(50).select(
        F.when(F.col("id") < 49, "fine")
        .otherwise(F.raise_error("broken"))
        .alias("line")
    )
    with pytest.raises(PySparkException, match="broken"):
        write_text(failing_df.coalesce(1), f"{tmp_path}/out")
    assert not list_visible_files(tmp_path)


def test_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "out-1").write_text("precious")
    with pytest.raises(FileExistsError):
        write_text(
            spark.range(9).select(F.hex("id").alias("line")),
            f"{tmp_path}/out",
            Sharding(2, "-S"),
        )
    assert {
        name: file.read_text() for name, file in list_visible_files(tmp_path).items()
    } == {"out-1": "precious"}
