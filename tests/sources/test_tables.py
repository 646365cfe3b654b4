import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sluiceway.plans.warehouse.tables import catalog_partition_load
from sluiceway.sources.scratch import CHECKPOINT_SETTING, create_scratch_folder
from sluiceway.sources.tables import (
    CreateDisposition,
    FolderTable,
    TableMissingError,
    TableNotEmptyError,
    WriteDisposition,
    open_table,
    read_table,
    write_table,
)
from tests.comparison import assert_rows_equal, get_physical_plan


@pytest.fixture(params=["folder", "catalog"])
def table(request, tmp_path):
    return (
        f"{tmp_path}/table"
        if request.param == "folder"
        else f"table_{uuid.uuid4().hex}"
    )


def test_create_and_write_dispositions(spark, table):
    with pytest.raises(TableMissingError):
        write_table(
            spark.range(1), table, WriteDisposition.APPEND, CreateDisposition.NEVER
        )
    assert not open_table(spark, table).exists()
    write_table(spark.range(0), table)
    write_table(
        spark.range(1), table, WriteDisposition.IF_EMPTY, CreateDisposition.NEVER
    )
    with pytest.raises(TableNotEmptyError):
        write_table(spark.range(5), table)
    write_table(spark.range(2), table, WriteDisposition.APPEND)
    assert_rows_equal(read_table(spark, table), [(0,), (0,), (1,)])
    write_table(spark.range(7, 8), table, WriteDisposition.TRUNCATE)
    assert_rows_equal(read_table(spark, table), [(7,)])


def test_append_matches_columns_by_name_and_type(spark, table):
    df = spark.createDataFrame([("a", "b")], "first string, second string")
    write_table(df, table)
    write_table(df.select("second", "first"), table, WriteDisposition.APPEND)
    with pytest.raises(TypeError):
        write_table(df.withColumn("first", F.lit(1)), table, WriteDisposition.APPEND)
    assert_rows_equal(read_table(spark, table), [("a", "b")] * 2)


@pytest.mark.parametrize("write", [WriteDisposition.APPEND, WriteDisposition.TRUNCATE])
def test_failed_write_leaves_folder_table_unchanged(spark, tmp_path, write):
    write_table(spark.range(2), str(tmp_path))
    failing_df = spark.range(9).select(
        F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error("no")).alias("id")
    )
    with pytest.raises(PySparkException):
        write_table(failing_df, str(tmp_path), write)
    assert_rows_equal(read_table(spark, str(tmp_path)), [(0,), (1,)])


def test_append_once_is_idempotent_per_load_id(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    assert [
        table.append_once(spark.range(1), load_id) for load_id in ("a", "a", "b")
    ] == [True, False, True]
    assert_rows_equal(table.read(), [(0,), (0,)])


def test_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path), WriteDisposition.TRUNCATE)
    assert [file.name for file in tmp_path.iterdir()] == ["precious"]


def test_partition_filter_prunes_partitions(spark, odd_dir):
    events_df = catalog_partition_load(spark, odd_dir)
    assert "Filter " not in get_physical_plan(events_df)
    assert all(
        "added_month=2023-" in file or "added_month=unknown" in file
        for file in events_df.inputFiles()
    )


def test_scratch_folders_are_created_under_shared_checkpoint_directory(spark):
    assert create_scratch_folder(spark, "test").startswith(
        f"file:{spark.conf.get(CHECKPOINT_SETTING)}/"
    )
