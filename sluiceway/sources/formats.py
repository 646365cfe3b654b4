"""Support for custom file formats.

A format only encodes Arrow batches to bytes and decodes them again. This module handles input splits,
cleanup of failed task attempts and atomic output commits for every format.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO, Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from sluiceway.functions.arrow_rows import iter_dicts
from sluiceway.operators.rows import repartition_work_items
from sluiceway.operators.user_code import Schema, split_ranges
from sluiceway.sources.paths import SharedPath, list_files, resolve_arrow_file_system

SPLIT_BYTES = 128 << 20


class FileFormat(Protocol):
    """A user-defined file format. Instances are serialized and sent to the executors."""

    suffix: str
    splittable: bool

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterable[bytes]:
        """Encode record batches as the byte blocks of a single file."""

    def decode(
        self, file: BinaryIO, file_name: str, start: int, end: int
    ) -> Iterable[pa.RecordBatch]:
        """Decode the records of a seekable file that start at a byte offset in ``[start, end)``."""


def write_files(
    df: DataFrame, folder: str, file_format: FileFormat, shards: int | None = None
) -> None:
    """Write a new folder with one file per partition, or ``shards`` evenly sized files.

    The folder is published only if every task succeeds, and contains the output of one successful attempt per task.
    """
    spark = df.sparkSession
    target = SharedPath(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    format_name = f"sluiceway_{uuid.uuid4().hex}"
    with target.parent.staging() as staging_path:
        writer = _AttemptWriter(file_format, str(staging_path))

        class Sink(DataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

            def writer(
                self, schema: StructType, overwrite: bool
            ) -> DataSourceArrowWriter:
                return writer

        spark.dataSource.register(Sink)
        (df.repartition(shards) if shards else df).write.format(format_name).mode(
            "append"
        ).save()
        (staging_path / "committed").move_to(target)


def read_files(
    spark: SparkSession,
    pattern: str,
    file_format: FileFormat,
    schema: Schema,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all files matching a glob pattern, using parallel byte-range splits if the format is splittable."""
    files_df = list_files(spark, pattern)
    if file_format.splittable:
        splits_df = split_ranges(files_df, "size", split_bytes)
    else:
        splits_df = repartition_work_items(files_df).withColumns(
            {"range_start": F.lit(0), "range_end": F.col("size")}
        )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in iter_dicts(batches):
            file_system, path = resolve_arrow_file_system(split["path"])
            with file_system.open_input_file(path) as file:
                yield from file_format.decode(
                    file, split["file_name"], split["range_start"], split["range_end"]
                )

    return splits_df.mapInArrow(read_splits, schema)


@dataclass
class _AttemptCommitMessage(WriterCommitMessage):
    shard: int
    file_name: str


@dataclass
class _AttemptWriter(DataSourceArrowWriter):
    """Writes one staging file per task attempt and commits only the successful attempt of each task."""

    file_format: FileFormat
    staging: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _AttemptCommitMessage:
        file_system, staging_path = resolve_arrow_file_system(self.staging)
        message = _AttemptCommitMessage(
            TaskContext.get().partitionId(), uuid.uuid4().hex
        )
        file_system.create_dir(staging_path)
        with file_system.open_output_stream(
            f"{staging_path}/{message.file_name}", compression=None
        ) as file:
            for block in self.file_format.encode(iterator):
                file.write(block)
        return message

    def commit(self, messages: Sequence[_AttemptCommitMessage]) -> None:
        file_system, staging_path = resolve_arrow_file_system(self.staging)
        file_system.create_dir(f"{staging_path}/committed")
        for message in messages:
            part_name = f"part-{message.shard:05d}-of-{len(messages):05d}{self.file_format.suffix}"
            file_system.move(
                f"{staging_path}/{message.file_name}",
                f"{staging_path}/committed/{part_name}",
            )
