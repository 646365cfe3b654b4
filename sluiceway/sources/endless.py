"""Support for custom unbounded sources in Structured Streaming."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyarrow import dataset as arrow_dataset
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.operators.user_code import Schema, as_schema
from sluiceway.sources.paths import resolve_arrow_file_system


class UnboundedSource(Protocol):
    """A streaming source made up of named splits, each with sequential offsets starting at 0."""

    def positions(self) -> dict[str, int]:
        """Return the current end offset (exclusive) of each split. New splits may appear at any time."""

    def read(self, split: str, offset: int) -> Iterator[pa.RecordBatch]:
        """Read the records in ``[offset, offset + 1)``. Runs in a task and must return the same records on replay."""

    def acknowledge(self, split: str, offset: int) -> None:
        """Acknowledge that all records before ``offset`` are committed and will not be read again."""


def read_unbounded(
    spark: SparkSession, source: UnboundedSource, schema: Schema
) -> DataFrame:
    """Read a source as a stream. Offsets are saved in the query's checkpoint and acknowledged one micro-batch later."""
    format_name = f"endless_{uuid.uuid4().hex}"

    class UnboundedDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _SplitReader(source, to_arrow_schema(schema))

    spark.dataSource.register(UnboundedDataSource)
    return spark.readStream.format(format_name).schema(as_schema(schema)).load()


@dataclass(frozen=True)
class SegmentFolderSource:
    """An :class:`UnboundedSource` over atomically published Parquet folders at ``<root>/<split>/<offset>/``.

    Each split's acknowledged offset is written to a ``_committed`` file so the producer can delete old segments.
    """

    root: str

    def positions(self) -> dict[str, int]:
        """Return each split's end offset: its highest segment number plus one."""
        file_system, root = resolve_arrow_file_system(self.root)

        def list_folders(path: str) -> list[str]:
            entries = file_system.get_file_info(
                arrow_fs.FileSelector(path, allow_not_found=True)
            )
            return [
                entry.base_name
                for entry in entries
                if not entry.is_file and entry.base_name[0] not in "._"
            ]

        return {
            split: max(map(int, list_folders(f"{root}/{split}")), default=-1) + 1
            for split in sorted(list_folders(root))
        }

    def read(self, split: str, offset: int) -> Iterator[pa.RecordBatch]:
        """Read one segment as Arrow record batches."""
        file_system, root = resolve_arrow_file_system(self.root)
        return arrow_dataset.dataset(
            f"{root}/{split}/{offset}", filesystem=file_system
        ).to_batches()

    def acknowledge(self, split: str, offset: int) -> None:
        """Write the offset to the split's ``_committed`` file."""
        file_system, root = resolve_arrow_file_system(self.root)
        with file_system.open_output_stream(
            f"{root}/{split}/_committed"
        ) as commit_file:
            commit_file.write(str(offset).encode())


@dataclass
class _SplitReader(DataSourceStreamReader):
    source: UnboundedSource
    layout: pa.Schema

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        return self.source.positions()

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> Sequence[InputPartition]:
        split_offsets = [
            (split, offset)
            for split, stop in end.items()
            for offset in range(start.get(split, 0), stop)
        ]
        return [
            InputPartition(split_offset) for split_offset in split_offsets or [None]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for batch in self.source.read(*partition.value) if partition.value else ():
            yield batch.select(self.layout.names).cast(self.layout)

    def commit(self, end: dict[str, int]) -> None:
        for split, offset in end.items():
            self.source.acknowledge(split, offset)
