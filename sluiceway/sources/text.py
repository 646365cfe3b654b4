"""Reading and writing text files."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.times import format_time
from sluiceway.operators.rows import repartition_work_items
from sluiceway.operators.windows import WINDOW
from sluiceway.session import get_shuffle_partitions
from sluiceway.sources.compression import (
    Compression,
    compress_blocks,
    open_decompressed,
)
from sluiceway.sources.paths import SharedPath, list_files, resolve_arrow_file_system

_LINE_SCHEMA = "path string, split long, place long, line string"
_BLOCK_CHARACTERS = 1 << 20
# File extensions from which Spark's reader infers a compression codec.
_INFERRED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_HEADER, _DATA, _FOOTER = range(3)
_CONCURRENT_RENAMES = 16
_WINDOW_MARKER = "w"
_WINDOW_BOUND_FORMAT = "yyyyMMdd'T'HHmmss"


def read_text(
    spark: SparkSession,
    pattern: str,
    compression: Compression = Compression.AUTO,
    header_lines: int = 0,
    keep_endings: bool = False,
) -> DataFrame:
    """Read files matching a pattern into ``path``, ``file_name``, ``line_id`` and ``line`` columns.

    Lines end at LF, CR or CRLF. ``line_id`` orders them by path and then by position in the file; its
    values are not stable across reads.

    Uses Spark's native reader, which splits large files, except for zip archives, ``keep_endings`` and
    codecs that Spark cannot infer from the extension. Those files are streamed in blocks, one task per file.
    """
    files_df = list_files(spark, pattern)
    if keep_endings or not _can_read_natively(compression, files_df):
        lines_df = _read_in_tasks(files_df, compression, header_lines, keep_endings)
    else:
        lines_df = _read_natively(spark, pattern, header_lines)
        if any(file.endswith(Compression.ZIP.ending) for file in files_df.inputFiles()):
            archives_df = files_df.filter(
                F.col("path").endswith(Compression.ZIP.ending)
            )
            lines_df = lines_df.unionByName(
                _read_in_tasks(archives_df, Compression.ZIP, header_lines, False)
            )
    file_name = F.substring_index("path", "/", -1)
    line_id = F.struct("path", "split", "place")
    return lines_df.select(
        "path", file_name.alias("file_name"), line_id.alias("line_id"), "line"
    )


def _can_read_natively(compression: Compression, files_df: DataFrame) -> bool:
    """Return whether Spark's reader applies this compression to every file. It cannot read headerless deflate."""
    match compression:
        case Compression.NONE:
            compressed_extensions = (*_INFERRED_EXTENSIONS, Compression.ZIP.ending)
            return not any(
                file.lower().endswith(compressed_extensions)
                for file in files_df.inputFiles()
            )
        case Compression.GZIP | Compression.BZIP2:
            return all(
                file.endswith(compression.ending) for file in files_df.inputFiles()
            )
    return compression == Compression.AUTO


def _read_natively(spark: SparkSession, pattern: str, header_lines: int) -> DataFrame:
    text_df = spark.read.text(pattern).filter(
        ~F.col("_metadata.file_name").endswith(Compression.ZIP.ending)
    )
    lines_df = text_df.select(
        F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        ).alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )

    def skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines_to_skip: dict[str, int] = {}
        for batch in batches:
            keep_mask = np.ones(batch.num_rows, bool)
            start = 0
            runs = pc.run_end_encode(
                pc.if_else(pc.equal(batch["split"], 0), batch["path"], None)
            )
            for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if path is not None:
                    num_skipped = min(
                        lines_to_skip.setdefault(path, header_lines), end - start
                    )
                    keep_mask[start : start + num_skipped] = False
                    lines_to_skip[path] -= num_skipped
                start = end
            yield batch.filter(keep_mask)

    return lines_df.mapInArrow(skip_headers, _LINE_SCHEMA) if header_lines else lines_df


def _read_in_tasks(
    files_df: DataFrame, compression: Compression, header_lines: int, keep_endings: bool
) -> DataFrame:
    def read_file(uri: str) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_arrow_file_system(uri)
        with file_system.open_input_file(path) as file:
            reader = io.TextIOWrapper(
                open_decompressed(file, compression.of_file(path)),
                "utf-8-sig",
                "replace",
                "",
            )
            offset = 0
            while num_lines := len(
                lines := pa.array(reader.readlines(_BLOCK_CHARACTERS), pa.string())
            ):
                columns = {
                    "path": pa.repeat(uri, num_lines),
                    "split": pa.repeat(0, num_lines),
                    "place": np.arange(offset, offset + num_lines),
                    "line": lines if keep_endings else pc.ascii_rtrim(lines, "\r\n"),
                }
                if offset + num_lines > header_lines:
                    yield pa.record_batch(columns).slice(max(header_lines - offset, 0))
                offset += num_lines

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                yield from read_file(uri)

    return repartition_work_items(files_df.select("path")).mapInArrow(
        read_files, _LINE_SCHEMA
    )


@dataclass(frozen=True)
class Sharding:
    """The shard count and file name template for an export.

    In ``template``, runs of ``S`` are replaced by the shard index and runs of ``N`` by the shard count.
    Without a ``count``, each input partition is written as one file, with no shuffle.
    """

    count: int | None = None
    template: str = "-SSSSS-of-NNNNN"
    suffix: str = ""

    def __post_init__(self) -> None:
        if self.count is not None and self.count < 1:
            raise ValueError(f"need at least one shard, got {self.count}")
        if self.count != 1 and "S" not in self.template:
            raise ValueError("the template must number the shards")

    def name(self, shard_index: int, num_shards: int) -> str:
        """Return the part of a shard's file name that follows the prefix."""
        values = {"S": shard_index, "N": num_shards}
        rendered = re.sub(
            "S+|N+",
            lambda match: str(values[match[0][0]]).zfill(len(match[0])),
            self.template,
        )
        return rendered + self.suffix


SINGLE_FILE = Sharding(1, template="")


def write_text(
    lines_df: DataFrame,
    prefix: str,
    sharding: Sharding = Sharding(),
    header: str | None = None,
    footer: str | None = None,
    compression: Compression = Compression.NONE,
    per_window: bool = False,
) -> list[str]:
    """Write the ``line`` column to files whose names start with ``prefix``, and return their paths.

    ``per_window`` writes separate shards for each window, named by its bounds in UTC. Files are staged
    and renamed only after all of them are complete. Existing files are never overwritten.
    """
    spark = lines_df.sparkSession
    target = SharedPath(spark, prefix)
    bounds = (
        [format_time(bound, _WINDOW_BOUND_FORMAT) for bound in WINDOW]
        if per_window
        else []
    )
    output_df = lines_df.select(
        F.concat_ws("-", F.lit(_WINDOW_MARKER), *bounds).alias("window"), "line"
    )
    header_footer = {
        role: text
        for role, text in {_HEADER: header, _FOOTER: footer}.items()
        if text is not None
    }
    num_shards = sharding.count or (
        get_shuffle_partitions(spark) if header_footer else None
    )
    if num_shards:
        output_df = _repartition_by_shard(
            output_df, num_shards, header_footer, per_window
        )
    with target.parent.staging() as staging:
        output_df.write.partitionBy(output_df.drop("line").columns).text(
            str(staging), compression.value
        )
        folders = staging.names() if per_window else [f"window={_WINDOW_MARKER}"]
        moves = []
        for folder in folders:
            files = _ensure_shard_files(staging / folder, num_shards, compression)
            stem = f"{target}{folder.removeprefix(f'window={_WINDOW_MARKER}')}"
            for shard_index, file in enumerate(files):
                moves.append(
                    (
                        file,
                        SharedPath(
                            spark,
                            stem
                            + sharding.name(shard_index, len(files))
                            + compression.ending,
                        ),
                    )
                )
        if existing_paths := [
            str(output_path) for _, output_path in moves if output_path.exists()
        ]:
            raise FileExistsError(existing_paths[0])
        with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
            list(pool.map(lambda move: move[0].move_to(move[1]), moves))
    return [str(output_path) for _, output_path in moves]


def _repartition_by_shard(
    df: DataFrame, num_shards: int, header_footer: dict[int, str], per_window: bool
) -> DataFrame:
    """Shuffle each shard's lines into one partition, with the header first and the footer last.

    The hash is salted with the input partition ID so that duplicate lines don't all go to the same shard.
    """
    spark = df.sparkSession
    sharded_df = df.withColumns(
        {
            "shard": F.pmod(F.hash("line", F.spark_partition_id()), num_shards),
            "role": F.lit(_DATA),
        }
    )
    global_window_df = spark.range(1).select(F.lit(_WINDOW_MARKER).alias("window"))
    windows_df = df.select("window").distinct() if per_window else global_window_df
    shard_keys_df = windows_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    for role, text in header_footer.items():
        sharded_df = sharded_df.unionByName(
            shard_keys_df.withColumns({"line": F.lit(text), "role": F.lit(role)})
        )
    num_partitions = (
        max(num_shards, get_shuffle_partitions(spark)) if per_window else num_shards
    )
    partition_id = F.pmod(
        F.pmod(F.hash("window"), num_partitions) + F.col("shard"), num_partitions
    )
    return (
        sharded_df.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("window", "shard", "role")
        .drop("role")
    )


def _ensure_shard_files(
    folder: SharedPath, num_shards: int | None, compression: Compression
) -> list[SharedPath]:
    """Return a window's files in shard order, creating files for empty shards because Spark skips them."""
    if num_shards is None:
        return [folder / name for name in folder.names()]
    shard_dirs = [folder / f"shard={shard_index}" for shard_index in range(num_shards)]
    for shard_dir in shard_dirs:
        if not shard_dir.exists():
            (shard_dir / "empty").write(b"".join(compress_blocks([], compression)))
    return [shard_dir / shard_dir.names()[0] for shard_dir in shard_dirs]
