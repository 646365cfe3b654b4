"""Access to external systems through the Spark connectors on the deployment's classpath.

A job that takes a :class:`Connector` runs unchanged against any system or against plain files.
See each Spark connector's documentation for its format name and options.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

_FILE_FORMATS = ("parquet", "orc", "json", "csv")


@dataclass(frozen=True)
class Connector:
    """The format name and options of a Spark data source."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, settings: Mapping[str, str]) -> Connector:
        """Build a connector from a flat mapping of ``format`` and options, as passed on the command line."""
        return cls(
            settings["format"],
            {key: value for key, value in settings.items() if key != "format"},
        )

    def with_options(self, options: Mapping[str, str]) -> Connector:
        """Return a copy of this connector with ``options`` merged in."""
        return Connector(self.format, {**self.options, **options})

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the source as a batch DataFrame with filter pushdown. ``schema`` applies only to file formats."""
        return spark.read.load(
            format=self.format, schema=self._declared(schema), **self.options
        )

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read new rows as a stream. The source acknowledges them once their micro-batch is committed."""
        return spark.readStream.load(
            format=self.format, schema=self._declared(schema), **self.options
        )

    def write(self, rows: DataFrame) -> None:
        """Append rows in bulk, writing from all tasks in parallel."""
        rows.write.save(format=self.format, mode="append", **self.options)

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for use with ``StreamRun.to_writer``."""
        return stream_df.writeStream.format(self.format).options(**self.options)

    def _declared(self, schema: str) -> str | None:
        return schema if self.format in _FILE_FORMATS else None


def files(folder: str, file_format: str = "parquet") -> Connector:
    """Return a connector for a folder of files, such as a system's archive or export."""
    return Connector(file_format, {"path": folder})


def kafka(bootstrap_servers: str) -> Connector:
    """Return a Kafka connector for use with ``broker_log``."""
    return Connector("kafka", {"kafka.bootstrap.servers": bootstrap_servers})


def socket(host: str, port: int) -> Connector:
    """Return a connector that reads text lines from a socket. It is not replayable, so use it only for testing."""
    return Connector("socket", {"host": host, "port": str(port)})
