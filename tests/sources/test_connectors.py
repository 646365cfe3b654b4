"""Connector tests that check the options passed to Spark, since no external system is available."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from sluiceway.sources import connectors
from sluiceway.sources.broker_log import RECORD_SCHEMA, read_log, build_seek_options
from sluiceway.sources.tables import read_table
from sluiceway.streaming.runs import StreamRun
from tests.comparison import assert_rows_equal


def second(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


def test_connector_passes_options_to_data_source(spark):
    class EchoDataSource(DataSource, DataSourceReader):
        @classmethod
        def name(cls):
            return "echo"

        def schema(self):
            return "option string, value string"

        def reader(self, schema):
            return self

        def read(self, partition):
            return iter(self.options.items())

    spark.dataSource.register(EchoDataSource)
    connector = connectors.Connector.of(
        {"format": "echo", "collection": "orders"}
    ).with_options({"paid": "true"})
    assert dict(connector.read(spark, "unused int").collect()) == {
        "collection": "orders",
        "paid": "true",
    }


def test_builds_seek_options_from_timestamp_or_offsets():
    assert build_seek_options("t", second(2))["startingTimestamp"] == "2000"
    assert build_seek_options("t", {1: 5}) == {
        "assign": '{"t": [1]}',
        "startingOffsets": '{"t": {"1": 5}}',
    }


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (None, [(0, 0), (0, 1), (1, 0), (1, 1)]),
        (second(11), [(0, 1), (1, 1)]),
        ({1: 1}, [(1, 1)]),
    ],
    ids=["everything", "from a time", "from offsets"],
)
def test_reads_archived_log_from_start_position(spark, tmp_path, start, expected):
    records = [
        (b"k", b"v", topic, partition, offset, second(10 + offset))
        for topic in "ab"
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    log_connector = connectors.files(f"{tmp_path}/log")
    log_connector.write(spark.createDataFrame(records, RECORD_SCHEMA))
    StreamRun(spark, f"{tmp_path}/checkpoint").to_table(
        read_log(spark, log_connector, "a", start), f"{tmp_path}/out"
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/out").select("partition", "offset"), expected
    )
