"""Streaming test harness that publishes score events to a topic incrementally."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from sluiceway.functions.times import MINUTE
from sluiceway.sources.tables import read_table
from sluiceway.streaming.runs import StreamRun
from sluiceway.streaming.topics import create_heartbeat, publish, read_topic
from tests.comparison import collect_rows

SCHEMA = "id long, key string, score int, event_time timestamp, arrival_time timestamp"


def minute(offset_minutes):
    return datetime(2024, 3, 9, tzinfo=UTC) + offset_minutes * MINUTE


class StreamHarness:
    """Run a streaming query in steps that publish input, restart the query and return only new output rows."""

    def __init__(self, spark, base_dir, operator, columns):
        self.spark = spark
        self.folder = base_dir
        self.operator = operator
        self.columns = columns
        self.seen, self.report = Counter(), {}

    def send(self, *rows):
        """Publish (id, key, score, event minute, arrival minute) rows and return the new output."""
        timestamped_rows = [(*row[:3], minute(row[3]), minute(row[4])) for row in rows]
        publish(
            self.spark.createDataFrame(timestamped_rows, SCHEMA).coalesce(1),
            f"{self.folder}/topic",
        )
        return self.resume()

    def wait_until(self, target_minute):
        publish(
            create_heartbeat(self.spark, minute(target_minute)), f"{self.folder}/topic"
        )
        return self.resume()

    def resume(self):
        run = StreamRun(self.spark, f"{self.folder}/checkpoint")
        output_path = f"{self.folder}/output"
        self.report = run.to_table(
            self.operator(read_topic(self.spark, f"{self.folder}/topic", SCHEMA)),
            output_path,
        )
        rows = collect_rows(
            read_table(self.spark, output_path).selectExpr(*self.columns)
        )
        previously_seen, self.seen = self.seen, Counter(rows)
        return sorted((self.seen - previously_seen).elements())


@pytest.fixture
def script(spark, tmp_path):
    return lambda operator, *columns: StreamHarness(spark, tmp_path, operator, columns)
