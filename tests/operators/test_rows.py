import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.times import SECOND
from sluiceway.operators.assertions import (
    ContentsMismatchError,
    assert_all,
    assert_same_rows,
    diff_rows,
)
from sluiceway.operators.metrics import Metrics, counter, distribution, gauge
from sluiceway.operators.records import (
    conform_to_schema,
    to_interchange_lines,
    parse_json,
)
from sluiceway.operators.rows import (
    partition,
    repartition_round_robin,
    reassign_timestamps,
    route,
    union_all,
)
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows


def test_partition_returns_disjoint_outputs(spark):
    low_df, high_df, empty_df = partition(spark.range(4), 3, F.floor(F.col("id") / 3))
    assert (collect_rows(low_df), collect_rows(high_df), collect_rows(empty_df)) == (
        [(0,), (1,), (2,)],
        [(3,)],
        [],
    )


@pytest.mark.parametrize("index", [-1, 2, None])
def test_partition_raises_on_out_of_range_index(spark, index):
    with pytest.raises(PySparkException, match="outside 0..1"):
        partition(spark.range(2), 2, F.when(F.col("id") == 0, 0).otherwise(index))[
            0
        ].collect()


def test_routes_row_to_multiple_outputs(spark):
    outputs = route(
        spark.range(4), {"even": F.col("id") % 2 == 0, "small": F.col("id") < 2}
    )
    assert (collect_rows(outputs["even"]), collect_rows(outputs["small"])) == (
        [(0,), (2,)],
        [(0,), (1,)],
    )


@pytest.mark.parametrize(("second", "problem"), [(4, "too_early"), (None, "null_time")])
def test_reassign_timestamps_raises_on_invalid_timestamp(spark, second, problem):
    def count_reassigned_rows(*seconds):
        df = spark.createDataFrame(
            [(10, new_time) for new_time in seconds], "old long, new long"
        )
        return reassign_timestamps(
            df, F.timestamp_seconds("old"), F.timestamp_seconds("new"), 5 * SECOND
        ).count()

    assert count_reassigned_rows(5, 99) == 2
    with pytest.raises(PySparkException, match=problem):
        count_reassigned_rows(5, second)


def test_union_resolves_columns_by_name_and_rejects_type_mismatch(spark):
    df = spark.createDataFrame([(1, "a")], "number int, text string")
    assert_rows_equal(union_all(df, df.select("text", "number"), df), [(1, "a")] * 3)
    with pytest.raises(TypeError):
        union_all(df, df.withColumn("number", F.col("number").cast("long")))


def test_round_robin_repartition_distributes_duplicates_evenly(spark):
    duplicates_df = spark.range(0, 400, numPartitions=1).select(F.lit("same"))
    partition_sizes_df = (
        repartition_round_robin(duplicates_df, 4)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert_rows_equal(partition_sizes_df.select("count"), [(100,)] * 4)


def test_parse_json_validates_nested_types_and_parses_once(spark):
    schema = StructType.fromDDL(
        "items array<struct<price: double not null, on: date, data: binary>>"
    )
    lines = {
        '{"items": [{"price": 1, "on": "2024-02-29", "data": "/w=="}, null], "x": 1, "x": 2}': None,
        '{"items": [{"price": "1"}]}': "wrong_type",
        '{"items": [{"on": "2024-02-29"}]}': "wrong_type",
        '{"items": {}}': "wrong_type",
        '{"items": []} trailing': "malformed",
    }
    accepted_df, rejected_df = parse_json(
        spark.createDataFrame([(line,) for line in lines], "line string"),
        "line",
        schema,
    )
    assert_rows_equal(accepted_df, [([(1.0, date(2024, 2, 29), b"\xff"), None],)])
    assert_rows_equal(rejected_df, list(lines.items())[1:])
    assert get_physical_plan(accepted_df).count("from_json") == 1


def test_conform_to_schema_reorders_widens_and_validates_nested_fields(spark):
    df = spark.createDataFrame(
        [((1,), 1), ((None,), 2), (None, 3)], "inner struct<a: int>, id int"
    )
    accepted_df, rejected_df = conform_to_schema(
        df, StructType.fromDDL("id long not null, inner struct<a: long not null>")
    )
    assert_rows_equal(accepted_df, [(1, (1,)), (3, None)])
    assert_rows_equal(rejected_df, [(2, (None,), "missing_required")])


def test_serializes_nested_values_to_interchange_format(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 10, tzinfo=UTC)
    row = ([(2**63 - 1, timestamp)], {"k": b"\0"}, Decimal("1.50"), float("nan"), None)
    schema = "`a.b` array<struct<n:long, at:timestamp>>, map map<string,binary>, price decimal(5,2), x double, no int"
    (line,) = to_interchange_lines(spark.createDataFrame([row], schema)).first()
    expected_element = {"n": "9223372036854775807", "at": "2024-03-10 02:30:10 UTC"}
    assert json.loads(line) == {
        "a.b": [expected_element],
        "map": {"k": "AA=="},
        "price": "1.50",
        "x": "NaN",
    }


def test_row_comparison_counts_duplicates_and_supports_pane_filter(spark):
    expected_df = spark.createDataFrame(
        [("EARLY", None), ("EARLY", None), ("LATE", 1)], "timing string, total int"
    )
    actual_df = spark.createDataFrame(
        [("LATE", 1), ("EARLY", None), ("EARLY", 2)], expected_df.schema
    )
    assert_rows_equal(
        diff_rows(expected_df, actual_df), [("EARLY", None, 2, 1), ("EARLY", 2, 0, 1)]
    )
    assert_same_rows(expected_df, actual_df, within=F.col("timing") == "LATE")
    with pytest.raises(ContentsMismatchError):
        assert_same_rows(expected_df, actual_df)
    with pytest.raises(ContentsMismatchError):
        assert_all(actual_df, F.col("total") > 0)


def test_reports_metrics_for_empty_input(spark):
    metrics = Metrics()
    empty = spark.range(5).filter("id > 9")
    observed_df = metrics.watch(
        empty, counter("rows"), *distribution("id", "id"), gauge("last", "id", ["id"])
    )
    observed_df.write.format("noop").mode("append").save()
    empty = dict.fromkeys(["id_min", "id_max", "id_mean", "last"])
    assert metrics.report() == {"rows": 0, "id_count": 0, "id_sum": 0, **empty}


def test_reports_metrics_when_job_output_is_empty(spark):
    metrics = Metrics()
    metrics.watch(spark.range(5), counter("rows")).filter("id > 9").groupBy(
        "id"
    ).count().repartition(2).collect()
    assert metrics.report() == {"rows": 5}
