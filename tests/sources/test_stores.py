from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sluiceway.plans.warehouse.cells import MUTATION_SCHEMA
from sluiceway.sources import cells, entities
from tests.comparison import assert_rows_equal, get_physical_plan

NOON = datetime(2024, 3, 9, 12, tzinfo=UTC)


@pytest.fixture
def store(spark, tmp_path):
    return entities.EntityStore(spark, str(tmp_path), "name/space", "kind")


def test_upsert_replaces_entire_entity_across_compactions(spark, store):
    store.delete(spark.range(1), "id")
    store.upsert(spark.range(4), "id", [F.lit("old").alias("text")])
    store.upsert(spark.range(2), "id", [F.lit(7).alias("number")])
    store.delete(spark.range(1, 3), "id")
    store.compact()
    store.upsert(spark.range(2, 3), "id", [F.lit(None).cast("string").alias("text")])
    expected = [("0", None, 7), ("2", None, None), ("3", "old", None)]
    assert_rows_equal(store.query().select("key_name", "properties.*"), expected)


def test_queries_are_scoped_to_ancestor_kind_and_namespace(spark, tmp_path, store):
    parents_df = spark.createDataFrame(
        [("shop",), ("shop/order",), ("shopper",), (None,)], "parent string"
    )
    for target_store in (
        store,
        entities.EntityStore(spark, str(tmp_path), "name", "space"),
    ):
        target_store.upsert(
            parents_df, F.lit("same"), ["parent"], ancestor=F.col("parent")
        )
    assert_rows_equal(
        store.query(ancestor="shop").select("ancestor"), [("shop",), ("shop/order",)]
    )
    store.delete_where(F.col("properties.parent") == "shop")
    assert_rows_equal(
        store.query().select("ancestor"), [("shop/order",), ("shopper",), (None,)]
    )


def test_invalid_upserts_leave_store_unchanged(spark, store):
    store.upsert(spark.range(1), "id", ["id"])
    with pytest.raises(PySparkException, match="incomplete entity key"):
        store.upsert(spark.range(2), F.when(F.col("id") == 0, "fine"), ["id"])
    with pytest.raises(TypeError, match="stored as bigint"):
        store.upsert(spark.range(2), "id", [F.lit("text").alias("id")])
    assert_rows_equal(store.query(), [("name/space", "kind", None, "0", (0,))])


@pytest.mark.parametrize("compacts", [True, False])
def test_incremental_mutation_loads_are_idempotent(spark, tmp_path, compacts):
    table = cells.CellTable(spark, str(tmp_path))
    mutations_by_load = {
        "first": [
            (1, 1, "a", "set_cell", "f", "q", NOON, b"1"),
            (2, 1, "b", "set_cell", "f", "q", NOON, b"2"),
        ],
        "second": [
            (3, 2, "a", "delete_row", None, None, None, None),
            (4, 3, "b", "set_cell", "f", "q", NOON, b"3"),
        ],
        "third": [
            (5, 4, "a", "set_cell", "f", "", NOON, b""),
            (6, 5, "b", "delete_family", None, None, None, None),
        ],
    }
    for load_id in ("first", "second", "second", "third", "third"):
        table.apply(
            spark.createDataFrame(mutations_by_load[load_id], MUTATION_SCHEMA), load_id
        )
        if compacts:
            table.compact()
    assert_rows_equal(
        table.scan(), [("a", "f", "", NOON, b""), ("b", "f", "q", NOON, b"3")]
    )
    assert_rows_equal(table.scan("a", "b").select("row_key"), [("a",)])
    assert "GreaterThanOrEqual(row_key,a)" in get_physical_plan(table.scan("a", "b"))


def test_small_upserts_do_not_rewrite_existing_files(spark, tmp_path, store):
    store.upsert(spark.range(100), "id", [F.lit(-1).alias("write")])
    initial_files = set(store.query().inputFiles())
    for write_index in range(20):
        store.upsert(
            spark.range(0, 1, numPartitions=1),
            "id",
            [F.lit(write_index).alias("write")],
            unique_keys=True,
        )
    assert (
        initial_files < set(store.query().inputFiles())
        and len(list(tmp_path.rglob("generation-*"))) == 1
    )
    assert_rows_equal(
        store.query().groupBy("properties.write").count(), [(-1, 99), (19, 1)]
    )
