"""Jobs that load tables and JSON exports into an entity store and keep it up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
)

from sluiceway.functions.columns import all_of, exact_column
from sluiceway.functions.interchange import interchange_text, is_nested
from sluiceway.functions.json_values import (
    json_boolean,
    json_integer,
    json_number,
    json_string,
    parse_object,
)
from sluiceway.functions.numbers import SIGNED_INTEGER
from sluiceway.operators.joins import join_by_key
from sluiceway.operators.metrics import Report
from sluiceway.operators.rows import ValidationResult, validate_rows, with_computed
from sluiceway.sources.entities import EntityStore, incomplete_key
from sluiceway.sources.scratch import create_scratch_folder
from sluiceway.sources.tables import load, load_repartitioned, quarantine, read_table
from sluiceway.sources.text import read_text

PROFILE_KEY = "customer_identifier"
PROFILE_VERSION = "updated_at"


def typed_property(value: Column, data_type: DataType) -> Column:
    """Convert a column value to an entity property.

    Integers and floats are narrowed to 32 bits, booleans are unchanged, and all other types become
    strings. Integer overflow returns null.
    """
    match data_type:
        case IntegralType():
            return value.try_cast("int")
        case DoubleType() | FloatType():
            return value.cast("float")
        case BooleanType():
            return value
    return interchange_text(value, data_type)


def json_property(json_value: Column, data_type: DataType) -> Column:
    """Convert a JSON value to the property type :func:`typed_property` uses, or null if conversion fails.

    Numbers and booleans may be quoted, and treat JSON null as 0 or false. The only string parsed as
    true is ``true`` (case-insensitive). Nested values are kept as JSON strings.
    """
    is_null = F.is_variant_null(json_value)
    match data_type:
        case IntegralType():
            return F.when(is_null, 0).otherwise(
                json_integer(json_value, "int", SIGNED_INTEGER)
            )
        case DoubleType() | FloatType():
            return F.when(is_null, F.lit(0).cast("float")).otherwise(
                json_number(json_value, "float", quoted=True)
            )
        case BooleanType():
            is_true_string = json_string(json_value).rlike(r"(?i)\Atrue\z")
            return F.when(is_null, False).otherwise(
                F.coalesce(json_boolean(json_value), is_true_string)
            )
    return (
        json_value.cast("string") if is_nested(data_type) else json_string(json_value)
    )


def load_table(
    store: EntityStore,
    df: DataFrame,
    key: str,
    version_col: str | None = None,
    as_text: bool = False,
) -> DataFrame:
    """Upsert each row as an entity with one property per column, and return the rejected rows.

    Rows are deduplicated by key, keeping the highest ``version_col``, or an arbitrary row if it is not given.
    """
    convert = interchange_text if as_text else typed_property
    properties = {
        field.name: convert(exact_column(field.name), field.dataType)
        for field in df.schema
    }
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    rejection_rules = {
        "incomplete_key": incomplete_key(exact_column(key)),
        "unconvertible_value": ~all_of(
            exact_column(name).isNull() | properties[name].isNotNull()
            for name in integer_cols
        ),
    }
    accepted, rejected = validate_rows(df, rejection_rules)
    property_cols = [value.alias(name) for name, value in properties.items()]
    store.upsert(
        accepted,
        exact_column(key),
        property_cols,
        [exact_column(version_col)] if version_col else [],
    )
    return rejected


def run_table_to_entities(
    spark: SparkSession,
    *,
    source: str,
    store: str,
    namespace: str,
    kind: str,
    key: str,
    rejects: str,
    version: str | None = None,
    as_text: bool = False,
) -> Report:
    """Load a table into an entity store, with properties typed by its schema or all stored as strings."""
    entity_store = EntityStore(spark, store, namespace, kind)
    return quarantine(
        load_table(entity_store, read_table(spark, source), key, version, as_text),
        rejects,
    )


def table_to_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's latest profile into a new store with typed properties, and return the entities."""
    store = _create_profile_store(spark)
    load_table(
        store, load(spark, data_dir, "player_profiles"), PROFILE_KEY, PROFILE_VERSION
    )
    return _flatten_entities(store)


def table_to_text_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's latest profile into a new store with string properties, and return the entities."""
    store = _create_profile_store(spark)
    load_table(
        store,
        load(spark, data_dir, "player_profiles"),
        PROFILE_KEY,
        PROFILE_VERSION,
        as_text=True,
    )
    return _flatten_entities(store)


def load_json(
    store: EntityStore, lines: DataFrame, schema: StructType, key: str
) -> DataFrame:
    """Upsert each JSON ``line`` as an entity typed by ``schema``, and return the rejected lines.

    Lines are deduplicated by key, keeping the highest ``line_id``.
    """
    json_fields = F.col("_members")
    properties = F.col("_properties")
    parsed = with_computed(lines, "_members", parse_object("line", schema.names))
    property_cols = (
        json_property(json_fields[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    rejection_rules = {
        "malformed": json_fields.isNull(),
        "unknown_field": F.size(
            F.array_except(F.json_object_keys("line"), F.lit(schema.names))
        )
        > 0,
        "unconvertible_value": ~all_of(
            json_fields[name].isNull() | properties[name].isNotNull()
            for name in schema.names
        ),
        "incomplete_key": incomplete_key(properties[key]),
    }
    accepted, rejected = validate_rows(
        with_computed(parsed, "_properties", F.struct(*property_cols)), rejection_rules
    )
    store.upsert(accepted, properties[key], ["_properties.*"], ["line_id"])
    return rejected.drop("_members", "_properties")


def run_json_to_entities(
    spark: SparkSession,
    *,
    source: str,
    schema_table: str,
    store: str,
    namespace: str,
    kind: str,
    key: str,
    rejects: str,
) -> Report:
    """Load JSON Lines files into an entity store, taking property types from ``schema_table``."""
    entity_store = EntityStore(spark, store, namespace, kind)
    lines = read_text(spark, source)
    return quarantine(
        load_json(entity_store, lines, read_table(spark, schema_table).schema, key),
        rejects,
    )


def json_to_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON profile export into a new store using the profiles table's schema, and return the entities."""
    store = _create_profile_store(spark)
    schema = load(spark, data_dir, "player_profiles").schema
    load_json(
        store, load_repartitioned(spark, data_dir, "profile_lines"), schema, PROFILE_KEY
    )
    return _flatten_entities(store)


def parse_changes(
    lines: DataFrame, key: str, properties: Sequence[str]
) -> ValidationResult:
    """Parse each JSON ``line`` into ``key_name`` and string properties; non-string fields become null."""
    json_fields = F.col("_members")
    parsed = with_computed(
        lines, "_members", parse_object("line", list(dict.fromkeys([key, *properties])))
    )
    key_name = json_string(json_fields[key])
    accepted, rejected = validate_rows(
        parsed,
        {"malformed": json_fields.isNull(), "incomplete_key": incomplete_key(key_name)},
    )
    property_cols = (json_string(json_fields[name]).alias(name) for name in properties)
    return ValidationResult(
        accepted.select("line_id", key_name.alias("key_name"), *property_cols),
        rejected.drop("_members"),
    )


def upsert_changes(
    store: EntityStore, changes: DataFrame, properties: Sequence[str]
) -> DataFrame:
    """Upsert changes in line order, and return every entity with its ``outcome``: kept, replaced or inserted."""
    existing_keys = store.query().select("key_name", F.lit(True).alias("_known"))
    store.upsert(changes, "key_name", properties, ["line_id"])
    changed_keys = changes.select("key_name", F.lit(True).alias("_changed")).distinct()
    flagged = join_by_key(
        store.query(),
        join_by_key(changed_keys, existing_keys, ["key_name"], "left"),
        ["key_name"],
        "left",
    )
    outcome = (
        F.when(F.col("_known"), "replaced")
        .when(F.col("_changed"), "inserted")
        .otherwise("kept")
    )
    return flagged.select("key_name", "properties.*", outcome.alias("outcome"))


def run_entity_upsert(
    spark: SparkSession,
    *,
    source: str,
    store: str,
    namespace: str,
    kind: str,
    key: str,
    properties: list[str],
    rejects: str,
) -> Report:
    """Upsert changed records from JSON Lines files into an entity store, fully replacing matched entities."""
    changes, rejected = parse_changes(read_text(spark, source), key, properties)
    EntityStore(spark, store, namespace, kind).upsert(
        changes, "key_name", properties, ["line_id"]
    )
    return quarantine(rejected, rejects)


def entity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exported changes into the profile store, and return every entity with its outcome."""
    properties = ["user_name", "full_name", "tier"]
    changes = parse_changes(
        load_repartitioned(spark, data_dir, "profile_lines"), PROFILE_KEY, properties
    ).accepted
    return upsert_changes(
        _load_latest_profiles(spark, data_dir, properties), changes, properties
    )


def run_entity_delete(
    spark: SparkSession,
    *,
    store: str,
    namespace: str,
    kind: str,
    where: str | None = None,
    keys: str | None = None,
) -> None:
    """Delete entities that match a SQL predicate on ``properties`` or are listed in the ``keys`` text files."""
    if where is None and keys is None:
        raise ValueError("give a condition, files of keys or both")
    entity_store = EntityStore(spark, store, namespace, kind)
    if where is not None:
        entity_store.delete_where(F.expr(where))
    if keys is not None:
        entity_store.delete(
            read_text(spark, keys).filter(~incomplete_key("line")), "line"
        )


def entity_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete profiles marked inactive in the store or in any exported line, and return the remaining entities."""
    store = _load_latest_profiles(
        spark, data_dir, ["user_name", "is_active", "updated_at"]
    )
    store.delete_where(~F.col("properties.is_active"))
    lines = load_repartitioned(spark, data_dir, "profile_lines")
    parsed = with_computed(
        lines, "members", parse_object("line", [PROFILE_KEY, "is_active"])
    )
    key_name = json_string(F.col("members")[PROFILE_KEY])
    store.delete(
        parsed.filter(
            ~json_boolean(F.col("members.is_active")) & ~incomplete_key(key_name)
        ),
        key_name,
    )
    return store.query().select("key_name", "properties.*")


def _create_profile_store(spark: SparkSession) -> EntityStore:
    return EntityStore(
        spark, create_scratch_folder(spark, "entities"), "main", "profile"
    )


def _load_latest_profiles(
    spark: SparkSession, data_dir: str, properties: Sequence[str]
) -> EntityStore:
    store = _create_profile_store(spark)
    profiles = load(spark, data_dir, "player_profiles")
    store.upsert(
        profiles.filter(~incomplete_key(PROFILE_KEY)),
        PROFILE_KEY,
        properties,
        [PROFILE_VERSION],
    )
    return store


def _flatten_entities(store: EntityStore) -> DataFrame:
    return store.query().select("namespace", "kind", "key_name", "properties.*")


def run_compact_entities(
    spark: SparkSession, *, store: str, namespace: str, kind: str
) -> None:
    """Compact one entity kind by merging its pending writes into the store, making later queries cheaper."""
    EntityStore(spark, store, namespace, kind).compact()
