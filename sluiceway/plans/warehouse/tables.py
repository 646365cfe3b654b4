"""Jobs that copy, load, route and export warehouse tables."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.interchange import build_schema
from sluiceway.functions.times import format_time
from sluiceway.operators.metrics import Report
from sluiceway.operators.records import to_interchange_lines, parse_json
from sluiceway.operators.rows import ValidationResult
from sluiceway.sources.scratch import create_scratch_folder
from sluiceway.sources.tables import (
    CatalogTable,
    CreateDisposition,
    TableNotEmptyError,
    WriteDisposition,
    get_table_path,
    load_repartitioned,
    quarantine,
    read_query,
    read_table,
    write_destinations,
    write_table,
)
from sluiceway.sources.text import Sharding, read_text, write_text

PERSON_FIELDS = [
    {"name": "full_name", "type": "STRING", "mode": "REQUIRED"},
    {"name": "tier", "type": "STRING"},
    {"name": "age", "type": "INTEGER"},
    {
        "name": "phone_number",
        "type": "RECORD",
        "fields": [
            {"name": "area_code", "type": "INTEGER"},
            {"name": "local_number", "type": "INTEGER"},
        ],
    },
    {"name": "children", "type": "STRING", "mode": "REPEATED"},
]
ACCOUNT_SCHEMA = "customer_identifier string not null, age bigint, lifetime_points bigint, is_active boolean"
EVENTS_PER_COUNTRY = """
    SELECT CAST(:min_mentions AS INT) AS min_mentions, actiongeo_countrycode, count(*) AS event_count
    FROM {events}
    WHERE num_mentions >= :min_mentions
    GROUP BY actiongeo_countrycode
"""


def run_copy_table(spark: SparkSession, *, source: str, output: str) -> None:
    """Copy a table with its current schema. The destination must be empty or not yet exist."""
    write_table(read_table(spark, source), output, WriteDisposition.IF_EMPTY)


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the profiles table to a scratch folder and return the copy."""
    output_path = create_scratch_folder(spark, "copy")
    run_copy_table(
        spark, source=get_table_path(data_dir, "player_profiles"), output=output_path
    )
    return read_table(spark, output_path)


def parse_people(lines_df: DataFrame) -> ValidationResult:
    """Parse JSON lines into person records with a required name, a nested phone number and an array of children."""
    valid_df, rejected_df = parse_json(
        lines_df, "line", build_schema(PERSON_FIELDS), quoted_numbers=True
    )
    return ValidationResult(
        valid_df.withColumn("children", F.coalesce("children", F.array())), rejected_df
    )


def run_nested_table_load(
    spark: SparkSession, *, source: str, output: str, rejects: str
) -> Report:
    """Overwrite a table with the valid person records from JSON Lines files and quarantine the invalid ones."""
    valid_df, rejected_df = parse_people(
        read_text(spark, source).select("line_id", "line")
    )
    write_table(valid_df, output, WriteDisposition.TRUNCATE)
    return quarantine(rejected_df, rejects)


def nested_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported profile lines into a people table and return its rows."""
    table_path = create_scratch_folder(spark, "people")
    write_table(
        parse_people(load_repartitioned(spark, data_dir, "profile_lines")).accepted,
        table_path,
        WriteDisposition.TRUNCATE,
    )
    return read_table(spark, table_path)


def insert_records(lines_df: DataFrame, schema: str, table: str) -> DataFrame:
    """Append the JSON lines that match the table schema and return the rejected ones with a ``reason``."""
    table_schema = StructType.fromDDL(schema)
    valid_df, rejected_df = parse_json(
        lines_df, "line", table_schema, quoted_numbers=True
    )
    write_table(valid_df.select(*table_schema.names), table, WriteDisposition.APPEND)
    return rejected_df


def run_failed_inserts(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    refused: str,
    schema: str = ACCOUNT_SCHEMA,
) -> Report:
    """Insert records from JSON Lines files into a table and quarantine rejected lines in the ``refused`` table."""
    return quarantine(
        insert_records(
            read_text(spark, source).select("line_id", "line"), schema, output
        ),
        refused,
    )


def failed_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the exported profile lines into an accounts table and return the rejected ones with a ``reason``."""
    lines_df = load_repartitioned(spark, data_dir, "profile_lines")
    return insert_records(
        lines_df, ACCOUNT_SCHEMA, create_scratch_folder(spark, "accounts")
    )


def run_query_to_table(
    spark: SparkSession,
    *,
    sql: str,
    output: str,
    parameters: dict | None = None,
    tables: dict | None = None,
    write: WriteDisposition = WriteDisposition.IF_EMPTY,
    create: CreateDisposition = CreateDisposition.IF_NEEDED,
) -> None:
    """Run SQL with ``:parameters`` over catalog tables or ``{tables}``, and write the result to a table."""
    write_table(read_query(spark, sql, parameters, tables), output, write, create)


def query_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write event counts per country with each write disposition and return the resulting table.

    The table is created, overwritten and appended to. The last write is rejected if the table is not empty.
    """
    output_path = create_scratch_folder(spark, "counts")
    tables = {"events": get_table_path(data_dir, "news_events")}

    def write_counts(min_mentions: int, disposition: WriteDisposition) -> None:
        write_table(
            read_query(
                spark, EVENTS_PER_COUNTRY, {"min_mentions": min_mentions}, tables
            ),
            output_path,
            disposition,
        )

    write_counts(1, WriteDisposition.IF_EMPTY)
    write_counts(5, WriteDisposition.TRUNCATE)
    write_counts(20, WriteDisposition.APPEND)
    with suppress(TableNotEmptyError):
        write_counts(50, WriteDisposition.IF_EMPTY)
    return read_table(spark, output_path)


def run_catalog_partition_load(
    spark: SparkSession, *, source: str, table: str, location: str | None = None
) -> None:
    """Append news events to a catalog table partitioned by the month of ``date_added``."""
    added_month = F.coalesce(format_time("date_added", "yyyy-MM"), F.lit("unknown"))
    events_df = read_table(spark, source).withColumn("added_month", added_month)
    CatalogTable(spark, table).append(events_df, ["added_month"], location)


def catalog_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load news events into a catalog table and read back the 2023 and ``unknown`` (undated) partitions."""
    location = create_scratch_folder(spark, "events")
    table = location.rpartition("/")[2].replace("-", "_")
    run_catalog_partition_load(
        spark,
        source=get_table_path(data_dir, "news_events"),
        table=table,
        location=location,
    )
    partition_filter = F.col("added_month").between("2023-01", "2023-12") | (
        F.col("added_month") == "unknown"
    )
    events_df = read_table(spark, table).filter(partition_filter)
    return events_df.select(
        "added_month", "event_id", "actiongeo_countrycode", "num_mentions", "date_added"
    )


def tier_table_name() -> Column:
    """Build the table name ``profiles_<tier>``, sanitizing the tier so the name is valid in any catalog."""
    sanitized_tier = F.lower(F.regexp_replace("tier", "[^A-Za-z0-9]", "_"))
    return F.concat(F.lit("profiles_"), F.coalesce(sanitized_tier, F.lit("none")))


def tier_table_columns(name: str) -> list[str]:
    """Return the column names of a tier's table. Free accounts have no balance."""
    return [
        "customer_identifier",
        "user_name",
        "updated_at",
        *([] if name == "profiles_free" else ["balance"]),
    ]


def run_dynamic_destinations(
    spark: SparkSession, *, source: str, table_prefix: str
) -> Report:
    """Append each profile to the table for its tier. ``table_prefix`` is a folder or database prefix."""
    profiles_df = read_table(spark, source).select(
        "customer_identifier", "user_name", "updated_at", "balance", "tier"
    )
    table_names = write_destinations(
        profiles_df,
        tier_table_name(),
        lambda name: table_prefix + name,
        tier_table_columns,
    )
    return {"tables": table_names}


def dynamic_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write profiles to per-tier tables and return their union, with the table name in ``destination``."""
    source = get_table_path(data_dir, "player_profiles")
    prefix = f"{create_scratch_folder(spark, 'tiers')}/"
    table_names = run_dynamic_destinations(spark, source=source, table_prefix=prefix)[
        "tables"
    ]
    tier_dfs = [
        read_table(spark, prefix + name).withColumn("destination", F.lit(name))
        for name in table_names
    ]
    empty_df = (
        read_table(spark, source)
        .select(tier_table_name().alias("destination"), *tier_table_columns(""))
        .limit(0)
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tier_dfs,
        empty_df,
    )


def run_table_row_export(
    spark: SparkSession, *, source: str, output: str, shards: int | None = None
) -> None:
    """Export a table as JSON lines in the warehouse interchange format."""
    write_text(
        to_interchange_lines(read_table(spark, source)),
        output,
        Sharding(shards, suffix=".json"),
    )


def table_row_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profiles table and return each JSON line with a subset of its fields parsed into columns."""
    export_dir = create_scratch_folder(spark, "export")
    run_table_row_export(
        spark,
        source=get_table_path(data_dir, "player_profiles"),
        output=f"{export_dir}/profiles",
    )
    json_schema = (
        "customer_identifier string, lifetime_points string, balance double, is_active boolean, joined_on string, "
        "updated_at string, avatar string, children array<string>, phone_number struct<area_code: string>"
    )
    parsed_df = read_text(spark, export_dir).select(
        "line", F.inline(F.array(F.from_json("line", json_schema)))
    )
    return parsed_df.withColumn("area_code", F.col("phone_number.area_code")).drop(
        "phone_number"
    )
