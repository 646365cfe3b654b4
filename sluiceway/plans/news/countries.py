"""Join news events to the country lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import all_not_null
from sluiceway.operators.joins import left_outer_join
from sluiceway.operators.metrics import Report
from sluiceway.operators.rows import ValidationResult
from sluiceway.operators.side_inputs import (
    as_list,
    as_map,
    lookup_all,
    lookup_unique,
    join_on_substring,
)
from sluiceway.sources.tables import load, quarantine, read_table
from sluiceway.sources.text import write_text

COUNTRY_CODE_COLUMN = "actiongeo_countrycode"
_EVENT_LINE_FORMAT = (
    "Country code: %s, Country name: %s, Event info: Date: %s, Actor1: %s, url: %s"
)


def rename_country_join_key(countries: DataFrame) -> DataFrame:
    """Select the country code and name, renaming the code to match the events' join key."""
    return countries.select(F.col("fipscc").alias(COUNTRY_CODE_COLUMN), "humanname")


def format_event_lines(events: DataFrame, countries: DataFrame) -> ValidationResult:
    """Format a ``line`` for each event whose country code matches exactly one name, and reject the rest."""
    matched, rejected = lookup_unique(
        events,
        rename_country_join_key(countries).filter(all_not_null(COUNTRY_CODE_COLUMN)),
        [COUNTRY_CODE_COLUMN],
    )
    line = F.format_string(
        _EVENT_LINE_FORMAT,
        COUNTRY_CODE_COLUMN,
        "humanname",
        "sqldate",
        "actor1name",
        "sourceurl",
    )
    return ValidationResult(matched.select("event_id", line.alias("line")), rejected)


def event_country_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one text line per matched news event, including its country name."""
    return format_event_lines(
        load(spark, data_dir, "news_events"), load(spark, data_dir, "country_codes")
    ).accepted


def run_event_country_lines(
    spark: SparkSession, *, events: str, countries: str, output: str, rejects: str
) -> Report:
    """Write one line per news event with its country name, and quarantine events without a unique match."""
    lines, rejected = format_event_lines(
        read_table(spark, events), read_table(spark, countries)
    )
    write_text(lines, output)
    return quarantine(rejected, rejects)


def events_with_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join events to country names, defaulting to ``none`` for unmatched codes."""
    events = load(spark, data_dir, "news_events").select(
        "event_id", COUNTRY_CODE_COLUMN
    )
    countries = rename_country_join_key(load(spark, data_dir, "country_codes"))
    return left_outer_join(
        events, countries, [COUNTRY_CODE_COLUMN], {"humanname": "none"}
    ).withColumnRenamed(COUNTRY_CODE_COLUMN, "country_code")


def side_multimap_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with an array of all names that match its country code."""
    events = load(spark, data_dir, "news_events").select(
        "event_id", COUNTRY_CODE_COLUMN
    )
    return lookup_all(
        events,
        rename_country_join_key(load(spark, data_dir, "country_codes")),
        [COUNTRY_CODE_COLUMN],
        "humanname",
        "names",
    )


def side_list_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the country names that are substrings of its actor name."""
    events = load(spark, data_dir, "news_events").select("event_id", "actor1name")
    matches = join_on_substring(
        events, "actor1name", load(spark, data_dir, "country_codes"), "humanname"
    )
    return matches.select("event_id", "humanname")


def lookup_as_list_and_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the list of country codes and the entries of the code-to-name map."""
    countries = load(spark, data_dir, "country_codes")
    codes = as_list(countries, "fipscc")
    name_by_code = as_map(countries, "fipscc", "humanname")
    entries = F.map_entries(name_by_code).cast(
        "array<struct<fipscc: string, humanname: string>>"
    )
    lookups = spark.range(1).select(codes.alias("codes"), entries.alias("entries"))
    return lookups.withColumn("entry_count", F.size("entries"))
