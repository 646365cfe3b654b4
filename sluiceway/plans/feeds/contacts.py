"""Merge email, phone and address lists by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators.aggregates import distinct_by
from sluiceway.operators.joins import cogroup
from sluiceway.operators.metrics import Metrics, Report, counter
from sluiceway.sources.tables import load
from sluiceway.sources.text import read_text, write_text

_MISSING_FIELD_FLAGS = {
    "no_email": "emails",
    "no_phone": "phones",
    "no_address": "address",
}


def parse_contact_entries(lines: DataFrame) -> DataFrame:
    """Split each line into ``name`` and ``value`` at the first run of tabs, escaping backslashes and double quotes."""
    parts = F.split(F.regexp_replace("line", r'[\\"]', r"\\$0"), "\t+", 2)
    return lines.filter(F.col("line").contains("\t")).select(
        F.get(parts, 0).alias("name"), "line_id", F.get(parts, 1).alias("value")
    )


def merge_contact_lists(
    emails: DataFrame, phones: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return one row per name: all emails and phones, the first address, a quoted ``line`` and missing-field flags."""
    first_addresses = distinct_by(
        parse_contact_entries(addresses), ["name"], ["line_id"], last=False
    )
    entries = {
        "emails": parse_contact_entries(emails),
        "phones": parse_contact_entries(phones),
        "address": first_addresses,
    }

    def is_missing(column: str) -> Column:
        return F.coalesce(F.get(column, 0)["value"], F.lit("")) == ""

    merged = cogroup(entries, ["name"]).select(
        "name",
        *(F.array_join(f"{column}.value", ",").alias(column) for column in entries),
        *(
            is_missing(column).alias(flag)
            for flag, column in _MISSING_FIELD_FLAGS.items()
        ),
    )
    line = F.concat(F.lit('"'), F.concat_ws('"\t"', "name", *entries), F.lit('"'))
    return merged.select("name", *entries, line.alias("line"), *_MISSING_FIELD_FLAGS)


def merge_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged details of every contact in the email, phone and address feeds."""
    lines = load(spark, data_dir, "feed_lines")
    return merge_contact_lists(
        *(
            lines.filter(F.col("feed") == feed)
            for feed in ("email", "phone", "snailmail")
        )
    )


def run_merge_contacts(
    spark: SparkSession, *, emails: str, phones: str, addresses: str, output: str
) -> Report:
    """Merge three tab-delimited lists by name into text files, and count the contacts missing each field."""
    metrics = Metrics()
    merged = merge_contact_lists(
        *(read_text(spark, pattern) for pattern in (emails, phones, addresses))
    )
    write_text(
        metrics.watch(
            merged, *(counter(flag, F.col(flag)) for flag in _MISSING_FIELD_FLAGS)
        ),
        output,
    )
    return metrics.report()
