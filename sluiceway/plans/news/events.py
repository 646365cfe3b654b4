"""Rankings, distributions and calendar aggregations of news events."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import all_not_null
from sluiceway.functions.regex import Pattern
from sluiceway.operators.aggregates import row_count, total
from sluiceway.operators.patterns import extract_groups
from sluiceway.operators.ranking import top_and_bottom
from sluiceway.operators.sketches import numeric_quantiles
from sluiceway.operators.windows import (
    aggregate_named_windows,
    calendar_days,
    calendar_months,
    calendar_weeks,
    calendar_years,
)
from sluiceway.sources.tables import load

REPORTING_TIME_ZONE = "America/Los_Angeles"
SIMPLE_URL_PATTERN = Pattern(
    r"(https?)://([a-z0-9.-]+)(:[0-9]+)?(/[a-z0-9/-]*)?(\?[a-z0-9=&]*)?", whole=True
)


def top_globally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 and bottom 100 events by number of mentions."""
    events = (
        load(spark, data_dir, "news_events")
        .select("event_id", "num_mentions")
        .filter(all_not_null("num_mentions"))
    )
    return top_and_bottom(events, [], ["num_mentions", "event_id"], 100).select(
        "side", "place", *events.columns
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of event tone, per country and overall, in a single scan."""
    finite_events = load(spark, data_dir, "news_events").filter(
        F.abs("avg_tone") < math.inf
    )
    scopes = F.create_map(
        F.lit("country"), "actiongeo_countrycode", F.lit("all"), F.lit(None)
    )
    tones = finite_events.select(
        F.explode(scopes).alias("scope", "country_code"),
        F.col("avg_tone").alias("tone"),
    )
    return numeric_quantiles(tones, ["scope", "country_code"], "tone", 101)


def calendar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and sum mentions per calendar window in the reporting time zone.

    The windows are days, two-week periods, quarters starting on the 15th, and years starting in April.
    """
    windows_by_unit = {
        "day": calendar_days(zone=REPORTING_TIME_ZONE),
        "two_weeks": calendar_weeks(2, zone=REPORTING_TIME_ZONE),
        "quarter": calendar_months(3, date(1970, 1, 15), REPORTING_TIME_ZONE),
        "year": calendar_years(1, date(1970, 4, 1), REPORTING_TIME_ZONE),
    }
    measures = {"event_count": row_count(), "mentions": total("num_mentions")}
    return aggregate_named_windows(
        load(spark, data_dir, "news_events"),
        [],
        "date_added",
        windows_by_unit,
        measures,
        "unit",
    )


def regex_match_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract URL components for events whose source URL fully matches ``SIMPLE_URL_PATTERN``."""
    groups = {"url": 0, "scheme": 1, "host": 2, "port": 3, "path": 4, "query_part": 5}
    parsed_urls = extract_groups(
        load(spark, data_dir, "news_events"), "sourceurl", SIMPLE_URL_PATTERN, groups
    )
    return parsed_urls.select("event_id", *groups)
