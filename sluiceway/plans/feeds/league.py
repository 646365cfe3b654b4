"""Compute a league table from match results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import all_not_null
from sluiceway.functions.json_values import (
    json_integer,
    json_items,
    json_string,
    parse_object,
)
from sluiceway.operators.rows import with_computed
from sluiceway.sources.tables import load
from sluiceway.sources.text import read_text, write_text

WIN_POINTS, DRAW_POINTS = 3, 1


def compute_league_table(lines: DataFrame) -> DataFrame:
    """Sum ``points`` per ``team`` from lines like ``{"host": [team, goals], "guest": [team, goals]}``."""

    def parse_team_score(side: str) -> Column:
        items = json_items(F.col("match")[side])
        team = json_string(F.get(items, 0))
        goals = json_integer(F.get(items, 1), "int")
        return F.when(
            F.size(items) == 2, F.struct(team.alias("team"), goals.alias("goals"))
        ).alias(side)

    def compute_points(side: str, opponent: str) -> Column:
        scored = F.col(side)["goals"]
        conceded = F.col(opponent)["goals"]
        points = (
            F.when(scored > conceded, WIN_POINTS)
            .when(scored == conceded, DRAW_POINTS)
            .otherwise(0)
        )
        return F.struct(F.col(side)["team"].alias("team"), points.alias("points"))

    parsed = with_computed(lines, "match", parse_object("line", ["host", "guest"]))
    matches = parsed.select(
        F.inline(F.array(F.struct(parse_team_score("host"), parse_team_score("guest"))))
    )
    valid_matches = matches.filter(
        all_not_null("host.team", "host.goals", "guest.team", "guest.goals")
    )
    team_points = valid_matches.select(
        F.inline(
            F.array(compute_points("host", "guest"), compute_points("guest", "host"))
        )
    )
    return team_points.groupBy("team").agg(F.sum("points").alias("points"))


def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league table for the matches feed."""
    return compute_league_table(
        load(spark, data_dir, "feed_lines").filter(F.col("feed") == "matches")
    )


def run_match_points(spark: SparkSession, *, source: str, output: str) -> None:
    """Write one JSON line ``[team, points]`` per team from JSON Lines files of match results."""
    line = F.to_json(
        F.array(F.col("team").cast("variant"), F.col("points").cast("variant"))
    )
    write_text(
        compute_league_table(read_text(spark, source)).select(line.alias("line")),
        output,
    )
