"""Monthly and per-station statistics for weather summaries whose numeric fields arrive as strings."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import all_not_null
from sluiceway.functions.numbers import PLAIN_DECIMAL, SMALL_COUNT, parse_number
from sluiceway.operators.aggregates import combine_globally, deterministic_mean
from sluiceway.operators.user_code import Combiner, binary_combiner, combine_by_key
from sluiceway.sources.tables import WriteDisposition, load, read_table, write_table


def parse_daily_readings(weather_df: DataFrame) -> DataFrame:
    """Parse ``year``, ``month``, ``day`` and ``mean_temp`` as numbers. Malformed values become null."""
    date_parts = (
        parse_number(f"obs_{part}", SMALL_COUNT, "int").alias(part)
        for part in ("year", "month", "day")
    )
    return weather_df.select(
        *date_parts,
        parse_number("mean_temp", PLAIN_DECIMAL, "double").alias("mean_temp"),
    )


def count_tornadoes(weather_df: DataFrame) -> DataFrame:
    """Return the ``tornado_count`` for each ``month`` of the year."""
    tornadoes_df = parse_daily_readings(weather_df.filter("tornado")).filter(
        all_not_null("month")
    )
    return tornadoes_df.groupBy("month").agg(F.count(F.lit(1)).alias("tornado_count"))


def monthly_tornado_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily summaries that report a tornado, by month of the year."""
    return count_tornadoes(load(spark, data_dir, "weather_days"))


def run_monthly_tornado_count(spark: SparkSession, *, source: str, output: str) -> None:
    """Overwrite a table with the number of tornado reports per month of the year."""
    write_table(
        count_tornadoes(read_table(spark, source)), output, WriteDisposition.TRUNCATE
    )


def compute_monthly_max_temp(weather_df: DataFrame) -> DataFrame:
    """Return the ``max_mean_temp`` for each ``month`` of the year."""
    max_temps_df = (
        parse_daily_readings(weather_df)
        .groupBy("month")
        .agg(F.max("mean_temp").alias("max_mean_temp"))
    )
    return max_temps_df.filter(all_not_null("month", "max_mean_temp"))


def monthly_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest daily mean temperature for each month of the year."""
    return compute_monthly_max_temp(load(spark, data_dir, "weather_days"))


def run_monthly_max_temperature(
    spark: SparkSession, *, source: str, output: str
) -> None:
    """Overwrite a table with the highest daily mean temperature per month of the year."""
    write_table(
        compute_monthly_max_temp(read_table(spark, source)),
        output,
        WriteDisposition.TRUNCATE,
    )


def filter_days_below_global_mean(weather_df: DataFrame, month: int) -> DataFrame:
    """Return the readings in ``month`` whose temperature is below the mean across all months.

    Readings with missing or malformed fields are excluded from both the mean and the result.
    """
    readings_df = parse_daily_readings(weather_df)
    global_mean = combine_globally(
        readings_df.dropna(), {"mean": deterministic_mean("mean_temp")}
    ).scalar()
    return readings_df.filter(
        (F.col("month") == month) & (F.col("mean_temp") < global_mean)
    ).dropna()


def below_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the July readings whose temperature is below the mean across all months."""
    return filter_days_below_global_mean(load(spark, data_dir, "weather_days"), 7)


def run_below_global_mean(
    spark: SparkSession, *, source: str, output: str, month: int = 7
) -> None:
    """Overwrite a table with the readings in ``month`` whose temperature is below the mean across all months."""
    write_table(
        filter_days_below_global_mean(read_table(spark, source), month),
        output,
        WriteDisposition.TRUNCATE,
    )


def deviation_combiner(value_col: str, centre_col: str) -> Combiner:
    """Build a combiner that measures the deviation of ``value_col`` from ``centre_col``.

    It returns the total count (``readings``), the count above the centre (``readings_above``) and
    the root-mean-square deviation (``spread``).
    """

    def add_batch(
        acc: np.ndarray, values: np.ndarray, centres: np.ndarray
    ) -> np.ndarray:
        return acc + (
            len(values),
            np.count_nonzero(values > centres),
            np.square(values - centres).sum(),
        )

    def extract_output(acc: np.ndarray) -> tuple:
        count, count_above, sum_of_squares = acc
        return (
            int(count),
            int(count_above),
            math.sqrt(sum_of_squares / count) if count else None,
        )

    result_type = "struct<readings: bigint, readings_above: bigint, spread: double>"
    return Combiner(
        [value_col, centre_col],
        result_type,
        lambda: np.zeros(3),
        add_batch,
        np.add,
        extract_output,
    )


def custom_combiner_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind speed deviation from the global mean, and its maximum wind speed."""
    wind_df = load(spark, data_dir, "weather_days").select(
        "station_number", F.col("mean_wind_speed").alias("speed")
    )
    finite_df = wind_df.filter(F.abs("speed") < math.inf)
    global_mean = combine_globally(
        finite_df, {"mean": deterministic_mean("speed")}
    ).scalar()
    combiners = {
        "wind": deviation_combiner("speed", "overall"),
        "strongest": binary_combiner("speed", "double", max),
    }
    station_stats_df = combine_by_key(
        finite_df.withColumn("overall", global_mean), ["station_number"], combiners
    )
    return station_stats_df.select("station_number", "wind.*", "strongest")
