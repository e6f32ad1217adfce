"""Stored tables: names, column orders and readers.

Every table lives as Parquet under one root folder, ``<root>/<name>.parquet``.
Raw race and runner cells stay text exactly as scraped; ids are never cast, so
leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 28 raw race columns in their stored order.
RAW_RACE_COLUMNS = [
    "race_id", "race_round", "race_title", "race_course", "weather", "ground_status", "time", "date",
    "where_racecourse", "total_horse_number", "frame_number_first", "horse_number_first",
    "frame_number_second", "horse_number_second", "frame_number_third", "horse_number_third",
    "tansyo", "hukusyo_first", "hukusyo_second", "hukusyo_third", "wakuren", "umaren",
    "wide_1_2", "wide_1_3", "wide_2_3", "umatan", "renhuku3", "rentan3",
]

# The 19 raw runner columns in their stored order.
RAW_RUNNER_COLUMNS = [
    "race_id", "rank", "frame_number", "horse_number", "horse_id", "sex_and_age", "burden_weight",
    "rider_id", "goal_time", "goal_time_dif", "time_value", "half_way_rank", "last_time", "odds",
    "popular", "horse_weight", "tame_time", "tamer_id", "owner_id",
]

# The twelve payout columns of a race, in stored order.
PAYOUT_COLUMNS = [
    "tansyo", "hukusyo_first", "hukusyo_second", "hukusyo_third", "wakuren", "umaren",
    "wide_1_2", "wide_1_3", "wide_2_3", "umatan", "renhuku3", "rentan3",
]

PODIUM_COLUMNS = [
    "frame_number_first", "horse_number_first", "frame_number_second", "horse_number_second",
    "frame_number_third", "horse_number_third",
]

TABLES = ("race_urls", "listing_pages", "result_pages", "raw_races", "raw_runners", "runner_scores", "venues")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table; raw race and runner tables come back in their stored column order."""
    df = spark.read.parquet(table_path(root, name))
    if name == "raw_races":
        return df.select(*RAW_RACE_COLUMNS)
    if name == "raw_runners":
        return df.select(*RAW_RUNNER_COLUMNS)
    return df


def raw_races(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_races")


def raw_runners(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_runners")


def runner_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "runner_scores")


def venues(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "venues")


def result_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_pages")


def race_urls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "race_urls")


def listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_pages")
