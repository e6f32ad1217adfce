"""Cleaning: raw race and runner text to typed race and runner tables.

Shuffle plan.  Both raw tables are made one-row-per-key by hashing on ``race_id``
only, so the runner key ``(race_id, horse_number)`` is deduplicated inside the
same exchange that later serves the runner-to-race join: one shuffle of the
runner table up to the race join.  Table-wide fills (maximum times, mean corner
position) are scalar subqueries; Spark merges them into one aggregate and reuses
the deduplication exchange.  The per-horse weight fill is a window on
``horse_id``, which shares its exchange with the history windows downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import fields as f
from paddock.sources.tables import PAYOUT_COLUMNS, PODIUM_COLUMNS

CLEAN_RACE_COLUMNS = [
    "race_id", "race_round", "weather", "ground_status", "date", "where_racecourse", "total_horse_number",
    *PODIUM_COLUMNS, *PAYOUT_COLUMNS,
    "is_obstacle", "ground_type", "is_left_right_straight", "distance", "weather_rain", "weather_snow",
]

CLEAN_RUNNER_COLUMNS = [
    "race_id", "horse_id", "rider_id", "tamer_id", "owner_id", "date", "rank", "frame_number", "horse_number",
    "age", "popular", "is_down", "is_senba", "is_mesu", "is_osu", "distance", "burden_weight", "goal_time",
    "half_way_rank", "last_time", "odds", "horse_weight", "avg_velocity", "horse_weight_dif", "burden_weight_rate",
]


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: exact repeats collapse, and of rows that differ under the same key the
    greatest by all remaining columns is kept, so the choice never depends on row order.

    The aggregate combines map-side: copies of one row, however many, shrink to one partial row
    per task before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_row")).select(*keys, "_row.*")


# ---------------------------------------------------------------- races

def distinct_races(raw_races: DataFrame) -> DataFrame:
    """Raw race rows, one per race_id."""
    return one_row_per_key(raw_races, ["race_id"])


def race_round(raw: DataFrame) -> DataFrame:
    return raw.select("race_id", f.parse_round("race_round").alias("race_round"))


def course_fields(raw: DataFrame) -> DataFrame:
    c = F.col("race_course")
    return raw.select(
        "race_id",
        f.is_obstacle(c).alias("is_obstacle"),
        f.ground_type(c).alias("ground_type"),
        f.course_direction(c).alias("is_left_right_straight"),
        f.distance(c).alias("distance"),
    )


def weather_fields(raw: DataFrame) -> DataFrame:
    w = f.parse_weather("weather")
    return raw.select(
        "race_id", w.alias("weather"), f.weather_rain(w).alias("weather_rain"), f.weather_snow(w).alias("weather_snow")
    )


def going_codes(raw: DataFrame) -> DataFrame:
    return raw.select("race_id", f.going_code("ground_status").alias("ground_status"))


def post_times(raw: DataFrame) -> DataFrame:
    return raw.select("race_id", f.post_time("date", "time").alias("post_time"))


def venue_names(raw: DataFrame, venues: DataFrame) -> DataFrame:
    """Venue name and code of each race."""
    named = raw.select("race_id", f.parse_venue("where_racecourse").alias("venue"))
    codes = venues.select(F.col("venue_name").alias("venue"), "venue_code")
    return named.join(codes, "venue", "left").select("race_id", "venue", "venue_code")


def payout_amounts(raw: DataFrame) -> DataFrame:
    return raw.select("race_id", *[f.parse_money(c).alias(c) for c in PAYOUT_COLUMNS])


def clean_race_columns(raw: DataFrame) -> DataFrame:
    """The typed 31 race columns from raw race rows, row for row (no deduplication)."""
    w = f.parse_weather("weather")
    course = F.col("race_course")
    return raw.select(
        "race_id",
        f.parse_round("race_round").alias("race_round"),
        w.alias("weather"),
        f.going_code("ground_status").alias("ground_status"),
        f.post_time("date", "time").alias("date"),
        f.parse_venue("where_racecourse").alias("where_racecourse"),
        f.to_int("total_horse_number").alias("total_horse_number"),
        *[f.to_int(c).alias(c) for c in PODIUM_COLUMNS],
        *[f.parse_money(c).alias(c) for c in PAYOUT_COLUMNS],
        f.is_obstacle(course).alias("is_obstacle"),
        f.ground_type(course).alias("ground_type"),
        f.course_direction(course).alias("is_left_right_straight"),
        f.distance(course).alias("distance"),
        f.weather_rain(w).alias("weather_rain"),
        f.weather_snow(w).alias("weather_snow"),
    )


def clean_races(raw_races: DataFrame) -> DataFrame:
    """The 31-column clean race table, one row per race_id."""
    return clean_race_columns(distinct_races(raw_races))


# ---------------------------------------------------------------- runners

def distinct_runners(raw_runners: DataFrame) -> DataFrame:
    """Raw runner rows, one per race_id and horse_number as an integer; runners whose number is no
    integer are told apart by its text."""
    keyed = raw_runners.withColumnRenamed("horse_number", "horse_number_text").withColumn(
        "horse_number", f.to_int("horse_number_text")
    )
    keyed = keyed.withColumn("_unparsed", F.when(F.col("horse_number").isNull(), F.col("horse_number_text")))
    return one_row_per_key(keyed, ["race_id", "horse_number", "_unparsed"]).drop("_unparsed")


def starters(raw_runners: DataFrame) -> DataFrame:
    """Distinct runners without the scratched, excluded and disqualified rows."""
    runners = distinct_runners(raw_runners)
    return runners.filter(F.coalesce(f.is_starter("rank"), F.lit(True)))


def runner_columns(runners: DataFrame) -> DataFrame:
    """Parsed runner fields before any fill, one row per input row."""
    senba, mesu, osu = f.sex_flags("sex_and_age")
    rank = f.finish_rank("rank")
    return runners.select(
        "race_id", "horse_number", "horse_id", "rider_id", "tamer_id", "owner_id",
        rank.alias("rank"),
        f.is_down("rank").alias("is_down"),
        f.to_int("frame_number").alias("frame_number"),
        f.to_int("popular").alias("popular"),
        senba.alias("is_senba"), mesu.alias("is_mesu"), osu.alias("is_osu"),
        f.age("sex_and_age").alias("age"),
        f.to_double("burden_weight").alias("burden_weight"),
        f.duration_seconds("goal_time").alias("goal_time"),
        f.to_double("last_time").alias("last_time"),
        f.mean_position("half_way_rank").alias("half_way_rank"),
        f.to_double("odds").alias("odds"),
        f.body_weight("horse_weight").alias("horse_weight"),
        f.body_weight_change("horse_weight").alias("horse_weight_dif"),
    )


def fill_times(runners: DataFrame) -> DataFrame:
    """Missing goal_time and last_time take the largest value over all rows of ``runners``.

    The maxima are scalar subqueries (one merged aggregate), not a join.  Adds the flags
    ``filled_goal`` and ``filled_last``.
    """
    stats = runners.agg(F.max("goal_time").alias("g"), F.max("last_time").alias("l"))
    max_goal = stats.select("g").scalar()
    max_last = stats.select("l").scalar()
    return (
        runners.withColumn("filled_goal", F.col("goal_time").isNull().cast("int"))
        .withColumn("filled_last", F.col("last_time").isNull().cast("int"))
        .withColumn("goal_time", F.coalesce("goal_time", max_goal))
        .withColumn("last_time", F.coalesce("last_time", max_last))
    )


def fill_positions(runners: DataFrame) -> DataFrame:
    """A missing corner mean is 20 for a non-finisher (rank 20); other gaps take the mean over
    all rows, those 20s included."""
    dnf = F.when(F.col("half_way_rank").isNull() & (F.col("rank") == f.DNF_RANK), F.lit(float(f.DNF_RANK)))
    step = runners.withColumn("half_way_rank", F.coalesce("half_way_rank", dnf))
    mean = step.agg(F.avg("half_way_rank")).scalar()
    return step.withColumn("half_way_rank", F.coalesce("half_way_rank", mean))


def fill_weights(runners: DataFrame) -> DataFrame:
    """A missing body weight takes the horse's mean weight over all its weighed starts, past and
    future, and its missing change becomes 0.  A horse never weighed keeps NULL weight.

    The per-horse mean is an aggregate that combines map-side, joined back on horse_id; a horse
    with unboundedly many rows costs one partial row per task, and adaptive execution splits its
    partition in the join.
    """
    means = runners.groupBy("horse_id").agg(F.avg("horse_weight").alias("_mean_weight"))
    missing = F.col("horse_weight").isNull()
    return runners.join(means, "horse_id", "left").select(
        *[c for c in runners.columns if c not in ("horse_weight", "horse_weight_dif")],
        F.coalesce("horse_weight", "_mean_weight").alias("horse_weight"),
        F.when(missing, F.coalesce("horse_weight_dif", F.lit(0.0))).otherwise(F.col("horse_weight_dif")).alias("horse_weight_dif"),
    )


def add_ratios(runners: DataFrame) -> DataFrame:
    """avg_velocity = distance / goal_time; burden_weight_rate = burden_weight / horse_weight."""
    return runners.withColumn("avg_velocity", f.ratio(F.col("distance").cast("double"), "goal_time")).withColumn(
        "burden_weight_rate", f.ratio("burden_weight", "horse_weight")
    )


def with_race(runners: DataFrame, races: DataFrame, cols: list[str]) -> DataFrame:
    """Inner many-to-one join adding race columns; both sides are clustered on race_id."""
    return runners.join(races.select("race_id", *cols), "race_id", "inner")


def clean_runners(raw_runners: DataFrame, races: DataFrame) -> DataFrame:
    """The 25-column clean runner table: starters that have a race row, with the race's date and
    distance, every fill computed over that same row set."""
    parsed = runner_columns(starters(raw_runners))
    joined = with_race(parsed, races, ["date", "distance"])
    filled = fill_weights(fill_positions(fill_times(joined)))
    return add_ratios(filled).select(*CLEAN_RUNNER_COLUMNS)
