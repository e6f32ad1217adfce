"""Cleaning queries over a folder of stored tables.

Each function takes ``(spark, root)``, reads what it needs from ``root`` and
returns a lazy DataFrame.  Per-race field queries return one row per distinct
race_id; per-runner queries one row per starter ``(race_id, horse_number)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import clean as c
from paddock.sources import tables as t


def _races(spark: SparkSession, root: str) -> DataFrame:
    return c.distinct_races(t.raw_races(spark, root))


def clean_races(spark: SparkSession, root: str) -> DataFrame:
    """The typed 31-column race table."""
    return c.clean_races(t.raw_races(spark, root))


def clean_runners(spark: SparkSession, root: str) -> DataFrame:
    """The typed 25-column runner table of starters with a race row."""
    return c.clean_runners(t.raw_runners(spark, root), clean_races(spark, root))


def race_rounds(spark: SparkSession, root: str) -> DataFrame:
    return c.race_round(_races(spark, root))


def course_fields(spark: SparkSession, root: str) -> DataFrame:
    return c.course_fields(_races(spark, root))


def weather_fields(spark: SparkSession, root: str) -> DataFrame:
    return c.weather_fields(_races(spark, root))


def going_codes(spark: SparkSession, root: str) -> DataFrame:
    return c.going_codes(_races(spark, root))


def post_times(spark: SparkSession, root: str) -> DataFrame:
    return c.post_times(_races(spark, root))


def venue_names(spark: SparkSession, root: str) -> DataFrame:
    return c.venue_names(_races(spark, root), t.venues(spark, root))


def payout_amounts(spark: SparkSession, root: str) -> DataFrame:
    return c.payout_amounts(_races(spark, root))


def _starters(spark: SparkSession, root: str) -> DataFrame:
    return c.runner_columns(c.starters(t.raw_runners(spark, root)))


def finish_status(spark: SparkSession, root: str) -> DataFrame:
    """Numeric rank and demotion flag of each starter."""
    return _starters(spark, root).select("race_id", "horse_number", "rank", "is_down")


def sex_age(spark: SparkSession, root: str) -> DataFrame:
    """Sex flags and age of each distinct runner, scratched runners included."""
    runners = c.runner_columns(c.distinct_runners(t.raw_runners(spark, root)))
    return runners.select("race_id", "horse_number", "is_senba", "is_mesu", "is_osu", "age")


def finish_times(spark: SparkSession, root: str) -> DataFrame:
    """Finishing and closing times in seconds, gaps filled with the maximum over all starters."""
    filled = c.fill_times(_starters(spark, root))
    return filled.select("race_id", "horse_number", "goal_time", "last_time", "filled_goal", "filled_last")


def corner_positions(spark: SparkSession, root: str) -> DataFrame:
    return c.fill_positions(_starters(spark, root)).select("race_id", "horse_number", "half_way_rank")


def body_weights(spark: SparkSession, root: str) -> DataFrame:
    filled = c.fill_weights(_starters(spark, root))
    return filled.select("race_id", "horse_number", "horse_id", "horse_weight", "horse_weight_dif")


def runner_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Speed and weight-carried ratio; the time and weight fills run over all starters first."""
    filled = c.fill_weights(c.fill_times(_starters(spark, root)))
    races = c.course_fields(_races(spark, root)).select("race_id", "distance")
    return c.add_ratios(c.with_race(filled, races, ["distance"])).select(
        "race_id", "horse_number", "avg_velocity", "burden_weight_rate"
    )


def orphan_runners(spark: SparkSession, root: str) -> DataFrame:
    """Runner rows whose race has no race row, per race_id."""
    runners = t.raw_runners(spark, root)
    orphans = runners.join(t.raw_races(spark, root).select("race_id"), "race_id", "left_anti")
    return orphans.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("horse_number").alias("n_distinct"),
    )


def last_time_outlier_races(spark: SparkSession, root: str, below: float = 20.0) -> DataFrame:
    """Races holding a closing sectional under ``below`` seconds, reported and not removed."""
    runners = clean_runners(spark, root)
    per_race = runners.groupBy("race_id").agg(
        F.count_if(F.col("last_time") < below).alias("n_outliers"),
        F.min("last_time").alias("min_last_time"),
        F.count(F.lit(1)).alias("n_runners"),
    )
    return per_race.filter(F.col("n_outliers") > 0)


# DuckDB SQL over the stored tables (registered as views under their names) that states what
# race_rounds returns: of rows repeating a race_id the greatest round text is kept, and the
# characters R, space and newline are stripped before the cast.
RACE_ROUNDS_SQL = """
SELECT race_id, TRY_CAST(trim(max(race_round), 'R ' || chr(10)) AS INTEGER) AS race_round
FROM raw_races
GROUP BY race_id
"""

# DuckDB SQL stating what payout_amounts returns on tables whose repeated race rows are exact
# copies: the twelve payouts as whole yen, thousands commas removed.
PAYOUT_AMOUNTS_SQL = """
SELECT DISTINCT race_id,
  TRY_CAST(replace(tansyo, ',', '') AS BIGINT) AS tansyo,
  TRY_CAST(replace(hukusyo_first, ',', '') AS BIGINT) AS hukusyo_first,
  TRY_CAST(replace(hukusyo_second, ',', '') AS BIGINT) AS hukusyo_second,
  TRY_CAST(replace(hukusyo_third, ',', '') AS BIGINT) AS hukusyo_third,
  TRY_CAST(replace(wakuren, ',', '') AS BIGINT) AS wakuren,
  TRY_CAST(replace(umaren, ',', '') AS BIGINT) AS umaren,
  TRY_CAST(replace(wide_1_2, ',', '') AS BIGINT) AS wide_1_2,
  TRY_CAST(replace(wide_1_3, ',', '') AS BIGINT) AS wide_1_3,
  TRY_CAST(replace(wide_2_3, ',', '') AS BIGINT) AS wide_2_3,
  TRY_CAST(replace(umatan, ',', '') AS BIGINT) AS umatan,
  TRY_CAST(replace(renhuku3, ',', '') AS BIGINT) AS renhuku3,
  TRY_CAST(replace(rentan3, ',', '') AS BIGINT) AS rentan3
FROM raw_races
"""

# DuckDB SQL stating what course_fields returns on tables whose repeated race rows are exact
# copies: jump flag, first surface token, first direction token and the distance before 'm'.
COURSE_FIELDS_SQL = """
SELECT DISTINCT race_id,
  CASE WHEN race_course IS NULL THEN NULL ELSE CAST(contains(race_course, '障') AS INTEGER) END AS is_obstacle,
  NULLIF(regexp_extract(race_course, '[ダ芝]'), '') AS ground_type,
  NULLIF(regexp_extract(race_course, '左|右|直線'), '') AS is_left_right_straight,
  TRY_CAST(regexp_extract(race_course, '(\\d+)m', 1) AS INTEGER) AS distance
FROM raw_races
"""

# DuckDB SQL stating what weather_fields returns (exact-copy repeats): the weather word and the
# rain and snow levels (light 1, heavy 2, else 0).
WEATHER_FIELDS_SQL = """
WITH w AS (SELECT DISTINCT race_id, trim(weather, '天候 :') AS weather FROM raw_races)
SELECT race_id, weather,
  CASE WHEN contains(coalesce(weather, ''), '小雨') THEN 1 WHEN contains(coalesce(weather, ''), '雨') THEN 2 ELSE 0 END
    AS weather_rain,
  CASE WHEN contains(coalesce(weather, ''), '小雪') THEN 1 WHEN contains(coalesce(weather, ''), '雪') THEN 2 ELSE 0 END
    AS weather_snow
FROM w
"""

# DuckDB SQL stating what going_codes returns (exact-copy repeats): the code of the first token
# found in the source's order.
GOING_CODES_SQL = """
SELECT DISTINCT race_id,
  CASE WHEN contains(ground_status, '稍重') THEN 4 WHEN contains(ground_status, '重') THEN 3
       WHEN contains(ground_status, '不良') THEN 2 WHEN contains(ground_status, '良') THEN 1 END AS ground_status
FROM raw_races
"""

# DuckDB SQL stating what venue_names returns (exact-copy repeats): the meeting text's venue and
# its code from the venue list.
VENUE_NAMES_SQL = """
WITH named AS (
  SELECT DISTINCT race_id, regexp_replace(where_racecourse, '^(\\d+)回(.*?)(\\d+)日目$', '\\2') AS venue FROM raw_races
)
SELECT n.race_id, n.venue, v.venue_code
FROM named n LEFT JOIN venues v ON v.venue_name = n.venue
"""

# DuckDB SQL stating what orphan_runners returns: per race_id of raw_runners missing from
# raw_races, its raw rows (repeats included) and distinct horse numbers.
ORPHAN_RUNNERS_SQL = """
SELECT race_id, COUNT(*) AS n_rows, COUNT(DISTINCT horse_number) AS n_distinct
FROM raw_runners r
WHERE NOT EXISTS (SELECT 1 FROM raw_races x WHERE x.race_id = r.race_id)
GROUP BY race_id
"""

# DuckDB SQL stating what finish_status returns on tables whose repeated runner rows are exact
# copies: starters only, the rank without its marks (DNF as 20) and the demotion flag.
FINISH_STATUS_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_runners),
s AS (
  SELECT race_id, TRY_CAST(horse_number AS INTEGER) AS horse_number, rank,
    replace(replace(rank, '(降)', ''), '(再)', '') AS bare
  FROM d WHERE rank IS NULL OR rank NOT IN ('取', '除', '失')
)
SELECT race_id, horse_number,
  CASE WHEN bare = '中' THEN 20 ELSE TRY_CAST(bare AS INTEGER) END AS rank,
  CAST(contains(rank, '(降)') AS INTEGER) AS is_down
FROM s
"""

# DuckDB SQL stating what sex_age returns on tables whose repeated runner rows are exact copies.
SEX_AGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_runners)
SELECT race_id, TRY_CAST(horse_number AS INTEGER) AS horse_number,
  CAST(contains(sex_and_age, 'セ') AS INTEGER) AS is_senba,
  CAST(contains(sex_and_age, '牝') AS INTEGER) AS is_mesu,
  CAST(contains(sex_and_age, '牡') AS INTEGER) AS is_osu,
  TRY_CAST(translate(sex_and_age, 'セ牝牡', '') AS INTEGER) AS age
FROM d
"""
