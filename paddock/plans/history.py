"""Runner-history queries and the feature job.

All history windows partition on ``horse_id`` and order by (date, race_id,
horse_number); Spark collapses them into one window operator over one
exchange.  The feature job adds every lag of every column in a single
``select`` so the plan stays one projection wide instead of a chain of
hundreds of ``withColumn`` steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators import clean as c
from paddock.operators import form
from paddock.operators import history as h
from paddock.operators.ordering import with_ordinal
from paddock.plans.cleaning import clean_races, clean_runners
from paddock.session import work_path
from paddock.sources import tables as t

# Pre-race runner and race columns that become features and are lagged.
PRE_RACE = [
    "frame_number", "horse_number", "age", "burden_weight", "horse_weight", "distance", "horse_weight_dif",
    "burden_weight_rate", "ground_status", "total_horse_number", "is_obstacle", "weather_rain", "weather_snow",
    "pre_date_diff", "is_rider_same", "is_tamer_same", "is_owner_same",
]
# Outcome columns: known only after the race, so only their lags are features.
OUTCOMES = ["rank", "goal_time", "half_way_rank", "is_down", "last_time", "odds", "popular", "avg_velocity"]
SEX = ["is_senba", "is_mesu", "is_osu"]
# Race columns that are one-hot encoded.
ONE_HOT_SOURCES = ["weather", "where_racecourse", "ground_type", "is_left_right_straight"]
MAX_VOCABULARY = 10_000


def hot_horses(spark: SparkSession, root: str) -> DataFrame | None:
    """Horses with more raw runner rows than any career could hold, or None (one id-column scan)."""
    return h.hot_entities(t.raw_runners(spark, root).select("horse_id"))


def runners_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Clean runners with days since the previous start and the three same-connection flags."""
    hot = hot_horses(spark, root)
    runners = clean_runners(spark, root)
    return h.same_as_previous(h.days_since_previous(runners, hot=hot), h.CONNECTIONS, hot=hot)


def days_since_previous(spark: SparkSession, root: str) -> DataFrame:
    return h.days_since_previous(clean_runners(spark, root), hot=hot_horses(spark, root)).select(
        "race_id", "horse_number", "horse_id", "pre_date_diff"
    )


def same_connections(spark: SparkSession, root: str) -> DataFrame:
    return h.same_as_previous(clean_runners(spark, root), h.CONNECTIONS, hot=hot_horses(spark, root)).select(
        "race_id", "horse_number", *h.CONNECTIONS
    )


def previous_finishes(spark: SparkSession, root: str) -> DataFrame:
    """rank, odds, popular and last_time of each of the last five starts."""
    specs = h.lag_specs(["rank", "odds", "popular", "last_time"])
    lagged = h.add_lags(clean_runners(spark, root), specs, hot=hot_horses(spark, root))
    return lagged.select("race_id", "horse_number", *specs)


def lag_intervals(spark: SparkSession, root: str) -> DataFrame:
    lagged = h.add_lags(clean_runners(spark, root), h.interval_specs(), hot=hot_horses(spark, root))
    return lagged.select("race_id", "horse_number", *h.interval_columns())


def connections_form(spark: SparkSession, root: str) -> DataFrame:
    """The record of each runner's jockey, trainer and owner up to the day before the race."""
    return form.connections_form(clean_runners(spark, root))


def past_only_fills(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The clean runner table with gaps filled from earlier races only, written to ``out`` with all its columns."""
    parsed = c.with_race(c.runner_columns(c.starters(t.raw_runners(spark, root))), clean_races(spark, root), ["date", "distance"])
    filled = c.add_ratios(form.fill_from_past(parsed.where("date is not null"))).select(*c.CLEAN_RUNNER_COLUMNS)
    path = f"{out.rstrip('/')}/runners" if out else work_path(spark, "past-filled-runners")
    filled.write.parquet(path)
    return spark.read.parquet(path).select(
        "race_id", "horse_number", "goal_time", "last_time", "half_way_rank", "horse_weight", "avg_velocity", "burden_weight_rate")


def race_labels(spark: SparkSession, root: str) -> DataFrame:
    return h.add_labels(clean_runners(spark, root)).select("race_id", "horse_number", "is_tansyo", "is_hukusyo")


def cold_start_races(spark: SparkSession, root: str) -> DataFrame:
    return h.cold_start_races(clean_runners(spark, root), hot=hot_horses(spark, root))


def horse_starts(spark: SparkSession, root: str, horse_ids: list[str] | None = None) -> DataFrame:
    """Full start history of the given horses with a 1-based start number.

    Without ``horse_ids`` every horse is returned.  The id filter is applied first, so it reaches
    the scan.  Start numbers come from the ranged ordinal, which also splits a horse with
    an unbounded number of rows over many tasks.
    """
    runners = clean_runners(spark, root)
    if horse_ids is not None:
        runners = runners.filter(F.col("horse_id").isin(list(horse_ids)))
    numbered = with_ordinal(runners, h.HISTORY_ORDER, ["horse_id"], "_seq")
    return numbered.select(
        "horse_id", (F.col("_seq") + 1).cast("int").alias("seq"), "race_id", "date", "rank", "odds", "rider_id"
    )


def one_hot_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The stored one-hot vocabulary: one row per distinct non-NULL value of each encoded column,
    numbered from 0 in code-point order."""
    return vocabulary(clean_races(spark, root))


def vocabulary(races: DataFrame) -> DataFrame:
    parts = [
        races.select(F.lit(col).alias("source_column"), F.col(col).alias("value")).filter(F.col("value").isNotNull())
        for col in ONE_HOT_SOURCES
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.distinct()
    # A vocabulary is one row per category value: a few dozen rows, ordered inside each column.
    pos = F.row_number().over(Window.partitionBy("source_column").orderBy(F.col("value").cast("binary"))) - 1
    return values.select(
        "source_column", "value", F.concat_ws("_", "source_column", "value").alias("feature"), pos.cast("int").alias("position")
    )


def one_hot_columns(vocab_rows: list) -> dict:
    """Indicator columns ``<column>_<value>`` by name; a NULL source value gives all zeros."""
    ordered = sorted(vocab_rows, key=lambda r: (ONE_HOT_SOURCES.index(r["source_column"]), r["position"]))
    return {
        r["feature"]: F.coalesce((F.col(r["source_column"]) == F.lit(r["value"])).cast("int"), F.lit(0))
        for r in ordered
    }


def collect_vocabulary(vocab: DataFrame) -> list:
    """The vocabulary rows on the driver, refusing a size that could not be a category list."""
    rows = vocab.limit(MAX_VOCABULARY + 1).collect()
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"one-hot vocabulary has more than {MAX_VOCABULARY} values; not a category column")
    return rows


def build_features(spark: SparkSession, root: str, vocab_rows: list | None = None) -> DataFrame:
    """One wide row per runner of a warm race, over all stored races (see :func:`features_of`).

    The clean race and runner tables are each computed once and checkpointed to the shared
    folder: every later branch (vocabulary, race columns, history, fills) reads them instead of
    re-deriving them from the raw text, and a lost executor never replays the cleaning.
    """
    races = clean_races(spark, root).checkpoint(eager=True)
    if vocab_rows is None:
        vocab_rows = collect_vocabulary(vocabulary(races))
    hot = hot_horses(spark, root)
    cleaned = c.clean_runners(t.raw_runners(spark, root), races).checkpoint(eager=True)
    return features_of(cleaned, races, vocab_rows, hot)


def features_of(cleaned: DataFrame, races: DataFrame, vocab_rows: list, hot: DataFrame | None = None) -> DataFrame:
    """One wide row per runner of a warm race: keys, labels, sex flags, pre-race fields, one-hot
    race conditions, and the five lags of the pre-race block, the outcomes and the day gaps.

    ``cleaned`` must hold all starts of each of its horses.  Lags are taken over all of them, cold-start races
    included; those races are dropped only after, and every remaining gap becomes 0.  Values that ``vocab_rows`` lacks
    have no indicator, and indicators of values that no race has are 0.

    Cold-start races are marked while rows are still narrow, so the wide rows with all lags stay where they are made.
    """
    race_cols = races.select(
        "race_id", "ground_status", "total_horse_number", "is_obstacle", "weather_rain", "weather_snow",
        *ONE_HOT_SOURCES,
    )
    runners = h.mark_cold_start(cleaned.join(race_cols, "race_id"), hot=hot)
    runners = h.same_as_previous(h.days_since_previous(runners, hot=hot), h.CONNECTIONS, hot=hot)
    onehot = one_hot_columns(vocab_rows)
    onehot_names = list(onehot)
    wide = runners.select("*", *[col.alias(name) for name, col in onehot.items()])
    lagged_cols = PRE_RACE + onehot_names + OUTCOMES
    specs = h.lag_specs(lagged_cols)
    lagged = h.add_lags(wide, {**specs, **h.interval_specs()}, hot=hot)
    features = lagged.filter(~F.col("is_cold")).select(
        "race_id", "date", "horse_number",
        *SEX, *[c for c in PRE_RACE if c != "horse_number"], *onehot_names, "rank",
        *specs, *h.interval_columns(),
    )
    warm = h.add_labels(features).drop("rank")
    numeric = [c for c in warm.columns if c not in ("race_id", "date")]
    return warm.na.fill(0, subset=numeric)


def feature_columns(features: DataFrame) -> list[str]:
    """Model inputs: every feature column except keys, date and both labels."""
    return [c for c in features.columns if c not in ("race_id", "date", "is_tansyo", "is_hukusyo")]


def best_previous_finish_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Back the runner with the best previous finish (lowest rank_1, ties to the lowest
    horse_number) in every warm race; count races, wins and places."""
    runners = h.add_labels(clean_runners(spark, root)).withColumn("_one", F.lit(1))
    lagged = h.add_lags(runners, {"rank_1": ("rank", 1), **h.debut_spec()}, hot=hot_horses(spark, root))
    hist = lagged.select(
        "race_id", "horse_number", "is_tansyo", "is_hukusyo", "rank_1", h.debut_flag().alias("is_debut"),
    )
    warm = h.drop_cold_start(hist)
    order = F.struct(F.col("rank_1").isNull(), F.col("rank_1"), F.col("horse_number"))
    picks = warm.groupBy("race_id").agg(F.min_by(F.struct("is_tansyo", "is_hukusyo"), order).alias("p"))
    totals = picks.agg(
        F.count(F.lit(1)).alias("races"),
        F.coalesce(F.sum("p.is_tansyo"), F.lit(0)).cast("bigint").alias("wins"),
        F.coalesce(F.sum("p.is_hukusyo"), F.lit(0)).cast("bigint").alias("places"),
    )
    def rate(c: str):
        return F.when(F.col("races") > 0, F.col(c) / F.col("races"))

    return totals.select("races", "wins", "places", rate("wins").alias("win_rate"), rate("places").alias("place_rate"))


def flat_races(spark: SparkSession, root: str) -> DataFrame:
    """Runner rows of flat races (no jumps); NULL jump flags are dropped."""
    runners = clean_runners(spark, root)
    races = clean_races(spark, root).select("race_id", "is_obstacle")
    return runners.join(races, "race_id").filter(F.col("is_obstacle") == 0).select("race_id", "horse_number", "date")
