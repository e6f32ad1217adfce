"""Runner history against a brute-force pandas walk over each horse's starts."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paddock.operators import history as h
from paddock.operators.clean import CLEAN_RUNNER_COLUMNS
from paddock.plans.cleaning import clean_runners
from paddock.plans.history import ONE_HOT_SOURCES, build_features, features_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def runners(request, spark, data_dir):
    df = clean_runners(spark, f"{data_dir}/{request.param}").cache()
    return df, df.toPandas()


def brute_history(pdf: pd.DataFrame) -> dict:
    out = {}
    ordered = pdf.sort_values(["date", "race_id", "horse_number"], na_position="first", kind="stable")
    for _, starts in ordered.groupby("horse_id", sort=False):
        rows = list(starts.itertuples())
        for i, r in enumerate(rows):
            prev = rows[:i][::-1]
            lag = {k: prev[k - 1] if k <= len(prev) else None for k in range(1, 6)}
            days = {k: (None if lag[k] is None or pd.isna(lag[k].date) or pd.isna(r.date)
                        else int((r.date - lag[k].date).total_seconds() // 86400)) for k in lag}
            ranks = {k: (None if lag[k] is None or pd.isna(lag[k].rank) else int(lag[k].rank)) for k in lag}
            same = 0 if not prev or pd.isna(r.rider_id) or pd.isna(prev[0].rider_id) else int(r.rider_id == prev[0].rider_id)
            out[(r.race_id, r.horse_number)] = (days[1], [days[k] for k in range(1, 6)], [ranks[k] for k in range(1, 6)], same)
    return out


def test_lags_gaps_and_sameness_match_brute_force(runners):
    df, pdf = runners
    want = brute_history(pdf)
    lagged = h.add_lags(df, {**h.interval_specs(), **h.lag_specs(["rank"])})
    lagged = h.same_as_previous(h.days_since_previous(lagged), {"same": "rider_id"})
    got = lagged.select(
        "race_id", "horse_number", F.col("pre_date_diff").alias("gap"), *h.interval_columns(), *h.lag_specs(["rank"]), "same",
    ).collect()
    assert len(got) == len(want)
    for r in got:
        gap, days, ranks, same = want[(r.race_id, r.horse_number)]
        assert r.gap == gap
        assert [r[f"interval_date_{k}"] for k in range(1, 6)] == days
        assert [r[f"rank_{k}"] for k in range(1, 6)] == ranks
        assert r.same == same


def test_a_later_start_never_changes_earlier_lags(runners):
    df, _ = runners
    last = df.agg(F.max("date")).first()[0]
    cols = ["race_id", "horse_number", *[f"rank_{k}" for k in range(1, 6)]]
    # Starts without a date order first, so they belong to the earlier part.
    earlier = (F.col("date") < last) | F.col("date").isNull()
    full = h.add_lags(df, h.lag_specs(["rank"])).filter(earlier)
    cut = h.add_lags(df.filter(earlier), h.lag_specs(["rank"]))
    assert sorted(map(tuple, full.select(*cols).collect())) == sorted(map(tuple, cut.select(*cols).collect()))


def test_feature_rows_hold_no_race_with_a_debutant(spark, small):
    feats = build_features(spark, small)
    runners = clean_runners(spark, small)
    debut = h.with_debut_flag(runners).filter("is_debut = 1").select("race_id").distinct()
    assert feats.join(debut, "race_id", "left_semi").count() == 0
    assert feats.groupBy("race_id", "horse_number").count().filter("count > 1").count() == 0
    numeric = [c for c, t in feats.dtypes if c not in ("race_id", "date")]
    nulls = feats.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in numeric]).first()
    assert all(v == 0 for v in nulls)


def test_hot_entities_are_lagged_by_ranges_with_the_same_result(spark):
    # Made-up starts: one horse holds most rows, so it spans several ranges; ties in date are
    # broken by race and horse number as in real history.
    import random

    rnd = random.Random(4)
    rows = []
    for i in range(400):
        horse = "H0" if i % 5 else f"H{i % 7 + 1}"
        rows.append((f"r{i // 3:05d}", i % 3 + 1, horse, 1000 + i // 4, rnd.choice([None, 1, 2, 3, 9])))
    df = spark.createDataFrame(rows, "race_id string, horse_number int, horse_id string, date int, rank int")
    specs = {**h.lag_specs(["rank"]), "d_1": ("date", 1), "d_3": ("date", 3)}
    order = ["date", "race_id", "horse_number"]
    plain = h.add_lags(df, specs, order=order)
    hot = h.hot_entities(df, threshold=50)
    assert hot is not None and [r.horse_id for r in hot.collect()] == ["H0"]
    split = h.add_lags(df, specs, order=order, hot=hot)
    cols = ["race_id", "horse_number", *specs]
    assert sorted(map(tuple, split.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))


def test_wide_feature_rows_are_not_moved_to_drop_cold_start_races(spark):
    starts = {"r1": "ab", "r2": "ab", "r3": "abc", "r4": "cab"}  # c starts first in r3
    rows = [(race, horse, n, int(race[1]), n) for race, horses in starts.items() for n, horse in enumerate(horses, 1)]
    made = spark.createDataFrame(rows, "race_id string, horse_id string, horse_number int, day int, rank int")
    made = made.withColumn("date", F.make_timestamp_ntz(F.lit(2019), F.lit(1), F.col("day"), F.lit(0), F.lit(0), F.lit(0)))
    cleaned = made.select(*[c if c in made.columns else F.lit(1).alias(c) for c in CLEAN_RUNNER_COLUMNS])
    numbers = ["ground_status", "total_horse_number", "is_obstacle", "weather_rain", "weather_snow"]
    races = made.select("race_id").distinct().select(
        "race_id", *[F.lit(0).alias(c) for c in numbers], *[F.lit("x").alias(c) for c in ONE_HOT_SOURCES])
    features = features_of(cleaned, races, [])
    got = {(r.race_id, r.horse_number): (r.rank_1, r.rank_2, r.interval_date_1) for r in features.collect()}
    assert got == {("r2", 1): (1, 0, 1), ("r2", 2): (2, 0, 1),
                   ("r4", 1): (3, 0, 1), ("r4", 2): (1, 1, 1), ("r4", 3): (2, 2, 1)}
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[:plan.index("Window")]  # nothing is joined to rows that have their lags
