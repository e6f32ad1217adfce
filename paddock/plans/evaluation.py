"""Evaluation queries: scores against results, the bet ledger and its strategies.

Scored runners are runner_scores rows joined (inner) to clean runners on the
runner key and to the race's clean row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import evaluate as e
from paddock.plans.cleaning import clean_races, clean_runners
from paddock.session import stored
from paddock.sources import tables as t


def scored_runners(spark: SparkSession, root: str, flat_only: bool = False) -> DataFrame:
    scored = e.scored_runners(t.runner_scores(spark, root), clean_runners(spark, root), clean_races(spark, root))
    if flat_only:
        scored = scored.filter(F.col("is_obstacle") == 0)
    return scored


def blend_scores(spark: SparkSession, root: str) -> DataFrame:
    return e.blend_scores(e.distinct_scores(t.runner_scores(spark, root)))


def score_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return e.score_outcomes(scored_runners(spark, root))


def settleable_races(spark: SparkSession, root: str, min_field: int = 10) -> DataFrame:
    return e.settleable_races(scored_runners(spark, root), min_field)


def _ledger(spark: SparkSession, root: str, flat_only: bool = False, min_field: int = 10) -> DataFrame:
    scored = scored_runners(spark, root, flat_only)
    return e.top_picks(e.score_outcomes(scored), e.settleable_races(scored, min_field))


def top_picks(spark: SparkSession, root: str) -> DataFrame:
    return _ledger(spark, root)


def profit_curves(spark: SparkSession, root: str) -> DataFrame:
    return e.profit_curves(_ledger(spark, root))


def hit_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per score and target, over flat races before the settleable filter."""
    return e.hit_rates(scored_runners(spark, root, flat_only=True))


def _settled_outcomes(spark: SparkSession, root: str) -> DataFrame:
    scored = stored(scored_runners(spark, root), "scored-runners")
    outcomes = e.score_outcomes(scored)
    return outcomes.join(e.settleable_races(scored).select("race_id"), "race_id", "left_semi")


def score_bins(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    binned = e.equal_width_bins(_settled_outcomes(spark, root), "blend", n, right_closed=True)
    return binned.select("race_id", "horse_number", "blend", "bin")


def calibration(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    binned = e.equal_width_bins(_settled_outcomes(spark, root), "blend", n, right_closed=True)
    return e.calibration(binned, n)


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    return e.log_loss(scored_runners(spark, root))


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    return e.confusion_counts(scored_runners(spark, root))


def score_vs_odds(spark: SparkSession, root: str) -> DataFrame:
    return e.score_vs_odds(score_outcomes(spark, root))


def blend_histogram(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return e.histogram(blend_scores(spark, root), "blend", n)


def last_time_histogram(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return e.histogram(clean_runners(spark, root), "last_time", n)


def combination_bets(spark: SparkSession, root: str) -> DataFrame:
    """Bets on pairs and triples of the best-scored runners of flat, settleable races, by bet type."""
    scored = stored(scored_runners(spark, root), "scored-runners")
    races = e.settleable_races(scored).select("race_id")
    frames = clean_runners(spark, root).select("race_id", "horse_number", "frame_number")
    runners = scored.where("is_obstacle = 0").join(races, "race_id", "left_semi").join(frames, ["race_id", "horse_number"])
    return e.combination_bets(e.best_three(runners), clean_races(spark, root))


SCORE_RUNS = {"predict_is_tansyo": "search-2019-12", "predict_is_hukusyo": "folds-2019-12"}


def attach_predictions(spark: SparkSession, root: str, runs: dict[str, str] | None = None) -> DataFrame:
    """Puts each scoring run's probability beside the scored runners by runner key.

    ``runs`` maps an output column to the ``model_run`` whose scores fill it (by default the win
    probability of the search run and the place probability of the fold run).  Each run is reduced
    to one row per runner (its copies agree) and left-joined, so a runner a run did not score gets
    NULL and row order never matters.
    """
    runs = runs or SCORE_RUNS
    key = ["race_id", "horse_number"]
    left = score_outcomes(spark, root).select(*key)
    scores = t.runner_scores(spark, root)
    for col, run in runs.items():
        one = scores.filter(F.col("model_run") == run).groupBy(*key).agg(F.max(col).alias(col))
        left = left.join(one, key, "left")
    return left


# DuckDB SQL stating what blend_scores returns: one row per scored runner, both probabilities on
# a 0-100 scale and their even blend.
BLEND_SCORES_SQL = """
SELECT race_id, horse_number,
  predict_is_tansyo * 100.0 AS win_score,
  predict_is_hukusyo * 100.0 AS place_score,
  0.5 * (predict_is_tansyo * 100.0) + 0.5 * (predict_is_hukusyo * 100.0) AS blend
FROM (SELECT DISTINCT race_id, horse_number, predict_is_tansyo, predict_is_hukusyo FROM runner_scores)
"""

# DuckDB SQL stating what blend_histogram returns: ten equal-width bins of the blend over its
# observed range, left-closed with the last bin closed (a value's bin is 1 plus the inner edges
# lo + i * w at or below it), empty bins counted as 0.
BLEND_HISTOGRAM_SQL = """
WITH s AS (SELECT DISTINCT race_id, horse_number, predict_is_tansyo, predict_is_hukusyo FROM runner_scores),
b AS (SELECT 0.5 * (predict_is_tansyo * 100.0) + 0.5 * (predict_is_hukusyo * 100.0) AS x FROM s),
r AS (SELECT min(x) AS lo, (max(x) - min(x)) / 10.0 AS w FROM b WHERE x IS NOT NULL),
ranged AS (
  SELECT x, min(x) OVER () AS lo, (max(x) OVER () - min(x) OVER ()) / 10.0 AS w FROM b WHERE x IS NOT NULL
),
binned AS (
  SELECT CASE WHEN w = 0 THEN 1
    ELSE 1 + list_sum(list_transform(range(1, 10), lambda i: CAST(x >= lo + CAST(i AS DOUBLE) * w AS INTEGER))) END AS bin
  FROM ranged
),
counts AS (SELECT bin, COUNT(*) AS n FROM binned GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin,
  (SELECT lo FROM r) + CAST(g.bin - 1 AS DOUBLE) * (SELECT w FROM r) AS lo,
  (SELECT lo FROM r) + CAST(g.bin AS DOUBLE) * (SELECT w FROM r) AS hi,
  coalesce(c.n, 0) AS n
FROM (SELECT unnest(range(1, 11)) AS bin) g LEFT JOIN counts c ON c.bin = g.bin
"""
