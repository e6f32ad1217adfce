"""Time-ordered splits of model rows and train-only feature scaling.

Model rows are clean runners of warm races (no debutant in the race), in the
total order (date, race_id, horse_number).  The global row number comes from
:func:`paddock.operators.ordering.with_ordinal`: ranges balanced by sampling,
never a single-partition window.  Row counts are scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import history as h
from paddock.operators.ordering import with_ordinal
from paddock.plans.cleaning import clean_runners
from paddock.plans.history import hot_horses

MODEL_ORDER = ["date", "race_id", "horse_number"]
SCALED_COLUMNS = ["age", "burden_weight", "horse_weight", "horse_weight_dif", "distance", "pre_date_diff"]


def warm_rows(runners: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Runner rows of races where every runner has an earlier start (history computed first)."""
    return h.drop_cold_start(h.with_debut_flag(runners, hot=hot)).drop("is_debut")


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Warm clean runners with days since the previous start and a global ordinal."""
    hot = hot_horses(spark, root)
    runners = h.days_since_previous(clean_runners(spark, root), hot=hot)
    return with_ordinal(warm_rows(runners, hot), MODEL_ORDER)


def _count(df: DataFrame):
    return df.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()


def add_time_split(rows: DataFrame, ratio: float = 0.8) -> DataFrame:
    """'train' for ordinals below floor(n * ratio), 'test' for the rest (a race may be cut)."""
    cut = F.floor(_count(rows) * F.lit(ratio))
    return rows.withColumn("split", F.when(F.col("ordinal") < cut, "train").otherwise("test"))


def add_holdout_split(rows: DataFrame, ratio: float = 0.8, holdout: float = 0.8) -> DataFrame:
    """Train rows below floor(m * holdout) are 'fit', other train rows 'validate'."""
    split = add_time_split(rows, ratio)
    m = F.floor(_count(rows) * F.lit(ratio))
    fit_cut = F.floor(m * F.lit(holdout))
    return split.withColumn(
        "split",
        F.when(F.col("split") == "test", "test").when(F.col("ordinal") < fit_cut, "fit").otherwise("validate"),
    )


def add_folds(rows: DataFrame, k: int = 2, ratio: float = 0.8) -> DataFrame:
    """Expanding folds over the train rows: fold i validates the block starting at
    n - (k - i) * t (t = n // (k + 1)) and trains on every earlier row.  One row per fold and
    runner it uses."""
    n = F.floor(_count(rows) * F.lit(ratio))
    t = F.floor(n / F.lit(k + 1))
    folds = rows.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = n - (F.lit(k) - F.col("fold")) * t
    o = F.col("ordinal")
    role = F.when(o < start, "train").when((o >= start) & (o < start + t), "validate")
    return folds.withColumn("role", role).filter(F.col("role").isNotNull()).withColumn("fold", F.col("fold").cast("int"))


def time_split(spark: SparkSession, root: str, ratio: float = 0.8) -> DataFrame:
    return add_time_split(model_rows(spark, root), ratio).select("race_id", "horse_number", "ordinal", "split")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return add_holdout_split(model_rows(spark, root)).select("race_id", "horse_number", "ordinal", "split")


def expanding_folds(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    return add_folds(model_rows(spark, root), k).select("fold", "race_id", "horse_number", "ordinal", "role")


def standardize(rows: DataFrame, cols: list[str], train: F.Column) -> DataFrame:
    """(x - mean) / sd with mean and population sd over the rows where ``train`` holds; NULL
    reads as 0, and a column with sd 0 becomes 0.  Statistics are one merged scalar aggregate."""
    filled = rows.select(*[c for c in rows.columns if c not in cols], *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    stats = filled.filter(train).agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    out = filled
    for c in cols:
        mean = stats.select(f"m_{c}").scalar()
        sd = stats.select(f"s_{c}").scalar()
        out = out.withColumn(c, F.when(sd > 0, (F.col(c) - mean) / sd).otherwise(F.lit(0.0)))
    return out


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    split = add_time_split(model_rows(spark, root))
    scaled = standardize(split, SCALED_COLUMNS, F.col("split") == "train")
    return scaled.select("race_id", "horse_number", *SCALED_COLUMNS)
