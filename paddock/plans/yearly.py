"""Profiles of the raw runner table, year by year and as a whole.

Each year is profiled once and saved with sketches of its values: one that estimates how many different ones there are,
one that estimates quantiles.  Sketches of several years merge, so the whole table's profile follows from the saved ones
and a new year costs only its own rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import work_path
from paddock.sources import tables as t
from paddock.sources.versions import Change, publish, read_version

NUMERIC = ("burden_weight", "last_time", "odds", "popular")
NUMBER = r"^[0-9]+(\.[0-9]+)?$"
DISTINCT_BITS = 14  # estimates within 1%
QUANTILE_SIZE = 1000  # ranks within 0.5%
WHOLE = "all"


def profile_years(runners: DataFrame) -> DataFrame:
    """(period, column_name, n_rows, n_null, different, spread) for each year of ``runners`` and each column, in one pass."""
    period = F.substring("race_id", 1, 4).alias("period")
    columns = []
    for name in runners.columns:
        number = F.when(F.col(name).rlike(NUMBER), F.col(name).try_cast("double")) if name in NUMERIC else F.lit(None).cast("double")
        columns.append(F.struct(
            F.lit(name).alias("column_name"), F.count("*").alias("n_rows"), F.count_if(F.col(name).isNull()).alias("n_null"),
            F.hll_sketch_agg(name, DISTINCT_BITS).alias("different"),
            (F.kll_sketch_agg_double(number, QUANTILE_SIZE) if name in NUMERIC else F.lit(None).cast("binary")).alias("spread")))
    return runners.groupBy(period).agg(F.array(*columns).alias("columns")).select("period", F.inline("columns"))


def add_years(spark: SparkSession, path: str, runners: DataFrame, years: list[str] | None = None) -> None:
    """Profiles and saves the years that ``path`` does not have yet, or those named, which may have changed."""
    saved = read_version(spark, path, "profiles")
    if years is None:
        found = runners.select(F.substring("race_id", 1, 4).alias("period")).distinct()
        found = found if saved is None else found.join(saved, "period", "left_anti")
        years = [r.period for r in found.collect()]  # calendar years
    if years:
        chosen = reduce(or_, [F.col("race_id").startswith(year) for year in years])  # reaches the scan
        publish(spark, path, {"profiles": Change(profile_years(runners.where(chosen)), "period", years)})


def profiles(saved: DataFrame) -> DataFrame:
    """Counts and estimates of each saved year and of all years together."""
    whole = saved.groupBy(F.lit(WHOLE).alias("period"), "column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"),
        F.hll_union_agg("different").alias("different"), F.kll_merge_agg_double("spread").alias("spread"))
    rows = saved.select(*whole.columns).union(whole)
    known = F.col("column_name").isin(*NUMERIC) & (F.kll_sketch_get_n_double("spread") > 0)
    return rows.select("period", "column_name", "n_rows", "n_null", F.hll_sketch_estimate("different").alias("n_distinct"),
                       F.when(known, F.kll_sketch_get_quantile_double("spread", F.lit(0.5))).alias("median"))


def yearly_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Profiles of the raw runner table by year and as a whole; years saved in ``out`` are not read again."""
    path = out.rstrip("/") if out else work_path(spark, "yearly-profiles")
    add_years(spark, path, t.raw_runners(spark, root))
    saved = read_version(spark, path, "profiles")
    if saved is None:
        return spark.createDataFrame([], "period string, column_name string, n_rows bigint, n_null bigint, n_distinct bigint, median double")
    return profiles(saved)
