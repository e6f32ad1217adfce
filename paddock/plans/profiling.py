"""Data-quality and profiling queries over raw and clean tables.

Column-wise profiles unpivot the chosen columns into (column, value) rows and
aggregate once, so a table is scanned one time whatever the column count.
Frequency counts combine map-side: a value holding a third of the rows costs
one partial count per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from paddock.operators import clean as c
from paddock.plans.cleaning import clean_races, clean_runners
from paddock.sources import tables as t

RACE_COUNT_COLUMNS = ["weather", "ground_status", "race_course", "where_racecourse"]
RUNNER_COUNT_COLUMNS = ["rank", "sex_and_age", "owner_id"]
RACE_DOMAIN_COLUMNS = ["ground_type", "is_left_right_straight", "weather", "where_racecourse", "ground_status", "distance"]
RUNNER_DOMAIN_COLUMNS = ["rank", "age"]
SPECIAL_CODES = ["取", "除", "失", "中"]


def unpivot_text(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """(table_name, column_name, value as text) for every row and chosen column."""
    pairs = F.array(*[F.struct(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value")) for col in cols])
    return df.select(F.lit(table).alias("table_name"), F.inline(pairs))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-null value frequencies of chosen raw columns, repeats included, largest first."""
    values = unpivot_text(t.raw_races(spark, root), "raw_races", RACE_COUNT_COLUMNS).unionByName(
        unpivot_text(t.raw_runners(spark, root), "raw_runners", RUNNER_COUNT_COLUMNS)
    )
    counts = values.filter(F.col("value").isNotNull()).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.orderBy("table_name", "column_name", F.desc("n"), "value")


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Domains of chosen clean columns as text, NULL listed once when present."""
    races = unpivot_text(clean_races(spark, root), "clean_races", RACE_DOMAIN_COLUMNS)
    runners = unpivot_text(clean_runners(spark, root), "clean_runners", RUNNER_DOMAIN_COLUMNS)
    return races.unionByName(runners).select("column_name", "value").distinct()


def profile(df: DataFrame, table: str) -> DataFrame:
    """Row count and NULL count (NaN counted as NULL) of every column, in one aggregate."""
    def missing(field):
        col = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            return F.count_if(col.isNull() | F.isnan(col))
        return F.count_if(col.isNull())

    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(fl).alias(f"_n{i}") for i, fl in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(fl.name).alias("column_name"), F.lit(fl.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("n_null"))
        for i, fl in enumerate(fields)
    ])
    return stats.select(F.lit(table).alias("table_name"), F.col("_rows").alias("n_rows"), F.inline(rows)).select(
        "table_name", "column_name", "data_type", "n_rows", "n_null"
    )


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile(clean_races(spark, root), "clean_races").unionByName(
        profile(clean_runners(spark, root), "clean_runners")
    )


def key_check(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows, distinct keys (rows with a NULL key part ignored), exact repeats and uniqueness.

    Binary columns are compared by digest so the distinct-row count never shuffles page bodies.
    """
    cols = [F.sha2(F.col(f.name), 256).alias(f.name) if f.dataType.simpleString() == "binary" else F.col(f.name)
            for f in df.schema.fields]
    slim = df.select(*cols)
    n_rows = slim.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    n_keys = slim.filter(has_key).select(*keys).distinct().agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    n_distinct = slim.distinct().agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return df.sparkSession.range(1).select(
        F.lit(table).alias("table_name"), n_rows.alias("n_rows"), n_keys.alias("n_keys"),
        (n_rows - n_distinct).alias("n_exact_repeats"), (n_rows == n_keys).alias("unique"),
    )


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    checks = [
        key_check(t.raw_races(spark, root), "raw_races", ["race_id"]),
        key_check(t.raw_runners(spark, root), "raw_runners", ["race_id", "horse_number"]),
        key_check(t.result_pages(spark, root), "result_pages", ["race_id"]),
        key_check(t.runner_scores(spark, root), "runner_scores", ["race_id", "horse_number"]),
    ]
    out = checks[0]
    for ch in checks[1:]:
        out = out.unionByName(ch)
    return out


def special_rank_examples(spark: SparkSession, root: str, per_code: int = 2) -> DataFrame:
    """The earliest rows (by post time, race_id, horse number) of each special finishing code.

    The per-code rank filter is planned as a window group limit, which keeps only the first rows
    of each code in every task before the shuffle.
    """
    runners = t.raw_runners(spark, root).distinct()
    times = c.post_times(c.distinct_races(t.raw_races(spark, root))).filter(F.col("post_time").isNotNull())
    rank = F.col("rank")
    code = (
        F.when(rank.isin(*SPECIAL_CODES), rank)
        .when(rank.contains("(降)"), F.lit("降"))
        .when(rank.contains("(再)"), F.lit("再"))
    )
    coded = runners.select("race_id", "horse_number", "rank", code.alias("code")).filter(F.col("code").isNotNull())
    timed = coded.join(times, "race_id")
    order = Window.partitionBy("code").orderBy("post_time", "race_id", F.col("horse_number").try_cast("int"), "horse_number")
    ranked = timed.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_code)
    return ranked.select("code", "race_id", "horse_number", "rank", "post_time")


def approx_distinct_horses(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct horses, jockeys and trainers per year (HyperLogLog++ sketches that
    merge map-side)."""
    runners = t.raw_runners(spark, root)
    year = F.substring("race_id", 1, 4).try_cast("int")
    return runners.groupBy(year.alias("year")).agg(
        F.approx_count_distinct("horse_id", rsd).alias("horses"),
        F.approx_count_distinct("rider_id", rsd).alias("riders"),
        F.approx_count_distinct("tamer_id", rsd).alias("trainers"),
    )


def approx_last_time_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of closing time per surface from mergeable quantile sketches; exact extremes."""
    runners = clean_runners(spark, root)
    races = clean_races(spark, root).select("race_id", "ground_type")
    joined = runners.select("race_id", "last_time").join(races, "race_id").filter(F.col("last_time").isNotNull())
    q = F.percentile_approx("last_time", [0.25, 0.5, 0.75], accuracy)
    per = joined.groupBy("ground_type").agg(
        F.count(F.lit(1)).alias("n"), F.min("last_time").alias("min"), q.alias("_q"), F.max("last_time").alias("max")
    )
    return per.select(
        "ground_type", "n", "min", F.get("_q", 0).alias("q25"), F.get("_q", 1).alias("q50"),
        F.get("_q", 2).alias("q75"), "max",
    )


def approx_top_owners(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Owners holding at least ``min_share`` of the runner rows that name an owner.

    One pass of partial counts per task, merged in one shuffle of one row per owner and task; the
    counts are exact, which meets any approximation bound.  The total is a scalar subquery.
    """
    owned = t.raw_runners(spark, root).select("owner_id").filter(F.col("owner_id").isNotNull())
    total = owned.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    counts = owned.groupBy("owner_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / total).filter(F.col("share") >= min_share)


# DuckDB SQL stating what key_uniqueness returns: per raw table its rows, distinct complete keys,
# exact repeats, and whether the key is unique.
KEY_UNIQUENESS_SQL = """
WITH checks AS (
  SELECT 'raw_races' AS table_name,
    (SELECT COUNT(*) FROM raw_races) AS n_rows,
    (SELECT COUNT(*) FROM (SELECT DISTINCT race_id FROM raw_races WHERE race_id IS NOT NULL)) AS n_keys,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_races)) AS n_distinct
  UNION ALL
  SELECT 'raw_runners',
    (SELECT COUNT(*) FROM raw_runners),
    (SELECT COUNT(*) FROM (SELECT DISTINCT race_id, horse_number FROM raw_runners
                           WHERE race_id IS NOT NULL AND horse_number IS NOT NULL)),
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_runners))
  UNION ALL
  SELECT 'result_pages',
    (SELECT COUNT(*) FROM result_pages),
    (SELECT COUNT(*) FROM (SELECT DISTINCT race_id FROM result_pages WHERE race_id IS NOT NULL)),
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM result_pages))
  UNION ALL
  SELECT 'runner_scores',
    (SELECT COUNT(*) FROM runner_scores),
    (SELECT COUNT(*) FROM (SELECT DISTINCT race_id, horse_number FROM runner_scores
                           WHERE race_id IS NOT NULL AND horse_number IS NOT NULL)),
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM runner_scores))
)
SELECT table_name, n_rows, n_keys, n_rows - n_distinct AS n_exact_repeats, n_rows = n_keys AS "unique"
FROM checks
"""

# DuckDB SQL stating what value_counts returns: non-NULL value frequencies of the profiled raw
# columns, repeats included.
VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'raw_races' AS table_name, 'weather' AS column_name, weather AS value FROM raw_races
  UNION ALL SELECT 'raw_races', 'ground_status', ground_status FROM raw_races
  UNION ALL SELECT 'raw_races', 'race_course', race_course FROM raw_races
  UNION ALL SELECT 'raw_races', 'where_racecourse', where_racecourse FROM raw_races
  UNION ALL SELECT 'raw_runners', 'rank', rank FROM raw_runners
  UNION ALL SELECT 'raw_runners', 'sex_and_age', sex_and_age FROM raw_runners
  UNION ALL SELECT 'raw_runners', 'owner_id', owner_id FROM raw_runners
)
SELECT table_name, column_name, value, COUNT(*) AS n
FROM v
WHERE value IS NOT NULL
GROUP BY table_name, column_name, value
"""
