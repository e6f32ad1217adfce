"""The raw race and runner tables in versions: one for each month in which pages arrived.

A version holds the rows of each race's latest usable page at the end of its month.  Every page is parsed once, and a
version writes only the years that its month changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.jobs import parsed_pages, raw_tables
from paddock.session import stored, work_path
from paddock.sources import pages as p
from paddock.sources import tables as t
from paddock.sources.versions import commits, publish_series

TABLES = ("raw_races", "raw_runners")


def publish_months(spark: SparkSession, path: str, fetches: DataFrame) -> None:
    """Publishes a version for every month of ``fetches`` after the last one published, all at once.

    ``fetches`` holds all pages so far.  A version never changes: pages that arrive later count from the version of their
    own month on.
    """
    month = F.date_format("fetched_at", "yyyy-MM-01")
    last = commits(spark, path).agg(F.max("label")).first()[0] or ""
    months = [r.month for r in fetches.select(month.alias("month")).distinct().where(F.col("month") > last).orderBy("month").collect()]
    if not months:
        return
    usable = fetches.where(p.has_end_tag()).groupBy("race_id", month.alias("start"))
    usable = usable.agg(F.max_by(F.struct("fetch_id", "year"), F.struct("fetched_at", "fetch_id")).alias("page")).select("race_id", "start", "page.*")
    end = F.lead("start").over(Window.partitionBy("race_id").orderBy("start"))
    current = stored(usable.withColumn("end", end), "current-pages-by-month")
    touched = current.select("year", F.explode(F.array("start", "end")).alias("month")).where(F.col("month") > last).distinct()
    touched = stored(touched, "touched-years")
    years = {m: [] for m in months}
    for row in touched.collect():  # calendar months and years
        years[row.month].append(row.year)
    in_force = (F.col("month") >= F.col("start")) & (F.col("end").isNull() | (F.col("month") < F.col("end")))
    wanted = stored(current.join(touched, "year").where(in_force).select("race_id", "fetch_id", "month"), "pages-of-versions")
    parsed = stored(parsed_pages(fetches, wanted), "parsed-pages")
    tables = {name: rows.join(wanted, ["race_id", "fetch_id"]).drop("fetch_id") for name, rows in zip(TABLES, raw_tables(parsed, ("fetch_id",)))}
    publish_series(spark, path, tables, "year", "month", years)


def raw_table_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes the months that ``out`` lacks, and lists each version's years with their rows and whether they changed."""
    path = out.rstrip("/") if out else work_path(spark, "raw-versions")
    publish_months(spark, path, t.result_pages(spark, root))
    parts = commits(spark, path).select("version", F.col("label").cast("date").alias("month"), F.inline("parts"))
    size = lambda table: F.coalesce(F.sum(F.when(F.col("table") == table, F.col("n_rows"))), F.lit(0))
    content = [F.max(F.when(F.col("table") == table, F.struct("n_rows", "digest"))).alias(table) for table in TABLES]
    years = parts.groupBy("version", "month", F.col("part").cast("int").alias("year")).agg(
        size("raw_races").alias("n_races"), size("raw_runners").alias("n_runners"), *content)
    before = Window.partitionBy("year").orderBy("version")
    same = F.lit(True)
    for table in TABLES:
        same &= F.col(table).eqNullSafe(F.lag(table).over(before))
    follows = F.coalesce(F.lag("version").over(before) == F.col("version") - 1, F.lit(False))
    return years.withColumn("changed", ~(same & follows)).select("version", "month", "year", "n_races", "n_runners", "changed")
