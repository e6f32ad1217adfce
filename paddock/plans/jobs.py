"""Whole jobs that write tables: cleaning, extraction, backtest, upsert and refresh.

Every job takes an output folder; without one it writes under the session's
shared checkpoint folder.  Writes go through Spark's committer, so a job
either publishes a partition completely or not at all, and only the months
or years that a run produces are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paddock.operators import clean as c
from paddock.operators import evaluate as e
from paddock.operators import extract as x
from paddock.plans import cleaning, evaluation
from paddock.plans import ingest
from paddock.plans.pages import pending_extraction_years
from paddock.session import stored, work_path
from paddock.sources import manifests as m
from paddock.sources import pages as p
from paddock.sources import tables as t
from paddock.sources.files import list_page_files, read_page_files
from paddock.sources.versions import Change, publish, read_version

STATUS_COLUMNS = ["race_id", "fetch_id", "year", "status", "n_runners", "error"]
STATUS_SCHEMA = "race_id string, fetch_id bigint, year int, status string, n_runners int, error string"


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else work_path(spark, name)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def write_sorted(df: DataFrame, path: str, order: list[str]) -> None:
    """Writes a table globally sorted by ``order`` (range-partitioned, so the sort is parallel)."""
    df.orderBy(*order).write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- cleaning


def clean_races_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the clean race table sorted by date and returns it as stored."""
    path = _out(spark, out, "clean_races")
    write_sorted(cleaning.clean_races(spark, root), path, ["date", "race_id"])
    return spark.read.parquet(path)


def clean_runners_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the clean runner table sorted by date and returns it as stored."""
    path = _out(spark, out, "clean_runners")
    write_sorted(cleaning.clean_runners(spark, root), path, ["date", "race_id", "horse_number"])
    return spark.read.parquet(path)


# ---------------------------------------------------------------- backtest


def backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Settles the top pick of every flat, settleable scored race and reports each strategy.

    Writes the bet ledger (keyed by race_id), the six running profit curves and the calibration
    table under ``out``; the scored runners are checkpointed once (the ledger and calibration
    both start from them), and the ledger is written once and read back by the other outputs.
    """
    path = _out(spark, out, "backtest")
    scored = evaluation.scored_runners(spark, root, flat_only=True).checkpoint(eager=True)
    outcomes = e.score_outcomes(scored)
    settleable = e.settleable_races(scored)
    e.top_picks(outcomes, settleable).write.mode("overwrite").parquet(f"{path}/ledger")
    ledger = spark.read.parquet(f"{path}/ledger")
    e.profit_curves(ledger).write.mode("overwrite").partitionBy("strategy").parquet(f"{path}/profit_curves")
    settled = outcomes.join(settleable.select("race_id"), "race_id", "left_semi")
    e.calibration(e.equal_width_bins(settled, "blend", 10, right_closed=True)).write.mode("overwrite").parquet(
        f"{path}/calibration"
    )
    return e.strategy_summary(ledger)


# ---------------------------------------------------------------- lists and page store


def _write_months(df: DataFrame, path: str) -> None:
    """Replaces the months that ``df`` has rows of."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path)


def read_manifests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cleaned lines of all monthly URL lists; lines without a race id are also written under ``out``."""
    lines = ingest.read_manifests(spark, root)
    lines.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{_out(spark, out, 'manifests')}/rejected_lines")
    return lines


def write_month_manifests(spark: SparkSession, root: str, out: str | None = None, host: str | None = None) -> DataFrame:
    """Writes the manifest by month, every month that has listing links with its new list, and returns it as stored."""
    path = f"{_out(spark, out, 'manifests')}/lines"
    host = host or ingest.manifest_host(spark, root)
    manifest = m.write_month_manifests(t.listing_pages(spark, root), t.race_urls(spark, root), host)
    _write_months(manifest, path)
    return spark.read.schema(manifest.schema).parquet(path).select("year", "month", "line_no", "url")


def store_pages(fetches: DataFrame, path: str) -> DataFrame:
    """Adds fetched pages to the page store in ``path`` and returns the store: one decoded page per race.

    A held page gives way only to a later usable fetch, so loading rows again or in other batches gives the same
    store.  Only months with new fetches are written.  Keys of unusable fetches are kept beside the pages.
    """
    spark = fetches.sparkSession
    keys = ["race_id", "year", "month", "fetch_id", "fetched_at"]
    tables = {
        "unusable": (fetches.filter(~p.has_end_tag()).select(*keys), DataFrame.distinct),
        "pages": (p.decode_pages(p.current_fetches(fetches)).select(*keys, "html"), p.latest_fetches),
    }
    for name, (rows, merged) in tables.items():
        if _exists(spark, f"{path}/{name}"):
            held = spark.read.schema(rows.schema).parquet(f"{path}/{name}")
            months = fetches.select("year", "month").distinct()
            rows = held.join(months, ["year", "month"], "left_semi").select(*rows.columns).union(rows)
        _write_months(stored(merged(rows), name), f"{path}/{name}")
    return spark.read.schema(rows.schema).parquet(f"{path}/pages")


def store_new_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The page store after loading every fetch: the keys of one current page per race."""
    pages = store_pages(t.result_pages(spark, root), _out(spark, out, "page_store"))
    return pages.select("race_id", "year", "month", "fetch_id", "fetched_at")


def load_page_folders(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Loads an archive of page files, ``<year>/<month>/<race_id>.html`` below ``folder``, into the page store in ``path``.

    Usable pages of races that are not held yet are stored; unusable ones are listed beside them.  The store keeps a list
    of the files it has loaded, so that loading again opens only month folders with new or changed files.  Returns
    that list: (race_id, year, month, n_bytes, usable).
    """
    files, known = list_page_files(spark, folder), read_version(spark, f"{path}/loaded", "files")
    seen = ["path", "n_bytes", "modified"]
    new = stored(files if known is None else files.join(known, seen, "left_anti"), "new-page-files")
    months = [r.folder for r in new.select("folder").distinct().collect()]
    if months:
        fetches = read_page_files(spark, months).withColumns({"n_bytes": F.length("body"), "usable": p.has_end_tag()})
        fetches = stored(fetches.join(new.select("race_id", "year", "month"), ["race_id", "year", "month"], "left_semi"), "page-files")
        if _exists(spark, f"{path}/pages"):
            held = spark.read.parquet(f"{path}/pages").select("race_id")
            store_pages(fetches.join(held, "race_id", "left_anti").drop("n_bytes", "usable"), path)
        else:
            store_pages(fetches.drop("n_bytes", "usable"), path)
        listed = new.drop("folder").join(fetches.select("race_id", "year", "month", "usable"), ["race_id", "year", "month"])
        years = [r.year for r in listed.select("year").distinct().collect()]
        if known is not None:
            same = ["race_id", "year", "month"]
            listed = listed.unionByName(read_version(spark, f"{path}/loaded", "files", only=years).join(listed, same, "left_anti"))
        publish(spark, f"{path}/loaded", {"files": Change(listed, "year", years)})
    found = read_version(spark, f"{path}/loaded", "files")
    if found is None:
        return spark.createDataFrame([], "race_id string, year int, month int, n_bytes bigint, usable boolean")
    return found.select("race_id", "year", "month", "n_bytes", "usable")


# ---------------------------------------------------------------- extraction


def raw_tables(parsed: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(raw races, raw runners, status) from parsed pages.

    A page is good when its header, podium, payouts and at least one runner row all parse; its
    race row joins those fields in the stored 28-column order.  Runner rows keep the 19 stored
    columns plus the page year.  Races and runners also get the page columns named in ``keep``.
    """
    err = x.page_error(parsed)
    marked = parsed.withColumn("error", err)
    good = marked.filter(F.col("error").isNull())
    races = good.select(
        "race_id", *[F.col(f"header.{col}").alias(col) for col in t.RAW_RACE_COLUMNS[1:9]],
        F.col("podium.total_horse_number").cast("string").alias("total_horse_number"),
        *[F.col(f"podium.{col}").alias(col) for col in t.PODIUM_COLUMNS],
        *[F.col(f"payouts.{col}").alias(col) for col in t.PAYOUT_COLUMNS],
        "year", *keep,
    )
    cells = good.select("race_id", "year", *keep, F.posexplode("cells").alias("_pos", "_cells"))
    full = cells.filter(F.size("_cells") >= x.MIN_RUNNER_CELLS)

    def text(i: int) -> F.Column:
        return x.text_of(F.get(F.col("_cells"), i))

    def link(i: int) -> F.Column:
        return x.link_id(F.get(F.col("_cells"), i))

    cols = {**{k: text(i) for k, i in x.RUNNER_TEXT_CELLS.items()}, **{k: link(i) for k, i in x.RUNNER_LINK_CELLS.items()}}
    runners = full.select("race_id", *[cols[k].alias(k) for k in t.RAW_RUNNER_COLUMNS[1:]], "year", *keep)
    n_runners = F.size(F.filter("cells", lambda cl: F.size(cl) >= x.MIN_RUNNER_CELLS))
    status = marked.select(
        "race_id", "fetch_id", "year",
        F.when(F.col("error").isNull(), "ok").otherwise("error").alias("status"),
        F.when(F.col("error").isNull(), n_runners).otherwise(0).cast("int").alias("n_runners"),
        "error",
    )
    return races, runners, status


PAGES_PER_COMMIT = 1_000_000


def commit_groups(year_pages: list[tuple[int, int]], pages_per_commit: int) -> list[list[int]]:
    """Consecutive years packed into commits of about ``pages_per_commit`` pages; a year is never
    split, so a year larger than the target is a commit of its own."""
    groups, current, size = [], [], 0
    for year, n in sorted(year_pages):
        if current and size + n > pages_per_commit:
            groups.append(current)
            current, size = [], 0
        current.append(year)
        size += n
    if current:
        groups.append(current)
    return groups


def parsed_pages(pages: DataFrame, keys: DataFrame) -> DataFrame:
    """The fetches named by ``keys`` (race_id, fetch_id), decoded and parsed; no other page is decoded or shuffled."""
    chosen = pages.join(keys.select("race_id", "fetch_id"), ["race_id", "fetch_id"], "left_semi")
    html = x.without_references(F.col("html")).alias("html")
    return x.parse_pages(p.decode_pages(chosen).select("race_id", "fetch_id", "year", "month", "fetched_at", html))


def current_keys(pages: DataFrame) -> DataFrame:
    """Key, year and time of each race's latest usable fetch, chosen on the raw bytes without moving them."""
    return p.latest_fetches(pages.filter(p.has_end_tag()).select("race_id", "fetch_id", "year", "fetched_at"))


def extract_pages_to_raw(spark: SparkSession, root: str, out: str | None = None,
                         stop_after: int | None = None, pages_per_commit: int = PAGES_PER_COMMIT) -> DataFrame:
    """Parses every current page once into raw race and runner tables by year.

    The work is done in groups of whole page years of about ``pages_per_commit`` pages.  A group's races, runners, set-aside
    pages and status rows are published together, so readers see a year as it was before or as it is now, never a part of
    it (see :mod:`paddock.sources.versions`).  A restart goes on with the years whose pages are not all published; a page
    that a later fetch has repaired leaves ``quarantine`` with its year's next version.  ``stop_after`` ends the run after
    that many groups.  Returns the status table of the current pages.
    """
    path = _out(spark, out, "raw")
    extract_fetches(spark, t.result_pages(spark, root), path, stop_after, pages_per_commit)
    status = read_version(spark, path, "status")
    return spark.createDataFrame([], STATUS_SCHEMA) if status is None else status.select(*STATUS_COLUMNS)


def extract_fetches(spark: SparkSession, pages: DataFrame, path: str, stop_after: int | None = None,
                    pages_per_commit: int = PAGES_PER_COMMIT, label: str | None = None) -> None:
    """Brings the raw tables published in ``path`` up to date with ``pages``, which holds all fetches so far."""
    keys = current_keys(pages).select("race_id", "fetch_id", "year").checkpoint(eager=True)
    done = read_version(spark, path, "status")
    counts = keys.groupBy("year").agg(F.count("*").alias("n"))
    if done is not None:
        both = [df.select("race_id", "fetch_id", "year") for df in (keys, done)]
        changed = both[0].exceptAll(both[1]).union(both[1].exceptAll(both[0])).select("year").distinct()
        counts = changed.join(counts, "year", "left").na.fill(0, ["n"])
    # One row per calendar year of races: a bounded list that drives the commit loop.
    year_pages = [(r["year"], r["n"]) for r in counts.collect()]
    for years in commit_groups(year_pages, pages_per_commit)[:stop_after]:
        of_years = F.col("year").isin(years)  # reaches the scan
        races, runners, status = raw_tables(parsed_pages(pages.filter(of_years), keys.filter(of_years)).checkpoint(eager=True))
        errors = status.filter(F.col("status") == "error").select("race_id", "fetch_id", "error", "year")
        tables = {"raw_races": races, "raw_runners": runners, "quarantine": errors, "status": status}
        publish(spark, path, {name: Change(rows, "year", years) for name, rows in tables.items()}, label)


def resume_extraction(spark: SparkSession, root: str, out: str | None = None,
                      pages_per_commit: int | None = None) -> DataFrame:
    """Runs the extraction job, stops it after its first commit, and starts it again to the end.

    The returned status table (and the written tables) equal one uninterrupted run's.  Without
    ``pages_per_commit`` the commits are sized so that the first run stops about half-way.
    """
    path = _out(spark, out, "raw-resumed")
    if pages_per_commit is None:
        n = current_page_count(spark, root)
        pages_per_commit = max(1, n // 2)
    extract_pages_to_raw(spark, root, path, stop_after=1, pages_per_commit=pages_per_commit)
    return extract_pages_to_raw(spark, root, path, pages_per_commit=pages_per_commit)


def current_page_count(spark: SparkSession, root: str) -> int:
    """Races with a stored page: an estimate of the current pages for sizing commits, from the
    race id column alone."""
    return t.result_pages(spark, root).select("race_id").distinct().count()


def pages_to_raw(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(raw races, raw runners, status) of the current pages, without writing."""
    pages = t.result_pages(spark, root)
    return raw_tables(parsed_pages(pages, current_keys(pages)))


def extraction_status(spark: SparkSession, root: str) -> DataFrame:
    """The status table of extracting every current page, computed without writing."""
    return pages_to_raw(spark, root)[2]


# ---------------------------------------------------------------- upsert


UPSERT_COLUMNS = ["race_id", "race_round", "date", "distance", "total_horse_number", "tansyo", "from_pages"]


def merge_clean_races(existing: DataFrame, new: DataFrame) -> DataFrame:
    """One row per race_id of either table; a race in both takes the new row.  Idempotent: merging
    the same new rows again gives the same table."""
    incoming = new.withColumn("from_pages", F.lit(True))
    kept = existing.join(new.select("race_id"), "race_id", "left_anti")
    return kept.unionByName(incoming.select(*kept.columns))


def upsert_clean_races(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merges races cleaned from the current pages into the stored clean race table.

    The table is published by year of the race date: only years that new rows come from or go to are written, and
    readers see the old table until all of them are.
    """
    path = _out(spark, out, "clean_races_table")
    by_year = lambda races: races.withColumn("year", F.year("date"))
    if read_version(spark, path, "clean_races") is None:
        races = by_year(cleaning.clean_races(spark, root)).withColumn("from_pages", F.lit(False))
        publish(spark, path, {"clean_races": Change(races, "year")})
    existing = read_version(spark, path, "clean_races")
    new = by_year(c.clean_races(pages_to_raw(spark, root)[0].drop("year"))).checkpoint(eager=True)
    touched = existing.join(new.select("race_id"), "race_id", "left_semi").select("year").union(new.select("year")).distinct()
    years = [r["year"] for r in touched.collect()]  # calendar years of races
    old = read_version(spark, path, "clean_races", only=years)
    publish(spark, path, {"clean_races": Change(merge_clean_races(old, new), "year", years)})
    return read_version(spark, path, "clean_races").select(*UPSERT_COLUMNS)


# ---------------------------------------------------------------- refresh


def update_refresh(spark: SparkSession, root: str, out: str | None = None,
                   as_of: tuple[int, int] = (2019, 11)) -> DataFrame:
    """Refreshes manifests, the page store and the raw tables for ``as_of``, idempotently.

    Steps: months still needing a URL list; new lists from listing pages written over only those
    months; races listed but not fetched; the page store; years whose pages are not all extracted; extraction of
    the current pages (skipping published ones).  Returns one row per step with its row count.
    A second run over the same inputs writes the same files and adds nothing.
    """
    path = _out(spark, out, "refresh")
    pending = ingest.pending_months(spark, root, as_of)
    stored_manifest = write_month_manifests(spark, root, f"{path}/manifests")
    frontier = m.fetch_frontier(m.read_manifests(stored_manifest), t.result_pages(spark, root))
    held_pages = store_pages(t.result_pages(spark, root), f"{path}/pages")
    pending_years = pending_extraction_years(spark, root)
    status = extract_pages_to_raw(spark, root, f"{path}/raw")
    steps = [
        ("pending_months", pending), ("manifest_lines", stored_manifest), ("fetch_frontier", frontier),
        ("stored_pages", held_pages), ("pending_years", pending_years), ("extracted_pages", status.filter(F.col("status") == "ok")),
        ("error_pages", status.filter(F.col("status") == "error")),
    ]
    rows = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("step"), "n") for name, df in steps]
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result
