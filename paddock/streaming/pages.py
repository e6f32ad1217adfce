"""Structured Streaming jobs over arriving result pages.

Both jobs read the page store as a file stream and write through
``foreachBatch``.  Every micro-batch writes its output to its own folder named
by the batch id, with overwrite, so a batch replayed after a failure replaces
its own earlier attempt and never adds a second copy; Spark's checkpoint
records which files each batch read, so a restart neither skips nor repeats
pages.  Readers of the output take, per key, the newest version across batch
folders: a log-structured upsert that never rewrites old batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paddock.operators import extract as x
from paddock.plans.jobs import STATUS_COLUMNS, raw_tables
from paddock.session import work_path
from paddock.sources import pages as p
from paddock.sources import tables as t

ARRIVAL_COLUMNS = ["year", "month", "arrival_day", "n_fetches", "n_races", "n_late"]
LATE_AFTER_DAYS = 30


def page_key() -> F.Column:
    """Order of fetches of one race: arrival time, then fetch id."""
    return F.struct("fetched_at", "fetch_id")


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isFile()


BATCH_BYTES = 128_000_000  # of page files in a micro-batch


def page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The pages under ``source`` as a stream, with the stored schema.

    Micro-batches are cut by the size of their files, or hold ``max_files_per_trigger`` files each.  Every batch costs
    the same for its state and its commits, so many small files share one.

    A folder is streamed as it is: every Parquet file that lands in it is new input.  A single
    file is streamed as its folder restricted to that file's name.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    if _is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(source)


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id}"


def _read_versions(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    try:
        df = spark.read.parquet(base)
    except AnalysisException:
        return None
    return df if before is None else df.filter(F.col("batch") < before)


def _run(query_builder, checkpoint: str) -> None:
    """Processes everything available now, in as many micro-batches as the source limit gives,
    then stops; a later call continues from the checkpoint."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- arrivals


def late_boundary() -> F.Column:
    """First day of the race month, plus one month, plus 30 days."""
    month_start = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return F.date_add(F.add_months(month_start, 1), LATE_AFTER_DAYS).cast("timestamp_ntz")


def arrival_counts(pages: DataFrame) -> DataFrame:
    """Per race month and arrival day: fetches, distinct races and late fetches.

    Works on a batch or a streaming frame.  The distinct count keeps the set of race ids of one
    (month, day) group, which is bounded by the races of one month.
    """
    return pages.groupBy("year", "month", F.to_date("fetched_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.size(F.collect_set("race_id")).cast("bigint").alias("n_races"),
        F.sum((F.col("fetched_at") > late_boundary()).cast("bigint")).alias("n_late"),
    )


def latest_versions(versions: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    best = versions.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def stream_page_arrivals(spark: SparkSession, root: str, out: str | None = None,
                         max_files_per_trigger: int | None = 1, source: str | None = None) -> DataFrame:
    """Counts arriving pages per (race year, race month, arrival day) with a streaming
    aggregation in update mode; every batch writes the groups it changed, and the result is the
    newest count per group.  No arrival is dropped for lateness (there is no watermark)."""
    path = out.rstrip("/") if out else work_path(spark, "page_arrivals")
    stream = page_stream(spark, source or t.table_path(root, "result_pages"), max_files_per_trigger)
    counts = arrival_counts(stream.select("race_id", "year", "month", "fetched_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{path}/updates", batch_id))

    _run(counts.writeStream.outputMode("update").foreachBatch(write), f"{path}/_checkpoint")
    versions = _read_versions(spark, f"{path}/updates")
    if versions is None:
        return spark.createDataFrame([], "year int, month int, arrival_day date, n_fetches bigint, n_races bigint, n_late bigint")
    return latest_versions(versions, ["year", "month", "arrival_day"], ARRIVAL_COLUMNS[3:])


# ---------------------------------------------------------------- extraction


PAGES_PER_TASK = 500


def _newest_keys(status_versions: DataFrame) -> DataFrame:
    return status_versions.groupBy("race_id").agg(F.max(page_key()).alias("_have"))


def extract_batch(batch: DataFrame, existing: DataFrame | None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(status, raw races, raw runners, parsed pages) of the pages in ``batch`` that become current.

    The parsed pages are persisted, since all three tables are cut from them; the caller
    unpersists them after writing.

    A batch's candidate per race is its usable page with the latest (fetched_at, fetch_id); it
    becomes current only when no stored version of the race has a later key, so an old fetch
    arriving late never replaces a newer page.
    """
    # The current fetch is chosen on the raw bytes; only that fetch of each race is decoded.
    current = p.current_fetches(batch.filter(F.col("race_id").isNotNull()))
    if existing is not None:
        have = _newest_keys(existing)
        current = current.join(have, "race_id", "left").filter(
            F.col("_have").isNull() | (page_key() > F.col("_have"))
        ).drop("_have")
    # Parsing costs far more than its input's size suggests, so pages are dealt out by their number.
    current = p.decode_pages(current.repartition(1 + batch.count() // PAGES_PER_TASK))
    parsed = x.parse_pages(current.select("race_id", "fetch_id", "year", "month", "fetched_at", "html")).persist()
    races, runners, _ = raw_tables(parsed, ("fetch_id", "fetched_at"))
    status = raw_tables(parsed)[2].join(parsed.select("race_id", "fetch_id", "fetched_at"), ["race_id", "fetch_id"])
    return status, races, runners, parsed


def current_status(status_versions: DataFrame, with_key: bool = False) -> DataFrame:
    """One status row per race: its stored version with the latest page key (and, with
    ``with_key``, that version's ``fetched_at``)."""
    cols = [*STATUS_COLUMNS[1:], *(["fetched_at"] if with_key else [])]
    w = status_versions.groupBy("race_id").agg(F.max_by(F.struct(*cols), page_key()).alias("_s"))
    return w.select("race_id", *[F.col(f"_s.{c}").alias(c) for c in cols])


def _snapshot_ids(spark: SparkSession, base: str) -> list[int]:
    """Batch ids of the compacted snapshots under ``base`` (folders ``upto=<id>``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("upto=") and n.split("=", 1)[1].isdigit())


def status_view(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The status rows that decide each race's current page: the newest compacted snapshot taken
    before batch ``before`` plus every version written after it, so a long-running stream reads
    a bounded number of version folders."""
    versions = _read_versions(spark, f"{path}/status", before)
    ids = [i for i in _snapshot_ids(spark, f"{path}/status_compact") if before is None or i < before]
    if not ids:
        return versions
    last = ids[-1]
    snapshot = spark.read.parquet(f"{path}/status_compact/upto={last}").withColumn("batch", F.lit(last))
    if versions is None:
        return snapshot
    return snapshot.unionByName(versions.filter(F.col("batch") > last))


def current_rows(rows: DataFrame, status: DataFrame) -> DataFrame:
    """Stored raw rows that belong to each race's current page (a semi-join on race and fetch)."""
    return rows.join(status.select("race_id", "fetch_id"), ["race_id", "fetch_id"], "left_semi")


COMPACT_EVERY = 50


def stream_extract_pages(spark: SparkSession, root: str, out: str | None = None,
                         max_files_per_trigger: int | None = 1, source: str | None = None,
                         compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Extracts raw race and runner rows as pages arrive, keeping each race's latest usable page.

    Each micro-batch parses only its pages that beat every stored version of their race and
    writes their status, raw race and raw runner rows to its own batch folder.  Raw rows are read
    back through :func:`current_rows`, which keeps one page per race.  Every ``compact_every``
    batches the current status of every race is written as a snapshot, and later batches read
    that snapshot instead of all earlier versions.  Returns one status row per race, equal to
    the whole-table extraction job's once every page has arrived.
    """
    path = out.rstrip("/") if out else work_path(spark, "stream_extract")
    stream = page_stream(spark, source or t.table_path(root, "result_pages"), max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        existing = status_view(spark, path, before=batch_id)
        status, races, runners, parsed = extract_batch(batch, existing)
        try:
            status.write.mode("overwrite").parquet(_batch_path(f"{path}/status", batch_id))
            races.write.mode("overwrite").parquet(_batch_path(f"{path}/raw_races", batch_id))
            runners.write.mode("overwrite").parquet(_batch_path(f"{path}/raw_runners", batch_id))
        finally:
            parsed.unpersist()
        if batch_id > 0 and batch_id % compact_every == 0:
            snapshot = current_status(status_view(spark, path, before=batch_id + 1), with_key=True)
            snapshot.write.mode("overwrite").parquet(f"{path}/status_compact/upto={batch_id}")

    _run(stream.writeStream.foreachBatch(write), f"{path}/_checkpoint")
    view = status_view(spark, path)
    if view is None:
        return spark.createDataFrame([], "race_id string, fetch_id bigint, year int, status string, n_runners int, error string")
    return current_status(view).select(*STATUS_COLUMNS)


def extract_stored_pages(spark: SparkSession, root: str) -> DataFrame:
    """:func:`stream_extract_pages` over pages that have piled up: micro-batches are cut by size, not one for each file."""
    return stream_extract_pages(spark, root, max_files_per_trigger=None)


def count_stored_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """:func:`stream_page_arrivals` over pages that have piled up: micro-batches are cut by size, not one for each file."""
    return stream_page_arrivals(spark, root, max_files_per_trigger=None)


def stored_raw_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(raw races, raw runners) of the current pages written by :func:`stream_extract_pages`."""
    status = current_status(status_view(spark, path))
    races = current_rows(spark.read.parquet(f"{path}/raw_races"), status)
    runners = current_rows(spark.read.parquet(f"{path}/raw_runners"), status)
    return races.drop("fetched_at", "batch"), runners.drop("fetched_at", "batch")


# DuckDB SQL stating what stream_page_arrivals returns once the whole page table has arrived.
PAGE_ARRIVALS_SQL = """
SELECT year, month, CAST(fetched_at AS DATE) AS arrival_day,
  COUNT(*) AS n_fetches, COUNT(DISTINCT race_id) AS n_races,
  CAST(SUM(CASE WHEN fetched_at > CAST(make_date(year, month, 1) + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP)
           THEN 1 ELSE 0 END) AS BIGINT) AS n_late
FROM result_pages
GROUP BY year, month, CAST(fetched_at AS DATE)
"""
