"""Streaming jobs: any micro-batch split, late arrivals and a restart give the batch result."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.plans.jobs import extraction_status
from paddock.streaming import pages as streams


def split_pages(spark, root: str, folder: str, n_files: int, order=("fetched_at", "fetch_id")) -> list[str]:
    """Writes the stored pages as ``n_files`` Parquet files in the given order; returns their folders,
    each of which is then moved into the stream folder one by one."""
    pages = spark.read.parquet(f"{root}/result_pages.parquet")
    ranked = pages.withColumn("_part", F.ntile(n_files).over(Window.orderBy(*order)))
    parts = []
    for i in range(1, n_files + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def land(parts: list[str], stream_dir: str) -> None:
    """Moves each written part's Parquet file into the stream folder, in order."""
    import glob
    import os
    import shutil

    os.makedirs(stream_dir, exist_ok=True)
    for i, part in enumerate(parts):
        for f in glob.glob(f"{part}/*.parquet"):
            shutil.copy(f, f"{stream_dir}/pages-{i:03d}.parquet")


def status_rows(df):
    return sorted(tuple(r) for r in df.select("race_id", "fetch_id", "year", "status", "n_runners", "error").collect())


@pytest.fixture(scope="module")
def batch_status(spark, small):
    return status_rows(extraction_status(spark, small))


def test_many_micro_batches_equal_the_whole_table_job(spark, small, tmp_path, batch_status):
    parts = split_pages(spark, small, str(tmp_path / "parts"), 6)
    land(parts, str(tmp_path / "in"))
    got = streams.stream_extract_pages(spark, small, out=str(tmp_path / "out"), source=str(tmp_path / "in"))
    assert status_rows(got) == batch_status


def test_late_old_fetches_never_replace_newer_pages(spark, small, tmp_path, batch_status):
    # Newest fetches land first, so every refetched race sees its older copy arrive late.
    parts = split_pages(spark, small, str(tmp_path / "parts"), 5, order=(F.desc("fetched_at"), F.desc("fetch_id")))
    land(parts, str(tmp_path / "in"))
    got = streams.stream_extract_pages(spark, small, out=str(tmp_path / "out"), source=str(tmp_path / "in"))
    assert status_rows(got) == batch_status


def test_restart_continues_without_loss_or_repeats(spark, small, tmp_path, batch_status):
    parts = split_pages(spark, small, str(tmp_path / "parts"), 4)
    land(parts[:2], str(tmp_path / "in"))
    streams.stream_extract_pages(spark, small, out=str(tmp_path / "out"), source=str(tmp_path / "in"))
    land(parts, str(tmp_path / "in"))
    got = streams.stream_extract_pages(spark, small, out=str(tmp_path / "out"), source=str(tmp_path / "in"))
    assert status_rows(got) == batch_status
    races, runners = streams.stored_raw_tables(spark, str(tmp_path / "out"))
    assert races.count() == races.select("race_id").distinct().count()
    assert runners.groupBy("race_id", "horse_number", "rank").count().filter("count > 1").count() == 0


def test_arrival_counts_in_micro_batches_match_sql(spark, small, tmp_path):
    parts = split_pages(spark, small, str(tmp_path / "parts"), 5)
    land(parts, str(tmp_path / "in"))
    got = streams.stream_page_arrivals(spark, small, out=str(tmp_path / "out"), source=str(tmp_path / "in"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW result_pages AS SELECT * FROM read_parquet('{small}/result_pages.parquet')")
    want = sorted((r[0], r[1], str(r[2]), r[3], r[4], r[5]) for r in con.execute(streams.PAGE_ARRIVALS_SQL).fetchall())
    assert sorted((r[0], r[1], str(r[2]), r[3], r[4], r[5]) for r in got.collect()) == want


def test_compacted_status_gives_the_same_result(spark, small, tmp_path, batch_status):
    parts = split_pages(spark, small, str(tmp_path / "parts"), 7)
    land(parts[:4], str(tmp_path / "in"))
    out = str(tmp_path / "out")
    streams.stream_extract_pages(spark, small, out=out, source=str(tmp_path / "in"), compact_every=2)
    land(parts, str(tmp_path / "in"))
    got = streams.stream_extract_pages(spark, small, out=out, source=str(tmp_path / "in"), compact_every=2)
    assert status_rows(got) == batch_status
    assert streams._snapshot_ids(spark, f"{out}/status_compact") == [2, 4, 6]
    races, _ = streams.stored_raw_tables(spark, out)
    assert races.count() == races.select("race_id").distinct().count()


def test_pages_of_a_batch_are_parsed_by_several_tasks(spark, small, monkeypatch):
    batch = spark.read.parquet(f"{small}/result_pages.parquet")
    monkeypatch.setattr(streams, "PAGES_PER_TASK", batch.count() // 4)
    status, races, _, parsed = streams.extract_batch(batch, None)
    try:
        assert parsed.rdd.getNumPartitions() >= 4
        assert races.count() == status.where("status = 'ok'").count() > 0
    finally:
        parsed.unpersist()


def test_small_stored_files_share_a_batch(spark, small, tmp_path, monkeypatch):
    pages = spark.read.parquet(f"{small}/result_pages.parquet")
    pages.repartition(5).write.parquet(str(tmp_path / "result_pages.parquet"))
    monkeypatch.setattr(streams, "work_path", lambda spark, name: str(tmp_path / name))
    found = streams.count_stored_arrivals(spark, str(tmp_path))
    assert found.agg(F.sum("n_fetches")).first()[0] == pages.count()
    assert len(list((tmp_path / "page_arrivals" / "updates").glob("batch=*"))) == 1
