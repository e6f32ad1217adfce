"""Jobs that write URL lists, the page store and page files.  The one-line page is made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.plans import jobs


@pytest.fixture(scope="module")
def fetches(spark, small):
    pages = spark.read.parquet(f"{small}/result_pages.parquet")
    year = pages.agg(F.min("year")).first()[0]
    return pages.where(F.col("year") == year)


def test_page_store_does_not_depend_on_batches(spark, fetches, tmp_path):
    at_once = jobs.store_pages(fetches, str(tmp_path / "once"))
    for part in (1, 0, 1):
        batch = fetches.where(F.pmod(F.hash("fetch_id"), F.lit(2)) == part)
        in_parts = jobs.store_pages(batch, str(tmp_path / "parts"))
    rows = lambda df: sorted(tuple(r) for r in df.select("race_id", "fetch_id", "year", "month", "html").collect())
    assert rows(at_once) == rows(in_parts)
    usable = [r for r in fetches.collect() if b"</html>" in r.body]
    latest = {r.race_id: r.fetch_id for r in sorted(usable, key=lambda r: (r.fetched_at, r.fetch_id))}
    assert {(r[0], r[1]) for r in rows(at_once)} == set(latest.items())
    unusable = spark.read.parquet(str(tmp_path / "parts" / "unusable")).count() if len(usable) < fetches.count() else 0
    assert unusable == fetches.count() - len(usable)


def test_lists_are_written(spark, small, tmp_path):
    lines = jobs.read_manifests(spark, small, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "rejected_lines")).count() == lines.where("not valid").count()
    stored = jobs.write_month_manifests(spark, small, str(tmp_path))
    once = sorted(map(tuple, stored.collect()))
    assert once == sorted(map(tuple, jobs.write_month_manifests(spark, small, str(tmp_path)).collect())) and once
