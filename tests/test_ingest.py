"""URL lists, listing pages and the idempotent refresh jobs."""

from __future__ import annotations

import pytest

from paddock.plans import jobs
from paddock.sources import tables as t


def test_upsert_twice_changes_nothing(spark, small, tmp_path):
    out = str(tmp_path / "clean_races")
    first = sorted(map(tuple, jobs.upsert_clean_races(spark, small, out).collect()))
    second = sorted(map(tuple, jobs.upsert_clean_races(spark, small, out).collect()))
    assert first == second
    assert len(first) == len({r[0] for r in first})


@pytest.mark.parametrize("runs", [2])
def test_refresh_again_adds_nothing(spark, small, tmp_path, runs):
    out = str(tmp_path / "refresh")
    results = [sorted(map(tuple, jobs.update_refresh(spark, small, out).collect())) for _ in range(runs)]
    assert results[0] == results[-1]
    manifest = spark.read.parquet(f"{out}/manifests")
    assert manifest.count() == manifest.select("year", "month", "line_no").distinct().count()
