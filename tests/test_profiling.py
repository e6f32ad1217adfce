"""Profiling queries: approximate answers against exact ones, exact answers against DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from paddock.plans import profiling
from paddock.plans.cleaning import clean_races, clean_runners


@pytest.fixture(scope="module")
def medium(data_dir):
    return f"{data_dir}/sf0.01"


def exact(root: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_runners AS SELECT * FROM read_parquet('{root}/raw_runners.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_counts_are_within_the_sketch_error(spark, medium):
    got = {r.year: r for r in profiling.approx_distinct_horses(spark, medium).collect()}
    want = exact(medium, """
        SELECT TRY_CAST(substr(race_id, 1, 4) AS INTEGER), COUNT(DISTINCT horse_id), COUNT(DISTINCT rider_id),
               COUNT(DISTINCT tamer_id) FROM raw_runners GROUP BY 1""")
    assert set(got) == {w[0] for w in want}
    for year, horses, riders, trainers in want:
        r = got[year]
        for approx, true in ((r.horses, horses), (r.riders, riders), (r.trainers, trainers)):
            assert abs(approx - true) <= max(2, 0.05 * true)


def test_quartiles_are_within_the_rank_error(spark, medium):
    got = {r.ground_type: r for r in profiling.approx_last_time_quantiles(spark, medium).collect()}
    runners = clean_runners(spark, medium).join(clean_races(spark, medium).select("race_id", "ground_type"), "race_id")
    pdf = runners.select("ground_type", "last_time").toPandas().dropna()
    for ground, rows in pdf.groupby("ground_type"):
        values = np.sort(rows.last_time.to_numpy())
        r = got[ground]
        assert r.n == len(values) and r.min == values[0] and r.max == values[-1]
        err = 1.0 / 10_000 + 1.0 / len(values)
        for q, approx in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            # Repeated values give a value a range of ranks; the target rank must fall inside it.
            below = np.searchsorted(values, approx, side="left") / len(values)
            upto = np.searchsorted(values, approx, side="right") / len(values)
            assert below - err <= q <= upto + err


def test_top_owners_are_exact(spark, medium):
    got = sorted((r.owner_id, r.n) for r in profiling.approx_top_owners(spark, medium).collect())
    want = exact(medium, """
        WITH o AS (SELECT owner_id FROM raw_runners WHERE owner_id IS NOT NULL)
        SELECT owner_id, COUNT(*) FROM o GROUP BY owner_id
        HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM o)""")
    assert got == sorted(want)
    assert got, "one owner holds about a tenth of the rows"


def test_column_profile_counts_rows_and_nulls(spark, medium):
    prof = {(r.table_name, r.column_name): r for r in profiling.column_profile(spark, medium).collect()}
    runners = clean_runners(spark, medium).toPandas()
    n = len(runners)
    for col in ("rank", "odds", "horse_weight", "owner_id"):
        r = prof[("clean_runners", col)]
        assert r.n_rows == n and r.n_null == int(runners[col].isna().sum())
