"""Evaluation operators against brute-force pandas versions on small made-up ledgers and scores."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from paddock.operators import evaluate as e
from paddock.operators.ordering import running_sums, with_ordinal


@pytest.fixture(scope="module")
def ledger(spark):
    # Made-up bet ledger: several races share a date, odds and blend straddle every threshold,
    # and one row has NULL odds.
    rnd = random.Random(5)
    rows = []
    for i in range(60):
        day = dt.datetime(2019, 1, 1) + dt.timedelta(days=i // 3, hours=10)
        odds = None if i == 7 else rnd.choice([5.0, 10.0, 15.0, 20.0, 25.0, 60.0, 65.0, 70.0])
        blend = rnd.choice([10.0, 30.0, 30.5, 55.0])
        rows.append((f"2019{i:08d}", day, rnd.randint(1, 14), blend, odds, rnd.choice([-100, 250, 900]),
                     rnd.choice([-100, 0, 60])))
    schema = ("race_id string, date timestamp_ntz, horse_number int, blend double, odds double, "
              "tansyo_return bigint, hukusyo_return bigint")
    return spark.createDataFrame(rows, schema), pd.DataFrame(rows, columns=[s.split()[0] for s in schema.split(", ")])


def brute_curves(pdf: pd.DataFrame) -> pd.DataFrame:
    rules = {
        "win_all": (lambda r: True, "tansyo_return"),
        "win_blend30": (lambda r: r.blend > 30, "tansyo_return"),
        "win_odds": (lambda r: r.odds is not None and not np.isnan(r.odds) and 10 < r.odds < 60 and r.blend > 30, "tansyo_return"),
        "place_all": (lambda r: True, "hukusyo_return"),
        "place_blend30": (lambda r: r.blend > 30, "hukusyo_return"),
        "place_odds": (lambda r: r.odds is not None and not np.isnan(r.odds) and 20 < r.odds < 65, "hukusyo_return"),
    }
    out = []
    ordered = pdf.sort_values(["date", "race_id"])
    for name, (cond, col) in rules.items():
        seq, cum = 0, 0
        for r in ordered.itertuples():
            if cond(r):
                seq += 1
                cum += getattr(r, col)
                out.append((name, seq, r.race_id, getattr(r, col), cum))
    return sorted(out)


def test_profit_curves_match_brute_force(spark, ledger):
    df, pdf = ledger
    got = sorted((r.strategy, r.seq, r.race_id, r.profit, r.cum_profit) for r in e.profit_curves(df).collect())
    assert got == brute_curves(pdf)


def test_strategy_summary_counts_every_strategy(spark, ledger):
    df, pdf = ledger
    curves = brute_curves(pdf)
    summary = {r.strategy: r for r in e.strategy_summary(df).collect()}
    assert set(summary) == set(e.strategies())
    for name, r in summary.items():
        bets = [c for c in curves if c[0] == name]
        assert r.bets == len(bets)
        assert r.profit == sum(c[3] for c in bets)
        assert r.staked == 100 * len(bets)


def test_right_closed_bins_follow_cut_semantics(spark):
    values = [0.0, 0.1, 1.0, 2.5, 5.0, 7.5, 9.9, 10.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, x double")
    got = {r.id: r.bin for r in e.equal_width_bins(df, "x", 4, right_closed=True).collect()}
    xs = pd.Series([v for v in values if v is not None])
    edges = np.linspace(0.0, 10.0, 5)
    edges[0] -= 1e-9
    want = pd.cut(xs, edges, right=True, labels=False) + 1
    assert [got[i] for i in range(len(values) - 1)] == list(want)
    assert 8 not in got


def test_histogram_keeps_empty_bins_and_closes_the_last(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (10.0,)], "x double")
    rows = e.histogram(df, "x", 5).collect()
    assert [r.n for r in rows] == [2, 0, 0, 0, 1]
    assert rows[0].lo == 0.0 and rows[-1].hi == 10.0


def test_constant_column_lands_in_the_first_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [r.n for r in e.histogram(df, "x", 3).collect()] == [2, 0, 0]


def test_running_sums_match_cumsum_across_many_ranges(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), i, rnd.randint(-5, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, t int, v int").repartition(7)
    got = {(r.g, r.t): (r.s, r.n) for r in running_sums(df.withColumn("one", df.v * 0 + 1), {"s": "v", "n": "one"}, ["t"], ["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "t", "v"]).sort_values(["g", "t"])
    pdf["s"] = pdf.groupby("g")["v"].cumsum()
    pdf["n"] = pdf.groupby("g").cumcount() + 1
    assert got == {(r.g, r.t): (r.s, r.n) for r in pdf.itertuples()}


def test_ordinal_is_dense_and_ordered(spark):
    rnd = random.Random(9)
    rows = [(rnd.randint(0, 20), f"r{i:04d}") for i in range(300)]
    df = spark.createDataFrame(rows, "d int, k string")
    got = sorted((r.ordinal, r.d, r.k) for r in with_ordinal(df, ["d", "k"]).collect())
    assert [g[0] for g in got] == list(range(300))
    assert [(g[1], g[2]) for g in got] == sorted(rows)


def test_pick_top_breaks_ties_to_lowest_horse_number(spark):
    rows = [("r1", 3, 50.0), ("r1", 1, 50.0), ("r1", 2, 40.0), ("r2", 5, None), ("r3", 4, None), ("r3", 2, 10.0)]
    df = spark.createDataFrame(rows, "race_id string, horse_number int, blend double")
    got = {r.race_id: r.horse_number for r in e.pick_top(df, "blend").collect()}
    assert got == {"r1": 1, "r3": 2}
