"""Score metrics and the bet ledger against pandas over the same scored runners."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from paddock.operators import evaluate as e
from paddock.plans import evaluation


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def scored(request, spark, data_dir):
    df = evaluation.scored_runners(spark, f"{data_dir}/{request.param}").cache()
    return df, df.toPandas()


def test_log_loss(scored):
    df, pdf = scored
    got = {r.target: (r.n, r.log_loss) for r in e.log_loss(df).collect()}
    for target, pcol in e.SCORE_PAIRS.items():
        rows = pdf[pdf[pcol].notna()]
        p = rows[pcol].clip(1e-7, 1 - 1e-7)
        y = rows[target]
        want = float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())
        assert got[target][0] == len(rows) and got[target][1] == pytest.approx(want, rel=1e-12)


def test_confusion_counts(scored):
    df, pdf = scored
    for r in e.confusion_counts(df).collect():
        pcol = e.SCORE_PAIRS[r.target]
        rows = pdf[pdf[pcol].notna()]
        pred = (rows[pcol] > 0.5).astype(int)
        y = rows[r.target]
        assert (r.tn, r.fp, r.fn, r.tp) == (int(((y == 0) & (pred == 0)).sum()), int(((y == 0) & (pred == 1)).sum()),
                                            int(((y == 1) & (pred == 0)).sum()), int(((y == 1) & (pred == 1)).sum()))


def test_settleable_races_and_top_picks(scored):
    df, pdf = scored
    settle = {r.race_id: r.n_scored for r in e.settleable_races(df).collect()}
    want = {}
    for race, rows in pdf.groupby("race_id"):
        ranks = rows["rank"].dropna()
        if ranks.nunique() == len(ranks) and rows["total_horse_number"].max() >= 10:
            want[race] = len(rows)
    assert settle == want
    picks = {r.race_id: r.horse_number for r in e.top_picks(e.score_outcomes(df), e.settleable_races(df)).collect()}
    for race in want:
        rows = pdf[(pdf.race_id == race) & pdf.blend.notna()]
        if len(rows):
            best = rows.sort_values(["blend", "horse_number"], ascending=[False, True]).iloc[0]
            assert picks[race] == best.horse_number


def test_hit_rates(scored):
    df, pdf = scored
    got = {(r.score, r.target): (r.races, r.hits) for r in e.hit_rates(df).collect()}
    pdf = pdf.assign(win_score=pdf.predict_is_tansyo * 100.0, place_score=pdf.predict_is_hukusyo * 100.0)
    for score in ("win_score", "place_score", "blend"):
        rows = pdf[pdf[score].notna()].sort_values([score, "horse_number"], ascending=[False, True])
        top = rows.groupby("race_id").head(1)
        for target in ("is_tansyo", "is_hukusyo"):
            assert got[(score, target)] == (len(top), int(top[target].sum()))


def test_returns_follow_the_stake_rule(scored):
    df, _ = scored
    out = e.score_outcomes(df).toPandas().merge(
        df.select("race_id", "horse_number", "tansyo", "hukusyo_first", "hukusyo_second", "hukusyo_third").toPandas(),
        on=["race_id", "horse_number"],
    )
    win = np.where(out.is_tansyo == 1, out.tansyo, 0) - 100
    place_pay = np.select([out["rank"] == 1, out["rank"] == 2, out["rank"] == 3],
                          [out.hukusyo_first, out.hukusyo_second, out.hukusyo_third], 0)
    assert (pd.Series(win).astype("Int64").values == out.tansyo_return.astype("Int64").values).all()
    assert (pd.Series(place_pay - 100).astype("Int64").values == out.hukusyo_return.astype("Int64").values).all()


def test_score_vs_odds_groups(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    outcomes = evaluation.score_outcomes(spark, root).toPandas()
    got = sorted((r.group, r.race_id, r.horse_number) for r in evaluation.score_vs_odds(spark, root).collect())
    rows = outcomes[outcomes.odds.notna()]
    want = [("all", r.race_id, r.horse_number) for r in rows.itertuples()]
    want += [("winner", r.race_id, r.horse_number) for r in rows.itertuples() if pd.notna(r.rank) and r.rank <= 1]
    want += [("placed", r.race_id, r.horse_number) for r in rows.itertuples() if pd.notna(r.rank) and r.rank <= 3]
    assert got == sorted(want)


def test_last_time_outlier_races(spark, data_dir):
    from paddock.plans.cleaning import clean_runners, last_time_outlier_races

    root = f"{data_dir}/sf0.01"
    runners = clean_runners(spark, root).select("race_id", "last_time").toPandas()
    got = {r.race_id: (r.n_outliers, r.min_last_time, r.n_runners) for r in last_time_outlier_races(spark, root).collect()}
    want = {}
    for race, rows in runners.groupby("race_id"):
        n_out = int((rows.last_time < 20).sum())
        if n_out:
            want[race] = (n_out, float(rows.last_time.min()), len(rows))
    assert got == want and want
