"""Evaluation: settle bets on scored runners and measure the scores.

Scores are joined to results on the runner key; every per-race step
(settleability, top pick, hit rate) groups on ``race_id`` with built-in
aggregates that combine map-side, so a large race costs no more than its rows.
Running profit uses the ranged running sum of :mod:`paddock.operators.ordering`
instead of one window over all races.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import fields as f
from paddock.operators.clean import one_row_per_key
from paddock.operators.history import add_labels
from paddock.operators.ordering import running_sums

SCORE_PAIRS = {"is_tansyo": "predict_is_tansyo", "is_hukusyo": "predict_is_hukusyo"}


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One score row per runner; rows sharing a runner key are copies, and the choice among them
    is deterministic."""
    cols = ["race_id", "horse_number", "predict_is_tansyo", "predict_is_hukusyo", "model_run"]
    return one_row_per_key(scores.select(*cols), ["race_id", "horse_number"])


def blend_scores(scores: DataFrame) -> DataFrame:
    """win_score and place_score on a 0-100 scale and their even blend."""
    win = F.col("predict_is_tansyo") * 100.0
    place = F.col("predict_is_hukusyo") * 100.0
    return scores.select(
        "race_id", "horse_number", win.alias("win_score"), place.alias("place_score"),
        (F.lit(0.5) * win + F.lit(0.5) * place).alias("blend"),
    )


def scored_runners(scores: DataFrame, runners: DataFrame, races: DataFrame) -> DataFrame:
    """Score rows joined (inner) to clean runners on the runner key and to their race row, with
    labels, blend and the race columns needed to settle bets."""
    s = distinct_scores(scores).drop("model_run")
    r = add_labels(runners).select(
        "race_id", "horse_number", "date", "rank", "odds", "is_tansyo", "is_hukusyo"
    )
    race_cols = races.select(
        "race_id", "total_horse_number", "is_obstacle", "tansyo", "hukusyo_first", "hukusyo_second", "hukusyo_third"
    )
    joined = s.join(r, ["race_id", "horse_number"]).join(race_cols, "race_id")
    return joined.withColumn("blend", f.blend("predict_is_tansyo", "predict_is_hukusyo"))


def score_outcomes(scored: DataFrame) -> DataFrame:
    """Per scored runner: labels and the win and place returns of a 100-yen stake."""
    return scored.select(
        "race_id", "horse_number", "date", "rank", "odds", "blend", "is_tansyo", "is_hukusyo",
        f.win_return("is_tansyo", "tansyo").alias("tansyo_return"),
        f.place_return("rank", "hukusyo_first", "hukusyo_second", "hukusyo_third").alias("hukusyo_return"),
    )


def settleable_races(scored: DataFrame, min_field: int = 10) -> DataFrame:
    """Races whose scored runners repeat no rank (two non-finishers at 20 repeat) and whose field,
    scratches included, has at least ``min_field`` runners."""
    per_race = scored.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count("rank").alias("_ranked"),
        F.count_distinct("rank").alias("_ranks"),
        F.max("total_horse_number").alias("_field"),
    )
    keep = (F.col("_ranked") == F.col("_ranks")) & (F.col("_field") >= min_field)
    return per_race.filter(keep).select("race_id", "n_scored")


def pick_top(df: DataFrame, score: str, group: str = "race_id", cols: list[str] | None = None) -> DataFrame:
    """Per group the row with the highest ``score``, ties to the lowest horse_number; rows with a
    NULL score never win, and groups with only NULL scores give no row.

    ``max_by`` over a (score, -horse_number) key is a map-side-combinable aggregate, so a big group
    is reduced before it is shuffled.
    """
    cols = cols or [c for c in df.columns if c != group]
    order = F.struct(F.col(score), -F.col("horse_number"))
    picked = (
        df.filter(F.col(score).isNotNull())
        .groupBy(group)
        .agg(F.max_by(F.struct(*cols), order).alias("_pick"))
    )
    return picked.select(group, *[F.col(f"_pick.{c}").alias(c) for c in cols])


def top_picks(outcomes: DataFrame, settleable: DataFrame) -> DataFrame:
    """The bet ledger: the best-blend runner of each settleable race."""
    eligible = outcomes.join(settleable.select("race_id"), "race_id", "left_semi")
    picked = pick_top(eligible, "blend", cols=["date", "horse_number", "blend", "odds", "tansyo_return", "hukusyo_return"])
    return picked.select("race_id", "date", "horse_number", "blend", "odds", "tansyo_return", "hukusyo_return")


def strategies() -> dict[str, tuple[Column, str]]:
    """The six betting strategies: name -> (bet condition, return column)."""
    blend, odds = F.col("blend"), F.col("odds")
    return {
        "win_all": (F.lit(True), "tansyo_return"),
        "win_blend30": (blend > 30, "tansyo_return"),
        "win_odds": ((odds > 10) & (odds < 60) & (blend > 30), "tansyo_return"),
        "place_all": (F.lit(True), "hukusyo_return"),
        "place_blend30": (blend > 30, "hukusyo_return"),
        "place_odds": ((odds > 20) & (odds < 65), "hukusyo_return"),
    }


def strategy_bets(ledger: DataFrame) -> DataFrame:
    """One row per (strategy, bet): the ledger rows each strategy bets on, with their profit.

    Every ledger row is read once and expanded into one candidate per strategy, so the ledger's
    plan runs a single time however many strategies there are.
    """
    candidates = F.array(*[
        F.struct(F.lit(name).alias("strategy"), F.coalesce(cond, F.lit(False)).alias("bet"), F.col(ret).alias("profit"))
        for name, (cond, ret) in strategies().items()
    ])
    expanded = ledger.select("race_id", "date", F.inline(candidates))
    return expanded.filter("bet").select("strategy", "race_id", "date", "profit")


def profit_curves(ledger: DataFrame) -> DataFrame:
    """Running profit per strategy in (date, race_id) order, with a 1-based bet number."""
    bets = strategy_bets(ledger).withColumn("_one", F.lit(1).cast("bigint"))
    curves = running_sums(bets, {"seq": "_one", "cum_profit": "profit"}, ["date", "race_id"], ["strategy"])
    return curves.select("strategy", "seq", "race_id", "date", F.col("profit").cast("bigint").alias("profit"),
                         F.col("cum_profit").cast("bigint").alias("cum_profit"))


def strategy_summary(ledger: DataFrame) -> DataFrame:
    """Per strategy: bets, paying bets, stake, profit and return on stake."""
    bets = strategy_bets(ledger)
    summary = bets.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_if(F.col("profit") > -100).alias("hits"),
        F.sum("profit").cast("bigint").alias("profit"),
    )
    names = ledger.sparkSession.createDataFrame([(n,) for n in strategies()], "strategy string")
    full = names.join(summary, "strategy", "left").select(
        "strategy",
        F.coalesce("bets", F.lit(0)).cast("bigint").alias("bets"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        (F.coalesce("bets", F.lit(0)) * 100).cast("bigint").alias("staked"),
        F.coalesce("profit", F.lit(0)).cast("bigint").alias("profit"),
    )
    return full.withColumn("roi", F.when(F.col("staked") > 0, F.col("profit") / F.col("staked")))


def summary_rows(df: DataFrame, rows: list[Column]) -> DataFrame:
    """One output row for each struct of aggregates, all computed in one pass over ``df``."""
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def hit_rates(scored: DataFrame) -> DataFrame:
    """Share of races whose top-scored runner hit, for each score and target."""
    scores = {"win_score": F.col("predict_is_tansyo") * 100.0, "place_score": F.col("predict_is_hukusyo") * 100.0,
              "blend": F.col("blend")}
    picks = scored.groupBy("race_id").agg(*[
        F.max_by(F.struct("is_tansyo", "is_hukusyo"), F.when(score.isNotNull(), F.struct(score, -F.col("horse_number")))).alias(name)
        for name, score in scores.items()
    ])
    out = summary_rows(picks, [
        F.struct(
            F.lit(score).alias("score"), F.lit(target).alias("target"), F.count(score).alias("races"),
            F.coalesce(F.sum(f"{score}.{target}"), F.lit(0)).cast("bigint").alias("hits"),
        )
        for score in scores for target in SCORE_PAIRS
    ])
    return out.withColumn("rate", F.when(F.col("races") > 0, F.col("hits") / F.col("races")))


def _edges_bin(x: Column, lo: Column, w: Column, n: int, right_closed: bool) -> Column:
    """1 + the number of inner edges lo + i * w (i = 1..n-1) below x (or at or below x when the
    bins are left-closed), as a flat sum of comparisons that stays in generated code."""
    count = F.lit(1)
    for i in range(1, n):
        edge = lo + F.lit(float(i)) * w
        count = count + (x > edge if right_closed else x >= edge).cast("int")
    return count.cast("int")


def value_range(df: DataFrame, col: str) -> Column:
    """``struct(lo, hi)`` of the non-NULL values of ``col``, as one scalar subquery."""
    return df.filter(F.col(col).isNotNull()).agg(
        F.struct(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi")).alias("r")
    ).scalar()


def equal_width_bins(df: DataFrame, col: str, n: int, right_closed: bool, name: str = "bin") -> DataFrame:
    """Assigns rows with a non-NULL ``col`` to one of ``n`` equal-width bins over the observed range.

    Right-closed bins put the minimum in bin 1; left-closed bins put the maximum in bin n.  When
    the range is empty every row gets bin 1.  The range is one scalar subquery; its low edge and
    width ride along as ``_lo`` and ``_w`` for :func:`bin_table`.
    """
    rng = value_range(df, col)
    vals = df.filter(F.col(col).isNotNull())
    ranged = vals.withColumn("_lo", rng["lo"]).withColumn("_w", (rng["hi"] - rng["lo"]) / F.lit(float(n)))
    lo_c, w_c = F.col("_lo"), F.col("_w")
    b = F.when(w_c == 0, F.lit(1)).otherwise(_edges_bin(F.col(col), lo_c, w_c, n, right_closed))
    return ranged.withColumn(name, b)


def bin_table(binned: DataFrame, n: int, aggs: list[Column], name: str = "bin") -> DataFrame:
    """One row per bin 1..n with its edges and the given aggregates; empty bins included.

    The edges come from the per-bin table itself (at most ``n`` rows), so the binned rows are
    aggregated once.
    """
    spark = binned.sparkSession
    per_bin = binned.groupBy(name).agg(*aggs, F.first("_lo").alias("_lo"), F.first("_w").alias("_w"))
    bins = spark.range(1, n + 1).select(F.col("id").cast("int").alias(name))
    out = bins.join(per_bin, name, "left")
    everywhere = Window.partitionBy()
    lo, w = F.max("_lo").over(everywhere), F.max("_w").over(everywhere)
    edged = out.select(
        "*", (lo + (F.col(name) - 1).cast("double") * w).alias("lo"), (lo + F.col(name).cast("double") * w).alias("hi")
    )
    return edged.select(name, "lo", "hi", *[c for c in out.columns if c not in (name, "_lo", "_w")])


def histogram(df: DataFrame, col: str, n: int) -> DataFrame:
    """Left-closed equal-width counts (last bin closed), empty bins with 0."""
    binned = equal_width_bins(df, col, n, right_closed=False)
    table = bin_table(binned, n, [F.count(F.lit(1)).alias("n")])
    return table.withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")).orderBy("bin")


def calibration(binned: DataFrame, n: int = 10) -> DataFrame:
    """Runner count, win rate and place rate per score bin, empty bins included."""
    table = bin_table(
        binned, n,
        [F.count(F.lit(1)).alias("n"), F.avg("is_tansyo").alias("win_rate"), F.avg("is_hukusyo").alias("place_rate")],
    )
    return table.select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "win_rate", "place_rate")


def log_loss(scored: DataFrame, eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy per target, probabilities clipped to [eps, 1 - eps]."""
    rows = []
    for target, pcol in SCORE_PAIRS.items():
        p = F.least(F.greatest(F.col(pcol), F.lit(eps)), F.lit(1 - eps))
        y = F.col(target)
        loss = F.when(F.col(pcol).isNotNull(), -(y * F.ln(p) + (1 - y) * F.ln(1 - p)))
        rows.append(F.struct(F.lit(target).alias("target"), F.count(pcol).alias("n"), F.avg(loss).alias("log_loss")))
    return summary_rows(scored, rows)


def confusion_counts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """2x2 counts (actual, predicted at p > threshold) and accuracy per target."""
    rows = []
    for target, pcol in SCORE_PAIRS.items():
        pred = F.when(F.col(pcol).isNotNull(), f.classify(pcol, threshold))
        cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
        rows.append(F.struct(F.lit(target).alias("target"), *[
            F.count_if((F.col(target) == actual) & (pred == said)).alias(name) for name, (actual, said) in cells.items()
        ]))
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return summary_rows(scored, rows).withColumn("accuracy", F.when(total > 0, (F.col("tn") + F.col("tp")) / total))


def score_vs_odds(outcomes: DataFrame) -> DataFrame:
    """(blend, odds) points of every scored runner, again for winners and for placed runners."""
    rank = F.col("rank")
    groups = F.array_compact(F.array(F.lit("all"), F.when(rank <= 1, "winner"), F.when(rank <= 3, "placed")))
    return outcomes.filter(F.col("odds").isNotNull()).select(
        F.explode(groups).alias("group"), "race_id", "horse_number", "blend", "odds")


COMBINATION_PAYOUTS = {
    "wakuren": ["wakuren"], "umaren": ["umaren"], "umatan": ["umatan"], "wide": ["wide_1_2", "wide_1_3", "wide_2_3"],
    "renhuku3": ["renhuku3"], "rentan3": ["rentan3"],
}


def best_three(runners: DataFrame) -> DataFrame:
    """(race_id, a, b, c): rank and frame_number of the three runners with the highest blends, the lowest horse_number
    first among equal ones.  Races with fewer scored runners are left out."""
    order = Window.partitionBy("race_id").orderBy(F.desc("blend"), "horse_number")
    first = runners.where("blend is not null").withColumn("_place", F.row_number().over(order)).where("_place <= 3")
    runner = F.struct("rank", "frame_number")
    best = first.groupBy("race_id").agg(*[F.max(F.when(F.col("_place") == k, runner)).alias(name) for k, name in enumerate("abc", 1)])
    return best.where("c is not null")


def combination_bets(best: DataFrame, races: DataFrame) -> DataFrame:
    """Per combination bet type: bets on each race's best-scored pair or triple, hits, money returned and profit.

    A race has a bet if all its payouts of the type exceed 0.  Stakes are 100 yen.
    """
    a, b, c = (F.col(f"{name}.rank") for name in "abc")
    frames = F.sort_array(F.array("a.frame_number", "b.frame_number")) == F.sort_array(F.array("frame_number_first", "frame_number_second"))
    pair = lambda i, j: (F.least(a, b) == i) & (F.greatest(a, b) == j)
    won = {
        "wakuren": [(frames, "wakuren")],
        "umaren": [(pair(1, 2), "umaren")],
        "umatan": [((a == 1) & (b == 2), "umatan")],
        "wide": [(pair(i, j), f"wide_{i}_{j}") for i, j in ((1, 2), (1, 3), (2, 3))],
        "renhuku3": [(F.sort_array(F.array(a, b, c)) == F.array(F.lit(1), F.lit(2), F.lit(3)), "renhuku3")],
        "rentan3": [((a == 1) & (b == 2) & (c == 3), "rentan3")],
    }
    payouts = sorted({p for names in COMBINATION_PAYOUTS.values() for p in names})
    settled = best.join(races.select("race_id", "frame_number_first", "frame_number_second", *payouts), "race_id")
    rows = []
    for kind, names in COMBINATION_PAYOUTS.items():
        offered = F.coalesce(F.least(*names) > 0 if len(names) > 1 else F.col(names[0]) > 0, F.lit(False))
        paid = F.coalesce(*[F.when(hit, F.col(payout)) for hit, payout in won[kind]])
        rows.append(F.struct(F.lit(kind).alias("bet_type"), F.count_if(offered).alias("bets"), F.count_if(offered & paid.isNotNull()).alias("hits"),
                             F.coalesce(F.sum(F.when(offered, paid)), F.lit(0)).cast("bigint").alias("returned")))
    profit = F.col("returned") - 100 * F.col("bets")
    return summary_rows(settled, rows).withColumn("profit", profit).withColumn("roi", F.when(F.col("bets") > 0, profit / (100 * F.col("bets"))))
