"""Combination bets on hand-computed races; runners and payouts are made up."""

from __future__ import annotations

from paddock.operators.evaluate import best_three, combination_bets
from paddock.plans import evaluation

PAYOUTS = ["wakuren", "umaren", "umatan", "wide_1_2", "wide_1_3", "wide_2_3", "renhuku3", "rentan3"]


def test_all_six_bet_types(spark):
    runners = []
    for race, ranks in {"exact": (1, 2, 3), "swapped": (2, 1, 4), "third": (3, 5, 1), "triple": (3, 1, 2), "two": (1, 2)}.items():
        runners += [(race, n, 90.0 - n, rank, n) for n, rank in enumerate(ranks, 1)]
        runners.append((race, 9, None, 9, 9))
    runners.append(("exact", 4, 87.0, 7, 4))  # ties with number 3, which comes first
    best = best_three(spark.createDataFrame(runners, "race_id string, horse_number int, blend double, rank int, frame_number int"))
    assert {r.race_id for r in best.collect()} == {"exact", "swapped", "third", "triple"}
    frames = {"exact": (1, 2), "swapped": (2, 1), "third": (3, 3), "triple": (2, 3), "two": (1, 2)}
    races = [(race, *pair, *(0 if race == "swapped" and name == "wakuren" else 100 * k for k, name in enumerate(PAYOUTS, 2))) for race, pair in frames.items()]
    races = spark.createDataFrame(races, "race_id string, frame_number_first int, frame_number_second int, " + ", ".join(f"{p} bigint" for p in PAYOUTS))
    got = {r.bet_type: tuple(r)[1:5] for r in combination_bets(best, races).collect()}
    assert got == {
        "wakuren": (3, 1, 200, -100),  # frames 1 and 2; the swapped race has no such payout
        "umaren": (4, 2, 600, 200), "umatan": (4, 1, 400, 0),
        "wide": (4, 3, 500 + 500 + 600, 1200),  # the triple's best two came third and first
        "renhuku3": (4, 2, 1600, 1200), "rentan3": (4, 1, 900, 500)}
    none = {r.bet_type: (r.bets, r.roi) for r in combination_bets(best.limit(0), races).collect()}
    assert none == dict.fromkeys(got, (0, None))


def test_stored_scores(spark, small):
    rows = evaluation.combination_bets(spark, small).collect()
    assert len(rows) == 6 and all(r.profit == r.returned - 100 * r.bets and r.hits <= r.bets for r in rows)
