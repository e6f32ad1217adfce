"""Records and fills that only know earlier days, against plain searches over the rows.  The rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from paddock.operators.form import connections_form, fill_from_past
from paddock.plans import history
from paddock.plans.cleaning import clean_runners


def plain_form(rows):
    out = {}
    for r in rows:
        for id in ("rider_id", "tamer_id", "owner_id"):
            known = r[id] is not None and r["date"] is not None
            before = [q for q in rows if known and q[id] == r[id] and q["date"] and q["date"].date() < r["date"].date()]
            place = lambda most: sum(q["rank"] is not None and q["rank"] <= most for q in before)
            out.setdefault((r["race_id"], r["horse_number"]), []).extend((len(before), place(1), place(3)) if known else (None,) * 3)
    return out


def test_connections_form(spark):
    rng = random.Random(6)
    days = [None, *(dt.datetime(2019, 5, d, h) for d in (1, 2, 3, 9) for h in (10, 15))]
    rows = [{"race_id": f"r{k // 6}", "horse_number": k % 6, "date": days[k // 6 % 9], "rank": rng.choice([1, 2, 3, 4, 20, None]),
             "rider_id": rng.choice("ab") if k % 7 else None, "tamer_id": str(rng.randrange(9)), "owner_id": "o" if k % 3 else None} for k in range(160)]
    df = spark.createDataFrame(rows, "race_id string, horse_number int, date timestamp_ntz, rank int, rider_id string, tamer_id string, owner_id string")
    assert {tuple(r)[:2]: list(r)[2:] for r in connections_form(df).collect()} == plain_form(rows)


def test_stored_connections(spark, small):
    rows = [r.asDict() for r in clean_runners(spark, small).collect()]
    sample = random.Random(1).sample(rows, 60)
    got = {tuple(r)[:2]: list(r)[2:] for r in history.connections_form(spark, small).collect()}
    assert len(got) == len(rows)
    for r in sample:
        before = [q for q in rows if q["owner_id"] == r["owner_id"] is not None and q["date"].date() < r["date"].date()]
        assert got[r["race_id"], r["horse_number"]][6] == (len(before) if r["owner_id"] else None)


def test_fills_know_earlier_days_only(spark):
    day = lambda d, h=10: dt.datetime(2019, 5, d, h)
    rows = [  # horse, date, rank, goal_time, last_time, half_way_rank, horse_weight, horse_weight_dif
        ("a", day(1), 1, None, 36.0, 4.0, 480.0, 2.0), ("b", day(1), 2, 90.0, None, None, None, None),
        ("a", day(2), 20, None, None, None, None, None), ("b", day(2), 3, 95.0, 35.0, None, 500.0, 0.0),
        ("a", day(3), 1, None, 38.0, None, 490.0, 10.0), ("b", day(3, 15), 1, None, None, 6.0, None, None),
        ("a", day(4), 1, 80.0, None, None, None, 4.0)]
    schema = ("horse_id string, date timestamp_ntz, rank int, goal_time double, last_time double, half_way_rank double, "
              "horse_weight double, horse_weight_dif double")
    got = {(r.horse_id, r.date.day): tuple(r)[3:] for r in fill_from_past(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        ("a", 1): (None, 36.0, 4.0, 480.0, 2.0), ("b", 1): (90.0, None, None, None, 0.0),
        ("a", 2): (90.0, 36.0, 20.0, 480.0, 0.0), ("b", 2): (95.0, 35.0, 4.0, 500.0, 0.0),
        ("a", 3): (95.0, 38.0, 12.0, 490.0, 10.0), ("b", 3): (95.0, 36.0, 6.0, 500.0, 0.0),
        ("a", 4): (80.0, 38.0, 10.0, 485.0, 4.0)}


def test_a_later_race_changes_no_earlier_fill(spark, small, tmp_path):
    whole = history.past_only_fills(spark, small, str(tmp_path)).collect()
    assert len(spark.read.parquet(f"{tmp_path}/runners").columns) == 25
    races = clean_runners(spark, small).select("race_id", "date").distinct().orderBy("date").collect()
    cut = races[len(races) // 2].date.date()
    early = {r.race_id for r in races if r.date.date() <= cut}
    spark.read.parquet(f"{small}/raw_races.parquet").where(f"race_id in ({','.join(map(repr, early))})").write.parquet(f"{tmp_path}/t/raw_races.parquet")
    spark.read.parquet(f"{small}/raw_runners.parquet").write.parquet(f"{tmp_path}/t/raw_runners.parquet")
    part = history.past_only_fills(spark, f"{tmp_path}/t").collect()
    rounded = lambda rows: sorted((r.race_id, r.horse_number, *(None if v is None else round(v, 6) for v in r[2:])) for r in rows)
    assert repr(rounded(part)) == repr(rounded(r for r in whole if r.race_id in early)) and part
