"""Cleaning fill rules on a small made-up runner table with hand-computed results."""

from __future__ import annotations

import pytest

from paddock.operators import clean as c

SCHEMA = ("race_id string, horse_number int, horse_id string, rank int, goal_time double, last_time double, "
          "half_way_rank double, horse_weight double, horse_weight_dif double, burden_weight double, distance int")

# Made-up runners: a DNF without corner positions, a runner missing times, a horse weighed once
# of two starts, and a horse never weighed.
ROWS = [
    ("r1", 1, "h1", 1, 70.0, 35.0, 2.0, 480.0, 4.0, 55.0, 1200),
    ("r1", 2, "h2", 20, None, None, None, None, None, 54.0, 1200),
    ("r1", 3, "h3", 2, 71.0, 36.0, 4.0, 500.0, None, 56.0, 1200),
    ("r2", 1, "h2", 3, 100.0, 37.0, 6.0, 470.0, -2.0, 54.0, 1600),
    ("r2", 2, "h4", 1, 99.0, 34.0, None, None, None, 57.0, 1600),
]


@pytest.fixture(scope="module")
def filled(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = c.add_ratios(c.fill_weights(c.fill_positions(c.fill_times(df))))
    return {(r.race_id, r.horse_number): r for r in out.collect()}


def test_times_take_the_table_maximum(filled):
    r = filled[("r1", 2)]
    assert (r.goal_time, r.last_time, r.filled_goal, r.filled_last) == (100.0, 37.0, 1, 1)
    assert filled[("r1", 1)].filled_goal == 0


def test_positions_fill_dnf_with_20_then_the_mean_including_it(filled):
    assert filled[("r1", 2)].half_way_rank == 20.0
    assert filled[("r2", 2)].half_way_rank == pytest.approx((2.0 + 20.0 + 4.0 + 6.0) / 4)


def test_weights_take_the_horse_mean_and_change_zero_only_when_missing(filled):
    r = filled[("r1", 2)]
    assert r.horse_weight == 470.0 and r.horse_weight_dif == 0.0
    assert filled[("r1", 3)].horse_weight_dif is None
    assert filled[("r2", 2)].horse_weight is None and filled[("r2", 2)].horse_weight_dif == 0.0


def test_ratios_use_the_filled_values(filled):
    r = filled[("r1", 2)]
    assert r.avg_velocity == pytest.approx(1200 / 100.0)
    assert r.burden_weight_rate == pytest.approx(54.0 / 470.0)
    assert filled[("r2", 2)].burden_weight_rate is None
