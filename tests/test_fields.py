"""Hand-checked cases for the scraped-field parsers."""

from __future__ import annotations

from paddock.functions import fields as f


def one(spark, col_expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col_expr).collect()]


def test_round_handles_wrapping_newlines(spark):
    assert one(spark, f.parse_round("v"), ["11 R", "\n1 R\n", None]) == [11, 1, None]


def test_course_parts(spark):
    vals = ["ダ右1200m", "芝直線1000m", "障芝 ダート3000m"]
    assert one(spark, f.is_obstacle("v"), vals) == [0, 0, 1]
    assert one(spark, f.distance("v"), vals) == [1200, 1000, 3000]


def test_money_drops_commas(spark):
    assert one(spark, f.parse_money("v"), ["1,230", "0", "150"]) == [1230, 0, 150]


def test_finish_codes(spark):
    ranks = ["1", "中", "取", "除", "失", "3(降)", "2(再)"]
    assert one(spark, f.is_starter("v"), ranks) == [True, True, False, False, False, True, True]
    assert one(spark, f.is_down("v"), ranks)[5] == 1


def test_duration_in_seconds(spark):
    assert one(spark, f.duration_seconds("v"), ["1:12.5", "59.9", None]) == [72.5, 59.9, None]


def test_body_weight_and_change(spark):
    vals = ["480(+4)", "462(-10)", "計不"]
    assert one(spark, f.body_weight("v"), vals)[:2] == [480, 462]
    assert one(spark, f.body_weight_change("v"), vals)[:2] == [4, -10]
