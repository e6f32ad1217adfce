"""Yearly profiles against exact counts."""

from __future__ import annotations

import re
from collections import defaultdict

from paddock.plans import yearly
from paddock.sources import tables as t


def test_profiles_are_close_to_exact_counts(spark, small):
    values = defaultdict(list)
    for row in t.raw_runners(spark, small).collect():
        for name, value in row.asDict().items():
            values[row.race_id[:4], name].append(value)
            values["all", name].append(value)
    rows = yearly.yearly_profiles(spark, small).collect()
    assert {(r.period, r.column_name) for r in rows} == set(values)
    for r in rows:
        found = values[r.period, r.column_name]
        different = len(set(found) - {None})
        assert (r.n_rows, r.n_null) == (len(found), found.count(None)) and abs(r.n_distinct - different) <= 0.05 * different
        numbers = sorted(float(v) for v in found if v and re.fullmatch(r"[0-9]+(\.[0-9]+)?", v)) if r.column_name in yearly.NUMERIC else []
        if numbers:
            middle, off = len(numbers) // 2, 1 + len(numbers) // 100
            assert numbers[max(middle - off, 0)] <= r.median <= numbers[min(middle + off, len(numbers) - 1)]
        else:
            assert r.median is None


def test_a_new_year_leaves_the_others_unread(spark, small, tmp_path, monkeypatch):
    runners = t.raw_runners(spark, small)
    years = sorted({r.race_id[:4] for r in runners.select("race_id").collect()})
    yearly.add_years(spark, str(tmp_path), runners.where(f"race_id < '{years[-1]}'"))
    read, profile = [], yearly.profile_years
    monkeypatch.setattr(yearly, "profile_years", lambda rows: read.extend(r.race_id[:4] for r in rows.collect()) or profile(rows))
    added = sorted(map(tuple, yearly.yearly_profiles(spark, small, str(tmp_path)).collect()), key=str)
    assert set(read) == {years[-1]}
    at_once = sorted(map(tuple, yearly.yearly_profiles(spark, small).collect()), key=str)
    assert [r[:4] for r in added] == [r[:4] for r in at_once]
