"""What was known about a runner the day before: its connections' records, and fills from earlier races only.

Everything is added up by day first, then summed over earlier days, so races of the same day never count.  However many
rows an owner or a horse has, no more than one row for each day of racing enters its running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import fields as f
from paddock.operators.history import add_labels

CONNECTIONS = ("rider", "tamer", "owner")


def before_day(rows: DataFrame, totals: dict[str, Column], entity: str | None = None) -> DataFrame:
    """For each ``_day`` (of each ``entity``): totals over all earlier days; null where there are none.

    ``totals`` are sums, counts or maxima of columns: those of several days are combined by the same function.
    """
    keys = [entity, "_day"] if entity else ["_day"]
    whole = Window.partitionBy(*keys[:-1]).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = rows.where(" and ".join(f"{key} is not null" for key in keys)).groupBy(*keys).agg(*[total.alias(name) for name, total in totals.items()])
    combine = {name: F.max if name.startswith("max") else F.sum for name in totals}
    return daily.select(*keys, *[combine[name](name).over(whole).alias(name) for name in totals])


def connections_form(runners: DataFrame) -> DataFrame:
    """Starts, wins and places of each runner's jockey, trainer and owner before the day of the race.

    A connection without earlier rows has zeros; an unknown one, or an unknown date, has nulls.
    """
    rows = add_labels(runners).withColumn("_day", F.to_date("date"))
    out = rows
    for name in CONNECTIONS:
        totals = {"starts": F.count("*"), "wins": F.sum("is_tansyo"), "places": F.sum("is_hukusyo")}
        record = before_day(rows, totals, f"{name}_id")
        record = record.select(f"{name}_id", "_day", *[F.coalesce(t, F.lit(0)).cast("bigint").alias(f"{name}_{t}") for t in totals])
        out = out.join(record, [f"{name}_id", "_day"], "left")
    return out.select("race_id", "horse_number", *[f"{name}_{t}" for name in CONNECTIONS for t in ("starts", "wins", "places")])


def fill_from_past(runners: DataFrame) -> DataFrame:
    """Fills gaps of parsed runner rows from earlier days; a gap without an earlier value stays, and so does a row without a date.

    Times take the largest earlier time.  A corner position is 20 for a horse that did not finish, else the mean of all
    earlier ones, those 20s included.  A weight is the mean of the horse's own earlier ones; its missing change is 0.
    """
    did_not_finish = F.col("half_way_rank").isNull() & (F.col("rank") == f.DNF_RANK)
    rows = runners.withColumn("half_way_rank", F.when(did_not_finish, F.lit(float(f.DNF_RANK))).otherwise(F.col("half_way_rank")))
    rows = rows.withColumn("_day", F.to_date("date"))
    field = before_day(rows, {"max_goal": F.max("goal_time"), "max_last": F.max("last_time"),
                              "sum_position": F.sum("half_way_rank"), "n_position": F.count("half_way_rank")})
    own = before_day(rows, {"sum_weight": F.sum("horse_weight"), "n_weight": F.count("horse_weight")}, "horse_id")
    filled = {
        "goal_time": F.coalesce("goal_time", "max_goal"),
        "last_time": F.coalesce("last_time", "max_last"),
        "half_way_rank": F.coalesce("half_way_rank", F.try_divide("sum_position", "n_position")),
        "horse_weight_dif": F.when(F.col("horse_weight").isNull(), F.coalesce("horse_weight_dif", F.lit(0.0))).otherwise(F.col("horse_weight_dif")),
        "horse_weight": F.coalesce("horse_weight", F.try_divide("sum_weight", "n_weight")),
    }
    joined = rows.join(field, "_day", "left").join(own, ["horse_id", "_day"], "left")
    return joined.select(*[filled[c].alias(c) if c in filled else c for c in runners.columns])
