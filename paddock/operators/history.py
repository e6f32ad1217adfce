"""Point-in-time runner history: gaps, lags, labels and cold-start races.

A horse's history is its clean runner rows ordered by date, race_id and
horse_number.  Every lag is a ``lag(c, k)`` over one window partitioned by
``horse_id``: one hash exchange and one sort for all columns and depths, with
no Python.  A window group is one horse's career (a few dozen starts).

An entity that holds far more rows than any career could (a placeholder id, a
scraping fault) would put all of them into one task.  Callers may pass such
``hot`` entities (see :func:`hot_entities`); their rows are lagged by
:func:`paddock.operators.ordering.ranged_lags`, which spreads one entity over
many tasks, while every other row keeps the single-window plan.

Lags only look backwards, so a later race never changes an earlier row's lags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ordering import ranged_lags

HISTORY_ORDER = ["date", "race_id", "horse_number"]
LAG_DEPTH = 5
# Rows above which one entity is treated as hot: far beyond any racing career.
HOT_ENTITY_ROWS = 50_000


def history_window(entity: str = "horse_id", order: list[str] = HISTORY_ORDER):
    return Window.partitionBy(entity).orderBy(*order)


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (15:00 to 10:00 a week
    later is 6)."""
    return F.timestamp_diff("DAY", start, end).cast("int")


def hot_entities(df: DataFrame, entity: str = "horse_id", threshold: int = HOT_ENTITY_ROWS) -> DataFrame | None:
    """Entities of ``df`` holding more than ``threshold`` rows, or None when there are none.

    One map-side-combined count per entity; pass a cheap source (the raw table's id column) so
    the check costs one column scan.
    """
    hot = df.groupBy(entity).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > threshold).select(entity)
    return hot if hot.limit(1).count() > 0 else None


def add_lags(df: DataFrame, lags: dict[str, tuple[str, int]], entity: str = "horse_id",
             order: list[str] = HISTORY_ORDER, hot: DataFrame | None = None) -> DataFrame:
    """Adds ``name`` = column at the k-th previous start of the same entity, for every
    ``name: (column, k)``, in one window.  Rows of ``hot`` entities are lagged by ranges instead."""
    w = history_window(entity, order)

    def windowed(rows: DataFrame) -> DataFrame:
        # One lag of a struct for each depth: a window function for every column costs far more.
        depths = {k: sorted({c for c, depth in lags.values() if depth == k}) for k in {depth for _, depth in lags.values()}}
        starts = rows.select("*", *[F.lag(F.struct(*cols), k).over(w).alias(f"_start_{k}") for k, cols in depths.items()])
        return starts.select(*rows.columns, *[F.col(f"_start_{k}")[c].alias(name) for name, (c, k) in lags.items()])

    if hot is None:
        return windowed(df)
    cold = windowed(df.join(hot, entity, "left_anti"))
    return cold.unionByName(ranged_lags(df.join(hot, entity, "left_semi"), entity, order, lags))


def days_since_previous(df: DataFrame, entity: str = "horse_id", ts: str = "date",
                        hot: DataFrame | None = None) -> DataFrame:
    """``pre_date_diff``: whole days since the previous start, NULL on a first start."""
    lagged = add_lags(df, {"_prev_ts": (ts, 1)}, entity, hot=hot)
    return lagged.withColumn("pre_date_diff", whole_days(F.col("_prev_ts"), F.col(ts))).drop("_prev_ts")


def same_as_previous(df: DataFrame, cols: dict[str, str], entity: str = "horse_id",
                     hot: DataFrame | None = None) -> DataFrame:
    """For each ``{output: column}``, 1 when the column equals its value at the previous start,
    else 0 (first start, or NULL on either side)."""
    lagged = add_lags(df, {f"_prev_{name}": (c, 1) for name, c in cols.items()}, entity, hot=hot)
    return lagged.select(
        *df.columns,
        *[F.coalesce((F.col(c) == F.col(f"_prev_{name}")).cast("int"), F.lit(0)).alias(name) for name, c in cols.items()],
    )


CONNECTIONS = {"is_rider_same": "rider_id", "is_tamer_same": "tamer_id", "is_owner_same": "owner_id"}


def lag_specs(cols: list[str], depth: int = LAG_DEPTH) -> dict[str, tuple[str, int]]:
    """``<col>_k``: the column at previous start k, for k = 1..depth."""
    return {f"{c}_{k}": (c, k) for c in cols for k in range(1, depth + 1)}


def interval_specs(ts: str = "date", depth: int = LAG_DEPTH) -> dict[str, tuple[str, int]]:
    """The start times of the previous ``depth`` starts, for :func:`interval_columns`."""
    return {f"_{ts}_{k}": (ts, k) for k in range(1, depth + 1)}


def interval_columns(ts: str = "date", depth: int = LAG_DEPTH) -> list[Column]:
    """``interval_date_k``: whole days from previous start k to this start (needs the columns of
    :func:`interval_specs`)."""
    return [whole_days(F.col(f"_{ts}_{k}"), F.col(ts)).alias(f"interval_date_{k}") for k in range(1, depth + 1)]


def debut_spec(marker: str = "_one") -> dict[str, tuple[str, int]]:
    """A lag of a constant column: NULL exactly on an entity's first start."""
    return {"_prev_start": (marker, 1)}


def debut_flag(marker_lag: str = "_prev_start") -> Column:
    return F.col(marker_lag).isNull().cast("int")


def add_labels(df: DataFrame, rank: str = "rank") -> DataFrame:
    """is_tansyo = rank <= 1 and is_hukusyo = rank <= 3, whatever the field size; NULL rank gives 0."""
    r = F.col(rank)
    return df.withColumn("is_tansyo", F.coalesce((r <= 1).cast("int"), F.lit(0))).withColumn(
        "is_hukusyo", F.coalesce((r <= 3).cast("int"), F.lit(0))
    )


def with_debut_flag(df: DataFrame, entity: str = "horse_id", hot: DataFrame | None = None) -> DataFrame:
    """``is_debut`` is 1 for a start with no earlier start of the same entity."""
    lagged = add_lags(df.withColumn("_one", F.lit(1)), debut_spec(), entity, hot=hot)
    return lagged.withColumn("is_debut", debut_flag()).drop("_one", "_prev_start")


def cold_start_races(df: DataFrame, group: str = "race_id", entity: str = "horse_id",
                     hot: DataFrame | None = None) -> DataFrame:
    """Races with at least one debutant: n_debutants and n_runners per race."""
    flagged = with_debut_flag(df, entity, hot)
    return (
        flagged.groupBy(group)
        .agg(F.sum("is_debut").cast("bigint").alias("n_debutants"), F.count(F.lit(1)).alias("n_runners"))
        .filter(F.col("n_debutants") > 0)
    )


def drop_cold_start(df: DataFrame, debut_col: str = "is_debut", group: str = "race_id") -> DataFrame:
    """Drops every race in which any row has ``debut_col`` = 1, keeping no row of it.

    The cold races come from an aggregate that combines map-side and are removed with an
    anti-join, so a race key holding any number of rows never lands whole in one task.
    """
    cold = df.filter(F.col(debut_col) == 1).select(group).distinct()
    return df.join(cold, group, "left_anti")


def mark_cold_start(df: DataFrame, group: str = "race_id", entity: str = "horse_id", hot: DataFrame | None = None) -> DataFrame:
    """Adds ``is_cold``: whether any row of the same race has no earlier start of its entity.

    Marking rows before they get their lags lets a later filter drop the races that :func:`drop_cold_start` drops, without
    moving the rows again.
    """
    starts = df.select(group, entity, *[c for c in HISTORY_ORDER if c not in (group, entity)])
    cold = with_debut_flag(starts, entity, hot).filter(F.col("is_debut") == 1).select(group).distinct()
    marked = df.join(cold.withColumn("is_cold", F.lit(True)), group, "left")
    return marked.withColumn("is_cold", F.coalesce("is_cold", F.lit(False)))
