"""Global order without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task.  These
operators instead range-partition on the sort key (Spark samples the key to
balance the ranges), number rows inside each range, and add the totals of all
earlier ranges, a table with one row per range.  The ranged data is written
to the checkpoint folder first, so a re-run after a lost executor sees exactly
the same ranges and row numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _range_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def _ranged(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows range-partitioned and sorted on ``keys``, with ``_pid`` (range number) and ``_local``
    (0-based position inside the range), checkpointed so both are stable."""
    ranged = df.repartitionByRange(_range_count(df), *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id().cast("bigint")
    numbered = ranged.withColumn("_pid", pid).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(pid, 33)
    )
    return numbered.checkpoint(eager=True)


def running_sums(df: DataFrame, values: dict[str, str], order: list[str], group: list[str] | None = None) -> DataFrame:
    """Adds, for each ``name: value`` pair, ``name`` = the sum of ``value`` over all rows of the same
    ``group`` up to and including this one in ``order``, which must be a total order within the
    group.  All sums share one ranging pass.

    Rows of one group are contiguous in the ranges, so the offset table has at most one row per
    (range, group) pair present; it is joined back, and adaptive execution broadcasts it only when
    its measured size is small.
    """
    group = list(group or [])
    keys = group + list(order)
    tmp = {name: f"_v{i}" for i, name in enumerate(values)}
    ranged = _ranged(df.select("*", *[F.col(v).alias(tmp[n]) for n, v in values.items()]), keys)
    local_w = Window.partitionBy("_pid", *group).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(t).over(local_w).alias(f"{t}_cum") for t in tmp.values()])
    totals = ranged.groupBy("_pid", *group).agg(*[F.sum(t).alias(f"{t}_t") for t in tmp.values()])
    prior_w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *group, *[F.coalesce(F.sum(f"{t}_t").over(prior_w), F.lit(0)).alias(f"{t}_off") for t in tmp.values()]
    )
    out = local.join(offsets, ["_pid", *group], "left")
    out = out.select("*", *[(F.col(f"{t}_cum") + F.col(f"{t}_off")).alias(n) for n, t in tmp.items()])
    drop = ["_pid", "_local", *[f"{t}{suffix}" for t in tmp.values() for suffix in ("", "_cum", "_off")]]
    return out.drop(*drop)


def running_sum(df: DataFrame, value: str, order: list[str], group: list[str] | None = None,
                name: str = "running") -> DataFrame:
    """Adds ``name`` = the running sum of ``value`` in ``order`` within ``group`` (see
    :func:`running_sums`)."""
    return running_sums(df, {name: value}, order, group)


def with_ordinal(df: DataFrame, order: list[str], group: list[str] | None = None, name: str = "ordinal") -> DataFrame:
    """Adds a 0-based ``name`` numbering rows in ``order`` (a total order) within ``group``."""
    counted = running_sum(df.withColumn("_one", F.lit(1).cast("bigint")), "_one", order, group, "_n")
    return counted.withColumn(name, F.col("_n") - 1).drop("_one", "_n")


def ranged_lags(df: DataFrame, entity: str, order: list[str], lags: dict[str, tuple[str, int]]) -> DataFrame:
    """Adds, for each ``name: (column, k)``, ``name`` = the column's value at the k-th previous row
    of the same ``entity`` in ``order`` (a total order within the entity), NULL before the first.

    Unlike a window partitioned on the entity, one entity's rows may spread over many tasks: rows
    are range-partitioned on (entity, order), lagged inside each range, and only the first
    ``depth`` rows of each range's first entity are repaired.  The repair runs on the edge rows
    alone (the first and last ``depth`` rows of each range's first and last entity, at most
    ``2 * depth`` per range): lagged over that small table in the same order, a head row sees
    exactly its true predecessors, since every row within ``depth`` before it is an edge row.
    """
    depth = max(k for _, k in lags.values())
    keys = [entity, *order]
    ranged = _ranged(df, keys)
    group = Window.partitionBy("_pid", entity)
    local_w = group.orderBy("_local")
    local = ranged.select(
        "*", F.row_number().over(local_w).alias("_i"), F.count(F.lit(1)).over(group).alias("_n"),
        *[F.lag(c, k).over(local_w).alias(name) for name, (c, k) in lags.items()],
    )
    bounds = ranged.groupBy("_pid").agg(F.min(entity).alias("_first"), F.max(entity).alias("_last"))
    flagged = local.join(bounds, "_pid").select(
        "*",
        ((F.col(entity) == F.col("_first")) & (F.col("_i") <= depth)).alias("_head"),
        ((F.col(entity) == F.col("_last")) & (F.col("_n") - F.col("_i") < depth)).alias("_tail"),
    )
    sources = sorted({c for c, _ in lags.values()})
    edges = flagged.filter(F.col("_head") | F.col("_tail")).select(entity, "_pid", "_local", "_head", *sources)
    edge_w = Window.partitionBy(entity).orderBy("_pid", "_local")
    repaired = edges.select(
        "_pid", "_local", "_head", *[F.lag(c, k).over(edge_w).alias(f"_r_{name}") for name, (c, k) in lags.items()]
    ).filter("_head").withColumn("_head", F.lit(True))
    out = local.join(repaired, ["_pid", "_local"], "left")
    head = F.coalesce(F.col("_head"), F.lit(False))
    return out.select(
        *df.columns,
        *[F.when(head, F.col(f"_r_{name}")).otherwise(F.col(name)).alias(name) for name in lags],
    )
