"""Running totals without a single-task window.

A window ordered over a whole group runs in one task per group; with only a
couple of model versions that means one task for half of all scores.  The
running totals here are exact and split the work by a bucket of the order
key instead:

1. total each (group, bucket) - a small table of groups x buckets rows;
2. turn the bucket totals into offsets with a window over that small table;
3. run the cumulative window inside each (group, bucket) and add the offset.

The caller collapses equal order values first, so a bucket holds distinct
values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_range(df: DataFrame, value: str, out: str = "_range", steps: int = 12) -> DataFrame:
    """Add ``out``: the number of the range that ``value`` lies in, larger for larger values.

    The cuts are up to ``2 ** steps - 1`` of the different values, drawn by their hash, so
    ranges hold similar numbers of values however these are spread, and every
    evaluation cuts alike.  A value that is a cut has a range of its own.
    """
    drawn = df.select(value).distinct().orderBy(F.xxhash64(value), value).limit(2 ** steps - 1)
    cuts = drawn.agg(F.sort_array(F.collect_list(value)).alias("_cuts"))
    halves = F.array(*[F.lit(2 ** k) for k in reversed(range(steps))])
    below = F.aggregate(halves, F.lit(0), lambda n, half: n + F.when(
        F.get("_cuts", n + half - 1) <= F.col(value), half).otherwise(0))
    own = F.coalesce((F.get("_cuts", F.col("_below") - 1) < F.col(value)).cast("int"), F.lit(0))
    # One row with a bounded number of cuts, so it can always be sent to every task.
    return (df.crossJoin(F.broadcast(cuts)).withColumn("_below", below).withColumn(out, 2 * F.col("_below") + own)
            .drop("_cuts", "_below"))


def running_totals(df: DataFrame, by: Sequence[str], order: str, values: Sequence[str],
                   bucket: Column, descending: bool = True, suffix: str = "_cum") -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows up to and including this one.

    Rows are ordered by ``order`` (descending by default) within each group of
    ``by``; ``bucket`` must be monotone in ``order``.  ``order`` values must be
    distinct within a group.
    """
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*by, "_bucket").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    bucket_order = F.desc("_bucket") if descending else F.asc("_bucket")
    before = Window.partitionBy(*by).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    row_order = F.desc(order) if descending else F.asc(order)
    within = Window.partitionBy(*by, "_bucket").orderBy(row_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = b.join(offsets, [*by, "_bucket"], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.sum(v).over(within)).alias(f"{v}{suffix}") for v in values],
    )
