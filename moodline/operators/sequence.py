"""Change detection along an ordered sequence per key, without a hot task.

"Keep a row when its value differs from the previous row of the same key" is
a ``lag`` over a window partitioned by the key. A plain window puts every row
of a key in one task, which stalls when one symbol holds a large share of
the rows. Here each key's sequence is cut into blocks at approximate
quantiles of its leading order column; the lag runs per ``(key, block)``,
and the first row of each block is compared with the last row of the
block before it, found from a small per-block summary. The quantile and
summary tables are small; adaptive execution measures them at run time and
broadcasts them when they are below its threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Blocks per key. More blocks spread a hot key over more tasks; the per-block
# summary has keys x BLOCKS rows.
BLOCKS = 64


def _as_number(c: Column, dtype: str) -> Column:
    return F.unix_micros(c) if dtype.startswith("timestamp") else c.cast("double")


def keep_changes(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    blocks: int = BLOCKS,
) -> DataFrame:
    """Rows of ``df`` whose ``values`` differ from those of the previous row of the same ``keys``.

    Rows are ordered by ``order`` (which must be unique within a key); the
    first row of each key is always kept. Repeats that are not consecutive
    are kept, so A, A, B, A gives A, B, A.
    """
    dtype = dict(df.dtypes)[order[0]]
    lead = _as_number(F.col(order[0]), dtype)
    prepared = df.withColumn("_ord", F.struct(*order)).withColumn("_val", F.struct(*values)).withColumn("_lead", lead)

    fractions = [i / blocks for i in range(1, blocks)]
    bounds = prepared.groupBy(*keys).agg(F.percentile_approx("_lead", fractions).alias("_bounds"))
    blocked = (
        prepared.join(bounds, keys)
        .withColumn("_block", F.size(F.filter("_bounds", lambda b: b <= F.col("_lead"))))
        .drop("_bounds", "_lead")
    )

    in_block = Window.partitionBy(*keys, "_block").orderBy("_ord")
    local = blocked.withColumn("_prev", F.lag("_val").over(in_block)).withColumn(
        "_first", F.row_number().over(in_block) == 1
    )

    tails = blocked.groupBy(*keys, "_block").agg(F.max_by("_val", "_ord").alias("_tail"))
    prev_tail = tails.withColumn(
        "_prev_tail", F.lag("_tail").over(Window.partitionBy(*keys).orderBy("_block"))
    ).drop("_tail")

    stitched = local.join(prev_tail, [*keys, "_block"], "left").withColumn(
        "_before", F.when(F.col("_first"), F.col("_prev_tail")).otherwise(F.col("_prev"))
    )
    changed = F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_val"))
    return stitched.where(changed).drop("_ord", "_val", "_block", "_prev", "_first", "_prev_tail", "_before")
