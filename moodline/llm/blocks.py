"""Cut a table into blocks of neighbouring keys, so ordered work needs no single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 128
MOST_BLOCKS = 1024


def block_of(table: DataFrame, key: str) -> Column:
    """The block of ``key``: a number from 0 that rises with the key, for at most MOST_BLOCKS blocks of about equal size.

    The bounds are approximate quantiles over all keys; a binary search in them places each row.
    """
    rows = table.count()
    depth = min(MOST_BLOCKS.bit_length() - 1, max(0, (rows // ROWS_PER_BLOCK).bit_length() - 1))
    blocks = 1 << depth
    if blocks == 1:
        return F.lit(0)
    shares = [k / blocks for k in range(1, blocks)]
    bounds = table.agg(F.percentile_approx(key, shares, 20 * MOST_BLOCKS)).head()[0]
    bounds = F.lit(bounds)
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(depth))])
    up = lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col(key), at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), up)
