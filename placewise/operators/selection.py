"""Exact order statistics of a large column, found by narrowing instead of sorting.

Each round asks a quantile sketch (combined map-side) for two values just below
and above the wanted rank and counts the rows around them.  Either one of the
two is the answer or the rank lies strictly between them, so the next round
reads only the values in between: about ``6 / accuracy`` of the rows.  Once no
more than ``limit`` values are left they are ranked in one task.  A trillion
values take three or four rounds, whether they are all different or mostly equal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_at_rank(df: DataFrame, col: str, rank: int, accuracy: int = 10_000, limit: int = 100_000):
    """The value of ``col`` at the 0-based ``rank`` in ascending order, nulls left out; None beyond the last."""
    values = df.select(F.col(col).alias("v")).where("v is not null")
    left = values.count()
    if not 0 <= rank < left:
        return None
    while left > limit:
        near = [min(1.0, max(0.0, rank / left + side * 3 / accuracy)) for side in (-1, 1)]
        low, high = values.select(F.percentile_approx("v", near, accuracy)).first()[0]
        v = F.col("v")
        below, lows, between, highs = values.select(*[F.count_if(c) for c in (v < low, v == low, (v > low) & (v < high), (v == high) & (v > low))]).first()
        if rank < below:  # the sketch overshot: look further down
            values, left = values.where(v < low), below
        elif rank < below + lows:
            return low
        elif rank < below + lows + between:
            values, left, rank = values.where((v > low) & (v < high)), between, rank - below - lows
        elif rank < below + lows + between + highs:
            return high
        else:
            rank -= below + lows + between + highs
            values, left = values.where(v > high), left - below - lows - between - highs
    return values.orderBy("v").offset(rank).limit(1).first()[0]


def exact_median(df: DataFrame, col: str, accuracy: int = 10_000, limit: int = 100_000) -> Column:
    """Interpolated exact median of ``col``, null when it has no values."""
    values = df.select(F.col(col).cast("double").alias("v")).where("v is not null")
    count = values.count()
    if not count:
        return F.lit(None).cast("double")
    lower = value_at_rank(values, "v", (count - 1) // 2, accuracy, limit)
    if count % 2:
        return F.lit(lower)
    up_to, following = values.select(F.count_if(F.col("v") <= lower), F.min(F.when(F.col("v") > lower, F.col("v")))).first()
    return F.lit(lower if up_to > count // 2 else (lower + following) / 2)
