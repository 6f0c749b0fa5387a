"""Seeded splits and samples that give the same answer on any partitioning."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placewise.functions.draws import uniform


def train_test_split(df: DataFrame, test: float = 0.2, seed: int = 42, keys: list | None = None) -> DataFrame:
    """Add ``is_test``: a seeded per-row draw below ``test``.

    The draw hashes the row's ``keys`` (all columns by default), so it does
    not depend on partitioning or order.  Identical rows share their draw and
    therefore their side, which keeps exact copies out of both parts at once.
    Pass coarser keys (for example the service id) for a group split.
    """
    keys = keys or df.columns
    return df.withColumn("is_test", uniform(seed, "train_test_split", *keys) < F.lit(float(test)))


def _quota(count_col, test: float):
    # Round away float noise (0.2 * 15 = 3.0000000000000004) before flooring.
    return F.floor(F.round(count_col.cast("double") * F.lit(float(test)), 9)).cast("long")


def stratified_split(df: DataFrame, label: str = "label", key: str = "service_id", test: float = 0.2,
                     seed: int = 42, buckets: int = 4096) -> DataFrame:
    """Add ``is_test`` so that each class sends floor or ceil of ``test`` of its rows to test.

    The total test count is ceil(test * n); classes with the largest
    fractional quota take the remainder.  Rows are ordered inside a class by a
    seeded hash of ``key``.  Instead of one window per class (a class would
    be sorted in a single task), rows are counted per (class, hash bucket),
    a running count over that small table gives each bucket its offset, and
    rows are ranked only within their own (class, bucket), so the sort is
    spread over thousands of tasks.
    """
    u = uniform(seed, "stratified_split", key)
    rows = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))

    per_bucket = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    classes = per_bucket.groupBy(label).agg(F.sum("_c").alias("_nc"))
    # The windows below run over the per-class table: one row per class.
    everything = Window.partitionBy()
    n = F.sum("_nc").over(everything)
    total_test = F.ceil(F.round(n.cast("double") * F.lit(float(test)), 9)).cast("long")
    base = _quota(F.col("_nc"), test)
    frac = F.col("_nc").cast("double") * F.lit(float(test)) - base
    quotas = (
        classes.withColumn("_base", base)
        .withColumn("_frac", frac)
        .withColumn("_extra_rank", F.row_number().over(Window.orderBy(F.desc("_frac"), F.asc(label))))
        .withColumn("_remainder", total_test - F.sum("_base").over(everything))
        .select(label, (F.col("_base") + F.when(F.col("_extra_rank") <= F.col("_remainder"), 1).otherwise(0)).alias("_q"))
    )
    cum = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bounds = (
        per_bucket.join(quotas, label)
        .withColumn("_before", F.coalesce(F.sum("_c").over(cum), F.lit(0)))
        .select(label, "_b", "_before", "_q")
    )
    within = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_u", key))
    return (
        rows.join(bounds, [label, "_b"])
        .withColumn("is_test", (F.col("_before") + within) <= F.col("_q"))
        .drop("_u", "_b", "_before", "_q")
    )


#: A key with more than one in this many rows of a table is hot: its rows are ranked in parts first.
HOT_SHARE, HOT_PARTS = 10_000, 64


def sample_per_key(df: DataFrame, keys: list, k: int, seed: int = 42) -> DataFrame:
    """``k`` rows per key drawn at random without replacement, all rows of a key that has no more.

    Every row starts a clock seeded by its values, and the first ``k`` clocks of
    a key to ring are drawn.  Equal rows are counted first and share one entry:
    the rings of c equal clocks follow one another after an exponential time
    divided by c, c - 1, and so on, so each copy keeps the same chance while no
    copy is ever expanded beyond ``k``.  The draw depends on the rows alone, not
    on how they are stored.  Before rows move to their key, each task keeps only
    the first ``k`` per key, and hot keys pass through parts that do so again.
    """
    def wait(j):
        return -F.ln(F.lit(1.0) - uniform(seed, "sample_per_key", *df.columns, j))

    def next_ring(rings, j):
        return F.concat(rings, F.array(F.element_at(rings, -1) + wait(j) / (F.col("_copies") - j + 1)))

    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rings = F.aggregate(F.sequence(F.lit(1), F.least(F.col("_copies"), F.lit(k)).cast("int")), F.array(F.lit(0.0)), next_ring)
    clocks = F.when(F.col("_copies") == 1, F.array(wait(F.lit(1)))).otherwise(F.slice(rings, 2, k))
    rows = copies.select(*df.columns, F.explode(clocks).alias("_ring"))

    # No more than HOT_SHARE keys can be hot, so their list may be broadcast.
    hot = df.groupBy(*[F.col(c).alias(f"_hot_{c}") for c in keys]).count().where(F.col("count") > df.count() / HOT_SHARE)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_hot_{c}")) for c in keys])
    part = F.when(F.col("count").isNotNull(), F.pmod(F.xxhash64(*df.columns), F.lit(HOT_PARTS))).otherwise(0)
    rows = rows.join(F.broadcast(hot), same, "left").withColumn("_part", part)
    for group in ([*keys, "_part"], keys):
        first = Window.partitionBy(*group).orderBy("_ring", *df.columns)
        rows = rows.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= k)
    return rows.select(*df.columns)
