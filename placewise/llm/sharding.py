"""Dealing documents to shards of near equal size, with documents that belong together in one shard.

Longest processing time first: groups of documents, sorted by size, go one by
one to the shard that is least loaded, which a heap keeps at hand.  Groups far
smaller than a shard are first bundled by hash, so the plan holds no more than
``2 * UNITS`` units per shard however large the corpus is.  A shard ends up
above another by one unit at most, unless a single group is larger than a shard.
"""

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.llm.common import saved, table

SHARDS = 24
#: Units per shard: groups above 1/4096 of a shard are placed one by one, smaller ones in as many bundles.
UNITS = 4096
#: Each shard's rows are numbered in this many parts side by side.
PARTS = 4096


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, given in descending order."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for size in sizes:
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append(shard)
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS, group_col: str = "text", id_col: str = "doc_id", text_col: str = "text",
                    overhead: int = 8) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus ``overhead``), ``shard`` and ``slot``.

    Rows with equal ``group_col`` share a shard; null counts as the empty text.
    Slots number the rows of a shard from 0 without gaps, in an order that
    depends on the rows only.  Repeated rows get a slot each, an empty table
    stays empty, and columns of ``docs`` named like the new ones are replaced.
    """
    new = ["size", "shard", "slot"]
    group = F.xxhash64(F.coalesce(F.col(group_col).cast("string"), F.lit("")))  # equal hashes only keep more rows together
    keyed = docs.select(
        *[c for c in docs.columns if c not in new],
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + overhead).cast("long").alias("size"),
        group.alias("_group"),
        F.pmod(F.xxhash64(F.col(id_col), group), F.lit(PARTS)).alias("_part"),
        F.pmod(group, F.lit(shards * UNITS)).alias("_bundle"),
    )
    parts = saved(keyed.groupBy("_group", "_bundle", "_part").agg(F.count("*").alias("rows"), F.sum("size").alias("size")), "shard-groups")
    total = parts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    groups = parts.groupBy("_group", "_bundle").agg(F.sum("size").alias("size"))
    alone = F.when(F.col("size") > total // (shards * UNITS), F.col("_group"))
    units = groups.groupBy(alone.alias("_group"), F.when(alone.isNull(), F.col("_bundle")).alias("_bundle")).agg(F.sum("size").alias("size"))

    ordered = sorted(((r["size"], r["_group"], r["_bundle"]) for r in units.collect()), key=lambda u: (-u[0], u[1] or 0, u[2] or 0))
    plan = list(zip(ordered, least_loaded([size for size, _, _ in ordered], shards)))
    spark = docs.sparkSession
    large = spark.createDataFrame([(g, s) for (_, g, b), s in plan if b is None], "_group long, _large int")
    small = spark.createDataFrame([(b, s) for (_, _, b), s in plan if b is not None], "_bundle long, _small int")

    def placed(rows: DataFrame) -> DataFrame:  # both sides hold at most shards * UNITS rows
        return rows.join(F.broadcast(large), "_group", "left").join(F.broadcast(small), "_bundle", "left").withColumn(
            "shard", F.coalesce("_large", "_small"))

    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed(parts).groupBy("shard", "_part").agg(F.sum("rows").alias("rows")).select(
        "shard", "_part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy("shard", "_part").orderBy(id_col, "_group")
    # ``starts`` has at most shards * PARTS rows.
    return placed(keyed).join(F.broadcast(starts), ["shard", "_part"]).withColumn(
        "slot", (F.col("_start") + F.row_number().over(own) - 1).cast("long")).select(*[c for c in docs.columns if c not in new], *new)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the rows of ``shard_documents`` to a new folder, one subfolder per shard."""
    sharded.write.mode("errorifexists").partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, copies of a text together, with size and checksum of its text."""
    return shard_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
