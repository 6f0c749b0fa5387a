"""Removal of passages that repeat across documents, line by line.

Each line with text is joined with the next one.  A passage of two or more
lines that stands elsewhere shares all its pairs with that place, whatever
surrounds it, so removing the lines of every pair found before removes the
passage from its first to its last line.  Pairs are told apart by their SHA-256
digest.  All of it is DataFrame expressions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.llm.common import saved, table


#: Characters of a passage worth removing, about ten words; shorter ones are mostly idioms, such as the end of a function.
LEAST_CHARS = 60


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 0) -> DataFrame:
    """``docs`` with repeated passages of two or more lines taken out of ``text_col``, and ``removed_lines``.

    The occurrence in the smallest id stays, and in it the first.  Blank lines
    don't count as lines of a passage, but go with it when they stand inside.
    Every distinct line stays somewhere.  Rows are never dropped: a text may
    become empty.  Null texts stay null.  Rows alike in id and text count as one
    document.  Passages of fewer than ``least_chars`` characters stay.  Other columns
    are passed on, but for one named ``removed_lines``, which is replaced.  An empty
    table stays empty.
    """
    # Exploding a single struct makes an array a column, so that no expression below computes it again.
    def lined(df: DataFrame) -> DataFrame:
        lines = F.split(F.coalesce(F.col("_d.text"), F.lit("")), "\n", -1)
        return df.withColumn("_l", F.explode(F.array(F.struct(lines.alias("lines")))))

    row = F.struct(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"))
    base = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), row.alias("_d"))
    filled = F.array_compact(F.transform("_l.lines", lambda x, i: F.when(F.trim(x) != "", F.struct(i.alias("at"), x.alias("line")))))
    filled = lined(base.select("_d")).select("_d.id", "_d.key", F.explode(F.array(F.struct(filled.alias("lines")))).alias("_f"))
    following = F.slice("_f.lines", F.lit(2), F.greatest(F.size("_f.lines") - 1, F.lit(0)))
    joined = F.transform(following, lambda b, i: F.struct(
        F.get("_f.lines", i)["at"].alias("pos"), b["at"].alias("end"),
        F.length(F.get("_f.lines", i)["line"]).alias("chars"), F.length(b["line"]).alias("end_chars"),
        F.unhex(F.sha2(F.concat_ws("\n", F.get("_f.lines", i)["line"], b["line"]).cast("binary"), 256)).alias("digest")))
    pairs = filled.select("id", "key", F.explode(joined).alias("p")).select("id", "key", "p.*")

    repeated = pairs.groupBy("digest").agg(F.count("*").alias("n"), F.min("id").alias("first_id")).where("n > 1").select("digest", "first_id")
    # Repeated pairs grow with the corpus, so the joins with all pairs and with the texts merge, never broadcast.
    found = saved(pairs.join(repeated.hint("merge"), "digest"), "repeated-pairs")
    first = found.where("id = first_id").groupBy("digest").agg(F.min(F.struct("id", "key", "pos", "end")).alias("first"))
    # In a run of equal lines the second pair overlaps the first one, which stays whole.
    overlaps = (F.col("id") == F.col("first.id")) & (F.col("key") == F.col("first.key")) & (F.col("pos") <= F.col("first.end"))
    removed = found.join(first, "digest").where(~overlaps)
    if least_chars:
        removed = _long_passages(removed, least_chars)
    removed = removed.groupBy("key").agg(F.collect_set(F.struct("pos", "end")).alias("gone"))

    rows = base.join(removed.withColumnRenamed("key", "_key").hint("merge"), F.col("_d.key") == F.col("_key"), "left")
    gone = F.flatten(F.transform("gone", lambda p: F.sequence(p["pos"], p["end"])))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_l.lines") - 1), gone)
    rows = lined(rows).withColumn("_k", F.explode(F.array(F.struct(kept.alias("lines")))))
    text = F.when(F.col("gone").isNull(), F.col("_d.text")).otherwise(F.array_join(F.transform("_k.lines", lambda i: F.get("_l.lines", i)), "\n"))
    return rows.select(
        *[(text if c == text_col else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns if c != "removed_lines"],
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("_l.lines") - F.size("_k.lines")).cast("long").alias("removed_lines"))


def _long_passages(pairs: DataFrame, least_chars: int) -> DataFrame:
    """Those of the line pairs whose passage, a chain of pairs each starting where the last one ended, is long enough."""
    in_text = Window.partitionBy("key").orderBy("pos")
    passage = Window.partitionBy("key", "passage")
    pairs = pairs.select("key", "pos", "end", "chars", "end_chars").distinct()
    pairs = pairs.withColumn("starts", F.coalesce((F.lag("end").over(in_text) != F.col("pos")).cast("int"), F.lit(1)))
    pairs = pairs.withColumn("passage", F.sum("starts").over(in_text))
    size = F.sum("chars").over(passage) + F.max_by("end_chars", "pos").over(passage)
    return pairs.withColumn("size", size).where(F.col("size") >= least_chars)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without passages that another document already holds."""
    return remove_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"), least_chars=LEAST_CHARS)
