"""A corpus from raw documents to packed training sequences, in four stages.

Each stage takes the documents its predecessor kept and is written before the
next one starts: toxic documents go, passages that repeat across documents are
removed, one document of each group of near duplicates stays, and what is left
is packed.  Each stage takes ``(spark, docs, sf_dir)``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.common import saved, table
from placewise.llm.line_dedup import LEAST_CHARS, remove_repeated_lines
from placewise.llm.near_duplicates import near_duplicates
from placewise.llm.packing import pack_documents
from placewise.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    scores = score_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.join(scores.where("predicted = 1").select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_repeated_lines(docs, least_chars=LEAST_CHARS).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    copies = near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
