"""The documents that match each query text best, by the terms they share.

The search is reversed: the queries are few, so an inverted index over their
terms goes to every task, and each document's term counts stream through it
once.  A task keeps a heap of the best documents per query; the heaps of all
tasks are merged at the end.  Nothing is indexed per document.

Terms are runs of ASCII digits and letters and of all characters beyond ASCII,
with A-Z lower-cased.  A rare term weighs more, and a term counts less the more
often a document repeats it and the longer the document is.
"""

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.llm.common import saved, table

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_BREAK = re.compile(rb"[^0-9a-z\x80-\xff]")
#: Query text searched for in one pass over the documents; more is searched block by block.
BLOCK_BYTES = 1 << 24
#: Scores held at once by a task.
_CELLS = 1 << 21


def term_counts(text: bytes, window: int = 1 << 20) -> Iterator[Counter]:
    """Counts of the terms of a UTF-8 text, for one window of it after the other."""
    text, at = text.lower(), 0
    while at < len(text):
        stop = _BREAK.search(text, at + window)
        end = stop.start() if stop else len(text)
        yield Counter(_TERM.findall(text, at, end))
        at = end


def _matches(vocabulary):
    """Per document: its length in terms, and the numbers and counts of the terms that queries hold."""

    def run(batches):
        numbers = vocabulary.value
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                length, found = 0, Counter()
                for part in term_counts(text):
                    length += part.total()
                    found.update({numbers[t]: part[t] for t in part.keys() & numbers.keys()})
                lengths.append(length)
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "length", "terms", "counts"])

    return run


def _best(index, documents: int, total: int, k: int):
    """Heaps of the ``k`` best documents per query, from the rows of ``_matches``.

    ``index`` holds the weight of each term, where its queries start, and the
    queries with the term's count in each.
    """

    def run(batches):
        weights, starts, queries, times, size = index.value
        heaps, least = [[] for _ in range(size)], np.ones(size, np.int64)
        held = np.diff(starts)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy(zero_copy_only=False)
            edges = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))])
            terms = terms.flatten().to_numpy(zero_copy_only=False)
            damping = np.array([25 + 75 * n * documents // total for n in batch.column("length").to_pylist()], np.int64)
            work = np.concatenate([[0], np.cumsum(held[terms])])[edges]  # index entries before each document
            a = 0
            while a < len(ids):
                b = min(int(np.searchsorted(work, work[a] + _CELLS)), a + max(1, _CELLS // size), len(ids))
                b = max(a + 1, b)
                part = slice(edges[a], edges[b])
                doc = np.repeat(np.arange(b - a), np.diff(edges[a : b + 1]))
                gain = weights[terms[part]] * (1_000_000_000 * counts[part] // (1000 * counts[part] + 8 * damping[a:b][doc]))
                each = held[terms[part]]
                entry = np.repeat(starts[terms[part]] - np.cumsum(each) + each, each) + np.arange(each.sum())
                scores = np.zeros((b - a, size), np.int64)
                np.add.at(scores.reshape(-1), np.repeat(doc, each) * size + queries[entry], np.repeat(gain, each) * times[entry])
                if b - a > k:
                    least = np.maximum(least, np.partition(scores, -k, axis=0)[-k])
                for row, query in zip(*np.nonzero(scores >= least)):
                    heap, item = heaps[query], (int(scores[row, query]), -ids[a + row])
                    if len(heap) < k:
                        heapq.heappush(heap, item)
                    else:
                        heapq.heappushpop(heap, item)
                    if len(heap) == k:
                        least[query] = max(least[query], heap[0][0])
                a = b
        rows = [(query, -doc, score) for query, heap in enumerate(heaps) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 3, (pa.int32(), pa.int64(), pa.int64()))],
                                         ["query", "doc_id", "score"])

    return run


def _search(texts: DataFrame, items: list, k: int) -> DataFrame:
    spark = texts.sparkSession
    counts = [sum(term_counts((r["text"] or "").encode()), Counter()) for r in items]
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*counts)))}
    found = saved(texts.mapInArrow(_matches(spark.sparkContext.broadcast(vocabulary)), "doc_id long, length long, terms array<int>, counts array<long>"),
                  "term-matches")
    documents, total = found.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most one row per query term
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(n, 0) + 1))) for n in range(len(vocabulary))]
    entries = sorted((vocabulary[t], query, n) for query, terms in enumerate(counts) for t, n in terms.items())
    term, query, times = np.array(entries, np.int64).reshape(-1, 3).T
    starts = np.searchsorted(term, np.arange(len(vocabulary) + 1))
    index = spark.sparkContext.broadcast((np.array(weights, np.int64), starts, query, times, len(items)))
    heaps = found.where("doc_id is not null and size(terms) > 0").mapInArrow(_best(index, documents, total, k), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(items)], "query int, item_id long")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "query").select(
        "item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``docs(doc_id, text)`` for each row of ``items(item_id, text)``, ranked from 1.

    Only scores above 0 count; equal scores go by ``doc_id``.  Null texts hold
    no term.  Each row of ``items`` is a query of its own, repeated ones too,
    and each row of ``docs`` a document; one without an id counts in the
    statistics but is not ranked.  Empty tables give no rows; other columns
    are ignored.  ``items`` is read in blocks of about ``BLOCK_BYTES``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = 1 + items.agg(F.coalesce(F.sum(F.octet_length("text") + 8), F.lit(0))).first()[0] // BLOCK_BYTES
    result = None
    for n in range(blocks):
        block = _search(texts, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n).collect(), k)
        result = block if result is None else result.unionByName(block)
    return result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
