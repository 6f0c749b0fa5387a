"""Toxicity scores from the nearest labelled examples.

Terms that labelled toxic documents use far more often than clean ones make up
the vocabulary.  Every document is compared with the labelled examples by exact
TF-IDF cosine over it.  The examples' inverted index is cut into blocks with the
largest weight of each term; blocks are searched in the order of the best cosine
they could hold, until none can improve the nearest neighbours found.  The
neighbours vote with their squared cosine; they are returned as evidence.

A text without such a term is described by a few of its three-word runs instead,
so that it still meets the examples it is a copy of.
"""

import re
import zlib
from collections import Counter
from collections.abc import Container
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.llm.common import release_kept, saved, table

#: Labelled documents the index holds, about; beyond that an even sample of them.
EXAMPLES = 12_000
#: Least evidence (likelihood ratio statistic) and number of documents for a vocabulary term, and their largest number.
EVIDENCE, LEAST_DOCUMENTS, VOCABULARY = 24.0, 6, 4_000
NEIGHBOURS, BLOCK = 25, 64
THRESHOLD = 0.3
#: Three-word runs that stand for a text without vocabulary terms.
RUNS = 4
_WORD = re.compile(r"[^\W\d_]+")


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def smallest_runs(found: list[str], n: int = RUNS) -> list[int]:
    """The ``n`` smallest hashes of a text's runs of three words; copies of a text share most of them."""
    return nsmallest(n, {zlib.crc32(" ".join(found[i : i + 3]).encode()) for i in range(max(1, len(found) - 2))} if found else ())


def described(text: str, vocabulary: Container[str]) -> dict[str, int]:
    """The text's vocabulary terms with their counts or, without any, its smallest runs."""
    found = words(text)
    return Counter(w for w in found if w in vocabulary) or {f"#{x}": 1 for x in smallest_runs(found)}


class ExampleIndex:
    """Block-max inverted index over the examples' TF-IDF vectors of unit length."""

    def __init__(self, vocabulary: dict[str, float], examples: list[tuple[int, int, dict[str, int]]]):
        runs = dict.fromkeys(sorted({t for _, _, counts in examples for t in counts if t not in vocabulary}), 1.0)
        self.vocabulary = frozenset(vocabulary)
        self.terms = {term: i for i, term in enumerate([*vocabulary, *runs])}
        self.idf = np.array([*vocabulary.values(), *runs.values()], dtype=float)
        with_terms = [x for x in examples if x[2]]
        without = [toxic for _, toxic, counts in examples if self.vocabulary.isdisjoint(counts)]
        self.base = (sum(without) + sum(x[1] for x in examples) / max(1, len(examples))) / (len(without) + 1)
        # Examples with the same leading terms side by side: blocks then differ more in their largest weights.
        with_terms.sort(key=lambda x: (sorted(self.terms[t] for t in x[2]), x[0]))
        self.ids = np.array([x[0] for x in with_terms], dtype=np.int64)
        self.toxic = np.array([x[1] for x in with_terms], dtype=float)
        postings: list[tuple[list, list]] = [([], []) for _ in self.terms]
        for n, (_, _, counts) in enumerate(with_terms):
            for term, weight in zip(*self.vector(counts)):
                postings[term][0].append(n)
                postings[term][1].append(weight)
        self.postings = [(np.array(rows, dtype=np.int64), np.array(weights)) for rows, weights in postings]
        self.blocks = -(-len(with_terms) // BLOCK)
        self.most = []  # blocks of each term, and its largest weight there
        for rows, weights in self.postings:
            blocks, starts = np.unique(rows // BLOCK, return_index=True)
            self.most.append((blocks, np.maximum.reduceat(weights, starts) if len(rows) else weights))

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(sorted(self.terms[t] for t in counts), dtype=np.int64)
        by_term = {self.terms[t]: n for t, n in counts.items()}
        weights = np.array([1 + np.log(by_term[t]) for t in terms]) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def nearest(self, counts: dict[str, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest examples with a cosine above zero; ties go to smaller rows."""
        terms, query = self.vector(counts)
        bounds = np.zeros(self.blocks)
        for term, weight in zip(terms, query):
            blocks, most = self.most[term]
            bounds[blocks] += weight * most
        rows, scores = np.empty(0, np.int64), np.empty(0)
        order, at, step = np.argsort(-bounds, kind="stable"), 0, 4
        while at < len(order) and bounds[order[at]] > 0 and (len(rows) < k or bounds[order[at]] >= scores[-1] - 1e-12):
            now = np.sort(order[at : at + step])
            found = np.zeros((len(now), BLOCK))
            for term, weight in zip(terms, query):
                posted, weights = self.postings[term]
                a, b = np.searchsorted(posted, now * BLOCK), np.searchsorted(posted, (now + 1) * BLOCK)
                for i in np.flatnonzero(b > a):
                    found[i, posted[a[i] : b[i]] - now[i] * BLOCK] += weight * weights[a[i] : b[i]]
            i, j = np.nonzero(found)
            rows, scores = np.concatenate([rows, now[i] * BLOCK + j]), np.concatenate([scores, found[i, j]])
            best = np.lexsort((rows, -scores))[:k]
            rows, scores, at, step = rows[best], scores[best], at + step, step * 2
        return rows, scores

    def score(self, text: str) -> tuple[float, list[int]]:
        counts = described(text, self.vocabulary)
        known = {t: n for t, n in counts.items() if t in self.terms}
        if not known:
            return self.base, []
        rows, cosines = self.nearest(known, NEIGHBOURS)
        votes = cosines**2 * len(known) / len(counts)  # runs that no example has are part of the text's length
        return float((votes @ self.toxic[rows] + self.base) / (votes.sum() + 1)), self.ids[rows[:3]].tolist()


def _term_rows(frames):
    release_kept()
    for df in frames:
        found = [words(t) for t in df["text"]]
        yield pd.DataFrame({"doc_id": df["doc_id"], "toxic": df["toxic"].astype("int32"), "terms": [sorted(set(f)) for f in found],
                            "run": [next(iter(smallest_runs(f, 1)), 0) for f in found]})


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def build_index(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """Index an even sample of about ``examples`` of the labelled documents that are not held out."""
    known = labels.where(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, examples / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    # The sample is bounded by `examples`, so it can go to every executor.
    rows = saved(docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known), "doc_id"), "labelled-texts")
    total = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    # Copies of a text share their smallest run and count as one document.  Where documents
    # of one template are labelled apart, their differences matter, and each counts.
    voices = rows.mapInPandas(_term_rows, "doc_id long, toxic int, terms array<string>, run long")
    alike = Window.partitionBy("run")
    mixed = F.min("toxic").over(alike) < F.max("toxic").over(alike)
    voices = voices.select("toxic", "terms", F.when(mixed, F.xxhash64("doc_id")).otherwise(F.col("run")).alias("voice"))
    counts = voices.select("toxic", "voice", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_distinct(F.when(F.col("toxic") == 1, F.col("voice"))).alias("bad"), F.count_distinct(F.when(F.col("toxic") == 0, F.col("voice"))).alias("good"))
    rate = F.lit(float(total[1] / total[0]) if total[0] else 0.0)
    n = F.col("bad") + F.col("good")

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    evidence = 2 * (part(F.col("bad"), n * rate) + part(F.col("good"), n * (1 - rate)))
    chosen = counts.where((n >= LEAST_DOCUMENTS) & (F.col("bad") > n * rate)).select("term", n.alias("n"), evidence.alias("evidence"))
    chosen = chosen.where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "term").limit(VOCABULARY).collect()
    vocabulary = {r.term: float(np.log((total[0] + 1) / r.n)) for r in chosen}

    def reduce(frames):
        release_kept()
        for df in frames:
            found = [described(t, vocabulary) for t in df["text"]]
            yield pd.DataFrame({"doc_id": df["doc_id"], "toxic": df["toxic"].astype("int32"), "terms": [list(c) for c in found], "counts": [list(c.values()) for c in found]})

    reduced = rows.mapInPandas(reduce, "doc_id long, toxic int, terms array<string>, counts array<int>").collect()
    return ExampleIndex(vocabulary, [(r.doc_id, r.toxic, dict(zip(r.terms, r.counts))) for r in reduced])


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """``doc_id, held_out, score, predicted, evidence`` for every document.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``; a document labelled twice is toxic if one label says so.  A text
    without a vocabulary term that is no copy of an example, also a null or empty
    one, gets the share of toxic examples among examples without one; without
    labels all scores are 0.  Repeated rows are scored each, an empty table gives
    no rows.  ``evidence`` lists the ids of the three nearest examples.
    """
    index = build_index(docs, labels, examples)

    def run(frames):
        release_kept()
        for df in frames:
            found = [index.score(t) for t in df["text"]]
            yield pd.DataFrame({"doc_id": df["doc_id"], "score": [s for s, _ in found], "evidence": [e for _, e in found]})

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, "doc_id long, score double, evidence array<long>")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the documents table."""
    return score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
