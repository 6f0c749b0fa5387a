"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

Each document is a set of word shingles.  Its sketch has one coordinate per
bin: round after round, every shingle is hashed to a bin and a value, and a
bin keeps the value of the earliest round that reaches it.  The first rounds
choose bins at random; should some stay empty, later rounds aim at one bin
each, so every coordinate is filled after twice as many rounds as bins.  Two
sketches agree in a coordinate with the probability of the sets' Jaccard
similarity, with less variance than as many independent hash functions, and a
set of n shingles costs about n hashes.

Sketches are cut into bands, and documents that share a band become candidates:
documents with equal sets first collapse to one, then the members of a shared
band are compared with one well-connected member, a different one in each band,
so candidates grow with the rows and not with the square of a group.  Only
candidates whose full sets are similar enough are linked.

Two similar documents may both be unlike the member they were compared with.
They then share much of what sets each apart from it, while others share little.
So where members are still in several components, the sets of these differences
are sketched and banded in turn, and the members of each such band are compared
with one of them, round after round with another, until no link is new.  Bands
within one component are left out, and so are pairs whose sketches, one bit per
coordinate, already show them to be too different.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.llm.common import byte_rows, mix, saved, table, word_hashes
from placewise.llm.components import connected_components

BANDS, BAND_ROWS = 30, 5
#: Bands over differences: partners share about half of them, so shorter and more bands are needed.
DIFFERENCE_BANDS, DIFFERENCE_ROWS = 60, 3
#: Longs that hold the one-bit sketch of a set.
SKETCH_WORDS = 4


def shingle_set(text: np.ndarray, width: int) -> np.ndarray:
    """The distinct hashed shingles of ``width`` words; a shorter text is one shingle, one without words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    size = len(words) - width + 1
    rolled = np.full(size, width, dtype=np.uint64)
    for i in range(width):
        rolled = mix(rolled + words[i : i + size])
    return np.unique(rolled)


def fast_sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """One 64-bit coordinate per bin for a set of distinct hashed items (at least one)."""
    empty = np.uint64(2**64 - 1)
    sketch = np.full(bins, empty)
    at, step = 0, max(1, min(2 * bins, 4 * bins // len(items)))
    while at < 2 * bins and (sketch == empty).any():
        rounds = np.arange(at, min(at + step, 2 * bins), dtype=np.uint64)[:, None]
        hashed = mix(items[None, :] + mix(rounds + np.uint64(1)))
        where = np.where(rounds < bins, (hashed >> np.uint64(32)) % np.uint64(bins), rounds % np.uint64(bins))
        value = (rounds << np.uint64(44)) | (mix(hashed) >> np.uint64(20))
        np.minimum.at(sketch, where.ravel().astype(np.int64), value.ravel())
        at += step
    return sketch


def _bands(items: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band of the sketch of a set of hashed items."""
    parts = fast_sketch(items, bands * rows).reshape(bands, rows)
    band = np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(rows):
        band = mix(band + parts[:, i])
    return band


def _sketches(width: int, bands: int, rows: int):
    def run(batches):
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in byte_rows(batch.column(1)):
                items = shingle_set(text, width)
                sizes.append(len(items))
                if not len(items):
                    digests.append(None)
                    keys.append(None)
                    continue
                digests.append(np.array([items.sum(), mix(items ^ np.uint64(len(items))).sum()]).tobytes())
                band = _bands(items, bands, rows)
                # A band joined with the next one: a smaller, closer group.
                keys.append(np.concatenate([band, mix(band + np.roll(band, 1) * np.uint64(3))]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "keys"])

    return run


def _confirmed(width: int, percent: int):
    def run(batches):
        known = (None, None)
        for batch in batches:
            keep = []
            ids = batch.column(1).to_numpy(zero_copy_only=False)
            for hub, a, b in zip(ids, byte_rows(batch.column(2)), byte_rows(batch.column(3))):
                if known[0] != hub:
                    known = (hub, shingle_set(b, width))
                left, right = shingle_set(a, width), known[1]
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(u, v)`` whose full shingle sets are similar enough."""
    left = texts.select(F.col("id").alias("u"), F.col("text").alias("text_u"))
    right = texts.select(F.col("id").alias("v"), F.col("text").alias("text_v"))
    rows = pairs.join(left, "u").join(right, "v").select("u", "v", "text_u", "text_v")
    return rows.mapInArrow(_confirmed(width, percent), "u long, v long")


def bit_sketch(items: np.ndarray) -> np.ndarray:
    """One bit of each coordinate of a set's sketch, in ``SKETCH_WORDS`` longs."""
    return np.packbits((mix(fast_sketch(items, 64 * SKETCH_WORDS)) & np.uint64(1)).astype(bool)).view(np.int64)


def most_unlike_bits(percent: int) -> int:
    """Bits in which sketches of sets that are ``percent`` alike differ at most, but for about one pair in a million."""
    n, share = 64 * SKETCH_WORDS, (100 - percent) / 200
    return int(n * share + 5 * (n * share * (1 - share)) ** 0.5) + 1


def _difference_bands(width: int):
    """Band keys of the shingles that a document has and its hub has not, or the other way round, and its own sketch."""
    def run(batches):
        for batch in batches:
            keys, bits, known = [], [], (None, None)
            for v, a, b in zip(batch.column(2).to_pylist(), byte_rows(batch.column(3)), byte_rows(batch.column(4))):
                if known[0] != v:
                    known = (v, shingle_set(b, width))
                own = shingle_set(a, width)
                apart = np.setxor1d(own, known[1], assume_unique=True)
                hub = mix(np.array([v]).view(np.uint64) + np.uint64(1))
                keys.append(mix(_bands(apart, DIFFERENCE_BANDS, DIFFERENCE_ROWS) + hub).view(np.int64) if len(apart) else [])
                bits.append(bit_sketch(own))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(bits, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                ["u", "size", "bits", "keys"])

    return run


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows(u, ...)`` with the component of ``u``."""
    return rows.join(labels.withColumnRenamed("node", "u"), "u", "left").withColumn("component", F.coalesce("component", "u"))


def band_pairs(members: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs ``(u, v)`` of members ``(u, size, component, bits, keys)`` that share a key and may be similar enough.

    Each member meets one leader of the band, another one each ``turn``.  The
    join checks components, sizes and sketches as it matches the rows, so it
    makes only pairs worth comparing, not a row for each member of a large band.
    """
    keys = members.withColumn("key", F.explode("keys")).drop("keys")
    leader = F.min(F.struct(F.xxhash64("u", "key", F.lit(turn)).alias("turn"), F.col("u").alias("v"), F.col("size").alias("v_size"), F.col("component").alias("other"), F.col("bits").alias("v_bits")))
    # A band within one component has no link to add.
    leaders = keys.groupBy("key").agg(leader.alias("l"), F.min("component").alias("a"), F.max("component").alias("b")).where("a != b").select("key", "l.*")
    alike = F.least("size", "v_size") * 100 >= F.greatest("size", "v_size") * percent
    unlike = sum(F.bit_count(F.get("bits", F.lit(i)).bitwiseXOR(F.get("v_bits", F.lit(i)))) for i in range(SKETCH_WORDS))
    return keys.join(leaders, "key").where(F.col("component") != F.col("other")).where(alike).where(unlike <= most_unlike_bits(percent)).select("u", "v")


def members_apart(members: DataFrame) -> DataFrame:
    """The ``members(key, component, ...)`` of the bands whose members are in several components; others have no link to add."""
    several = members.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b").select("key")
    return members.join(several, "key", "left_semi")


def shared_keys(members: DataFrame) -> DataFrame:
    """Members ``(u, size, bits, keys)`` with only the keys of bands in several components.

    Most differences are shared with no one, so the turns that follow read few keys.
    """
    keys = members.select("u", "size", "bits", "component", F.explode("keys").alias("key"))
    return members_apart(keys).groupBy("u", "size", "bits").agg(F.collect_set("key").alias("keys"))


def _link_rest(members: DataFrame, labels: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``labels`` after linking members ``(u, size, key, v)`` of a band with hub ``v`` that are similar to each other but not to it."""
    members = members_apart(_with_component(members, labels))
    members = saved(members.select("u", "size", "v").distinct(), "members-apart")
    wanted = members.select(F.col("u").alias("id")).unionByName(members.select(F.col("v").alias("id"))).distinct()
    # Repeated ids count as one document, which is looked up by one of its texts.
    texts = saved(docs.join(wanted.hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "texts-apart")
    rows = members.join(texts.select(F.col("id").alias("u"), F.col("text").alias("text_u")), "u").join(
        texts.select(F.col("id").alias("v"), F.col("text").alias("text_v")), "v").select("u", "size", "v", "text_u", "text_v")
    bands = saved(rows.mapInArrow(_difference_bands(width), "u long, size long, bits array<long>, keys array<long>"), "difference-bands")
    bands = saved(shared_keys(_with_component(bands, labels)), "shared-differences")
    turn = 0
    while True:
        pairs = band_pairs(_with_component(bands, labels), percent, turn)
        links = saved(_links(pairs.distinct(), texts, width, percent), "links-apart")
        if links.isEmpty():
            return labels
        known = labels.select(F.col("node").alias("u"), F.col("component").alias("v"))
        labels = connected_components(known.unionByName(links))
        turn += 1


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """One row per document: ``id, n_shingles, component_id, kept``.

    Documents are linked when 100 * intersection >= percent * union of their
    shingle sets; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document that bears it.  Null texts, empty texts and
    texts without words have no shingles and stay alone.  Repeated ids count
    as one document with several rows.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    sketches = saved(docs.mapInArrow(_sketches(width, bands, band_rows), "id long, n_shingles long, digest binary, keys array<long>"), "sketches")
    classes = saved(sketches.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first")), "classes")

    rows = (
        sketches.select("id", "digest", "keys", F.col("n_shingles").alias("size")).join(classes, "digest").where("id = first")
        .select("id", "size", F.posexplode("keys").alias("at", "key")))
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(rows.join(shared, "key"), "shared-bands")
    score = shared.groupBy("id").agg(F.sum("n").alias("score"))
    scored = shared.join(score, "id")
    # In each band a different quarter of the members is preferred as hub.
    rank = F.struct((F.pmod(F.xxhash64("id", "key"), F.lit(4)) == 0).alias("own"), "score", (-F.col("id")).alias("minus_id"), "size")
    hubs = scored.groupBy("key").agg(F.max(rank).alias("hub")).select(
        "key", (-F.col("hub.minus_id")).alias("v"), F.col("hub.score").alias("v_score"), F.col("hub.size").alias("v_size"))
    # Sets of too different sizes cannot be similar enough, whatever they hold.
    alike = F.least("size", "v_size") * 100 >= F.greatest("size", "v_size") * percent
    grouped = shared.join(hubs, "key").where("id != v")
    pairs = saved(
        grouped.where(alike).groupBy(F.col("id").alias("u"), "v").agg(F.max("v_score").alias("v_score")), "pairs")

    wanted = pairs.select(F.col("u").alias("id")).unionByName(pairs.select(F.col("v").alias("id"))).distinct()
    # The candidates grow with the corpus, so their ids are merged with the texts, never broadcast.
    texts = saved(docs.join(wanted.hint("merge"), "id", "left_semi"), "candidate-texts")

    # First each document against its best-connected partner; then only pairs that are still apart.
    best = pairs.groupBy("u").agg(F.max(F.struct("v_score", (-F.col("v")).alias("minus_v"))).alias("b")).select("u", (-F.col("b.minus_v")).alias("v"))
    links = saved(_links(best, texts, width, percent), "links")
    labels = connected_components(links)
    apart = (
        pairs.join(best, ["u", "v"], "left_anti").select("u", "v")
        .join(labels.select(F.col("node").alias("u"), F.col("component").alias("cu")), "u", "left")
        .join(labels.select(F.col("node").alias("v"), F.col("component").alias("cv")), "v", "left")
        .where("coalesce(cu, u) != coalesce(cv, v)").select("u", "v"))
    more = _links(apart, texts, width, percent)
    labels = connected_components(links.unionByName(more))
    # A band of two has been compared already, as one of them is its hub; who shares joined bands shares each of them alone.
    rest = saved(grouped.where("n > 2").where(F.col("at") < bands).select(F.col("id").alias("u"), "size", "key", "v"), "band-members")
    labels = _link_rest(rest, labels, docs, width, percent)

    component = F.coalesce("component", "first", "id")
    return (
        sketches.select("id", "n_shingles", "digest").join(classes, "digest", "left")
        .join(labels.withColumnRenamed("node", "first"), "first", "left")
        .select("id", "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table over two-word shingles."""
    found = near_duplicates(table(spark, data_dir, "documents"), width=2)
    return found.withColumnRenamed("id", "doc_id")
