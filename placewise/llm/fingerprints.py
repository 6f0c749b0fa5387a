"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes ends a chunk wherever it hits a value that comes
up once in ``block size`` bytes, so an edit changes only the chunks it touches.
The fingerprint lists a short hash of each chunk, for a block size that cuts most
parts of the text (about 32 to 64 chunks, more where a text repeats itself) and
for each doubling of it up to twice the size that suits the length.  So a text and
an edited form of it share a block size.  Two fingerprints are compared by the
edit distance of the lists made with the same block size.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.llm.common import mix, saved, table

WINDOW, CHUNKS, SMALLEST = 7, 64, 3
#: A block size is small enough if half of this many equal parts of the text hold two cuts or more.
PARTS = 8
_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_SPREAD = np.array([pow(0x01000193, k, 1 << 32) for k in range(1, WINDOW + 1)], dtype=np.uint32)
_BYTES = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _chunks(data: np.ndarray, size: int, part: int = 1 << 22) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of the rolling hash over each chunk, and where all chunks but the last end, with the hash there."""
    sums, ends, hashes, carry = [], [], [], 0
    for at in range(0, len(data), part):
        values = np.zeros(WINDOW - 1 + min(part, len(data) - at), dtype=np.uint32)
        seen = _BYTES[data[max(0, at - WINDOW + 1) : at + part]]
        values[len(values) - len(seen) :] = seen
        rolled = np.zeros(len(values) - WINDOW + 1, dtype=np.uint32)
        for k in range(WINDOW):
            rolled += values[k : k + len(rolled)] * _SPREAD[k]
        rolled ^= rolled >> np.uint32(15)
        cuts = np.flatnonzero(rolled % np.uint32(size) == size - 1)
        total = np.cumsum(rolled.astype(np.uint64) * (rolled | np.uint32(1)))
        total += np.uint64(carry)
        sums.append(np.diff(total[cuts], prepend=np.uint64(0)))
        ends.append(cuts + at)
        hashes.append(rolled[cuts])
        carry = (int(total[-1]) - int(total[cuts[-1]] if len(cuts) else 0)) % 2**64
    return np.concatenate([*sums, np.array([carry], np.uint64)]), np.concatenate(ends), np.concatenate(hashes)


def _signature(sums: np.ndarray) -> str:
    """Two characters for each chunk, however many a repetitive text has."""
    return "".join(_DIGITS[x >> 6] + _DIGITS[x & 63] for x in (mix(sums) >> np.uint64(52)).tolist())


def fingerprint(text: bytes) -> str:
    """``block size:signature:signature at twice the block size``, and so on, of a text in UTF-8."""
    data, suited = np.frombuffer(text, dtype=np.uint8), SMALLEST
    if not len(data):
        return f"{SMALLEST}::"
    while suited * CHUNKS < len(data):
        suited *= 2
    size = suited
    while True:
        sums, ends, hashes = _chunks(data, size)
        cuts = np.sort(np.bincount(ends * PARTS // len(data), minlength=PARTS))
        if cuts[PARTS // 2 - 1] >= 2 or size == SMALLEST:
            break
        size //= 2
    lists, wider = [_signature(sums)], size
    while wider <= suited:
        wider *= 2
        starts = np.flatnonzero(hashes % np.uint32(wider) == wider - 1) + 1
        lists.append(_signature(np.add.reduceat(sums, np.append(0, starts))))
    return ":".join([str(size), *lists])


def edit_distance(a: list, b: list) -> int:
    """Insertions, deletions and replacements between two lists, with one bit per item of ``a``."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = sorted((a[same:], b[same:]), key=len, reverse=True)
    if not b:
        return len(a)
    where: dict = {}
    for i, item in enumerate(a):
        where[item] = where.get(item, 0) | 1 << i
    full, top, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    up, down = full, 0
    for item in b:
        same = where.get(item, 0)
        level = (((same & up) + up) ^ up) | same
        plus, minus = down | ~(level | up) & full, up & level
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 | 1, minus << 1
        side = same | down
        up, down = (minus | ~(side | plus)) & full, plus & side & full
    return distance


def likeness(a: str, b: str) -> float:
    """0 (nothing in common, or block sizes that don't compare) to 1 (equal)."""
    if a == b:
        return 1.0
    (size_a, *lists_a), (size_b, *lists_b) = a.split(":"), b.split(":")
    by_size = {int(size_b) << k: s for k, s in enumerate(lists_b)}
    best = 0.0
    for k, one in enumerate(lists_a):
        two = by_size.get(int(size_a) << k)
        if one and two:
            x, y = ([s[i : i + 2] for i in range(0, len(s), 2)] for s in (one, two))
            best = max(best, 1 - edit_distance(x, y) / max(len(x), len(y)))
    return best


def _compared(text: str, own: str, following: str, next_own: str) -> tuple:
    """What a row holds of a text and the one after it, given both and their fingerprints."""
    n = len(text) // 3
    edited = (text[: len(text) - n] + following[:n]).encode()
    print_ = fingerprint(edited)
    return len(text), hashlib.sha256(edited).hexdigest(), own, print_, likeness(own, print_), likeness(own, next_own)


_FIELDS = [("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
           ("near_edited", pa.float64()), ("near_next", pa.float64())]
_RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _batch(rows: list[tuple], fields: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def _neighbours(batches):
    """Rows of a sorted partition compared with the row after; its first and last texts are passed on."""
    fields = [("id", pa.int64()), *_FIELDS, ("part", pa.int32()), ("edge", pa.string()), ("text", pa.string())]
    part, nothing, held = TaskContext.get().partitionId(), (None,) * len(_FIELDS), None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            own = fingerprint(text.encode())
            rows.append((held[0], *_compared(held[1], held[2], text, own), part, None, None) if held else (doc_id, *nothing, part, "first", text))
            held = (doc_id, text, own)
        yield _batch(rows, fields)
    if held:
        yield _batch([(held[0], *nothing, part, "last", held[1])], fields)


def _pairs(batches):
    for batch in batches:
        rows = [(i, *_compared(a, fingerprint(a.encode()), b, fingerprint(b.encode()))) for i, a, b in zip(*(c.to_pylist() for c in batch.columns))]
        yield _batch(rows, [("id", pa.int64()), *_FIELDS])


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and their likeness.

    The edited text has its last third replaced by the start of the next
    document, by descending id; the smallest id is followed by the largest.
    Null texts are empty; one document alone follows itself; rows with the same
    id follow each other in any order.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.repartitionByRange(F.desc("id")).sortWithinPartitions(F.desc("id"))
    found = saved(rows.mapInArrow(_neighbours, f"id long, {_RESULT}, part int, edge string, text string"), "fingerprints")
    # The last text of each partition meets the first of the next one: two rows a partition.
    first, last = found.where("edge = 'first'"), found.where("edge = 'last'")
    turn = Window.orderBy("part")
    following = first.select("part", F.coalesce(F.lead("part").over(turn), F.min("part").over(Window.partitionBy())).alias("next_part"))
    meet = last.select("part", "id", F.col("text").alias("a")).join(following, "part")
    meet = meet.join(first.select(F.col("part").alias("next_part"), F.col("text").alias("b")), "next_part").select("id", "a", "b")
    return found.where("edge is null").drop("part", "edge", "text").unionByName(meet.mapInArrow(_pairs, f"id long, {_RESULT}"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the documents table."""
    return fingerprint_documents(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
