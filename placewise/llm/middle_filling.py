"""Turning texts into fill-in-the-middle examples, and back.

A text is cut into prefix, middle and suffix at unit boundaries (a word with
the white space before it), and the middle goes to the end behind marks.  Texts
travel as pieces of some whole units, keyed by document and position in the
output: one shuffle brings a document's pieces together, the sort within its
partition puts them in order, and they stream on from there, so no task ever
assembles a long text to move its parts.  Sorted again by their place in the
original, within the same partitions, the pieces give the text back.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.common import _SPACE, table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Order of the parts in the output: suffix first, or prefix first.
FORMS = {"spm": (SUFFIX, PREFIX, MIDDLE), "psm": (PREFIX, SUFFIX, MIDDLE)}
#: A piece closes at the first unit that ends beyond so many bytes.
PIECE_BYTES = 1 << 14

_KEY = "doc_id long, row long, position int, "
_ABOUT = "n long, form string, prefix_chars long, middle_chars long"
PIECES = _KEY + "piece binary, " + _ABOUT
_RESTORED = "doc_id long, row long, part int, position int, piece binary, " + _ABOUT + ", output_sha256 string"
_DIGESTS = "doc_id long, " + _ABOUT + ", output_sha256 string, restored_sha256 string"


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the units of a UTF-8 text: each word with the white space before it, and white space left at the end."""
    word = ~_SPACE[data]
    ends = np.flatnonzero(word & ~np.append(word[1:], False)) + 1
    return np.append(ends, len(data)) if len(data) and not word[-1] else ends


def _chars(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _cut(text: bytes, doc_id: int | None, seed: int, rate: int, spm_rate: int) -> tuple[list[bytes], tuple]:
    """The output of one text as pieces, and what is known of it."""
    data = np.frombuffer(text, np.uint8)
    ends = np.append(0, unit_ends(data))
    n = len(ends) - 1
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))

    def pieces(start: int, end: int) -> list[bytes]:
        cuts = [start]
        while cuts[-1] < end:
            cuts.append(min(end, int(ends[min(n, np.searchsorted(ends, cuts[-1] + PIECE_BYTES))])))
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    if not text or h3 % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return pieces(0, len(text)) or [b""], (n, "plain", None, None)
    a, b = (int(ends[i]) for i in sorted((h1 % (n + 1), h2 % (n + 1))))
    form = "spm" if h4 % 100 < spm_rate else "psm"
    parts = {PREFIX: pieces(0, a), MIDDLE: pieces(a, b), SUFFIX: pieces(b, len(text))}
    return [p for mark in FORMS[form] for p in (mark, *parts[mark])], (n, form, _chars(data[:a]), _chars(data[a:b]))


def _emit(seed: int, rate: int, spm_rate: int):
    def run(batches):
        for batch in batches:
            rows, held = [], 0
            for doc_id, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text"))):
                pieces, about = _cut(text, doc_id, seed, rate, spm_rate)
                rows += [(doc_id, row, at, piece, *about) for at, piece in enumerate(pieces)]
                held += len(text)
                if held > 1 << 24:
                    yield _batch(rows, PIECES)
                    rows, held = [], 0
            yield _batch(rows, PIECES)

    return run


_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[k]) for c, k in zip(columns, kinds)], list(names))


def middle_pieces(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """The transformed text of every row of ``docs(doc_id, text)`` as pieces in output order.

    ``rate`` percent of the texts are transformed, ``spm_rate`` percent of those
    with the suffix first; the cuts follow from ``seed`` and ``doc_id`` alone.
    Texts that are empty or hold a mark stay plain; null counts as empty and
    has one empty piece.  Repeated rows stay apart by ``row``; other columns
    are ignored.  All pieces of a document lie in one partition.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(_emit(seed, rate, spm_rate), PIECES).repartition("doc_id").sortWithinPartitions("doc_id", "row", "position")


def _documents(batches, columns: list[str]):
    """Rows of consecutive pieces, each with whether it opens a new document."""
    last = None
    for batch in batches:
        for values in zip(*(batch.column(c).to_pylist() for c in columns)):
            yield values[:2] != last, values
            last = values[:2]


def _joined(batches):
    rows, parts, held = [], [], 0
    for new, (doc_id, row, form, piece) in _documents(batches, ["doc_id", "row", "form", "piece"]):
        if new:
            if rows:
                rows[-1] += (b"".join(parts).decode(),)
            if held > 1 << 24:
                yield _batch(rows, "doc_id long, form string, text string")
                rows, held = [], 0
            rows.append((doc_id, form))
            parts = []
        parts.append(piece)
        held += len(piece)
    if rows:
        rows[-1] += (b"".join(parts).decode(),)
    yield _batch(rows, "doc_id long, form string, text string")


def joined_texts(pieces: DataFrame) -> DataFrame:
    """Whole transformed texts (doc_id, form, text) from the pieces of ``middle_pieces``."""
    return pieces.mapInArrow(_joined, "doc_id long, form string, text string")


def _unmoved(batches):
    """Pieces without marks, at their place in the original; a last one per document bears the digest of the output."""
    place = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
    rows, held, digest, last = [], 0, None, None
    for new, (doc_id, row, position, piece, *about) in _documents(batches, [f.split()[0] for f in PIECES.split(", ")]):
        if new:
            if last:
                rows.append((*last[:2], 3, 0, b"", *last[2:], digest.hexdigest()))
            digest, part, last = hashlib.sha256(), 0, (doc_id, row, *about)
        digest.update(piece)
        if about[1] != "plain" and piece in place:
            part = place[piece]
        else:
            rows.append((doc_id, row, part, position, piece, *about, None))
        held += len(piece)
        if held > 1 << 24:
            yield _batch(rows, _RESTORED)
            rows, held = [], 0
    if last:
        rows.append((*last[:2], 3, 0, b"", *last[2:], digest.hexdigest()))
    yield _batch(rows, _RESTORED)


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """The original texts as pieces in order, rebuilt from the output and its form.

    Each document ends with an empty piece that bears the digest of its output.
    """
    return pieces.mapInArrow(_unmoved, _RESTORED).sortWithinPartitions("doc_id", "row", "part", "position")


def _digests(batches):
    rows, digest = [], None
    columns = ["doc_id", "row", "piece", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    for new, (doc_id, _, piece, *about) in _documents(batches, columns):
        if new:
            digest = hashlib.sha256()
        digest.update(piece)
        if about[-1]:
            rows.append((doc_id, *about, digest.hexdigest()))
        if len(rows) == 10_000:
            yield _batch(rows, _DIGESTS)
            rows = []
    yield _batch(rows, _DIGESTS)


def middle_digests(pieces: DataFrame) -> DataFrame:
    """Per document: its units, form and cuts, and SHA-256 of the output and of the text restored from it."""
    return restored_pieces(pieces).mapInArrow(_digests, _DIGESTS)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document turned into a fill-in-the-middle example and restored, by digests."""
    return middle_digests(middle_pieces(table(spark, data_dir, "documents")))
