"""Packing tokenized documents into sequences of a fixed length, with few sequences.

Only the number of pieces of each length decides how they pack, and there are
no more lengths than the sequence has tokens.  So Spark counts the lengths, the
plan is made from these counts, and Spark gives every piece its place.

The plan follows the linear grouping scheme: large lengths are sorted and cut
into groups of equal cardinality, each rounded up to its largest; the few sizes
left are combined into configurations that fill a sequence best; the actual
pieces take the places of the rounded ones; small pieces then go where they fit
best.  Runs of sequences with equal contents are planned as one.
"""

import os
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.llm.common import SpacedWordIds, kept, saved, table, text_blocks

SEQUENCE_LENGTH = 2048
#: Groups of large lengths, and the share of a sequence above which a piece is large.
GROUPS, LARGE = 400, 0.4


def word_ids(path: str) -> SpacedWordIds:
    """Token ids of whole texts from a tokenizer whose tokens never span white space; one for all packing tasks of a process."""
    return kept(path, lambda: _read_tokenizer(path))


def _read_tokenizer(path: str) -> SpacedWordIds:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)

    return SpacedWordIds(lambda new: [found.ids for found in tokenizer.encode_batch_fast(new, add_special_tokens=False)])


def _pieces(path: str, length: int, end_id: int, with_ids: bool):
    def run(frames):
        tokenizer = word_ids(path)
        for df in frames:
            for block in text_blocks(df):
                rows = []
                for doc_id, ids in zip(block["id"], tokenizer.encode(block["text"].tolist())):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for n, at in enumerate(range(0, len(ids), length)):
                        part = ids[at : at + length]
                        rows.append((doc_id, n, at, len(part), zlib.crc32(part.tobytes())) + ((part.astype(np.int32),) if with_ids else ()))
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)

    return run


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE_LENGTH,
                 end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document, each closed by ``end_id`` and cut only where longer than ``length``."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return rows.mapInPandas(_pieces(tokenizer, length, end_id, with_ids), schema)


def _best_filling(sizes: list[int], left: list[int], room: int) -> list[int]:
    """Numbers of each size (at most ``left``) whose sum comes closest to ``room``."""
    reached, steps = 1, []
    for i, size in enumerate(sizes):
        for _ in range(min(left[i], room // size)):
            steps.append((i, reached))
            reached |= (reached << size) & ((1 << (room + 1)) - 1)
    total, taken = reached.bit_length() - 1, [0] * len(sizes)
    for i, before in reversed(steps):
        if not before >> total & 1:
            taken[i] += 1
            total -= sizes[i]
    return taken


def plan_packing(counts: dict[int, int], length: int = SEQUENCE_LENGTH, groups: int = GROUPS, large: float = LARGE) -> list[tuple]:
    """Places for all pieces, from the number of pieces of each length.

    Returns ``(length, first, count, sequence, offset)``: the pieces of that
    length numbered from ``first`` go one each into as many sequences, from
    ``sequence`` on, at ``offset``.
    """
    taken = defaultdict(int)
    small = {size: n for size, n in counts.items() if size < large * length}
    runs = sorted(((size, n) for size, n in counts.items() if size >= large * length), reverse=True)
    per_group = -(-sum(n for _, n in runs) // groups) or 1
    sizes, queues, filled = [], [], per_group
    for size, n in runs:
        while n:
            if filled == per_group:
                sizes.append(size)
                queues.append([])
                filled = 0
            part = min(n, per_group - filled)
            queues[-1].append([size, part])
            n, filled = n - part, filled + part

    bins = defaultdict(list)  # free room -> [(lengths, first number of each, sequences)]
    left = [sum(n for _, n in q) for q in queues]
    for i in range(len(sizes)):
        while left[i]:
            left[i] -= 1
            config = _best_filling(sizes[i:], left[i:], length - sizes[i])
            left[i] += 1
            config[0] += 1
            times = min(left[i + j] // n for j, n in enumerate(config) if n)
            slots = [i + j for j, n in enumerate(config) for _ in range(n)]
            lots = []
            for g in slots:  # the actual pieces of each place, in runs of one length
                left[g] -= times
                lot, need = [], times
                while need:
                    run = queues[g][0]
                    part = min(need, run[1])
                    lot.append([run[0], taken[run[0]], part])
                    taken[run[0]] += part
                    run[1] -= part
                    need -= part
                    if not run[1]:
                        queues[g].pop(0)
                lots.append(lot)
            while lots[0]:
                n = min(lot[0][2] for lot in lots)
                inside = [(lot[0][0], lot[0][1]) for lot in lots]
                bins[length - sum(s for s, _ in inside)].append((inside, n))
                for lot in lots:
                    lot[0][1] += n
                    lot[0][2] -= n
                    if not lot[0][2]:
                        lot.pop(0)

    for size, n in sorted(small.items(), reverse=True):
        room = size
        while n:
            while room <= length and not bins.get(room):
                room += 1
            if room > length:  # no sequence has room: open as many as these pieces fill
                bins[length].append(([], max(1, n // (length // size))))
                room = length
            inside, free = bins[room].pop()
            fit = room // size
            if n < free:
                bins[room].append(([(s, at + n) for s, at in inside], free - n))
                free = n
            each = min(fit, n // free)
            bins[room - each * size].append((inside + [(size, taken[size] + k * free) for k in range(each)], free))
            taken[size] += each * free
            n -= each * free
            room = size

    places, sequence = [], 0
    for room in sorted(bins):
        for inside, n in bins[room]:
            offset = 0
            for size, first in inside:
                places.append((size, first, n, sequence, offset))
                offset += size
            sequence += n
    return places


def _placed(places: list[tuple]):
    size, first, _, sequence, offset = np.array(sorted(places), dtype=np.int64).reshape(-1, 5).T
    keys = (size << 45) + first

    def run(frames):
        for df in frames:
            at = np.searchsorted(keys, (df["length"].to_numpy() << 45) + df["number"].to_numpy(), side="right") - 1
            yield df.drop(columns="number").assign(sequence_id=sequence[at] + df["number"].to_numpy() - first[at], offset=offset[at])

    return run


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with a ``length`` column (1 to ``length``).

    Pieces of one length are numbered within small parts of the table, and the
    parts are then put one after the other, so a frequent length is spread.
    An empty table stays empty; repeated rows are placed each.
    """
    columns = pieces.columns
    pieces = saved(pieces.withColumn("part", F.spark_partition_id()), "token-pieces")
    counts = saved(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "length-counts")
    plan = plan_packing({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, length)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy(*[c for c in columns if c in ("id", "piece")] or ["length"])
    numbered = pieces.withColumn("own", F.row_number().over(own)).join(starts, ["length", "part"])
    numbered = numbered.select(*columns, (F.col("before") + F.col("own") - 1).alias("number"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name in columns)
    return numbered.mapInPandas(_placed(plan), fields + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Place every document of ``docs(doc_id, text)`` in sequences of 2,048 tokens.

    Null and empty texts are one end token.  ``tokenizer`` is the path of a
    tokenizer file, by default that of TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, tokenizer)).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table packed into training sequences."""
    return pack_documents(table(spark, data_dir, "documents"))
