"""SentencePiece encoding and decoding by suffix-array matching.

New words of a batch are put into one text, whose suffix array, sorted as deep
as the longest piece, is searched for every piece of the model: the range found
holds all its occurrences.  These are the edges from one text position to
another.  Sorted by position, they are relaxed from left to right.

The model merges pairs of pieces by rank.  A sequence of pieces is its encoding
exactly if each neighbouring pair is what their joined text would be encoded
to, so an edge may follow the last piece of the encoded text before it only if
the two pass that test; one edge at most does at each position.  Pieces have
white space only at their start, so texts part into words that are encoded
alone, each distinct one once.
"""

import os
import re
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.common import WordIds, mix, table, text_blocks

SPACE = "▁"


class PieceModel:
    """The pieces of a SentencePiece model file of the byte-pair kind with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        plain = [i for i in range(self.size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(self.size) if model.is_byte(i)}
        self.text = [b""] * self.size
        for piece, i in self.ids.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        self.names = {i: piece for piece, i in self.ids.items()}
        alphabet = sorted(set("".join(self.ids)))
        self.symbols = np.zeros(0x110000, dtype=np.uint16)
        self.symbols[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        pieces = sorted(self.ids)
        self.depth = max(map(len, pieces))
        self.piece_ids = np.array([self.ids[p] for p in pieces])
        self.lengths = np.array([len(p) for p in pieces])
        grid = np.zeros((len(pieces), self.depth), dtype=">u2")
        for row, piece in zip(grid, pieces):
            row[: len(piece)] = self.symbols[[ord(c) for c in piece]]
        self.first = self._keys(grid.copy())
        grid[np.arange(self.depth) >= self.lengths[:, None]] = 0xFFFF
        self.last = self._keys(grid)
        self.known = np.full(1 << 20, -1, dtype=np.int64)
        self.fits = np.zeros(1 << 20, dtype=bool)
        self.checked: dict[int, bool] = {}

    def _keys(self, grid: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(grid).view(f"S{2 * self.depth}").ravel()

    def merged(self, text: str) -> list[str]:
        """``text`` after merging, as long as any pair can, the pair of lowest rank."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Whether each piece can come after the other; ``self.size`` stands for a start."""
        keys = before.astype(np.int64) * (self.size + 1) + pieces
        slots = (mix(keys.astype(np.uint64)) & np.uint64(len(self.known) - 1)).astype(np.int64)
        for i in np.unique(keys[self.known[slots] != keys]):
            if int(i) not in self.checked:
                a, b = divmod(int(i), self.size + 1)
                pair = [self.names[x] for x in (a, b) if x != self.size]
                self.checked[int(i)] = self.merged("".join(pair)) == pair
        out = self.fits[slots]
        missing = np.flatnonzero(self.known[slots] != keys)
        out[missing] = [self.checked[k] for k in keys[missing].tolist()]
        self.known[slots[missing]], self.fits[slots[missing]] = keys[missing], out[missing]
        return out

    def encode_words(self, words: list[str], chars: int = 1 << 17) -> list[list[int]]:
        found, at = [], 0
        while at < len(words):
            end, size = at, 0
            while end < len(words) and (size < chars or end == at):
                size += len(words[end]) + 1
                end += 1
            found += self._encode_block(words[at:end])
            at = end
        if len(self.checked) > 300_000:
            self.checked.clear()
        return found

    def _encode_block(self, words: list[str]) -> list[list[int]]:
        text = "\0".join(words) + "\0"
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        symbols = self.symbols[points]
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes + 1) - sizes - 1
        inside = np.ones(len(points), dtype=bool)
        inside[begins + sizes] = False
        symbols[~inside] = 0

        padded = np.concatenate([symbols, np.zeros(self.depth, np.uint16)]).astype(">u2")
        suffixes = self._keys(np.lib.stride_tricks.sliding_window_view(padded, self.depth)[: len(symbols)])
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.first, "left"), np.searchsorted(suffixes, self.last, "right")
        count = high - low
        starts = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        pieces, ends = np.repeat(self.piece_ids, count), starts + np.repeat(self.lengths, count)
        unknown = np.flatnonzero((symbols == 0) & inside)
        starts, pieces, ends = np.concatenate([starts, unknown]), np.concatenate([pieces, np.full(len(unknown), self.size)]), np.concatenate([ends, unknown + 1])

        # Relax by position within the word, all words at once.
        place = ends - np.repeat(begins, sizes + 1)[starts]
        order = np.argsort(place, kind="stable")
        starts, pieces, ends, place = starts[order], pieces[order], ends[order], place[order]
        last, back = np.full(len(points) + 1, -1, dtype=np.int64), np.zeros(len(points) + 1, dtype=np.int64)
        last[begins] = self.size
        cuts = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            before = last[starts[a:b]]
            good = np.flatnonzero(before >= 0)
            good = good[(pieces[a:b][good] == self.size) | self.may_follow(before[good], pieces[a:b][good])] + a
            last[ends[good]], back[ends[good]] = pieces[good], starts[good]

        chosen = np.zeros(len(points) + 1, dtype=bool)
        now = (begins + sizes)[sizes > 0]
        floor = begins[sizes > 0]
        while len(now):
            chosen[now] = True
            now = back[now]
            now, floor = now[now > floor], floor[now > floor]
        stops = np.flatnonzero(chosen)
        ids = last[stops].tolist()
        bounds = np.searchsorted(stops, np.append(begins, len(points)), side="right").tolist()
        out = []
        for a, b in zip(bounds, bounds[1:]):
            part = ids[a:b]
            if self.size in part:
                part = [i for k, x in enumerate(part) for i in ([x] if x != self.size else self._spelled(text[back[stops[a + k]]]))]
            out.append(part)
        return out

    def _spelled(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode("utf-8", "replace")]

    @cached_property
    def encoder(self) -> WordIds:
        """Encoder of whole texts; a space is put before each text that is not empty."""
        pattern = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

        def words(text: str) -> list[str]:
            return pattern.findall(SPACE + text.replace(" ", SPACE)) if text else []

        return WordIds(words, self.encode_words, limit=300_000)

    def decode(self, ids) -> str:
        """The text of token ids, without the space put before it."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@cache
def piece_model(path: str) -> PieceModel:
    """The model of a file, one for all tasks of a process."""
    return PieceModel(path)


def _encoded(frames: Iterator[pd.DataFrame], model: str) -> Iterator[pd.DataFrame]:
    encoder = piece_model(model).encoder
    for df in frames:
        for block in text_blocks(df):
            yield pd.DataFrame({"id": block["id"], "ids": [x.astype(np.int32) for x in encoder.encode(block["text"].tolist())]})


def _decoded(frames: Iterator[pd.DataFrame], model: str) -> Iterator[pd.DataFrame]:
    pieces = piece_model(model)
    for df in frames:
        for at in range(0, len(df), 1000):
            part = df.iloc[at : at + 1000]
            yield part.assign(text=[pieces.decode(x.tolist()) if x is not None else "" for x in part["ids"]])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids``: the token ids of every text; none for null and empty texts. ``model`` is a model file's path."""
    return _texts(docs, id_col, text_col).mapInPandas(lambda frames: _encoded(frames, model), "id long, ids array<int>")


def decode_texts(tokens: DataFrame, model: str) -> DataFrame:
    """``tokens`` with its ``ids`` column turned into ``text``; null ids give an empty text."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "ids")
    return tokens.mapInPandas(lambda frames: (df.drop(columns="ids") for df in _decoded(frames, model)), f"{fields}, text string")


def round_trip(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, text``: the token ids of every text and the text decoded from them.

    Both steps share one Python process, and so one copy of the model.
    """
    return _texts(docs, id_col, text_col).mapInPandas(
        lambda frames: _decoded(_encoded(frames, model), model), "id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, with the length and digest of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return round_trip(table(spark, data_dir, "documents"), model).select(
        F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids",
        F.length("text").alias("decoded_chars"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
