"""Helpers shared by the text operators: saved tables, byte views of Arrow columns, word hashes."""

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from placewise.sources.storage import new_run_folder

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it from there.

    Later steps then start from files that outlive any executor.
    """
    path = new_run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_KEPT: dict[str, Any] = {}


def kept(name: str, make: Callable[[], Any]) -> Any:
    """``make()``, kept by this worker process for its next tasks until ``release_kept``."""
    if name not in _KEPT:
        _KEPT[name] = make()
    return _KEPT[name]


def release_kept() -> None:
    """Free what earlier tasks of this worker process kept, for work that needs the memory and not the things."""
    if _KEPT:
        _KEPT.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library may keep freed memory; glibc can return it
        if trim:
            trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """The finalizer of the splitmix64 generator: a bijection that scatters 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_POWERS = {"n": 0}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, at least ``n + 1`` of each."""
    if _POWERS["n"] <= n:
        size = max(1 << 16, 1 << (n + 1).bit_length())
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[key] = np.cumprod(steps, dtype=np.uint64)
        _POWERS["n"] = size
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``, equal for equal spans."""
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """Each value of a binary column without nulls as an array of bytes, not copied."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1] if len(column) else []
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    for a, b in zip(at[:-1], at[1:]):
        yield data[a:b]


def word_hashes(data: np.ndarray, window: int = 1 << 20) -> np.ndarray:
    """A hash for each word of a UTF-8 text, in order.

    A-Z count as a-z; words are parted by ASCII white space.  Long texts are
    read window by window, each cut before its last unfinished word.
    """
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(data):
        size = window
        while True:
            part = _LOWER[data[at : at + size]]
            if at + size >= len(data):
                break
            spaces = np.flatnonzero(_SPACE[part])
            if len(spaces):
                part = part[: spaces[-1] + 1]
                break
            size *= 2
        edges = np.flatnonzero(np.diff(~_SPACE[part], prepend=False, append=False))
        found.append(span_hashes(part, edges[::2], edges[1::2]))
        at += len(part)
    return np.concatenate(found)


def text_blocks(df: pd.DataFrame, chars: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """Runs of rows whose ``text`` holds about ``chars`` characters, or one longer text."""
    blocks = np.cumsum(df["text"].str.len().to_numpy(dtype=np.int64)) // chars
    edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(df)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield df.iloc[a:b]


class WordIds:
    """Token ids of whole texts, where the ids of a text are those of its words in order.

    ``words`` parts a text and ``encode_words`` gives the ids of new words.  The
    ids of each distinct word are found once and kept, until there are more
    than ``limit`` words.
    """

    def __init__(self, words: Callable[[str], list[str]], encode_words: Callable[[list[str]], list], limit: int = 800_000):
        self.words, self.encode_words, self.limit = words, encode_words, limit
        self.clear()

    def clear(self) -> None:
        """Forget all words, which frees their memory."""
        self.places, self.ids, self.used = {}, np.empty(1 << 20, np.uint32), 0
        self.starts, self.sizes = np.empty(1 << 16, np.int64), np.empty(1 << 16, np.int64)

    def _learn(self, words: Iterable[str]) -> None:
        new = [w for w in words if w not in self.places]
        found, n = self.encode_words(new) if new else [], len(self.places)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.used + np.cumsum(sizes)
        while n + len(new) > len(self.sizes):
            self.starts, self.sizes = (np.concatenate([a, np.empty_like(a)]) for a in (self.starts, self.sizes))
        while len(ends) and ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.places.update(zip(new, range(n, n + len(new))))
        self.starts[n : n + len(new)], self.sizes[n : n + len(new)] = ends - sizes, sizes
        if len(ends):
            self.ids[self.used : ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
            self.used = int(ends[-1])

    def _joined(self, at: np.ndarray) -> np.ndarray:
        """The ids of the words at these places, one after the other."""
        size = self.sizes[at]
        ends = np.cumsum(size)
        return self.ids[np.repeat(self.starts[at] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.places) > self.limit:
            self.clear()
        words = [self.words(t) for t in texts]
        self._learn(set().union(*words))
        return [self._joined(np.fromiter(map(self.places.__getitem__, each), np.int64, len(each))) for each in words]


class SpacedWordIds(WordIds):
    """Token ids for tokenizers whose tokens never span white space.

    Arrow parts the texts at ASCII white space and numbers their distinct words,
    so Python sees each of these once.  Other white space stays inside a word,
    where the tokenizer itself parts it.
    """

    def __init__(self, encode_words: Callable[[list[str]], list], limit: int = 800_000):
        super().__init__(str.split, encode_words, limit)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.places) > self.limit:
            self.clear()
        parted = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = parted.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self._learn(distinct)
        places = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        at = places[words.indices.to_numpy()]
        ends = np.cumsum(parted.value_lengths().to_numpy())
        return [self._joined(at[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
