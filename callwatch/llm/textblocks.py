"""NumPy views of text columns: the bytes of many texts at once, their word and
line spans, and hashes of those spans.

A block holds the UTF-8 bytes of consecutive texts of one Arrow batch. Blocks
are cut at about a megabyte of text (a longer text is a block of its own), so
a task's memory does not depend on the size of its input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BLOCK_BYTES = 1 << 20

#: Constants of the span hash: an odd multiplier, its inverse modulo 2**64, and a random value for each byte.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Block(NamedTuple):
    """Texts as one byte array; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, marks: np.ndarray) -> np.ndarray:
        """Marked bytes per text."""
        return np.diff(np.searchsorted(np.flatnonzero(marks), self.bounds))

    def text(self, i: int) -> str:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes().decode("utf-8", "replace")


class Spans(NamedTuple):
    """Words or lines: byte positions, and the text that each lies in."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray

    def per_text(self, block: Block) -> np.ndarray:
        return np.bincount(self.owner, minlength=len(block))


def quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, Block]]:
    """The texts (null counts as empty) in blocks, each with the position of its first text."""
    texts = texts.fill_null("")
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, Block(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def map_texts(
    df: DataFrame, text: str | Column, keep: list[str], fields: list[StructField], describe: Callable[[Block], list]
) -> DataFrame:
    """One row per row of ``df``: ``row``, a struct of the columns in ``keep``, and
    the values ``describe`` returns for the texts of a block, one sequence per field.

    The struct keeps the caller's columns apart from the results, whatever their names.
    """
    text = text if isinstance(text, Column) else quoted(text)
    source = df.select(F.struct(*map(quoted, keep)).alias("row"), text.cast("string").alias("text"))
    schema = StructType([StructField("row", source.schema["row"].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in blocks(batch.column("text")):
                rows = batch.column("row").slice(first, len(block))
                yield pa.RecordBatch.from_arrays([rows, *map(pa.array, describe(block))], names=schema.names)

    return source.mapInArrow(run, schema)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup of 256 booleans that is true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


WHITE_SPACE = byte_table((0x09, 0x0D), (0x20, 0x20))


def word_spans(block: Block, inside: np.ndarray) -> Spans:
    """Maximal runs of bytes marked in ``inside``; a run never leaves its text."""
    filled = block.bounds[:-1][np.diff(block.bounds) > 0]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[filled] = inside[filled]
    last[:-1] &= ~inside[1:]
    last[filled[1:] - 1] = inside[filled[1:] - 1]
    starts = np.flatnonzero(first)
    owner = np.repeat(np.arange(len(block)), np.diff(np.searchsorted(starts, block.bounds)))
    return Spans(starts, np.flatnonzero(last) + 1, owner)


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where characters of scripts without spaces between words begin and end, and where their punctuation begins."""
    at = np.flatnonzero(data >= 0xE0)
    one, two, three = (data[np.minimum(at + k, len(data) - 1)] for k in range(3))
    # U+3000 to U+303F but for the signs that stand for a character, and the full-width forms of ASCII punctuation.
    marks = (one == 0xE3) & (two == 0x80) & ~((three >= 0x85) & (three <= 0x87))
    marks |= (one == 0xEF) & (two == 0xBC) & ((three <= 0x8F) | ((three >= 0x9A) & (three <= 0xA0)))
    east_asian = ((one >= 0xE3) & (one <= 0xE9)) | ((one == 0xF0) & (two >= 0xA0))
    thai_lao = (one == 0xE0) & (two >= 0xB8) & (two <= 0xBB)
    burmese_khmer = (one == 0xE1) & ((two <= 0x82) | (two == 0x9E) | (two == 0x9F))
    single = (east_asian | thai_lao | burmese_khmer) & ~marks
    return at[single], at[single] + np.where(one[single] == 0xF0, 4, 3), at[marks]


def words_or_characters(block: Block, inside: np.ndarray) -> Spans:
    """Like ``word_spans``, but every character of Chinese, Japanese, Thai and other scripts
    without spaces is a word of its own."""
    starts, ends, marks = _unspaced(block.data)
    if not len(starts) + len(marks):
        return word_spans(block, inside)
    inside = inside.copy()
    inside[marks[:, None] + np.arange(3)] = False
    words = word_spans(block, inside)
    cuts = np.union1d(starts, ends[ends < len(inside)])
    cuts = np.setdiff1d(cuts[(cuts > 0) & inside[cuts] & inside[cuts - 1]], words.starts, assume_unique=True)
    starts = np.union1d(words.starts, cuts)
    owner = np.repeat(np.arange(len(block)), np.diff(np.searchsorted(starts, block.bounds)))
    return Spans(starts, np.union1d(words.ends, cuts), owner)


def line_spans(block: Block) -> Spans:
    """The pieces between line feeds, empty ones left out."""
    return word_spans(block, block.data != 0x0A)


def _power(base: int, length: int) -> np.ndarray:
    if len(_powers[base]) < length:
        factors = np.full(max(length, BLOCK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def gathered(starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes of consecutive runs, one after another."""
    return np.repeat(starts - np.cumsum(length) + length, length) + np.arange(length.sum())


def distinct_strings(block: Block, spans: Spans) -> tuple[pa.Array, np.ndarray]:
    """The different strings among the spans, and how often each occurs."""
    _, first, counts = np.unique(span_hashes(block.data, spans.starts, spans.ends), return_index=True, return_counts=True)
    length = spans.ends[first] - spans.starts[first]
    offsets = np.append(0, np.cumsum(length)).astype(np.int32)
    data = block.data[gathered(spans.starts[first], length)]
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data)), counts


def text_hash(text: str) -> int:
    """The span hash of a whole string."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words inside one text, and the position of each first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    first = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return mixed(total[first]), first


def lowered(data: np.ndarray) -> np.ndarray:
    """ASCII capitals turned to small letters."""
    return np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)


class HashSet(NamedTuple):
    """Finds the few hashes of a small set among very many: a table of their low bits, then a search."""

    values: np.ndarray
    low: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> HashSet:
        low = np.zeros(1 << 18, bool)
        low[(values & np.uint64(len(low) - 1)).astype(np.int64)] = True
        return cls(np.unique(values), low)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are in the set, and their index in ``values``."""
        if not len(self.values):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.low[(hashes & np.uint64(len(self.low) - 1)).astype(np.int64)])
        index = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        same = self.values[index] == hashes[at]
        return at[same], index[same]


def keyed(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes made different between texts, so that equal values mean equal spans of one text."""
    return hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1))
