"""Counts that describe a text: its words, symbols, lines and repetitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from callwatch.llm import textblocks as tb

#: Words in the windows whose repetition counts.
WINDOW_WORDS = 8

COUNTS = [
    "n_chars",  # code points
    "n_words",  # runs without ASCII white space
    "word_chars",  # code points in words
    "n_symbols",  # characters of # * $ % & | < >
    "n_lines",  # lines with a word
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in 8-word windows found twice or more
    "n_distinct_words",
    "n_word_repeats",  # words equal to the word before
    "n_upper",  # ASCII capitals
    "n_letters",  # ASCII letters and all other non-ASCII characters
    "n_digits",
    "n_exclaims",
    "n_stops",  # . ! ? : ; ,
    "n_marked_words",  # words that end in a symbol or an exclamation mark
    "n_bare_words",  # words without a letter or digit
]

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?:;,")] = True
_UPPER = tb.byte_table((0x41, 0x5A))
_DIGITS = tb.byte_table((0x30, 0x39))
#: First bytes of characters; continuation bytes are 0x80 to 0xBF.
_CHARACTERS = tb.byte_table((0x00, 0x7F), (0xC0, 0xFF))
_LETTERS = tb.byte_table((0x41, 0x5A), (0x61, 0x7A), (0xC0, 0xFF))


def _distinct(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Distinct values per text."""
    keys = np.sort((tb.keyed(hashes, owner) & ~np.uint64(0xFFFF)) | (owner % 65536).astype(np.uint64))
    new = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return np.bincount((new & np.uint64(0xFFFF)).astype(np.int64), minlength=texts)[:texts]


def _repeated_words(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Words per text that lie in a window found twice or more in it."""
    keys, first = tb.windows(hashes, owner, WINDOW_WORDS)
    keys = tb.keyed(keys, owner[first])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.union1d(first[order[1:][same]], first[order[:-1][same]])
    cover = np.zeros(len(hashes) + 1, np.int64)
    cover[found] += 1
    cover[found + WINDOW_WORDS] -= 1
    return np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=texts)


def describe(block: tb.Block) -> list[np.ndarray]:
    """The counts named in ``COUNTS`` for every text of a block."""
    data, n = block.data, len(block)
    solid = ~tb.WHITE_SPACE[data]
    words = tb.word_spans(block, solid)
    hashes = tb.span_hashes(data, words.starts, words.ends)
    lines = tb.line_spans(block)
    before = np.searchsorted(words.starts, [lines.starts, lines.ends])
    filled = before[0] < before[1]
    lines = tb.Spans(*(x[filled] for x in lines))
    n_lines = lines.per_text(block)
    line_hashes = tb.span_hashes(data, lines.starts, lines.ends)
    repeats = (hashes[1:] == hashes[:-1]) & (words.owner[1:] == words.owner[:-1])
    named = np.searchsorted(np.flatnonzero(_LETTERS[data] | _DIGITS[data]), [words.starts, words.ends])
    final = data[words.ends - 1]
    return [
        block.count(_CHARACTERS[data]),
        words.per_text(block),
        block.count(_CHARACTERS[data] & solid),
        block.count(_SYMBOLS[data]),
        n_lines,
        n_lines - _distinct(line_hashes, lines.owner, n),
        _repeated_words(hashes, words.owner, n),
        _distinct(hashes, words.owner, n),
        np.bincount(words.owner[1:][repeats], minlength=n),
        block.count(_UPPER[data]),
        block.count(_LETTERS[data]),
        block.count(_DIGITS[data]),
        block.count(data == ord("!")),
        block.count(_STOPS[data]),
        np.bincount(words.owner[_SYMBOLS[final] | (final == ord("!"))], minlength=n),
        np.bincount(words.owner[named[0] == named[1]], minlength=n),
    ]


def with_statistics(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``df``: ``row`` (its columns, or those in ``keep``) and the
    counts of its whole text. A null or empty text has zero for every count."""
    fields = [StructField(name, LongType()) for name in COUNTS]
    return tb.map_texts(df, text, keep or df.columns, fields, describe)
