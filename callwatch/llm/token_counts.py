"""Count the tokens that a SentencePiece model makes of every text, without listing them.

A token never reaches over the end of a word, so a text has as many tokens as its words
have. Looking a word up takes two tiers. The words found in most parts of the corpus are
encoded once and their lengths go to every task as a compact hash table. Other words are
encoded where they occur, and each Python worker remembers their lengths for its next
texts and tasks. Words are never shuffled: the frequent ones are found by sketches of
bounded size, one per task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from callwatch.llm import textblocks as tb
from callwatch.llm.sentence_pieces import load_pieces, model_path, prepared, word_spans
from callwatch.llm.tables import read

#: Words in the table that all tasks get, and words that a sketch tracks to find them.
TABLE_WORDS, TRACKED_WORDS = 30_000, 45_000
#: Sketches are merged in so many groups before the last merge.
SKETCH_GROUPS = 256
#: Longer words are too rare for the table.
TABLE_WORD_BYTES = 64
#: Lengths that a Python worker remembers; then it starts afresh.
REMEMBERED_WORDS = 300_000
#: Documents with more tokens are over the limit of the report.
TOKEN_LIMIT = 4096


class LengthTable(NamedTuple):
    """A hash table with open addressing: word hashes (0: free) and their numbers of tokens."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, lengths: np.ndarray) -> LengthTable:
        """At most half of the places are taken, so that searches end soon."""
        hashes, first = np.unique(hashes, return_index=True)
        lengths = lengths[first][hashes != 0]
        hashes = hashes[hashes != 0]
        size = 1 << max(4, int(2 * len(hashes)).bit_length())
        table = cls(np.zeros(size, np.uint64), np.zeros(size, np.int32))
        place = hashes & np.uint64(size - 1)
        while len(hashes):
            free = table.hashes[place] == 0
            taken, one = np.unique(place[free], return_index=True)
            table.hashes[taken], table.lengths[taken] = hashes[free][one], lengths[free][one]
            left = table.hashes[place] != hashes
            hashes, lengths, place = hashes[left], lengths[left], (place[left] + np.uint64(1)) & np.uint64(size - 1)
        return table

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of tokens of each word, -1 for words that aren't in the table."""
        mask = np.uint64(len(self.hashes) - 1)
        place = hashes & mask
        held = self.hashes[place]
        found = np.where(held == hashes, self.lengths[place], -1)
        open_ = np.flatnonzero((held != hashes) & (held != 0))
        place = place[open_]
        while len(open_):
            place = (place + np.uint64(1)) & mask
            held = self.hashes[place]
            same = held == hashes[open_]
            found[open_[same]] = self.lengths[place[same]]
            more = ~same & (held != 0)
            open_, place = open_[more], place[more]
        return found


@functools.lru_cache(maxsize=4)
def _worker(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, dict[int, int]]:
    """The encoder of this Python process and the word lengths that it remembers."""
    return sentencepiece.SentencePieceProcessor(model_proto=model), {}


def word_lengths(encoder: sentencepiece.SentencePieceProcessor, words: list[str]) -> list[int]:
    """Tokens of single words. The encoder puts a space before each text: it takes the place of a
    word's own first space, or else stands before a line feed that no token crosses."""
    spaced = [w.startswith(" ") for w in words]
    texts = [w[1:] if own else "\n" + w for w, own in zip(words, spaced, strict=True)]
    # An encoder makes nothing of an empty text, but one token of a space alone.
    return [len(ids) - (0 if own else 2) if text else 1 for ids, own, text in zip(encoder.encode(texts, num_threads=1), spaced, texts, strict=True)]


def frequent_words(df: DataFrame, text: Column, most: int = TABLE_WORDS) -> list[str]:
    """The words that most blocks of the texts hold, at most ``most``.

    Every task reduces its words to a sketch of bounded size."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in tb.blocks(batch.column(0), 4 * tb.BLOCK_BYTES):
                words = word_spans(block)
                short = words.ends - words.starts <= TABLE_WORD_BYTES
                strings, _ = tb.distinct_strings(block, tb.Spans(*(x[short] for x in words)))
                yield pa.RecordBatch.from_arrays([strings], names=["word"])

    words = df.select(text.alias("text")).mapInArrow(distinct, "word string")
    part = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part")
    sketches = words.groupBy(part).agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("sketch"))
    # Grouped by a constant, so that no sketches give no row.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED_WORDS})").alias("sketch"))
    found = merged.select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {most})"))).collect()
    return [x["item"] for x in found if x["item"] is not None]


def with_token_counts(df: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``df``: ``row`` (its columns, or those in ``keep``), ``n_bytes`` (UTF-8)
    and ``n_tokens`` of the whole text, as the model's own encoder gives them without
    begin and end tokens. A null or empty text has none of either."""
    load_pieces(model_file)  # Refuses models whose tokens reach over a word's end.
    with open(model_file, "rb") as file:
        model = file.read()
    whole = prepared(tb.quoted(text).cast("string"))
    words = frequent_words(df, whole)
    hashes = np.array([tb.text_hash(w) for w in words], np.uint64)
    table = LengthTable.of(hashes, np.array(word_lengths(_worker(model)[0], words), np.int32))

    def count(block: tb.Block) -> list[np.ndarray]:
        encoder, remembered = _worker(model)
        words = word_spans(block)
        hashes = tb.span_hashes(block.data, words.starts, words.ends)
        lengths = table.find(hashes)
        missed = np.flatnonzero(lengths < 0)
        distinct, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
        known = [remembered.get(h) for h in distinct.tolist()]
        new = [k for k, n in enumerate(known) if n is None]
        data = block.data.tobytes()
        places = missed[first[new]]
        strings = [data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist(), strict=True)]
        if len(remembered) + len(new) > REMEMBERED_WORDS:
            remembered.clear()
        for k, n in zip(new, word_lengths(encoder, strings), strict=True):
            known[k] = remembered[int(distinct[k])] = n
        lengths[missed] = np.array(known, np.int64)[which]
        return [np.bincount(words.owner, lengths, len(block)).astype(np.int64)]

    kept = [*map(tb.quoted, keep or df.columns)]
    n_bytes = F.coalesce(F.octet_length(tb.quoted(text).cast("string")), F.lit(0)).cast("long")
    source = df.select(F.struct(*kept).alias("row"), n_bytes.alias("n_bytes"), whole.alias("text"))
    found = tb.map_texts(source, "text", ["row", "n_bytes"], [StructField("n_tokens", LongType())], count)
    return found.select("row.row", "row.n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it has more tokens than a context of 4,096 holds."""
    found = with_token_counts(read(spark, tables_dir, "documents"), model_path(), keep=["doc_id"])
    return found.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
