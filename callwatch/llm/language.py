"""Language identification with bit-sliced Bloom filters of n-grams.

All languages share one Bloom filter whose slots hold a bit mask of languages
instead of a single bit, so that one look-up returns every language that
contains an n-gram. A text's language is the one that contains most of its n-grams,
after taking off the hits expected from the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from callwatch.llm import textblocks as tb
from callwatch.llm.tables import held_out, read

#: Labelled documents to learn from, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: N-grams kept for each language, at most: the most frequent ones.
GRAMS_PER_LANGUAGE = 20_000
#: An n-gram belongs to a language if its rate there is at least this share of its highest rate anywhere.
LEAST_RATE = 0.4
UNKNOWN = "und"

_LETTERS = tb.byte_table((0x61, 0x7A), (0x80, 0xFF))


def _grams(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of lower-cased words, with at most a space on either side, and their texts."""
    letters = _LETTERS[block.data]
    data = np.where(letters, block.data, 0x20).astype(np.uint32)
    n = max(0, len(data) - 3)
    inside = letters[1 : n + 1] & letters[2 : n + 2]
    for back in (1, 2, 3):  # n-grams that would reach into the next text
        at = block.bounds[1:-1] - back
        inside[at[(at >= 0) & (at < n)]] = False
    at = np.flatnonzero(inside)
    grams = data[at] | data[at + 1] << 8 | data[at + 2] << 16 | data[at + 3] << 24
    return grams, np.repeat(np.arange(len(block)), np.diff(np.searchsorted(at, block.bounds)))


class Filter(NamedTuple):
    """``slots``: masks of up to 64 languages per row; ``errors``: each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: np.ndarray, language: np.ndarray) -> Filter:
        """A filter holding each n-gram for the language with the given number."""
        size = 1 << max(10, int(np.ceil(np.log2(8 * len(grams) + 1))))
        slots = np.zeros((max(1, -(-len(languages) // 64)), size), np.uint64)
        for slot in cls._slots(grams, size):
            np.bitwise_or.at(slots, (language // 64, slot), np.uint64(1) << (language % 64).astype(np.uint64))
        filled = [np.mean(slots[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))]
        return cls(languages, slots, np.array(filled) ** 2)

    @staticmethod
    def _slots(grams: np.ndarray, size: int) -> list[np.ndarray]:
        mixed = tb.mixed(grams.astype(np.uint64))
        return [(part & np.uint64(size - 1)).astype(np.int64) for part in (mixed, mixed >> np.uint64(32))]

    def hits(self, grams: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """Texts x languages: the n-grams a language contains, corrected for false positives."""
        one, two = self._slots(grams, self.slots.shape[1])
        masks = self.slots[:, one] & self.slots[:, two]
        counts = np.column_stack([
            np.bincount(owner[(masks[k // 64] >> np.uint64(k % 64) & np.uint64(1)).astype(bool)], minlength=texts)
            for k in range(len(self.languages))
        ])
        total = np.bincount(owner, minlength=texts)[:, None]
        return np.maximum(0, (counts - total * self.errors) / np.maximum(1 - self.errors, 1e-9))


def learn(documents: DataFrame, text: str = "text", lang: str = "lang", max_documents: int = TRAINING_DOCUMENTS) -> Filter:
    """Build the filter from texts with a known language.

    Reads at most ``max_documents`` of them (those with the lowest hash of ``doc_id``);
    n-grams are counted per language by Spark, and only the kept ones reach the driver.
    """
    labelled = documents.where(tb.quoted(lang).isNotNull() & tb.quoted(text).isNotNull() & F.col("doc_id").isNotNull())
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents).distinct()
    texts = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select(tb.quoted(lang).alias("lang"), F.lower(tb.quoted(text)).alias("text"))
    counted = StructType([StructField("lang", StringType()), StructField("gram", LongType()), StructField("n", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for first, block in tb.blocks(batch.column("text")):
                grams, owner = _grams(block)
                known, number = np.unique(names[first : first + len(block)].astype(str), return_inverse=True)
                cell, n = np.unique(number[owner].astype(np.uint64) << np.uint64(32) | grams, return_counts=True)
                found = pa.array(known[(cell >> np.uint64(32)).astype(np.int64)], pa.string())
                yield pa.RecordBatch.from_arrays([found, pa.array((cell & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], names=counted.names)

    rates = (
        texts.mapInArrow(count, counted).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
        .withColumn("best", F.max("rate").over(Window.partitionBy("gram")))
        .where(F.col("rate") >= LEAST_RATE * F.col("best"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
        .where(F.col("place") <= GRAMS_PER_LANGUAGE)
    )
    # Bounded by GRAMS_PER_LANGUAGE for each language.
    rows = rates.select("lang", "gram").toPandas()
    languages = sorted(set(rows["lang"]))
    return Filter.of(languages, rows["gram"].to_numpy(np.int64), np.searchsorted(languages, rows["lang"]) if languages else np.zeros(0, np.int64))


def identified(df: DataFrame, languages: Filter, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``df``: ``row``, ``language`` and ``score``.

    The score is the winner's part of the two best languages' n-grams. A null text,
    one without a letter, or an empty filter gives "und" and 0; a text with letters but without a known
    n-gram gives the first language and 0; of equal languages the first by name wins."""

    def decide(block: tb.Block) -> list:
        if not languages.languages:
            return [pa.array([UNKNOWN] * len(block)), np.zeros(len(block))]
        grams, owner = _grams(block)
        hits = languages.hits(grams, owner, len(block))
        best = hits.argmax(axis=1)
        ordered = np.sort(np.column_stack([hits, np.zeros(len(block))]), axis=1)
        score = ordered[:, -1] / np.maximum(ordered[:, -1] + ordered[:, -2], 1e-9)
        names = [languages.languages[k] for k in best]
        for i in np.flatnonzero(block.count((block.data >= 0x61) & (block.data <= 0x7A)) == 0):
            if not any(map(str.isalpha, block.text(i))):
                names[i], score[i] = UNKNOWN, 0.0
        return [pa.array(names, pa.string()), score]

    fields = [StructField("language", StringType()), StructField("score", DoubleType())]
    return tb.map_texts(df, F.lower(tb.quoted(text)), keep or df.columns, fields, decide)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language as predicted from its whole text by a filter of the other documents."""
    documents = read(spark, tables_dir, "documents")
    found = identified(documents, learn(documents.where(~held_out())), keep=["doc_id"])
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), F.col("language").alias("lang_pred"), "score")
