"""Encode texts with a SentencePiece BPE vocabulary, and decode them.

The frequent words of the corpus are encoded relationally: every substring of up to
the longest piece's length is joined to the piece table, the matches of a word form
its lattice, and a higher-order ``aggregate`` folds the lattice into pieces. The
model ranks its pieces as merges, so the fold applies the best-ranked merge of two
neighbours until none is left; a path of highest summed scores would give other
pieces than the model's own encoder. The resulting word list is bounded and goes to every
task, which looks words up and folds the lattices of the rest by itself.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from callwatch.llm import textblocks as tb
from callwatch.llm.tables import read, scratch, written

#: Words encoded ahead, at most: the most frequent ones.
DICTIONARY_WORDS = 200_000
#: Longer words are left to the tasks.
WORD_CHARS = 32
#: What the model writes for a space.
SPACE = "▁"


class Pieces(NamedTuple):
    """A vocabulary: ids and merge ranks of the pieces, ids of the 256 bytes, and every id's bytes."""

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]
    contents: list[bytes]


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece BPE model with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, ranks, byte_ids, contents = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[1:-1], 16)
            byte_ids[value] = i
            contents.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i):
            contents.append(b"")
        else:
            piece = piece.replace(SPACE, " ")
            ids[piece], ranks[piece] = i, -model.get_score(i)
            contents.append(piece.encode())
    if any("\n" in p or " " in p.lstrip(" ") for p in ids):
        raise ValueError("the model has pieces that reach over a word's end")
    return Pieces(ids, ranks, byte_ids, contents)


def prepared(text: Column) -> Column:
    """The text as the model reads it: with a space in front, unless it is empty."""
    text = F.replace(text, F.lit(SPACE), F.lit(" "))
    return F.when(text == "", text).otherwise(F.concat(F.lit(" "), text))


def word_spans(block: tb.Block) -> tb.Spans:
    """Words with the spaces before them; a line feed is a word of its own. No piece reaches over their ends."""
    space, feed = block.data == 0x20, block.data == 0x0A
    first = feed.copy()
    first[1:] |= feed[:-1] | (space[1:] & ~space[:-1])
    filled = np.diff(block.bounds) > 0
    first[block.bounds[:-1][filled]] = True
    starts = np.flatnonzero(first)
    owner = np.repeat(np.arange(len(block)), np.diff(np.searchsorted(starts, block.bounds)))
    return tb.Spans(starts, np.append(starts[1:], len(block.data))[: len(starts)], owner)


def word_counts(df: DataFrame, text: Column) -> DataFrame:
    """How often each word occurs in all texts."""
    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in tb.blocks(batch.column(0), 4 * tb.BLOCK_BYTES):
                strings, counts = tb.distinct_strings(block, word_spans(block))
                yield pa.RecordBatch.from_arrays([strings, pa.array(counts)], names=schema.names)

    return df.select(text.alias("text")).mapInArrow(count, schema).groupBy("word").agg(F.sum("n").alias("n"))


def frequent(words: DataFrame, most: int = DICTIONARY_WORDS) -> DataFrame:
    """The most frequent words, at most ``most``; equally frequent ones are taken or left together."""
    words = words.where(F.length("word") <= WORD_CHARS)
    # One row per distinct frequency below a thousand; all above are taken together.
    levels = words.groupBy(F.least("n", F.lit(1000)).alias("n")).count()
    total = F.sum("count").over(Window.orderBy(F.desc("n")))
    least = levels.withColumn("total", total).where(F.col("total") <= most).agg(F.min("n")).first()[0]
    return words.where(F.col("n") >= least) if least else words.limit(0)


def lattice(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Each word's matches in the piece table: ``word`` and ``edges`` of (rank, first, last, id)."""
    spark = words.sparkSession
    rows = [(p, pieces.ranks[p], i) for p, i in pieces.ids.items()]
    table = spark.createDataFrame(rows, "piece string, rank double, id int")
    longest = max(map(len, pieces.ids), default=1)
    starts = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("first"))
    ends = F.sequence(F.col("first") + 1, F.least(F.col("first") + longest, F.length("word")))
    parts = starts.select("word", "first", F.explode(ends).alias("last"))
    parts = parts.withColumn("piece", F.substring("word", F.col("first") + 1, F.col("last") - F.col("first")))
    # The vocabulary's size is the model's.
    edges = parts.join(F.broadcast(table), "piece")
    return edges.groupBy("word").agg(F.collect_list(F.struct("rank", "first", "last", "id")).alias("edges"))


def folded(edges: Column, length: Column) -> Column:
    """Ids of the word's pieces: merge the best-ranked neighbours until nothing merges."""

    def between(cuts: Column, e: Column) -> Column:
        return F.size(F.filter(cuts, lambda c: (c > e["first"]) & (c < e["last"])))

    def on(cuts: Column, e: Column, inner: int) -> Column:
        return F.array_contains(cuts, e["first"]) & F.array_contains(cuts, e["last"]) & (between(cuts, e) == inner)

    def merge(cuts: Column, _: Column) -> Column:
        best = F.array_min(F.filter(edges, lambda e: on(cuts, e, 1)))
        left = F.transform(F.array(best), lambda m: F.filter(cuts, lambda c: m.isNull() | (c <= m["first"]) | (c >= m["last"])))
        return F.get(left, F.lit(0))

    cuts = F.aggregate(F.sequence(F.lit(1), length), F.sequence(F.lit(0), length), merge)
    chosen = F.transform(F.array(cuts), lambda c: F.filter(edges, lambda e: on(c, e, 0)))
    ordered = F.array_sort(F.transform(F.get(chosen, F.lit(0)), lambda e: F.struct(e["first"], e["id"])))
    return F.transform(ordered, lambda e: e["id"])


def encoded_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``word`` and ``ids``; words with a character outside the vocabulary are left out."""
    known = F.size(F.filter("edges", lambda e: e["last"] - e["first"] == 1)) == F.length("word")
    return lattice(words, pieces).where(known).select("word", folded(F.col("edges"), F.length("word")).alias("ids"))


def encode_word(word: str, pieces: Pieces) -> list[int]:
    """The same fold for one word of any length, with bytes for unknown characters."""
    parts: list[str | None] = [*word]
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    ranks = pieces.ranks
    queue = [(ranks[pair], i, pair) for i in range(len(word) - 1) if (pair := word[i : i + 2]) in ranks]
    heapq.heapify(queue)
    while queue:
        _, i, pair = heapq.heappop(queue)
        j = after[i]
        if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != pair:
            continue
        parts[i], parts[j], after[i] = pair, None, after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < len(parts) and (joined := parts[left] + parts[after[left]]) in ranks:
                heapq.heappush(queue, (ranks[joined], left, joined))
    found: list[int] = []
    for part in parts:
        if part is not None:
            known = pieces.ids.get(part)
            found += [known] if known is not None else [pieces.byte_ids[b] for b in part.encode()]
    return found


class Dictionary(NamedTuple):
    """Encoded words: word k (hashes ascending) has ``ids[starts[k]:starts[k + 1]]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, words: DataFrame) -> Dictionary:
        """Collect a table of encoded words, whose size ``frequent`` bounds."""
        table = words.select("word", "ids").toArrow().combine_chunks()
        if not len(table):
            return cls(np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int32))
        names, lists = (c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in table.columns)
        hashes = np.concatenate([tb.span_hashes(b.data, b.bounds[:-1], b.bounds[1:]) for _, b in tb.blocks(names)])
        order = np.argsort(hashes)
        offsets = lists.offsets.to_numpy()
        length = np.diff(offsets)[order]
        ids = lists.values.to_numpy()[tb.gathered(offsets[:-1][order], length)]
        return cls(hashes[order], np.append(0, np.cumsum(length)), ids)

    def encode(self, block: tb.Block, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin."""
        words = word_spans(block)
        hashes, first, which = np.unique(tb.span_hashes(block.data, words.starts, words.ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        known = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        starts, length = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        starts[known], length[known] = self.starts[at[known]], self.starts[at[known] + 1] - self.starts[at[known]]
        data = block.data.tobytes()
        more: list[int] = []
        for k in np.flatnonzero(~known).tolist():
            ids = encode_word(data[words.starts[first[k]] : words.ends[first[k]]].decode("utf-8", "replace"), pieces)
            starts[k], length[k] = len(self.ids) + len(more), len(ids)
            more += ids
        places = tb.gathered(starts[which], length[which])
        new = places >= len(self.ids)
        ids = np.empty(len(places), np.int32)
        ids[~new], ids[new] = self.ids[places[~new]], np.array(more, np.int32)[places[new] - len(self.ids)]
        return ids, np.append(0, np.cumsum(np.bincount(words.owner, length[which], len(block)))).astype(np.int32)


def encoded(df: DataFrame, pieces: Pieces, text: str = "text", keep: list[str] | None = None, check: bool = False) -> DataFrame:
    """One row per row of ``df``: ``row`` and ``ids``, the pieces of the whole text. A null or empty text has none.

    ``check`` adds ``same_text``: whether the pieces decode to the very same text."""
    whole = prepared(tb.quoted(text).cast("string"))
    with scratch(df.sparkSession):
        words = written(word_counts(df, whole), "word-counts")
        dictionary = Dictionary.of(encoded_words(frequent(words), pieces))
    contents = Contents.of(pieces)

    def encode(block: tb.Block) -> list[pa.Array]:
        ids, starts = dictionary.encode(block, pieces)
        found = [pa.ListArray.from_arrays(pa.array(starts), pa.array(ids))]
        return [*found, contents.spell(ids, starts, block)] if check else found

    fields = [StructField("ids", ArrayType(IntegerType()))]
    if not check:
        return tb.map_texts(df, whole, keep or df.columns, fields, encode)
    kept = F.struct(*map(tb.quoted, keep or df.columns)).alias("row")
    # The model writes this character for a space, so it doesn't come back.
    lossless = ~F.coalesce(F.contains(tb.quoted(text).cast("string"), F.lit(SPACE)), F.lit(False))
    source = df.select(kept, lossless.alias("lossless"), whole.alias("text"))
    found = tb.map_texts(source, "text", ["row", "lossless"], [*fields, StructField("same", BooleanType())], encode)
    return found.select("row.row", "ids", (F.col("same") & F.col("row.lossless")).alias("same_text"))


class Contents(NamedTuple):
    """The bytes of all pieces: piece i is ``data[starts[i]:][:length[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, pieces: Pieces) -> Contents:
        length = np.array([len(c) for c in pieces.contents])
        return cls(np.frombuffer(b"".join(pieces.contents), np.uint8), np.cumsum(length) - length, length)

    def text(self, ids: np.ndarray) -> np.ndarray:
        return self.data[tb.gathered(self.starts[ids], self.length[ids])]

    def spell(self, ids: np.ndarray, starts: np.ndarray, block: tb.Block) -> np.ndarray:
        """Whether the ids of each text have its very bytes."""
        found = self.text(ids)
        ends = np.append(0, np.cumsum(self.length[ids]))[starts]
        return np.array([np.array_equal(found[a:b], block.data[c:d]) for a, b, c, d in zip(ends[:-1], ends[1:], block.bounds[:-1], block.bounds[1:], strict=True)], bool)


def decoded(df: DataFrame, pieces: Pieces, ids: str = "ids") -> DataFrame:
    """``df`` with a column ``decoded``: the text of each row's ids. Null ids give a null text."""
    contents = Contents.of(pieces)

    @F.pandas_udf("string")
    def decode(rows):
        def one(row):
            if row is None:
                return None
            return contents.text(row).tobytes().decode("utf-8", "replace").removeprefix(" ")

        return rows.map(one)

    return df.withColumn("decoded", decode(tb.quoted(ids)))


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to the very same text."""
    pieces = load_pieces(model_path())
    found = encoded(read(spark, tables_dir, "documents"), pieces, keep=["doc_id"], check=True)
    return found.select("row.doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "same_text")


def with_pieces(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their piece ids in a column ``piece_ids`` (replacing one of that name)."""
    found = encoded(documents, load_pieces(model_path()))
    columns = [F.col("row").getField(c).alias(c) for c in documents.columns if c != "piece_ids"]
    return found.select(*columns, F.col("ids").alias("piece_ids"))
