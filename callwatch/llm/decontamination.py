"""Find benchmark items inside training documents.

The items form a small BM25 index; every passage of every document is a query to it.
Term weights are divided by the score an item gives itself, so that 1 means all of
an item's words. As in block-max WAND, the items lie in blocks, and each term keeps
the highest weight it has in a block: only blocks whose summed maxima reach the
threshold are opened and scored. All items above the threshold are returned, then
checked for the words of the item's question and answer in their order. Items of a
few words must be repeated whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from callwatch.llm import textblocks as tb
from callwatch.llm.tables import read

K1, B = 1.2, 0.75
#: Items whose highest term weights are kept together.
BLOCK_ITEMS = 8
#: Items in one index at most; more items make several indexes, each asked by all documents.
#: Term frequencies and the mean length are those of all items, so scores don't depend on the parts.
INDEX_ITEMS = 20_000
#: Passages times blocks of items whose bounds are summed at once.
CELLS = 1 << 21
#: Parts of shorter items are too common to tell a leak by: the whole question must stand in the passage, then the answer.
PARTLY_FROM_WORDS = 8
#: Share of an item's own BM25 score that a passage must reach, and of its question and answer that it must repeat.
SCORE, QUESTION_OVERLAP, ANSWER_OVERLAP = 0.5, 0.5, 0.5

_WORD_BYTES = tb.byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

HIT = StructType([
    StructField("item_id", LongType()),
    StructField("first_word", LongType()),
    StructField("score", DoubleType()),
    StructField("question_overlap", DoubleType()),
    StructField("answer_overlap", DoubleType()),
])


def _words(block: tb.Block) -> tuple[np.ndarray, tb.Spans]:
    data = tb.lowered(block.data)
    words = tb.words_or_characters(block, _WORD_BYTES[data])
    return tb.span_hashes(data, words.starts, words.ends), words


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _words(tb.Block(data, np.array([0, len(data)])))[0]


def question_and_answer(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of an item's question and answer: the answer follows the last "answer:" or
    question mark; without one it is the last fifth of the words."""
    marks = list(re.finditer(r"(?i)\banswer\s*:|[?\uFF1F]", text))
    if marks and len(answer := _hashes(text[marks[-1].end() :])):
        return _hashes(text[: marks[-1].start()]), answer
    words = _hashes(text)
    cut = len(words) - max(1, len(words) // 5)
    return words[:cut], words[cut:]


class Lists(NamedTuple):
    """For each term a list of (place, weight): list t is ``starts[t]:starts[t + 1]``."""

    starts: np.ndarray
    place: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, terms: int, term: np.ndarray, place: np.ndarray, weight: np.ndarray) -> Lists:
        order = np.lexsort((place, term))
        return cls(np.searchsorted(term[order], np.arange(terms + 1)), place[order], weight[order])

    def all(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries of the given terms, and for each the index of its term in ``terms``."""
        length = self.starts[terms + 1] - self.starts[terms]
        which = np.repeat(np.arange(len(terms)), length)
        return np.repeat(self.starts[terms] - np.cumsum(length) + length, length) + np.arange(length.sum()), which


class Index(NamedTuple):
    ids: list[int]
    terms: tb.HashSet
    postings: Lists
    maxima: Lists
    parts: list[tuple[np.ndarray, np.ndarray]]
    longest: int


class ItemStatistics(NamedTuple):
    """Number, mean and greatest length of all items with a word, and how many items hold each of some terms (ascending)."""

    items: int
    mean_length: float
    longest: int
    terms: np.ndarray
    held: np.ndarray


def item_statistics(items: DataFrame, part: DataFrame) -> ItemStatistics:
    """Counts over all ``items`` for the terms of a ``part`` of them."""
    schema = StructType([StructField("term", LongType()), StructField("words", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in tb.blocks(batch.column(0)):
                hashes, words = _words(block)
                terms = [np.unique(hashes[words.owner == i]) for i in range(len(block))]
                lengths = words.per_text(block)
                # A row for each term of an item, and one without a term for its length.
                term = pa.array(np.concatenate(terms).view(np.int64))
                rows = pa.concat_arrays([term, pa.nulls(len(block), pa.int64())])
                yield pa.RecordBatch.from_arrays([rows, pa.array(np.append(np.zeros(len(term), np.int64), lengths))], names=schema.names)

    def counted(texts: DataFrame) -> DataFrame:
        return texts.select(F.lower("text")).mapInArrow(count, schema)

    whole = counted(items)
    total, mean, longest = whole.where("term IS NULL AND words > 0").agg(F.count("*"), F.avg("words"), F.max("words")).first()
    held = whole.where("term IS NOT NULL").groupBy("term").agg(F.count("*").alias("held"))
    # As many rows as the items of one index have terms.
    table = held.join(counted(part).select("term").distinct(), "term").toArrow()
    terms, held = table.column("term").to_numpy().view(np.uint64), table.column("held").to_numpy()
    order = np.argsort(terms)
    return ItemStatistics(total, mean or 1.0, longest or 0, terms[order], held[order])


def build_index(items: list[tuple[int, str]], statistics: ItemStatistics | None = None) -> Index:
    """Index (id, text) pairs; items without a word are left out. Without ``statistics`` the items count as all there are."""
    worded = [(i, text, words) for i, text in items if len(words := _hashes(text or ""))]
    lengths = np.array([len(w) for *_, w in worded])
    counted = [np.unique(w, return_counts=True) for *_, w in worded]
    terms = tb.HashSet.of(np.concatenate([w for w, _ in counted]) if counted else np.zeros(0, np.uint64))
    item = np.repeat(np.arange(len(counted)), [len(w) for w, _ in counted]).astype(np.int64)
    term = np.searchsorted(terms.values, np.concatenate([w for w, _ in counted])) if counted else item
    tf = np.concatenate([n for _, n in counted]) if counted else item
    if statistics is None:
        held = np.bincount(term, minlength=len(terms.values))
        statistics = ItemStatistics(len(worded), lengths.mean() if counted else 1.0, int(lengths.max(initial=0)), terms.values, held)
    held = statistics.held[np.searchsorted(statistics.terms, terms.values)]
    idf = np.log1p((statistics.items - held + 0.5) / (held + 0.5))
    length = lengths[item] / statistics.mean_length if counted else item
    weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length))
    weight = weight / np.bincount(item, weight, len(worded))[item]
    postings = Lists.of(len(terms.values), term, item, weight)
    cell, inverse = np.unique(term * (len(worded) + 1) + item // BLOCK_ITEMS, return_inverse=True)
    highest = np.zeros(len(cell))
    np.maximum.at(highest, inverse, weight)
    maxima = Lists.of(len(terms.values), cell // (len(worded) + 1), cell % (len(worded) + 1), highest)
    parts = [question_and_answer(text) for _, text, _ in worded]
    return Index([i for i, *_ in worded], terms, postings, maxima, parts, max(statistics.longest, PARTLY_FROM_WORDS))


def retrieve(index: Index, passage: np.ndarray, term: np.ndarray, passages: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (passage, item, score) that reach the threshold, for distinct (passage, term) pairs in order."""
    step = max(1, CELLS // max(1, -(-len(index.ids) // BLOCK_ITEMS)))
    found = []
    for first in range(0, passages, step):
        part = slice(*np.searchsorted(passage, [first, first + step]))
        here, item, score = _retrieve(index, passage[part] - first, term[part], min(step, passages - first))
        found.append((here + first, item, score))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _retrieve(index: Index, passage: np.ndarray, term: np.ndarray, passages: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    blocks = -(-len(index.ids) // BLOCK_ITEMS)
    at, which = index.maxima.all(term)
    bounds = np.bincount(passage[which] * blocks + index.maxima.place[at], index.maxima.weight[at], passages * blocks)
    is_open = bounds >= SCORE - 1e-9
    some = is_open.reshape(passages, blocks).any(axis=1)[passage]
    passage, term = passage[some], term[some]
    at, which = index.postings.all(term)
    item = index.postings.place[at]
    scored = is_open[passage[which] * blocks + item // BLOCK_ITEMS]
    cell, inverse = np.unique(passage[which[scored]] * len(index.ids) + item[scored], return_inverse=True)
    scores = np.bincount(inverse, index.postings.weight[at[scored]], len(cell))
    enough = scores >= SCORE - 1e-9
    return cell[enough] // len(index.ids), cell[enough] % len(index.ids), scores[enough]


def overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of a part's three-word sequences (of its words, if it has fewer) that the passage repeats."""
    size = min(3, len(part))
    if not size:
        return 1.0
    one, two = (tb.windows(x, np.zeros(len(x)), size)[0] for x in (part, passage))
    return float(np.isin(one, two).mean())


def _places(part: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Where all words of a part stand one after another in the passage."""
    at = np.arange(max(0, len(passage) - len(part) + 1))
    for k, word in enumerate(part):
        at = at[passage[at + k] == word]
    return at


def repeats(question: np.ndarray, answer: np.ndarray, passage: np.ndarray) -> bool:
    """Whether the passage holds the whole question and after it the whole answer."""
    asked = _places(question, passage)
    return len(asked) > 0 and bool((_places(answer, passage) >= asked[0] + len(question)).any())


def look_up(index: Index, block: tb.Block) -> list[list[dict]]:
    """The verified items of every text, each with its best passage.

    Passages are twice as long as the longest item and overlap by half, so that
    every item lies whole in one of them."""
    hits: list[dict[int, dict]] = [{} for _ in range(len(block))]
    hashes, words = _words(block)
    at, term = index.terms.find(hashes)
    if len(at):
        counts = words.per_text(block)
        first = np.cumsum(counts) - counts
        pieces = -(-counts // index.longest)
        piece_first = np.cumsum(pieces) - pieces
        owner = words.owner[at]
        piece = piece_first[owner] + (at - first[owner]) // index.longest
        before = piece > piece_first[owner]  # words also belong to the passage that began one piece earlier
        keys = np.unique(np.append(piece, piece[before] - 1) * len(index.terms.values) + np.append(term, term[before]))
        passage, item, score = retrieve(index, keys // len(index.terms.values), keys % len(index.terms.values), int(pieces.sum()))
        text = np.searchsorted(piece_first + pieces, passage, "right")
        for i, p, k, s in zip(text.tolist(), passage.tolist(), item.tolist(), score.tolist(), strict=True):
            start = int(p - piece_first[i]) * index.longest
            here = hashes[first[i] + start : first[i] + min(start + 2 * index.longest, int(counts[i]))]
            if sum(map(len, index.parts[k])) < PARTLY_FROM_WORDS and not repeats(*index.parts[k], here):
                continue
            question, answer = (overlap(part, here) for part in index.parts[k])
            if question >= QUESTION_OVERLAP and answer >= ANSWER_OVERLAP and s > hits[i].get(k, {"score": 0})["score"]:
                hits[i][k] = {"item_id": index.ids[k], "first_word": start, "score": s, "question_overlap": question, "answer_overlap": answer}
    return [[found[k] for k in sorted(found)] for found in hits]


def indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes over a table of ``item_id`` and ``text``, each of about ``INDEX_ITEMS`` items, built one at a time."""
    items = items.where("text is not null").select("item_id", "text").distinct()
    parts = -(-items.count() // INDEX_ITEMS)
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        rows = chosen.select("item_id", F.lower("text").alias("text")).orderBy("item_id", "text").collect()
        yield build_index([(row["item_id"], row["text"]) for row in rows], item_statistics(items, chosen) if parts > 1 else None)


def with_hits(df: DataFrame, index: Index, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``df``: ``row`` and ``hits``, the items of the index found in the whole text.

    A null or empty text has none. Equal items under several ids are all returned."""
    hit = pa.list_(pa.struct([(f.name, pa.int64() if isinstance(f.dataType, LongType) else pa.float64()) for f in HIT]))

    def search(block: tb.Block) -> list[pa.Array]:
        return [pa.array(look_up(index, block), hit)]

    return tb.map_texts(df, F.lower(tb.quoted(text)), keep or df.columns, [StructField("hits", ArrayType(HIT))], search)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its passage's first word and scores."""
    documents = read(spark, tables_dir, "documents")
    found = spark.createDataFrame([], StructType([StructField("doc_id", LongType()), *HIT]))
    for index in indexes(read(spark, tables_dir, "benchmark")):
        found = found.union(with_hits(documents, index, keep=["doc_id"]).select("row.doc_id", F.inline("hits")))
    return found


def without_benchmark_items(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    for index in indexes(read(spark, tables_dir, "benchmark")):
        documents = with_hits(documents, index).where(F.size("hits") == 0).select("row.*")
    return documents
