"""Group spelling variants: find the usual form of every word by the words one edit away.

Two words within one edit share their first half or their last half, so the vocabulary is
dealt into groups of words with an equal half. In each group the rest of the words lie in
sorted order. A word is compared with all of them by dynamic programming, of whose matrix
only the diagonals next to the main one matter. Words that follow each other in the order
share a prefix, and with it the matrix rows of that prefix, which are computed once for
the whole range of words that have it. A range is skipped as soon as its shared
prefix is more than one edit away. All words of many groups are taken through the
order at once, one letter per step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from callwatch.llm import textblocks as tb
from callwatch.llm.tables import written

#: Words that are grouped have so many letters and occurrences at least.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: The usual form of a word is so many times as frequent.
TIMES_AS_FREQUENT = 2
#: Letters that are compared at once (words times the longest one's length), and words followed at once.
CELLS, FOLLOWED = 1 << 21, 10_000

_LETTERS = tb.byte_table((0x41, 0x5A), (0x61, 0x7A))
_FAR = 9  # any cost above one edit

NEAR = StructType([
    StructField("word", StringType()), StructField("n_near", LongType()),
    StructField("near_n", LongType()), StructField("near", StringType()),
])


def letter_spans(block: tb.Block) -> tb.Spans:
    """Maximal runs of the letters A to Z, a to z and U+00C0 to U+00FF."""
    lead = block.data == 0xC3
    inside = _LETTERS[block.data] | lead
    inside[1:] |= lead[:-1]
    return tb.word_spans(block, inside)


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts: ``word``, with small letters for A to Z, and ``n``."""
    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in tb.blocks(batch.column(0)):
                block = tb.Block(tb.lowered(block.data), block.bounds)
                strings, counts = tb.distinct_strings(block, letter_spans(block))
                yield pa.RecordBatch.from_arrays([strings, pa.array(counts)], names=schema.names)

    return df.select(tb.quoted(text).cast("string")).mapInArrow(count, schema).groupBy("word").agg(F.sum("n").alias("n"))


def half_groups(words: DataFrame) -> DataFrame:
    """Every word in the groups where it can meet a near one.

    A group is made of words of ``letters`` letters and of words with one more that share a
    half: their first ``letters / 2`` ones, or all but so many at their end. ``rest`` is what
    follows the shared half, read away from it."""

    def member(letters: Column, at_end: bool) -> Column:
        half = F.floor(letters / 2).cast("int")
        if at_end:
            half = letters - half
            key, rest = F.right("word", half), F.reverse(F.left("word", F.length("word") - half))
        else:
            key, rest = F.left("word", half), F.substring("word", half + 1, F.length("word"))
        return F.struct(letters.alias("letters"), F.lit(at_end).alias("at_end"), key.alias("half"), rest.alias("rest"))

    length = F.length("word")
    places = F.array(*(member(letters, at_end) for letters in (length, length - 1) for at_end in (False, True)))
    return words.select("word", "n", F.explode(places).alias("place")).select("place.*", "word", "n")


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points, a row per text, with zeros after its end; and the lengths."""
    length = pc.utf8_length(texts).to_numpy().astype(np.int64)
    flat = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    codes = np.zeros((len(length), int(length.max(initial=0)) + 2), np.uint32)
    codes[np.arange(codes.shape[1]) < length[:, None]] = flat
    return codes, length


def near_pairs(codes: np.ndarray, length: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (one, other) of words of a group that are one edit apart, both ways round.

    ``codes`` holds the groups one after another, each in order, no word twice in one."""
    n = len(length)
    if not n:
        return
    same = codes[1:] == codes[:-1]
    shared = np.append(-1, np.where(group[1:] == group[:-1], np.argmin(same, axis=1), -1))  # letters shared with the word before
    starts = np.flatnonzero(shared < 0)
    ends = np.append(starts[1:], n)
    owner = np.cumsum(shared < 0) - 1
    for first in range(0, n, FOLLOWED):
        one = np.arange(first, min(n, first + FOLLOWED))
        low, high = starts[owner[one]], ends[owner[one]]
        # Costs of turning the shared prefix into a prefix of the followed word that is a letter shorter, as long, or a letter longer.
        shorter, equal, longer = np.full(len(one), _FAR), np.zeros(len(one), int), np.ones(len(one), int)
        depth = 0
        while True:
            others = (high - low > 1) | (low != one)  # a range that holds the word alone has nothing to find
            one, low, high, shorter, equal, longer = (x[others] for x in (one, low, high, shorter, equal, longer))
            if not len(one):
                break
            # The range of a prefix falls into one range for each next letter.
            cuts = np.append(np.flatnonzero(shared <= depth), n)
            at = np.searchsorted(cuts, low)
            parts = np.searchsorted(cuts, high) - at
            which = np.repeat(np.arange(len(one)), parts)
            at = tb.gathered(at, parts)
            one, low, high = one[which], cuts[at], cuts[at + 1]
            shorter, equal, longer = shorter[which], equal[which], longer[which]
            letter = codes[low, depth]
            done = letter == 0
            ahead = length[one] - depth
            cost = np.select([ahead == 0, ahead == 1, ahead == -1], [equal, longer, shorter], _FAR)
            found = done & (cost == 1)
            yield one[found], low[found]
            here, after = codes[one, depth], codes[one, depth + 1]
            new_shorter = np.minimum(shorter + (letter != codes[one, depth - 1]), equal + 1)
            new_equal = np.minimum(np.minimum(equal + (letter != here), longer + 1), new_shorter + 1)
            new_longer = np.minimum(longer + (letter != after), new_equal + 1)
            new_equal[here == 0] = _FAR
            new_longer[(here == 0) | (after == 0)] = _FAR
            near = ~done & (np.minimum(np.minimum(new_shorter, new_equal), new_longer) <= 1)
            one, low, high = one[near], low[near], high[near]
            shorter, equal, longer = new_shorter[near], new_equal[near], new_longer[near]
            depth += 1


def _near_words(batch: pa.RecordBatch, group: np.ndarray) -> pa.RecordBatch:
    """For each word of whole, sorted groups that has near words in its group: their number and the most frequent of them."""
    codes, length = _codes(batch.column("rest"))
    words, n = batch.column("word"), batch.column("n").to_numpy()
    at_end = batch.column("at_end").to_numpy(zero_copy_only=False)
    extra = pc.utf8_length(words).to_numpy() > batch.column("letters").to_numpy()
    pairs = [*near_pairs(codes, length, group)]
    one, other = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.int64)]).astype(np.int64) for k in range(2))
    # Two words with the letter more meet in the groups of longer words.
    keep = ~(extra[one] & extra[other])
    # Words that share their first half too, but for a letter put in after it, have met there.
    mixed = np.flatnonzero(keep & at_end[one] & (extra[one] != extra[other]))
    long, short = (np.where(extra[one[mixed]] == x, one[mixed], other[mixed]) for x in (True, False))
    keep[mixed[(codes[long, 1:] == codes[short, :-1]).all(axis=1)]] = False
    one, other = one[keep], other[keep]
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[other], -n[other], one))
    one, other = one[order], other[order]
    found, first, counts = np.unique(one, return_index=True, return_counts=True)
    most = other[first]
    columns = [words.take(pa.array(found)), pa.array(counts), pa.array(n[most]), words.take(pa.array(most))]
    return pa.RecordBatch.from_arrays(columns, names=NEAR.names)


def near_words(words: DataFrame) -> DataFrame:
    """For each distinct word (``word``, ``n``) with others one edit away: their number ``n_near``, and the most
    frequent of them (the first in order among equals) as ``near`` with its ``near_n``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.concat_batches(held)
            *ready, rest = _whole_groups(rows)
            yield from (_near_words(*part) for part in ready)
            held = [rest[0]]
        if held:
            yield from (_near_words(*part) for part in _whole_groups(pa.concat_batches(held)))

    key = ["letters", "at_end", "half"]
    dealt = half_groups(words).repartition(*key).sortWithinPartitions(*key, "rest")
    found = dealt.mapInArrow(scan, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    total = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return total.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def _whole_groups(rows: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows cut between groups into parts of bounded size, the last group with the last part; and each row's group."""
    new = np.zeros(len(rows), bool)
    for name in ("letters", "at_end", "half"):
        column = rows.column(name)
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    group = np.cumsum(new)
    starts = np.append(0, np.flatnonzero(new))
    letters = rows.column("letters").to_numpy()
    first = 0
    while first < len(rows):
        # Rows are in order of their length: the first ones are the shortest.
        limit = first + max(1, CELLS // int(letters[first] + 1))
        end = int(starts[min(np.searchsorted(starts, limit, "right"), len(starts)) - 1])
        if end <= first or limit >= len(rows):
            later = starts[starts > first]
            end = int(later[0]) if limit < len(rows) and len(later) else len(rows)
        yield rows.slice(first, end - first), group[first:end]
        first = end


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one: ``word`` and ``root`` for each word that has a form.

    Each step doubles the distance followed. A form is at least twice as frequent as its
    word, so there are no circles and few steps."""
    current = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        later = current.select(F.col("word").alias("root"), F.col("root").alias("later"))
        moved = written(current.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root"), F.col("later").isNotNull().alias("moved")), "word-roots")
        if moved.where("moved").isEmpty():
            return current
        current = moved.select("word", "root")


def variants(df: DataFrame, text: str = "text") -> DataFrame:
    """The words of all texts that are long and frequent enough, each with its usual form.

    ``n`` is how often a word occurs, ``n_near`` how many words are one edit away. The
    most frequent of these is the word's ``form`` if it is at least twice as frequent, with
    ``form_n`` occurrences; else both are null. ``root`` is the form's form, and so on: the
    word itself if it has none. Null and empty texts have no words."""
    words = word_counts(df, text).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))
    words = written(words, "vocabulary")
    usual = F.col("near_n") >= TIMES_AS_FREQUENT * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n"),
    )
    found = written(found, "word-forms")
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
