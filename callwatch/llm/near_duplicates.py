"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is a bag of five-word shingles, each with the number of times it occurs.
For every shingle a Poisson process spreads points over time and over the weights
from 0 upwards; a signature keeps, for each of its components, the earliest point
below the shingle's weight. Two documents agree in a component with exactly the
probability of their weighted Jaccard similarity. Weights are cut into doubling
levels with a process each, so a shingle that occurs a thousand times needs ten
processes, and a process stops as soon as its points come too late to matter.

Documents that agree in a band of components are compared shingle by shingle. Where
those of a bucket are not all in one group, they get longer signatures, whose bands
keep apart what shares a long passage but is not alike, and texts with too many
shingles of their own are known to be like no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from callwatch.llm import textblocks as tb
from callwatch.llm.linking import components, links
from callwatch.llm.tables import numbered, read, scratch, small_or_shuffled, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Documents as similar as the limit share one of the bands with a probability of 0.9998.
BANDS, BAND_WIDTH = 16, 4
COMPONENTS = BANDS * BAND_WIDTH
#: Longer bands, for the documents that short ones bring together in vain; the same probability at the limit.
CLOSE_BANDS, CLOSE_WIDTH = 75, 10
#: 64-bit words of an odd sketch, which tells apart texts of up to about 3,000 words.
SKETCH_WORDS = 32

_WORD_BYTES = tb.byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of every text and the text each is from.

    Words are lower-cased runs of letters and digits. A shorter text is one shingle of all its words."""
    data = tb.lowered(block.data)
    words = tb.word_spans(block, _WORD_BYTES[data])
    hashes = tb.span_hashes(data, words.starts, words.ends)
    found, first = tb.windows(hashes, words.owner, SHINGLE_WORDS)
    owner = words.owner[first]
    counts = words.per_text(block)
    starts = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            more = k < counts[short]
            whole[more] = tb.mixed(whole[more] * _STEP + hashes[starts[short[more]] + k])
        found, owner = np.append(found, whole), np.append(owner, short)
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    return found, owner


def weighted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text, text by text, with their number of occurrences."""
    _, first, counts = np.unique(tb.keyed(hashes, owner), return_index=True, return_counts=True)
    order = np.argsort(first)
    first, counts = first[order], counts[order]
    return hashes[first], owner[first], counts


def signatures(items: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int, size: int = COMPONENTS) -> np.ndarray:
    """Texts x components: times of the earliest points; infinite for a text without items."""
    times = np.full(texts * size, np.inf)
    low, high, part = [], [], []
    top = 0
    while len(weights) and top < weights.max():  # levels [0, 1), [1, 2), [2, 4), [4, 8), ...
        reaching = np.flatnonzero(weights > top)
        part.append(reaching)
        low.append(np.full(len(reaching), top, float))
        top = max(1, 2 * top)
        high.append(np.full(len(reaching), top, float))
    if not part:
        return times.reshape(texts, size)
    at, low, high = map(np.concatenate, (part, low, high))
    state = tb.mixed(items[at] ^ tb.mixed(high.astype(np.uint64)))
    text, weight, clock = owner[at], weights[at], np.zeros(len(at))
    while len(clock):
        state = state + _STEP
        random = tb.mixed(state)
        clock = clock - np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (high - low)
        active = clock < times.reshape(texts, size).max(axis=1)[text]
        state, text, weight, clock, low, high = (x[active] for x in (state, text, weight, clock, low, high))
        place = tb.mixed(~random[active])
        # Where in its level a point lies, halving by halving: the bits of a uniform number.
        inside = low + (high - low) * ((place >> np.uint64(32)) * 2.0**-32) < weight
        component = ((place & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(times, (text * size + component)[inside], clock[inside])
    return times.reshape(texts, size)


def band_hashes(items: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int, bands: int, width: int) -> np.ndarray:
    """Texts x bands: a hash of each band of the signatures."""
    found = []
    for first in range(0, texts, 1000):  # bounds the memory that very short texts take
        part = slice(*np.searchsorted(owner, [first, first + 1000]))
        size = min(1000, texts - first)
        parts = signatures(items[part], owner[part] - first, weights[part], size, bands * width)
        parts = parts.view(np.uint64).reshape(size, bands, width)
        hashes = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
        for k in range(width):
            hashes = tb.mixed(hashes * _STEP + parts[:, :, k])
        found.append(hashes)
    return np.concatenate(found)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel().view(np.int64)))


def _sketch(block: tb.Block) -> list[pa.Array]:
    """A hash of the text's whole bag of shingles, their number, and a hash of each band of the signature."""
    items, owner, weights = weighted(*shingles(block))
    bag = np.zeros(len(block), np.uint64)
    np.add.at(bag, owner, tb.mixed(items + weights.astype(np.uint64) * _STEP))
    sizes = np.bincount(owner, weights, len(block)).astype(np.int64)
    return [pa.array(bag.view(np.int64)), pa.array(sizes), _lists(band_hashes(items, owner, weights, len(block), BANDS, BAND_WIDTH))]


def odd_sketches(items: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """Texts x 64-bit words: for every bit, whether an odd number of the text's shingles fall on it.

    A shingle that only one of two texts has changes one bit, so the texts differ in at least as many shingles as bits."""
    bits = 64 * SKETCH_WORDS
    found = [np.zeros((0, SKETCH_WORDS), np.uint64)]
    for first in range(0, texts, 1000):  # bounds the memory that very short texts take
        part = slice(*np.searchsorted(owner, [first, first + 1000]))
        times = weights[part]
        # The second occurrence of a shingle falls on another bit than the first, and so on.
        number = tb.gathered(np.zeros(len(times), np.int64), times).astype(np.uint64)
        bit = tb.mixed(np.repeat(items[part], times) + number * _STEP) % np.uint64(bits)
        size = min(1000, texts - first)
        counts = np.bincount(np.repeat(owner[part] - first, times) * bits + bit.astype(np.int64), minlength=size * bits)
        found.append(np.packbits((counts & 1).astype(np.uint8).reshape(size, bits), axis=1).view(np.uint64))
    return np.concatenate(found)


def possibly_similar(one: Column, two: Column) -> Column:
    """Whether two bags of ``size`` shingles, ``shared`` of them also in other texts, can be similar enough:
    they have at most the smaller ``shared`` in common, and differ at least in the bits of their odd sketches, if known."""
    common = F.least(one["shared"], two["shared"])
    sizes = one["size"] + two["size"]
    bits = sum(F.bit_count(one["odd"][k].bitwiseXOR(two["odd"][k])) for k in range(SKETCH_WORDS))
    few = F.coalesce(bits * (1 + SIMILARITY) <= (1 - SIMILARITY) * sizes + 1e-6, F.lit(True))
    return (common * (1 + SIMILARITY) >= SIMILARITY * sizes - 1e-6) & few


def close_buckets(items: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For the texts whose row ids are in ``items``: buckets (``key``, ``item``) of the longer bands, and
    (``item``, ``about``) with the odd sketches and the number of shingles that also occur in others of these texts.

    Texts are left out if too few of their shingles do: no other text can be similar to them."""
    fields = [StructField(name, ArrayType(LongType())) for name in ("bands", "odd", "shingles", "times")]

    def sketch(block: tb.Block) -> list[pa.Array]:
        hashes, owner, weights = weighted(*shingles(block))
        offsets = pa.array(np.searchsorted(owner, np.arange(len(block) + 1)), pa.int32())
        bags = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (hashes.view(np.int64), weights.astype(np.int64))]
        bands = band_hashes(hashes, owner, weights, len(block), CLOSE_BANDS, CLOSE_WIDTH)
        return [_lists(bands), _lists(odd_sketches(hashes, owner, weights, len(block))), *bags]

    wanted = small_or_shuffled(items.select(F.col("item").alias("row_id")))
    chosen = texts.select("row_id", "text").join(wanted, "row_id", "left_semi")
    found = tb.map_texts(chosen, "text", ["row_id"], fields, sketch)
    found = written(found.select(F.col("row.row_id").alias("item"), *(f.name for f in fields)), "close-bands")
    bags = found.select("item", F.explode(F.arrays_zip("shingles", "times")).alias("one")).select("item", "one.*")
    common = bags.groupBy("shingles").agg(F.count("*").alias("texts")).where("texts > 1").select("shingles")
    shared = bags.join(common, "shingles").groupBy("item").agg(F.sum("times").alias("shared"))
    size = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    known = found.select("item", "odd", size.alias("size")).join(shared, "item").where(F.col("shared") >= SIMILARITY * F.col("size") - 1e-6)
    about = written(known.select("item", F.struct("size", "shared", "odd").alias("about")), "close-texts")
    members = found.join(small_or_shuffled(about.select("item")), "item", "left_semi")
    return members.select(F.explode("bands").alias("key"), "item"), about


def _counted(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys in which the second occurrence of a shingle differs from the first, and so on; sorted."""
    keys = np.sort(tb.keyed(hashes, owner))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    number = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return tb.mixed(keys + number.astype(np.uint64) * _STEP)


def bag_similarity(one: pa.Array, two: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of two columns of texts, row by row."""
    result = []
    for i in range(0, len(one), 64):
        (_, a), (_, b) = (next(tb.blocks(x.slice(i, 64), 1 << 62)) for x in (one, two))
        (left, left_owner), (right, right_owner) = shingles(a), shingles(b)
        sizes = np.bincount(left_owner, minlength=len(a)) + np.bincount(right_owner, minlength=len(a))
        common = np.zeros(len(a), np.int64)
        for k in range(len(a)):
            l = left[slice(*np.searchsorted(left_owner, [k, k + 1]))]
            r = right[slice(*np.searchsorted(right_owner, [k, k + 1]))]
            zeros = np.zeros(max(len(l), len(r)), np.int64)
            common[k] = len(np.intersect1d(_counted(l, zeros[: len(l)]), _counted(r, zeros[: len(r)]), assume_unique=True))
        result.append(common / np.maximum(sizes - common, 1))
    return np.concatenate(result) if result else np.zeros(0)


def similar_pairs(pairs: DataFrame, texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The pairs (``a``, ``b``) of row ids whose texts have at least the given similarity."""
    pairs = written(pairs, "candidate-pairs")
    wanted = written(pairs.select(F.col("a").alias("row_id")).union(pairs.select("b")).distinct(), "candidates")
    texts = texts.select("row_id", "text").join(small_or_shuffled(wanted), "row_id", "left_semi")
    joined = (
        pairs.join(texts.select(F.col("row_id").alias("a"), F.col("text").alias("one")), "a")
        .join(texts.select(F.col("row_id").alias("b"), F.col("text").alias("two")), "b")
    )
    schema = StructType([StructField("a", LongType()), StructField("b", LongType()), StructField("similarity", DoubleType())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = bag_similarity(batch.column("one"), batch.column("two"))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(values)], names=schema.names)

    return joined.select("a", "b", "one", "two").mapInArrow(compare, schema).where(F.col("similarity") >= least).select("a", "b")


def _row_groups(rows: DataFrame) -> DataFrame:
    """``row_id`` and ``group`` of a numbered table of texts in lower case."""
    fields = [StructField("bag", LongType()), StructField("size", LongType()), StructField("bands", ArrayType(LongType()))]
    sketches = written(tb.map_texts(rows, "text", ["row_id"], fields, _sketch).select("row.row_id", "bag", "size", "bands"), "sketches")
    bags = written(sketches.groupBy("bag").agg(F.min("row_id").alias("first")), "bags")
    firsts = sketches.join(bags.select(F.col("first").alias("row_id")), "row_id", "left_semi")
    members = firsts.select(F.explode("bands").alias("key"), F.col("row_id").alias("item"))
    unknown = F.lit(None).cast("array<bigint>").alias("odd")
    about = sketches.select(F.col("row_id").alias("item"), F.struct("size", F.col("size").alias("shared"), unknown).alias("about"))
    found = links(members, about, possibly_similar, lambda pairs: similar_pairs(pairs, rows), lambda items: close_buckets(items, rows))
    groups = components(found)
    roots = bags.join(groups, F.col("first") == F.col("item"), "left").select("bag", F.coalesce("root", "first").alias("group"))
    return written(sketches.select("row_id", "bag").join(roots, "bag").select("row_id", "group"), "row-groups", keep=True)


def grouped(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``df``: ``row`` (its columns), ``row_id`` and ``group``: the smallest
    row id among the documents connected to it by links of similarity 0.8 or more.

    Copies with equal shingles are one item from the start, however many there are.
    Null texts and texts without a word are copies of each other.
    """
    kept = keep or df.columns
    columns = [F.struct(*map(tb.quoted, kept)).alias("row")]
    if text in kept:  # The texts are written only once.
        rows = numbered(df.select(*columns)).withColumn("text", F.lower(F.col("row").getField(text)))
    else:
        rows = numbered(df.select(*columns, F.lower(tb.quoted(text)).alias("text")))
    with scratch(df.sparkSession):
        found = _row_groups(rows)
    return rows.join(small_or_shuffled(found), "row_id").select("row", "row_id", "group")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id of its group of near duplicates (the smallest document id
    in it), the group's size, and whether it is the one that stays."""
    found = written(grouped(read(spark, tables_dir, "documents").select("doc_id", "text"), keep=["doc_id"]).select("row.doc_id", "row_id", "group"), "groups")
    groups = found.groupBy("group").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return found.join(groups, "group").select("doc_id", "class_id", "class_size", (F.col("row_id") == F.col("group")).alias("kept"))


def without_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    return grouped(documents).where("row_id = group").select("row.*")
