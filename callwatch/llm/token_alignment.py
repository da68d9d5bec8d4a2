"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers end a token wherever a space follows a character that isn't white
space, so each distinct stretch of text between such places is encoded once per block of
texts. The token ends of all documents of a block are then merged in lockstep: one
state vector holds a pointer into each tokenizer's tokens for every document (for a
long one, for several parts of it). Each step compares the two ends, notes a link and
a cut where they are the same, advances the pointer that lags behind, or both, and drops
what is finished.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from callwatch.llm import textblocks as tb
from callwatch.llm.sentence_pieces import SPACE, load_pieces, model_path
from callwatch.llm.tables import read, written

#: Stretches of a document that one pointer pair goes through.
LANE_STRETCHES = 256


class Ragged(NamedTuple):
    """Lists of token ids, one after another."""

    ids: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> Ragged:
        length = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls(np.fromiter(itertools.chain.from_iterable(lists), np.int32, length.sum()), length)

    def taken(self, which: np.ndarray) -> Ragged:
        starts = np.cumsum(self.length) - self.length
        return Ragged(self.ids[tb.gathered(starts[which], self.length[which])], self.length[which])


class Spelling(NamedTuple):
    """The bytes of all tokens of a vocabulary: token i is ``data[starts[i]:][:length[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Spelling:
        length = np.array([len(t) for t in tokens])
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length)

    def spells(self, tokens: Ragged, texts: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether each list of tokens has the very bytes of its text; ``texts`` holds all texts' bytes, ``size`` their lengths."""
        owner = np.repeat(np.arange(len(size)), tokens.length)
        same = np.bincount(owner, self.length[tokens.ids], len(size)) == size
        ids, text = tokens.ids[same[owner]], np.repeat(np.arange(len(size)), size)
        differs = self.data[tb.gathered(self.starts[ids], self.length[ids])] != texts[same[text]]
        same[text[same[text]][differs]] = False
        return same


class Coders(NamedTuple):
    """Two tokenizers (A byte-level, B SentencePiece) and the bytes of their tokens."""

    a: tokenizers.Tokenizer
    b: sentencepiece.SentencePieceProcessor
    a_spelling: Spelling
    b_spelling: Spelling
    #: B's token for a space alone.
    b_space: int


def byte_characters() -> dict[str, int]:
    """The printable character that a byte-level vocabulary writes for each byte: itself if it
    is printable in Latin-1, else the next free character from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def open_coders(a_json: bytes, b_model: bytes) -> Coders:
    """The tokenizers of this Python process, from the contents of their files."""
    a = tokenizers.Tokenizer.from_buffer(a_json)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
    bytes_of = byte_characters()
    names = [a.id_to_token(i) or "" for i in range(a.get_vocab_size())]
    a_bytes = [bytes(bytes_of[c] for c in n) if all(c in bytes_of for c in n) else n.encode() for n in names]
    b_bytes = [
        bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace(SPACE, " ").encode()
        for i in range(b.get_piece_size())
    ]
    return Coders(a, b, Spelling.of(a_bytes), Spelling.of(b_bytes), b.piece_to_id(SPACE))


def stretches(block: tb.Block) -> tb.Spans:
    """The texts cut before each space or line feed that follows a character which surely isn't white space."""
    data, n = block.data, len(block.data)
    one, two, three = (np.append(np.zeros(min(k, n), np.uint8), data[: max(0, n - k)]) for k in (1, 2, 3))
    # All white space beyond ASCII is of two bytes from 0xC2 or of three from 0xE1 to 0xE3.
    solid = ((one > 0x20) & (one < 0x7F)) | ((one >= 0x80) & (two != 0xC2) & ((three < 0xE1) | (three > 0xE3)))
    first = ((data == 0x20) | (data == 0x0A)) & solid
    first[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
    starts = np.flatnonzero(first)
    owner = np.repeat(np.arange(len(block)), np.diff(np.searchsorted(starts, block.bounds)))
    return tb.Spans(starts, np.append(starts[1:], n)[: len(starts)], owner)


def encoded(coders: Coders, texts: list[str]) -> tuple[Ragged, Ragged, np.ndarray]:
    """Both tokenizers' ids of every stretch, and whether both spell its very bytes."""
    a = Ragged.of([e.ids for e in coders.a.encode_batch_fast(texts, add_special_tokens=False)])
    spaced = [t.startswith(" ") for t in texts]
    # B puts a space before every text: it stands for the stretch's own first space, or is dropped before a line feed.
    b = coders.b.encode([t[1:] if own else t for t, own in zip(texts, spaced, strict=True)], num_threads=1)
    b = Ragged.of([(ids or [coders.b_space]) if own else ids[1:] for ids, own in zip(b, spaced, strict=True)])
    contents = [t.encode() for t in texts]
    size = np.fromiter(map(len, contents), np.int64, len(contents))
    data = np.frombuffer(b"".join(contents), np.uint8)
    return a, b, coders.a_spelling.spells(a, data, size) & coders.b_spelling.spells(b, data, size)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens (of A, of B) that end at the same byte, in their order.

    ``a_first`` and ``b_first`` hold where each lane's tokens begin, and last where all end.
    A lane ends where both tokenizers end a token."""
    i, j, last = a_first[:-1], b_first[:-1], a_first[1:]
    going = i < last
    i, j, last = i[going], j[going], last[going]
    a_found, b_found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(i):
        x, y = a_ends[i], b_ends[j]
        met = x == y
        a_found.append(i[met])
        b_found.append(j[met])
        i, j = i + (x <= y), j + (y <= x)
        going = i < last
        if not going.all():
            i, j, last = i[going], j[going], last[going]
    return np.sort(np.concatenate(a_found)), np.sort(np.concatenate(b_found))


class Alignment(NamedTuple):
    """Tokens and links of the texts of a block, text by text.

    Text k has tokens ``a[a_first[k]:a_first[k + 1]]`` and the like of B. Link m ties tokens
    ``a_link[m]`` and ``b_link[m]``, which end together; each link also ends a group."""

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    a_link: np.ndarray
    b_link: np.ndarray
    link_first: np.ndarray


def align(block: tb.Block, coders: Coders) -> Alignment:
    """Align all texts of a block, each with a space in front. Texts that a tokenizer doesn't spell byte by byte have no tokens."""
    parts = stretches(block)
    hashes = tb.span_hashes(block.data, parts.starts, parts.ends)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    data = block.data.tobytes()
    texts = [data[x:y].decode("utf-8", "replace") for x, y in zip(parts.starts[first].tolist(), parts.ends[first].tolist(), strict=True)]
    a, b, same = encoded(coders, texts)
    broken = np.zeros(len(block), bool)
    broken[parts.owner[~same[which]]] = True
    sound = ~broken[parts.owner]
    which, owner = which[sound], parts.owner[sound]
    a, b = a.taken(which), b.taken(which)
    new = np.append(True, owner[1:] != owner[:-1]) if len(owner) else np.zeros(0, bool)
    place = np.arange(len(owner)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    lanes = np.flatnonzero(place % LANE_STRETCHES == 0)
    a_before, b_before = (np.append(0, np.cumsum(x.length)) for x in (a, b))
    a_link, b_link = common_ends(
        np.cumsum(coders.a_spelling.length[a.ids]), np.cumsum(coders.b_spelling.length[b.ids]),
        np.append(a_before[lanes], a_before[-1]), np.append(b_before[lanes], b_before[-1]),
    )
    texts_first = np.searchsorted(owner, np.arange(len(block) + 1))
    a_first, b_first = a_before[texts_first], b_before[texts_first]
    return Alignment(a.ids, b.ids, a_first, b_first, a_link, b_link, np.searchsorted(a_link, a_first))


def with_alignment(
    df: DataFrame, a_file: str, b_file: str, fields: list[StructField] | None = None,
    describe: Callable[[Alignment], list] | None = None, text: str = "text", keep: list[str] | None = None,
) -> DataFrame:
    """One row per row of ``df``: ``row``, and the tokens of its whole text, with a space in front, and their groups.

    ``a_ids`` and ``b_ids`` are the tokens of the byte-level tokenizer in ``a_file`` and of
    the SentencePiece model in ``b_file``. Group g is made of the tokens up to ``a_cuts[g]`` and
    ``b_cuts[g]`` that no earlier group has; the last ones of both are linked. Null and
    empty texts have no tokens, nor have texts that one of the tokenizers changes.
    ``describe`` puts other ``fields`` in the place of these four."""
    load_pieces(b_file)  # Refuses models whose tokens reach over a word's end.
    with open(a_file, "rb") as one, open(b_file, "rb") as two:
        a_json, b_model = one.read(), two.read()
    describe = describe or _token_lists
    fields = fields or [StructField(name, ArrayType(IntegerType())) for name in ("a_ids", "b_ids", "a_cuts", "b_cuts")]
    return tb.map_texts(df, _spaced(tb.quoted(text)), keep or df.columns, fields, lambda block: describe(align(block, open_coders(a_json, b_model))))


def _spaced(text: Column) -> Column:
    text = text.cast("string")
    return F.when(text == "", text).otherwise(F.concat(F.lit(" "), text))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32)))


def _token_lists(found: Alignment) -> list[pa.Array]:
    links = np.diff(found.link_first)
    return [
        _lists(found.a, found.a_first), _lists(found.b, found.b_first),
        _lists(found.a_link + 1 - np.repeat(found.a_first[:-1], links), found.link_first),
        _lists(found.b_link + 1 - np.repeat(found.b_first[:-1], links), found.link_first),
    ]


@functools.lru_cache(maxsize=2)
def _decimals(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers below ``2 ** bits`` in digits, each with room for a separator, and how many digits they have."""
    width = len(str(1 << bits)) + 1
    numbers = np.frombuffer("".join(str(i).ljust(width) for i in range(1 << bits)).encode(), np.uint8).reshape(-1, width)
    return numbers, (numbers != 0x20).sum(axis=1)


def group_texts(found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """The groups of every text in writing, such as ``5,7|3;9|4,8``: A's ids, then B's, group by
    group. Returns all texts' bytes in a row, and where each begins."""
    a_group = np.searchsorted(found.a_link, np.arange(len(found.a)))
    b_group = np.searchsorted(found.b_link, np.arange(len(found.b)))
    a_place = np.arange(len(found.a)) + np.append(0, found.b_link + 1)[a_group]
    b_place = np.arange(len(found.b)) + found.a_link[b_group] + 1
    ids = np.empty(len(found.a) + len(found.b), np.int32)
    ids[a_place], ids[b_place] = found.a, found.b
    mark = np.full(len(ids), ord(","), np.uint8)
    mark[a_place[found.a_link]] = ord("|")
    mark[b_place[found.b_link]] = ord(";")
    numbers, digits = _decimals(int(ids.max(initial=1)).bit_length())
    in_digits, length = numbers[ids], digits[ids]
    in_digits[np.arange(len(ids)), length] = mark
    starts = np.append(0, np.cumsum(length + 1))
    return in_digits[np.arange(in_digits.shape[1]) <= length[:, None]], starts[found.a_first + found.b_first]


#: Two token ids in one number: A's above B's.
ID_BITS = 20

DIGEST = [
    StructField("n_a", LongType()), StructField("n_b", LongType()), StructField("n_links", LongType()),
    StructField("groups_sha256", StringType()),
    StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(LongType())),
]


def _digest(found: Alignment) -> list:
    """Counts, the hash of the written groups, and the distinct linked pairs with their numbers of links."""
    data, starts = group_texts(found)
    view = memoryview(np.ascontiguousarray(data))
    ends = np.maximum(starts[1:] - 1, starts[:-1])  # without the last separator
    hashes = [hashlib.sha256(view[x:y]).hexdigest() if y > x else "" for x, y in zip(starts[:-1].tolist(), ends.tolist(), strict=True)]
    n_links = np.diff(found.link_first)
    text = np.repeat(np.arange(len(n_links)), n_links)
    pair = (found.a[found.a_link].astype(np.int64) << ID_BITS) | found.b[found.b_link]
    keys, times = np.unique((text << 2 * ID_BITS) | pair, return_counts=True)
    first = pa.array(np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(n_links) + 1)).astype(np.int32))
    pairs = pa.ListArray.from_arrays(first, pa.array(keys & ((1 << 2 * ID_BITS) - 1)))
    return [np.diff(found.a_first), np.diff(found.b_first), n_links, hashes, pairs, pa.ListArray.from_arrays(first, pa.array(times))]


def pair_counts(digests: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All linked pairs (ascending), their links over all texts, and whether no token of A has more with the same token of B.

    Tokens that end together are one the ending of the other, so there are at most as many
    pairs as the two vocabularies' tokens have endings, however many texts there are."""
    counted = digests.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy("x.pairs").agg(F.sum("x.times").alias("n"))
    table = counted.toArrow()
    pairs, counts = (table.column(k).to_numpy() for k in range(2))
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    b = pairs & ((1 << ID_BITS) - 1)
    most = np.zeros(1 << ID_BITS, np.int64)
    np.maximum.at(most, b, counts)
    return pairs, counts, counts == most[b]


def with_pair_counts(digests: DataFrame) -> DataFrame:
    """The digests with ``n_best`` and ``count_sum``: how well each text's links agree with those of all texts."""
    pairs, counts, best = pair_counts(digests)
    names = [c for c in digests.columns if c not in ("pairs", "times")]
    schema = digests.select(*names, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema

    def add(batches):
        for batch in batches:
            here, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            at = np.searchsorted(pairs, here.flatten().to_numpy())
            ends = np.append(0, np.cumsum(here.value_lengths().to_numpy(zero_copy_only=False)))
            sums = (np.append(0, np.cumsum(x))[ends] for x in (times * best[at], times * counts[at]))
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *(pa.array(np.diff(x)) for x in sums)], names=schema.names)

    return digests.mapInArrow(add, schema)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document:
    numbers of tokens, groups and links, a hash of the groups, and how usual the links are in the corpus."""
    b_file = model_path()
    a_file = os.path.join(os.path.dirname(b_file), "byte_bpe_50k.json")
    found = with_alignment(read(spark, tables_dir, "documents"), a_file, b_file, DIGEST, _digest, keep=["doc_id"])
    digests = written(found.select("row.doc_id", *(f.name for f in DIGEST)), "token-links")
    return with_pair_counts(digests).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
