"""Token counts and alignments against the tokenizers' own encoders; spelling variants against all edits of every word."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from callwatch.llm import spelling, token_alignment, token_counts
from callwatch.llm.sentence_pieces import model_path

#: Made-up texts with white space, scripts, control strings and lengths that tokenizers treat specially.
TEXTS = [
    None, "", " ", "\n", "a\n", "a▁b", "\n\n a  b\t\n c<|endoftext|> d<s>", "x  y  　 z   \n q",
    "日本語 テキスト　 です\n。 ok", "a" * 5000, "\r\n\r\n  end  ", "it's  we'll\n\n\n\tgo 🎉🎉 é́ \x00 \x1c x", "<0x0A> �",
    "\u0085 b\u0085 c", "word " * 3000, "word " * 3000, "Straße ändern, naïve façade",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)


@pytest.fixture(scope="module")
def encoder():
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


def test_token_counts_equal_the_encoder(documents, encoder):
    found = token_counts.with_token_counts(documents, model_path()).select("row.doc_id", "row.row", "n_bytes", "n_tokens").collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = TEXTS[row["doc_id"]] or ""
        assert (row["row"], row["n_bytes"], row["n_tokens"]) == ("clash", len(text.encode()), len(encoder.encode(text)))


def test_token_counts_do_not_depend_on_the_table(documents, encoder, monkeypatch):
    monkeypatch.setattr(token_counts, "frequent_words", lambda *_: [])
    found = token_counts.with_token_counts(documents, model_path()).agg({"n_tokens": "sum"}).first()[0]
    assert found == sum(len(encoder.encode(t or "")) for t in TEXTS)


def test_frequent_words_are_those_of_most_blocks(spark):
    texts = spark.createDataFrame([(f" the word{i}",) for i in range(40)], "text string").repartition(20)
    assert token_counts.frequent_words(texts, texts["text"], 1) == [" the"]
    assert token_counts.frequent_words(texts.limit(0), texts["text"]) == []


def test_length_table_finds_words_whose_places_collide():
    hashes = (np.arange(1, 200, dtype=np.uint64) << np.uint64(40)) | np.uint64(5)
    table = token_counts.LengthTable.of(hashes, np.arange(1, 200))
    assert table.find(hashes).tolist() == list(range(1, 200))
    assert table.find(hashes + np.uint64(1)).tolist() == [-1] * 199


def byte_tokens(tokenizer, ids):
    characters = token_alignment.byte_characters()
    return [bytes(characters[c] for c in tokenizer.id_to_token(i)) for i in ids]


def piece_tokens(encoder, ids):
    pieces = [encoder.id_to_piece(i) for i in ids]
    return [bytes([int(p[3:5], 16)]) if encoder.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)]


def groups(a, b, a_tokens, b_tokens):
    """Plain version: cut both lists wherever the bytes so far are equally many."""
    a_ends, b_ends = np.cumsum([len(t) for t in a_tokens]), np.cumsum([len(t) for t in b_tokens])
    found, i, j = [], 0, 0
    for end in sorted({*a_ends.tolist()} & {*b_ends.tolist()}):
        k, m = a_ends.tolist().index(end) + 1, b_ends.tolist().index(end) + 1
        found.append((a[i:k], b[j:m]))
        i, j = k, m
    return found


def test_alignment_equals_a_plain_merge(documents, encoder):
    a_file = os.path.join(os.path.dirname(model_path()), "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(a_file)
    tokenizer.encode_special_tokens = True
    rows = token_alignment.with_alignment(documents, a_file, model_path()).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["row"]["doc_id"]]
        want = []
        if text:
            a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, encoder.encode(text)
            a_tokens, b_tokens = byte_tokens(tokenizer, a), piece_tokens(encoder, b)
            if b"".join(a_tokens) == b"".join(b_tokens) == (" " + text).encode():
                want = groups(a, b, a_tokens, b_tokens)
        a_cuts, b_cuts = [0, *row["a_cuts"]], [0, *row["b_cuts"]]
        got = [(row["a_ids"][a_cuts[g] : a_cuts[g + 1]], row["b_ids"][b_cuts[g] : b_cuts[g + 1]]) for g in range(len(a_cuts) - 1)]
        assert got == want, text


def test_pair_counts_cover_all_texts(spark, tmp_path):
    texts = ["the cat", "the cat", "the hat", None, "a▁b"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in token_alignment.document_alignment(spark, str(tmp_path)).collect()}
    assert rows[0]["count_sum"] > rows[2]["count_sum"] > 0
    assert rows[0]["n_best"] == rows[0]["n_links"] == rows[0]["n_groups"] > 0
    for empty in (3, 4):
        assert tuple(rows[empty])[1:] == (0, 0, 0, 0, 0, 0, "")


LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def plain_variants(texts):
    """Plain version: try every edit of every word."""
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in LETTERS.findall(t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    alphabet = {c for w in words for c in w}
    form, n_near = {}, {}
    for w in words:
        cuts = range(len(w) + 1)
        edits = {w[:i] + w[i + 1 :] for i in cuts} | {w[:i] + c + w[i + k :] for i in cuts for c in alphabet for k in (0, 1)}
        near = sorted((-words[e], e) for e in edits - {w} if e in words)
        n_near[w] = len(near)
        form[w] = near[0][1] if near and -near[0][0] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, n_near[w], words.get(form[w])) for w, n in words.items()}


def test_spelling_variants_equal_all_edits(spark, monkeypatch):
    draw = np.random.default_rng(5)
    # Made-up words over few letters, so that many are one edit apart.
    texts = [" ".join("".join(draw.choice([*"abÉé"], draw.integers(4, 9))) for _ in range(400)) for _ in range(12)]
    texts += ["colour " * 40 + "color " * 9 + "colorx, Colorx; COLORX! ", "x" * 7_000 + " ", ("x" * 7_000 + " ") * 5, ("x" * 7_001 + " ") * 3, None, "", "12 ... 34"]
    monkeypatch.setattr(spelling, "FOLLOWED", 50)
    found = spelling.variants(spark.createDataFrame([(t, "clash") for t in texts], "text string, word string"))
    rows = [tuple(r) for r in found.collect()]
    short = [t.replace("x" * 7_001, "x" * 8).replace("x" * 7_000, "x" * 7) if t else t for t in texts]
    long = {(a and a.replace("x" * 7_001, "x" * 8).replace("x" * 7_000, "x" * 7)) for r in rows for a in r[:1]}
    want = plain_variants(short)
    assert len(rows) == len(want) and long == {w[0] for w in want}
    assert {r for r in rows if "x" not in r[0]} == {w for w in want if "x" not in w[0]}
    assert sorted(r[3:] for r in rows if "x" in r[0]) == sorted(w[3:] for w in want if "x" in w[0])
    roots = {r[0]: r[2] for r in rows}
    assert roots["colorx"] == roots["color"] == "colour"


def test_no_texts_have_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).collect() == []
