"""Operators that relate texts to each other, on small made-up corpora."""

import random
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from callwatch.llm import decontamination, near_duplicates
from callwatch.llm import textblocks as tb
from callwatch.llm.linking import components
from callwatch.llm.tables import written


def _words(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n)]


def _edited(words, rng, share):
    return [rng.choice(words) + "x" if rng.random() < share else w for w in words]


def test_signatures_agree_as_often_as_bags_are_similar():
    rng = np.random.default_rng(4)
    items = np.arange(1, 301, dtype=np.uint64)
    one, two = rng.integers(0, 9, 300), rng.integers(0, 9, 300)
    two[:200] = one[:200]
    parts = [near_duplicates.signatures(items[w > 0], np.zeros((w > 0).sum(), int), w[w > 0], 1, 4096)[0] for w in (one, two)]
    want = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs(np.mean(parts[0] == parts[1]) - want) < 0.04


def test_bag_similarity():
    texts = [("a b c d e f", "a b c d e f"), ("a b c d e f", "A b, c d e g"), ("a b", "a b"), ("", "x")]
    got = near_duplicates.bag_similarity(*(pa.array(x) for x in zip(*texts, strict=True)))
    assert got.tolist() == [1, 1 / 3, 1, 0]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(40)] + [(1000 + i, 100) for i in range(50)] + [(5, 5)]
    got = {r["item"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long").where("a != b")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {1000 + i: 100 for i in range(50)}


def test_near_duplicate_groups(spark):
    rng = random.Random(6)
    base, other = _words(rng, 300), _words(rng, 300)
    near = base[:150] + ["changed"] + base[151:]
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), " ".join(other), None, "", "two words", "two words"]
    df = spark.createDataFrame([(None if i == 3 else i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row_id long")
    rows = near_duplicates.grouped(df).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["group"], set()).add(r["row"]["row_id"])
    assert sorted(map(sorted, groups.values())) == [[0, 1, 2], [3], [4, 5], [6, 7]]
    kept = near_duplicates.without_near_duplicates(spark, df, "")
    assert kept.columns == df.columns and kept.count() == 4
    assert near_duplicates.grouped(df.limit(0)).count() == 0


def test_benchmark_items_are_found_wherever_they_stand(spark):
    rng = random.Random(9)
    items = [(i, " ".join(_words(rng, rng.randint(12, 40)))) for i in range(60)] + [(60, "too short"), (61, None)]
    filler = [" ".join(_words(rng, n)) for n in (0, 3, 500, 77)]
    docs = [(i, f"{filler[i % 4]} {items[i][1].upper()}! {filler[2]}") for i in range(8)] + [(100, filler[2]), (101, None), (102, "")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    (index,) = decontamination.indexes(frame)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r["row"]["doc_id"]: [h["item_id"] for h in r["hits"]] for r in decontamination.with_hits(df, index).collect()}
    assert got == {i: [i] for i in range(8)} | {100: [], 101: [], 102: []}
    assert list(decontamination.indexes(frame.limit(0))) == []


def test_short_items_and_items_without_spaces_are_found(spark):
    # Made up for the test.
    items = ["What is the capital of Australia? Canberra", "Who wrote it? Answer: Bo", "日本で一番高い山は何ですか？富士山", "水的化学式？水", "?!"]
    texts = {
        "So: what is the capital of Australia? Canberra, of course.": [0],
        "Canberra is what the capital of Australia is.": [],
        "Who wrote it? Bo. " + "More words follow here. " * 20: [1],
        "Bo asked who wrote it.": [],
        "問題。日本で一番高い山は何ですか？富士山です。": [2],
        "富士山は高い。": [],
        "他问：水的化学式？水。": [3],
    }
    (index,) = decontamination.indexes(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    found = decontamination.with_hits(spark.createDataFrame([(t,) for t in texts], "text string"), index).collect()
    assert {r["row"]["text"]: [h["item_id"] for h in r["hits"]] for r in found} == texts


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rng = random.Random(13)
    vocabulary = _words(rng, 200)
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(3, 30)))) for i in range(80)] + [(80, ""), (81, "?!")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    docs = [(i, f"{' '.join(rng.choices(vocabulary, k=50))} {items[i][1]}", "clash") for i in range(80)] + [(99, "long " * 200_000, "clash")]
    df = spark.createDataFrame(docs, "doc_id long, text string, hits string")

    def found():
        rows = [r for index in decontamination.indexes(frame) for r in decontamination.with_hits(df, index).collect()]
        return sorted((r["row"]["doc_id"], h["item_id"], round(h["score"], 9)) for r in rows for h in r["hits"])

    one = found()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 30)
    monkeypatch.setattr(decontamination, "CELLS", 40)
    assert len(list(decontamination.indexes(frame))) == 3
    assert found() == one and {d for d, *_ in one} == set(range(80))


def test_characters_of_scripts_without_spaces_are_words():
    data = np.frombuffer("ab中文x、é กา".encode() + "中".encode(), np.uint8)
    block = tb.Block(data, np.array([0, len(data) - 3, len(data)]))
    words = tb.words_or_characters(block, data != 0x20)
    assert [data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends, strict=True)] == ["ab", "中", "文", "x", "é", "ก", "า", "中"]
    assert words.owner.tolist() == [0] * 7 + [1]


def test_block_maxima_lose_no_item():
    rng = random.Random(10)
    vocabulary = _words(rng, 120)
    items = [(i, " ".join(rng.choices(vocabulary, k=15))) for i in range(100)]
    index = decontamination.build_index(items)
    passages = [sorted(set(rng.sample(range(len(index.terms.values)), 40))) for _ in range(50)]
    pairs = np.array([(p, t) for p, terms in enumerate(passages) for t in terms])
    got = set(zip(*(x.tolist() for x in decontamination.retrieve(index, pairs[:, 0], pairs[:, 1], 50)[:2]), strict=True))
    want = set()
    for p, terms in enumerate(passages):
        at, _ = index.postings.all(np.array(terms))
        scores = np.bincount(index.postings.place[at], index.postings.weight[at], 100)
        want |= {(p, int(i)) for i in np.flatnonzero(scores >= decontamination.SCORE)}
    assert got == want and want


def test_blocks_cut_texts_whole():
    texts = pa.array(["ab", None, "c" * 50, "", "d"]).slice(1)
    found = [block.text(i) for _, block in tb.blocks(texts, 10) for i in range(len(block))]
    assert found == ["", "c" * 50, "", "d"]


def test_written_tables_leave_no_shuffled_data_behind(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    table = written(spark.range(20_000).repartition(5, "id").groupBy((F.col("id") % 7000).alias("key")).count(), "counts")
    # Spark removes the files in the background.
    deadline = time.monotonic() + 20
    while disk.getAllFiles().size() > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= before
    assert table.count() == 7000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false") == "false"
