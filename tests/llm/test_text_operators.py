"""Operators that judge one text at a time, against plain versions of the same rules."""

import collections
import random
import re

import numpy as np
import pytest

from callwatch.llm import html, language, licenses, quality_classifier, quality_rules, sentence_pieces, warc
from callwatch.llm import textblocks as tb
from callwatch.llm.statistics import COUNTS, with_statistics

ODD = [None, "", " \n\t ", "é", "one two one two", "a b c d e f g h " * 4, "x # $ <b>\nx # $ <b>\n\nend", "word " * 30_000, "中文 🙂\r\nß É"]


def _odd(spark):
    """The texts, one of them twice, with a column named like a result."""
    return spark.createDataFrame([(i, t, "mine") for i, t in enumerate([*ODD, ODD[5]])], "doc_id long, text string, score string")


def _plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_chars": len(text), "n_words": len(words), "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered), "n_distinct_words": len(set(words)),
    }


def test_statistics_equal_plain_counts(spark):
    rows = with_statistics(_odd(spark)).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        want = _plain_counts(row["row"]["text"])
        assert {k: row[k] for k in want} == want
        assert row["row"]["score"] == "mine"


def test_span_hashes_do_not_depend_on_the_place():
    data = np.frombuffer(b"abc xabc abd", np.uint8)
    one, two, other = tb.span_hashes(data, np.array([0, 5, 9]), np.array([3, 8, 12]))
    assert one == two != other


def _prose(rng, words=80):
    return " ".join("".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8))) for _ in range(words)) + "."


def test_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(1)
    good = [_prose(rng) for _ in range(60)]
    junk = [re.sub(r"\b ", "### ", _prose(rng)) for _ in range(10)] + [_prose(rng).upper().replace(" ", "!! ") for _ in range(10)]
    df = spark.createDataFrame([(t, i < 60) for i, t in enumerate(good + junk)], "text string, good boolean")
    assert all((r["posterior"] >= 0.5) == r["row"]["good"] for r in quality_rules.judged(df).collect())
    assert quality_rules.judged(df.limit(0)).count() == 0
    assert all(0 <= r["posterior"] <= 1 for r in quality_rules.judged(_odd(spark)).collect())


def test_votes_are_weighed_by_their_reliability():
    rng = np.random.default_rng(3)
    good = rng.random(20_000) < 0.8
    right = [0.95, 0.9, 0.9, 0.55]
    votes = np.column_stack([np.where(rng.random(len(good)) < p, good, ~good) * 2 - 1 for p in right])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    prior, evidence = quality_rules.estimate_votes(patterns, counts.astype(float))
    gain = evidence[:, 2] - evidence[:, 0]
    assert prior == pytest.approx(np.log(4), abs=0.2)
    assert gain.argmax() == 0 and gain.argmin() == 3


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(5)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = quality_classifier.fit(x[:3000], y[:3000])
    assert np.mean((model.scores(x[3000:]) > 0.5) == y[3000:]) > 0.97
    nothing = quality_classifier.fit(np.zeros((0, 4)), np.zeros(0))
    assert nothing.scores(x[:2]).tolist() == [0.5, 0.5]


def test_classifier_scores_odd_texts(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_classifier.train(_odd(spark), labels)
    rows = quality_classifier.scored(_odd(spark), model).collect()
    assert len(rows) == len(ODD) + 1 and all(0 <= r["score"] <= 1 for r in rows)


def test_language_filter_tells_languages_apart(spark):
    words = {"aa": "kalo mina tuvo resa".split(), "bb": "wexi drum zoft plig".split()}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    df = spark.createDataFrame([*rows, (None, "x", "aa"), (99, None, "bb")], "doc_id long, text string, lang string")
    learned = language.learn(df)
    texts = ["Mina RESA kalo", "zoft drum", "12 !", None, "", "kalo kalo kalo wexi"]
    got = language.identified(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string"), learned)
    assert [r["language"] for r in got.orderBy("row.i").collect()] == ["aa", "bb", "und", "und", "und", "aa"]
    empty = language.learn(df.limit(0))
    assert {r["language"] for r in language.identified(df, empty).collect()} == {"und"}


def test_bloom_filter_never_forgets():
    grams = np.arange(1, 5001)
    found = language.Filter.of([f"l{k:02}" for k in range(70)], grams, grams % 70)
    hits = found.hits(grams, np.zeros(len(grams), int), 1)[0]
    assert hits == pytest.approx(np.bincount(grams % 70), abs=15)


def test_licenses(spark):
    texts = {
        "Released under the MIT License.": ("mit", "mit", 1),
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.": ("cc-by-nc", "cc-by-nc", 2),
        "This work is licensed under the GNU General Public License, version 3.": ("", "gpl-3", 0),
        "the license of the public was general": ("", "", 0),
        "": ("", "", 0),
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in licenses.scan(df, licenses.build_index(df)).collect():
        named, all_labels, places = texts[row["row"]["text"]]
        assert (",".join(row["named"]), ",".join(sorted({*row["named"], *row["noticed"]})), len(row["places"])) == (named, all_labels, places)


def test_main_text():
    long = "This paragraph is long enough to make the text surge, as it has well over eighty characters in it."
    assert html.main_text(f"<div><a href=x>{long}</a></div><p>{long}<p>End.</p><div class='comments'><p>{long}</p></div>") == f"{long}\nEnd."
    page = "<nav><li>Home</li></nav><div class=ad>Buy<article><h1>T &amp; U</h1><script>'</p>'</script><p>a<br>b<!-- c --></p><aside>no</aside>z</article><footer>f"
    assert html.main_text(page) == "T & U\na b\nz"
    assert [html.main_text(x) for x in (None, "", "<p", "<p>tiny")] == ["", "", "<p", "tiny"]


def test_short_lines_of_an_article_stay():
    long = "This paragraph is long enough to make the text surge, as it has well over eighty characters in it."
    poem = ["Rain on tin", "Late bus", "No one", "A lamp", "Then dawn"]
    menu = "<nav><a href=x>Home</a></nav><div><a href=a>One</a> <a href=b>Two</a></div>"
    for tag in ("div", "article"):
        assert html.main_text(f"{menu}<{tag}>{''.join(f'<p>{x}</p>' for x in poem)}</{tag}>") == "\n".join(poem)
        advert = "<div class='ad'><p>Buy</p></div>"
        page = f"{menu}<{tag}><p>Intro</p>{advert}<p>{long}</p>{advert}<p>Short.</p>{advert}<p>{long}</p>{advert}<p>The end.</p></{tag}>"
        assert html.main_text(page) == f"Intro\n{long}\nShort.\n{long}\nThe end."
    # A teaser in an article element doesn't hide the text beside it.
    assert long in html.main_text(f"<article><p>Teaser</p></article><div><p>{long}</p></div>")


def test_warc_records_round_trip(spark, tmp_path):
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:x:{}>\r\nWARC-Payload-Digest: sha1:abc\r\n\r\n"
    page = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Grüße</p><p>two</p>"
    rows = [(head.format("response", 1) + page,), (head.format("request", 2),), (None,), ("",)]
    derived = warc.derivatives(spark.createDataFrame(rows, "record string"))
    found = {r["record_type"]: r for r in derived.collect()}
    assert set(found) == {"metadata", "conversion"}
    assert found["conversion"]["content"] == "Grüße\ntwo"
    assert {r["refers_to"] for r in found.values()} == {"<urn:x:1>"} and {r["payload_digest"] for r in found.values()} == {"sha1:abc"}
    warc.write_records(derived.coalesce(1), str(tmp_path / "out"))
    back = [bytes(r["record"]).decode() for r in warc.read_records(spark, str(tmp_path / "out")).collect()]
    assert len(back) == 2 and all(r.startswith("WARC/1.0\r\nWARC-Type: ") for r in back)


def test_pieces_equal_the_models_own_encoder(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.model_path())
    pieces = sentence_pieces.load_pieces(sentence_pieces.model_path())
    texts = [*ODD, "  two  spaces ", "\n\n a", "The quick brown foxes jumped over it", "a" * 500]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in sentence_pieces.decoded(sentence_pieces.encoded(df, pieces), pieces).collect():
        text = row["row"]["text"] or ""
        assert row["ids"] == model.encode(text) and row["decoded"] == text


def test_pages_in_other_encodings_survive_a_warc_file(spark, tmp_path):
    # Made-up pages; the second names its encoding in the page only.
    pages = [("text/html; charset=iso-8859-1", "<p>Grüße aus Köln</p>"), ("text/html", '<meta charset="latin-1"><p>Größe</p>')]
    records = []
    for i, (content_type, page) in enumerate(pages):
        http = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n\r\n".encode() + page.encode("latin-1")
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:r:{i}>\r\nWARC-Payload-Digest: sha1:P{i}\r\nContent-Length: {len(http)}\r\n\r\n"
        records.append(head.encode() + http + b"\r\n\r\n")
    (tmp_path / "in.warc").write_bytes(b"".join(records))
    derived = warc.derivatives(warc.read_records(spark, str(tmp_path / "in.warc")))
    texts = {r["refers_to"]: r["content"] for r in derived.where("record_type = 'conversion'").collect()}
    assert texts == {"<urn:r:0>": "Grüße aus Köln", "<urn:r:1>": "Größe"}
    warc.write_records(derived, str(tmp_path / "out"))
    back = [bytes(r["record"]).decode() for r in warc.read_records(spark, str(tmp_path / "out")).collect()]
    assert len(back) == 4 and all("\r\nX-Source-WARC-Payload-Digest: sha1:P" in r for r in back)
    assert not any("\r\nWARC-Payload-Digest" in r for r in back)
    assert warc.derivatives(warc.read_records(spark, str(tmp_path / "in.warc")).limit(0)).count() == 0


def test_pieces_tell_whether_a_text_comes_back(spark):
    pieces = sentence_pieces.load_pieces(sentence_pieces.model_path())
    texts = ["a  b\n c", "a▁b", "", None, "日本 🎉\x00"]
    df = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    rows = sentence_pieces.encoded(df, pieces, keep=["i"], check=True).collect()
    assert {r["row"]["i"]: r["same_text"] for r in rows} == {0: True, 1: False, 2: True, 3: True, 4: True}


def test_notices_equal_a_scan_of_every_place(spark):
    rng = random.Random(12)
    texts = ["Redistribution and use in source and binary forms, with or without modification, are permitted", None, "", "the " * 50]
    for _ in range(120):
        words = rng.choice(licenses.TEMPLATES).text.split()
        first = rng.randrange(len(words) // 2)
        part = words[first : first + rng.randint(3, len(words))]
        other = rng.choices([w for t in licenses.TEMPLATES for w in t.text.split()], k=rng.randint(0, 60))
        texts.append(" ".join([*other, *part, *rng.choices(["of", "the", "software", "nothing"], k=9)]))
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "i long, text string, row string")
    found = {r["row"]["i"]: set(r["noticed"]) for r in licenses.scan(df, licenses.build_index(df)).collect()}
    want = {}
    for i, text in enumerate(texts):
        words, want[i] = licenses._hashes(text or "").tolist(), set()
        for template in licenses.TEMPLATES:
            wording = licenses._hashes(template.text).tolist()
            keys = [licenses._hashes(k).tolist() for k in template.key_phrases]
            for start in range(-len(wording), len(words)):
                here = words[max(0, start) : max(0, start + len(wording))]
                same = sum(words[start + k] == w for k, w in enumerate(wording) if 0 <= start + k < len(words))
                held = any(here[j : j + len(key)] == key for key in keys for j in range(len(here)))
                if held and (same >= licenses.LEAST_COVER * len(wording) or len(here) == len(keys[0])) and same >= 2:
                    want[i].add(template.label)
    assert found == want and found[0] == {"bsd"}
    assert licenses.scan(df.limit(0), licenses.build_index(df.limit(0))).count() == 0


def test_names_that_only_look_like_surrounding_parts():
    text = "This paragraph is long enough to make the text surge, as it has well over eighty characters in it."
    for page in ('<body class="home has-sidebar">{}</body>', '<div class="social-science">{}</div>', '<article><div class="share-of-vote">{}</div></article>'):
        assert html.main_text(page.format(f"<p>{text}</p>")) == text
    for part in ('<ol class="commentlist"><li>{}</li></ol>', '<div id="disqus_thread">{}</div>', '<div class="ad-slot">{}</div>', '<div class="site-footer">{}</div>'):
        assert html.main_text(f"<div><p>{text}</p></div>{part.format('Nice! ' * 40)}") == text


def test_surrounding_parts_without_end_tags():
    text = "This paragraph is long enough to make the text surge, as it has well over eighty characters in it."
    assert html.main_text(f'<ul><li class="menu-item">Home<li class="menu-item">News</ul><p>{text}</p>') == text
    assert html.main_text(f'<div><p class="ad">Buy<p>{text}</p><p>End.</p></div>') == f"{text}\nEnd."
    assert html.main_text(f'<table><tr><td class="menu"><ul><li>Home</li></ul>More<td><p>{text}</table>') == text


def test_text_ends_where_its_distribution_dives():
    text = "This paragraph is long enough to make the text surge, as it has well over eighty characters in it."
    links = "".join(f"<div><a href=x>Story {i}</a></div>" for i in range(9))
    assert html.main_text(f"{links}<div><p>{text}</p><p>End.</p></div>{links}") == f"{text}\nEnd."
    assert html.main_text(f"<p>{text}</p>" * 3000).count("\n") == 2999
