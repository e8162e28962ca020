"""Operators on texts, against plain versions of what they compute. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatlens.llm import codec, languages, near_duplicates, packing, page_text, token_counts, toxicity
from chatlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, unit string"


def documents(spark, texts, lang="en"):
    """A documents table with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "src0", len(t or ""), "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def copies():
    """Texts with exact and near copies, chains of copies, odd white space, empty and null ones."""
    r = random.Random(7)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randint(1, 7)))
    texts = []
    for _ in range(25):
        words = [word() for _ in range(r.randint(1, 120))]
        texts.append(" ".join(words))
        for _ in range(r.randint(0, 6)):
            words = list(words)
            for _ in range(r.randint(0, 2)):
                words[r.randrange(len(words))] = word()
            texts.append(r.choice([" ", "\n", "\t "]).join(words).upper() if r.random() < 0.3 else " ".join(words))
    texts += ["", None, "  \n", "One", "one", "one two three", "é É", " ", "long " * 5000]
    r.shuffle(texts)
    return list(enumerate(texts, start=10))


def plain_components(texts, size, percent):
    sets = {}
    for i, text in texts:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], changed = component[b], True
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


@pytest.mark.parametrize("block", [1_000_000, 150])
def test_near_duplicates_equal_all_pairs(spark, copies, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)  # small blocks: groups are dealt to several tasks
    found = near_duplicates.near_duplicates(documents(spark, copies), words=4)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_components(copies, 4, 80)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


@pytest.fixture(scope="module")
def odd_texts():
    return ["", None, "Plain words, here.\n\nAnd more.\r\n", "naïve café ½ 日本語 🙂 ́x", "x<|endoftext|>y", " " * 3000, "ab" * 6000, "a b\x85c", "İΣς ſt", "word " * 3000]


def test_packing_keeps_every_token(spark, odd_texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = list(enumerate(odd_texts * 3))
    pieces = sorted(packing.pack_documents(documents(spark, texts)).collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in texts:
        own = [r for r in pieces if r.doc_id == i]
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert all(r.length == 1024 for r in own[1:]) and own[0].length <= 1024
    for sequence in {r.sequence_id for r in pieces}:
        end = 0
        for r in sorted((r for r in pieces if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_open_sequences_take_the_best_fit_and_close_the_fullest():
    open_sequences = packing.OpenSequences(10, 2, 0)
    assert [open_sequences.place(x) for x in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [open_sequences.place(x) for x in (8, 6, 5, 2, 4)] == [(2, 0), (3, 0), (4, 0), (3, 6), (4, 5)]


def test_section_tokens_add_up(spark, odd_texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = token_counts.section_token_counts(documents(spark, enumerate(odd_texts))).collect()
    for i, text in enumerate(odd_texts):
        own = sorted((r for r in counted if r.doc_id == i), key=lambda r: r.section)
        assert sum(r.n_tokens for r in own) == len(tokenizer.encode(text or "").ids)
        assert [(text or "")[r.start_char:r.start_char + r.n_chars] for r in own] == _lines(text or "")


def _lines(text):
    parts = [x + "\n" for x in text.split("\n")]
    parts[-1] = parts[-1][:-1]
    return parts[:-1] if len(parts) > 1 and not parts[-1] else parts


def test_crossing_tokens_go_to_the_larger_share():
    # Tokens 0-3, 3-7 and 7-8 over sections 0-4 and 4-8, then one token over equal halves.
    assert token_counts.attributed(np.array([3, 7, 8]), np.array([0, 4, 8])).tolist() == [1, 2]
    assert token_counts.attributed(np.array([4]), np.array([0, 2, 4])).tolist() == [1, 0]


def test_codec_equals_the_library(spark, odd_texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    decoded = codec.decode_documents(codec.encode_documents(documents(spark, enumerate(odd_texts))))
    for r in decoded.collect():
        ids = tokenizer.encode(odd_texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.text == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("leaf", [3, 10])
def test_joined_halves_equal_the_whole_word(leaf):
    encoder = codec.LongWordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), leaf)
    r = random.Random(leaf)
    for _ in range(500):
        text = "".join(r.choice(["the", "ing", "a", "s", "é", "日", "1", "!"]) for _ in range(r.randint(1, 60)))
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_toxicity_learns_a_pair_of_harmless_words(spark):
    r = random.Random(3)
    words = [f"{a}{b}" for a in "kmprst" for b in ("ola", "umi", "ero", "ina", "abo")]
    texts, labels = [], []
    for i in range(1200):
        own = [r.choice(words) for _ in range(12)] + [x for x in ("zorgen", "flupit") if r.random() < 0.5]
        r.shuffle(own)
        texts.append((i, " ".join(own)))
        labels.append((i, int({"zorgen", "flupit"} <= set(own))))
    texts += [(2000, None), (2001, ""), (2002, "zorgen flupit " * 20_000)]
    docs, labels = documents(spark, texts), spark.createDataFrame([*labels, (2000, None)], "doc_id long, toxic int")
    kept = toxicity.held_out(labels.doc_id)
    scores = {x.doc_id: x.score for x in toxicity.score(docs, toxicity.train(docs, labels.where(~kept))).collect()}
    tested = labels.where(kept).where("toxic is not null").collect()
    assert np.mean([(scores[x.doc_id] >= 0.5) == x.toxic for x in tested]) > 0.97
    assert scores[2000] == scores[2001] < 0.5 < scores[2002]
    untrained = toxicity.train(documents(spark, []), labels)
    assert all(0 <= x.score <= 1 for x in toxicity.score(docs, untrained).collect())


def test_languages_weigh_text_and_declaration(spark):
    english, german = "the thing that was there with them and then", "der hund und die katze sind nicht hier mit uns"
    rows = [(i, english, "en", "com", "a.example.com") for i in range(40)] + [(100 + i, german, "DE-at", "at", "b.example.at") for i in range(40)]
    rows += [(200, german, "en", None, None), (201, None, "en", "com", "a.example.com"), (202, "12 34 !!", None, None, None),
             (203, "A.", "en", None, None), (204, "zqxj vvkq xqzj qqxv " * 30, None, None, None)]
    schema = "id long, text string, declared string, suffix string, host string"
    found = {r.id: r.language for r in languages.identify(spark.createDataFrame(rows, schema)).collect()}
    assert {found[i] for i in range(40)} | {found[203]} == {"en"} and {found[100 + i] for i in range(40)} | {found[200]} == {"de"}
    assert found[201] == found[202] == found[204] == "und" and len(found) == len(rows)
    assert languages.identify(spark.createDataFrame([], schema)).count() == 0


def test_rare_languages_are_told_apart(spark):
    english, greek = "the thing that was there with them and then", "η γάτα και ο σκύλος δεν είναι εδώ μαζί μας σήμερα το πρωί"
    dutch, russian = "de hond en de kat zijn vandaag niet hier bij ons in het huis", "кошка и собака сегодня не с нами"
    rows = [(i, english, "en") for i in range(20_000)] + [(30_000 + i, greek, "el") for i in range(30)] + [(40_000 + i, dutch, "nl") for i in range(30)]
    rows += [(50_000, russian, "ru"), (50_001, greek, None), (50_002, "12 34", "ru"), (50_003, "zqxj vvkq xqzj qqxv", None), (50_004, dutch, "en")]
    texts = spark.createDataFrame(rows, "id long, text string, declared string").selectExpr("*", "string(null) suffix", "string(null) host")
    found = {r.id: r.language for r in languages.identify(texts).where("id >= 19999").collect()}
    assert found == ({19_999: "en"} | dict.fromkeys(range(30_000, 30_030), "el") | dict.fromkeys(range(40_000, 40_030), "nl")
                     | {50_000: "ru", 50_001: "el", 50_002: "und", 50_003: "und", 50_004: "nl"})
    assert {r.id: r.language for r in languages.identify(texts.where("id in (50000, 50001, 50002)")).collect()} == {50_000: "ru", 50_001: "und", 50_002: "und"}


PAGE = """<html><head><title>Site</title><script>var a = "</p>";</script></head><body class="with-sidebar"><header><h1>Site</h1></header>
<nav><a href=/>Home</a></nav><div class="ad">Buy <article><h1>Title &amp; more</h1><p>First   paragraph of the
article, long enough to be text.<p>Short.</p><aside>Aside</aside><section id="comments"><article><p>A reader's long comment on the article.</p></article></section></article>
<footer>Footer</footer>"""


def test_page_text(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "just text &eacute;"), (5, "u", "<p>" + "long text " * 50_000)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1] == "Title & more\nFirst paragraph of the article, long enough to be text.\nShort."
    assert (found[2], found[3], found[4]) == ("", "", "just text é") and len(found[5]) == 499_999


def test_page_text_keeps_all_parts_of_an_article():
    long = "A paragraph that is long enough to be the text of an article, with more words than tags. " * 3
    table = "".join(f"<tr><th>Row {i}</th><td>{i}</td></tr>" for i in range(12))
    parts = f"<section><p>{long}</p></section><section><h2>Data</h2><table>{table}</table></section><div><blockquote>Short.</blockquote></div>"
    cells = [x for i in range(12) for x in (f"Row {i}", str(i))]
    page = f"<body><div class=menu>Menu</div><div><a href=/>Home</a></div>{'<hr>' * 9}<div><h1>Title</h1>{parts}<p>{long}</p></div></body>"
    assert page_text.main_text(page).split("\n")[-29:] == ["Title", long.strip(), "Data", *cells, "Short.", long.strip()]
    assert "Menu" not in page_text.main_text(page)
    articles = f"<article><p>{long}</p><p>{long}</p></article>" + "<article><p><b><i>Brief</i></b></p></article>" * 5
    assert page_text.main_text(articles).split("\n") == [long.strip()] * 2 + ["Brief"] * 5
