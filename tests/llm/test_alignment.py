"""Token alignment against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chatlens.llm import alignment
from chatlens.llm.vocabulary import tokenizer_path

SCHEMA = "doc_id long, text string, run string, part string, a string"
PIECES = ["a", "b", " ", " ", "  ", "\n", "\t", "'s", "1", "　", "\xa0", "\x1c", "\x85", "東", "😀", ".", "-", "the", " of", "\x00", "\r",
          "<s>", "</s>", "<0x41>", "<|endoftext|>", "ﬁ", "​", "﻿", "é", "é", "word", "Words", "123456"]


@pytest.fixture(scope="module")
def both_sides():
    """Encoders that give (id, bytes) for a whole text on sides A and B."""
    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    b = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))

    def of_piece(i):
        name = b.id_to_piece(i)
        return bytes([int(name[3:-1], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()

    return (lambda text: [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
            lambda text: [(i, of_piece(i)) for i in b.encode(text)])


def plain(texts, both_sides):
    """The same rows, link by link."""
    documents = []
    for i, text in texts:
        a, b = ([] if not text else side(text) for side in both_sides)
        groups = []
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            ends_a, ends_b = (list(accumulate(len(x) for _, x in side)) for side in (a, b))
            borders = sorted({*ends_a} & {*ends_b})
            groups = [([], []) for _ in borders]
            for k, side, ends in ((0, a, ends_a), (1, b, ends_b)):
                for (token, _), end in zip(side, ends):
                    groups[bisect_left(borders, end)][k].append(token)
        documents.append((i, groups, Counter((x, y) for own_a, own_b in groups for x in own_a for y in own_b)))
    held = Counter(pair for _, _, links in documents for pair in links)
    most = {}
    for (x, _), n in held.items():
        most[x] = max(n, most.get(x, 0))
    found = []
    for i, groups, links in documents:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        found.append((i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), links.total(),
                      sum(n for p, n in links.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in links.items()),
                      hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return sorted(found)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("links_at_once", [2, alignment.LINKS_AT_ONCE])
def test_words_have_the_links_of_whole_texts(both_sides, monkeypatch, links_at_once):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", links_at_once)
    r = random.Random(5)
    texts = ["".join(r.choice(PIECES) for _ in range(r.randint(0, 25))) for _ in range(1500)]
    by = alignment.Vocabularies(tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    for text in filter(None, texts):
        words = alignment.words_of(text)
        assert "".join(words) == " " + text
        aligned = alignment.AlignedWords(words, by)
        want = plain([(0, text)], both_sides)[0]
        assert tuple(aligned.counts.sum(axis=0)) == want[1:5]
        assert hashlib.sha256(b"".join(aligned.texts)[:-1]).hexdigest() == want[7]


def test_equals_a_plain_version(spark, both_sides):
    r = random.Random(6)
    texts = ["".join(r.choice(PIECES) for _ in range(r.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " ", "  ", "▁", "a ▁ b", "\n", "the " * 20_000, "x" * 3000, "東" * 2000, "same text", "same text"]
    texts = list(enumerate(texts, start=-2)) + [(7, "again"), (7, "again")]
    table = spark.createDataFrame([(i, t, "1", "2", "3") for i, t in texts], SCHEMA)
    assert rows(alignment.align_tokens(table.repartition(5))) == plain(texts, both_sides)
    assert rows(alignment.align_tokens(table.limit(0))) == []


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_all_documents(spark, data_dir, size, both_sides):
    folder = os.path.join(data_dir, size)
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert rows(alignment.document_alignment(spark, folder)) == plain(texts, both_sides)
