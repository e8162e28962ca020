"""Digests of encoded and decoded documents against the tokenizers library, and the memory of the encoder."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from chatlens.llm import codec
from chatlens.llm.vocabulary import tokenizer_path


def test_digests_of_all_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    library.no_truncation()
    want = []
    for doc in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        want.append((doc.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert sorted(map(tuple, codec.encoded_document_digests(spark, folder).collect())) == sorted(want)


def test_forgotten_words_keep_their_ids(monkeypatch):
    monkeypatch.setattr(codec, "CACHED_WORDS", 40)
    monkeypatch.setattr(codec, "WORDS_AT_ONCE", 7)
    r = random.Random(2)
    path = tokenizer_path("word_bpe_49k.json")
    encoder, library = codec.LongWordEncoder(path), Tokenizer.from_file(path)
    library.no_truncation()
    words = ["".join(r.choice("abcdé") for _ in range(r.choice([1, 2, 5, 90]))) for _ in range(200)]  # made-up words
    for _ in range(40):
        texts = [" ".join(r.choice(words) for _ in range(15)) for _ in range(3)]
        assert encoder.encode(texts) == [np.array(library.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in texts]
        assert len(encoder.known) + len(encoder.older) <= 40 + 2 * 45 + 2


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, ids string")
    assert codec.round_trip(none).collect() == []
