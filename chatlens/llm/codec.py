"""BPE encoding and decoding of whole texts, however long their words are.

A BPE encoder splits a text into words and merges the characters of each. One
word can be a whole text, such as a data dump or a script written without
spaces, and is then slow to encode as one piece. Here long words are encoded by
tree concatenation: halves are encoded on their own, down to pieces of
``LEAF_CHARS``, which the tokenizers library works on in parallel. Each join is
then mended: a window of tokens around it is encoded again and grows until its
outer tokens are those that both sides already had. From there on the sides
can't differ from an encoding of the whole, because a sequence of tokens is
what the encoder gives if every two neighbours are what it gives for their text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatlens.llm.arrow import text_slices
from chatlens.llm.vocabulary import library_tokenizer, tokenizer_path

#: Longest part of a word that is encoded as one piece.
LEAF_CHARS = 4096
#: Words whose ids a process remembers, beside those of the texts at hand, and the longest that it does.
CACHED_WORDS = 200_000
CACHED_CHARS = 64
#: Words that are given to the library at once; what it returns is much larger than the ids.
WORDS_AT_ONCE = 8192
#: Text that is encoded at once; a longer text is taken as a whole.
TEXT_BYTES = 1_000_000


class LongWordEncoder:
    """Encodes texts with a tokenizer whose words never hold white space."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer, self.leaf_chars = library_tokenizer(path), leaf_chars
        special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(f"({re.escape(x)})" for x in special) or "(?!)")
        self.suffix = self.tokenizer.model.end_of_word_suffix or ""
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _for_words(self, **model: None) -> Tokenizer:
        """The tokenizer without its steps before and after the merges."""
        content = json.loads(self.tokenizer.to_str())
        content |= {"added_tokens": [], "normalizer": None, "pre_tokenizer": None, "post_processor": None}
        return Tokenizer.from_str(json.dumps(content | {"model": content["model"] | model}))

    @cached_property
    def ending(self) -> Tokenizer:
        """Encodes the last part of a word."""
        return self._for_words()

    @cached_property
    def inner(self) -> Tokenizer:
        """Encodes parts from inside a word, which must not get the tokens for the end of one."""
        return self._for_words(end_of_word_suffix=None)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > CACHED_WORDS // 2:  # words that aren't used again go with the next half
            self.known, self.older = {"": b""}, self.known
        known, older = self.known, self.older
        new = {word for words in split for word in words if word not in known}
        known.update((word, older[word]) for word in new if word in older)
        new = [word for word in new if word not in known]
        short = [word for word in new if len(word) <= self.leaf_chars]
        passing: dict[str, bytes] = {}  # words too long to remember
        for start in range(0, len(short), WORDS_AT_ONCE):
            group = short[start:start + WORDS_AT_ONCE]
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
            flat, at = np.fromiter(chain.from_iterable(ids), "<u4").tobytes(), 0
            for word, own in zip(group, ids):
                (known if len(word) <= CACHED_CHARS else passing)[word] = flat[at:(at := at + 4 * len(own))]
        passing |= {word: np.array(self._encode_long(word), "<u4").tobytes() for word in new if len(word) > self.leaf_chars}
        if passing:
            return [b"".join([passing[w] if w in passing else known[w] for w in words]) for words in split]
        return [b"".join([known[w] for w in words]) for words in split]

    def _encode_long(self, text: str) -> list[int]:
        """The ids of a long text without spaces."""
        ids: list[int] = []
        for part in filter(None, self.special.split(text)):
            if self.special.fullmatch(part):
                ids.append(self.tokenizer.token_to_id(part))
                continue
            for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part)):
                ids += self.encode_word(word)
        return ids

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, given in the characters of the vocabulary."""
        leaves = [word[at:at + self.leaf_chars] for at in range(0, len(word), self.leaf_chars)]
        parts = [x.ids for x in self.inner.encode_batch(leaves[:-1], add_special_tokens=False)]
        parts.append(self.ending.encode(leaves[-1], add_special_tokens=False).ids)
        while len(parts) > 1:
            last = len(parts) - 1
            parts = [self.join(parts[i], parts[i + 1], i + 1 == last) if i < last else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def join(self, left: list[int], right: list[int], ends_word: bool) -> list[int]:
        """The ids of two neighbouring parts of a word, from the ids of each."""
        size = 4
        while True:
            whole_left, whole_right = size >= len(left), size >= len(right)
            around = [*left[-size:], *right[:size]]
            text = "".join(self.tokens[i] for i in around)
            ending = ends_word and whole_right
            ids = (self.ending if ending else self.inner).encode(text.removesuffix(self.suffix) if ending else text, add_special_tokens=False).ids
            if (whole_left or ids[:2] == around[:2]) and (whole_right or ids[-2:] == around[-2:]):
                return [*left[:-size], *ids, *right[size:]]
            size *= 2

    def decode(self, ids: bytes) -> str:
        """The text that the tokenizer gives for ids, special tokens included."""
        values = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:  # the library then puts a space between tokens
            return " ".join([self.tokens[i] for i in values])
        return self.tokenizer.decode(values, skip_special_tokens=False)


@lru_cache(maxsize=1)
def _encoder(path: str) -> LongWordEncoder:
    return LongWordEncoder(path)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` of every whole text, ids as little-endian unsigned 32-bit integers.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    has no ids; repeated rows are encoded as often as they occur.
    """
    path = tokenizer or tokenizer_path("word_bpe_49k.json")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=TEXT_BYTES):
            ids = _encoder(path).encode([x or "" for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, ids, text)``: the text that each document's ids stand for (null ids: empty)."""
    path = tokenizer or tokenizer_path("word_bpe_49k.json")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids", TEXT_BYTES):
            texts = [_encoder(path).decode(x or b"") for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What :func:`encode_documents` and then :func:`decode_documents` give, from one
    Python process a task in place of two."""
    path = tokenizer or tokenizer_path("word_bpe_49k.json")

    def both(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=TEXT_BYTES):
            ids = _encoder(path).encode([x or "" for x in batch.column("text").to_pylist()])
            texts = [_encoder(path).decode(x) for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return _texts(docs).mapInArrow(both, "doc_id long, ids binary, text string")


def encoded_document_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every row of ``documents``."""
    decoded = round_trip(spark.read.parquet(f"{root}/documents.parquet"))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
