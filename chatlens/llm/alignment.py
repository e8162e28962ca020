"""Which tokens of two vocabularies stand for the same text, and how often over a corpus.

Both tokenizers cut a text where a space follows another character, so texts are aligned
word by word and each word once per run. A run is the text of one task up to
``RUN_BYTES``. Its pair-document records are sorted by the id of the first side,
radix-partitioned by it and stored as zstd blocks. For every partition a k-way heap
merge of all runs passes the ids of the first side in order, counts the documents of
each pair and finds the highest count of the id. The counts go back to the
runs they came from, which add them up for their documents. Only the pairs of a run
with their number of documents are merged, so a pair that is in every document costs
as much as a rare one.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chatlens.llm.arrow import runs, text_slices
from chatlens.llm.vocabulary import byte_level_encoding, tokenizer_path
from chatlens.session import materialize

#: Text whose pairs are counted together before they are merged with those of other runs.
RUN_BYTES = 6_000_000
#: Links that are written out one by one at a time; a group with more is counted by its distinct ids.
LINKS_AT_ONCE = 2_000_000
#: A text, after a space, up to a space that follows no white space.
WORD = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")
LOOSE_SPACE = re.compile(r"\s ")
SPACE = "▁"  # stands for a space in pieces

BLOCKS = "run long, part int, pairs binary, body binary"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def packed(**columns) -> bytes:
    """Columns of equal length as one zstd block."""
    batch = pa.RecordBatch.from_pydict(columns)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpacked(block: bytes) -> dict[str, np.ndarray]:
    table = pa.ipc.open_stream(block).read_all()
    return {name: table[name].to_numpy() for name in table.column_names}


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sum of the values of each."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(values[order], starts)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all slices that start at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Vocabularies:
    """A byte-level vocabulary (A) and one of pieces (B) that encode words on their own."""

    def __init__(self, byte_level: str, pieces: str):
        self.bytes, self.pieces = byte_level_encoding(byte_level), SentencePieceProcessor(model_file=pieces)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("the pieces must not hold a space after another character")
        self.space = self.pieces.piece_to_id(SPACE)
        self.of_piece = [bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace(SPACE, " ").encode()
                         for i, name in enumerate(names)]
        self.width_a = np.array([len(self.bytes.decode_single_token_bytes(i)) for i in range(self.bytes.n_vocab)])
        self.width_b = np.array([len(x) for x in self.of_piece])
        self.size_b = len(names)
        self.n_pairs = self.bytes.n_vocab * self.size_b
        # An id as text with what can follow it: another id of its side, the other side, or the next group.
        self.written = [f"{i}{mark}" for i in range(max(self.bytes.n_vocab, self.size_b)) for mark in ",|;"]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """The ids of each word on both sides, and which words hold their own text on side B; others have no ids."""
        a = [self.bytes.encode_ordinary(word) for word in words]
        b = [ids or [self.space] for ids in self.pieces.encode([word[1:] for word in words], num_threads=1)]
        whole = np.array([b"".join([self.of_piece[i] for i in ids]) == word.encode() for ids, word in zip(b, words)], bool)
        for i in np.flatnonzero(~whole):
            a[i], b[i] = [], []
        return a, b, whole


@lru_cache(maxsize=1)
def _vocabularies(byte_level: str, pieces: str) -> Vocabularies:
    return Vocabularies(byte_level, pieces)


class AlignedWords:
    """Token groups and links of many words.

    A group ends wherever tokens of both sides end. ``pairs`` and ``times`` hold the
    linked id pairs (A id * size of B + B id) of all words, those of word ``i`` between
    ``first[i]`` and ``first[i + 1]``. ``counts`` has the numbers of A tokens, B tokens,
    groups and links of each word, ``texts`` its groups as text.
    """

    def __init__(self, words: list[str], by: Vocabularies):
        in_a, in_b, self.whole = by.encode(words)
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (in_a, in_b))
        ends_a, ends_b = np.cumsum(by.width_a[a]), np.cumsum(by.width_b[b])
        borders = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(borders, ends_a), np.searchsorted(borders, ends_b)
        size_a, size_b = (np.bincount(x, minlength=len(borders)) for x in (group_a, group_b))
        after_a, after_b = np.cumsum(size_a), np.cumsum(size_b)
        first_a, first_b = after_a - size_a, after_b - size_b
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(words)) for x in (in_a, in_b))
        word = np.repeat(np.arange(len(words)), n_a)[first_a]
        links = size_a * size_b

        tokens = np.empty(len(a) + len(b), np.int64)
        tokens[np.arange(len(a)) + first_b[group_a]] = 3 * a + (ends_a == borders[group_a])
        tokens[np.arange(len(b)) + after_a[group_b]] = 3 * b + 2 * (ends_b == borders[group_b])
        written = [by.written[i] for i in tokens.tolist()]
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        self.texts = ["".join(written[i:j]).encode() for i, j in zip(cuts, cuts[1:])]
        self.counts = np.stack([n_a, n_b, np.bincount(word, minlength=len(words)),
                                np.bincount(word, links, len(words)).astype(np.int64)], axis=1)

        keys, times = [], []
        wide = links > LINKS_AT_ONCE
        part = (np.cumsum(np.where(wide, 0, links)) - 1) // LINKS_AT_ONCE
        for groups in np.split(np.arange(len(borders)), np.flatnonzero(np.diff(part)) + 1):
            groups = groups[~wide[groups]]
            of = np.repeat(groups, links[groups])
            at = spread(np.zeros(len(groups), np.int64), links[groups])
            pair = a[first_a[of] + at // size_b[of]] * by.size_b + b[first_b[of] + at % size_b[of]]
            found = summed(word[of] * by.n_pairs + pair, np.ones(len(pair), np.int64))
            keys.append(found[0])
            times.append(found[1])
        for group in np.flatnonzero(wide):
            (own_a, times_a), (own_b, times_b) = (np.unique(x[i:i + n], return_counts=True) for x, i, n in (
                (a, first_a[group], size_a[group]), (b, first_b[group], size_b[group])))
            keys.append((word[group] * by.n_pairs + own_a[:, None] * by.size_b + own_b).ravel())
            times.append((times_a[:, None] * times_b).ravel())
        found, self.times = summed(np.concatenate(keys), np.concatenate(times))
        self.pairs = found % by.n_pairs
        self.first = np.searchsorted(found // by.n_pairs, np.arange(len(words) + 1))


def words_of(text: str) -> list[str]:
    """The words of a text with a space before it, each with the white space before it."""
    text = " " + text
    if LOOSE_SPACE.search(text):
        return WORD.findall(text)
    return [" " + word for word in text[1:].split(" ")]


def aligned_run(run: int, doc_ids: pa.Array, texts: list[str | None], parts: int, by: Vocabularies) -> pa.RecordBatch:
    """The blocks of one run: in part -1 its documents, in each other part its pairs
    ``(a, b, documents)`` and, pair by pair, how often each document links them."""
    number = defaultdict(count().__next__)
    held = [np.array([number[word] for word in words_of(text)] if text else [], np.int32) for text in texts]
    words = AlignedWords(list(number), by)
    n_words, n_docs = max(1, len(number)), len(held)
    aligned = np.array([words.whole[x].all() for x in held], bool)
    held = [x if ok else x[:0] for x, ok in zip(held, aligned)]
    digests = [hashlib.sha256(b"".join([words.texts[i] for i in x.tolist()])[:-1]).hexdigest() if len(x) else "" for x in held]
    lengths = np.fromiter(map(len, held), np.int64, n_docs)
    own, times = summed(np.repeat(np.arange(n_docs), lengths) * n_words + np.concatenate(held), np.ones(lengths.sum(), np.int64))
    document, word = own // n_words, own % n_words
    totals = np.zeros((n_docs, 4), np.int64)
    np.add.at(totals, document, words.counts[word] * times[:, None])

    n_pairs = np.diff(words.first)[word]
    at = spread(words.first[word], n_pairs)
    pairs, number_of = np.unique(words.pairs // by.size_b % parts * by.n_pairs + words.pairs, return_inverse=True)
    records, times = summed(number_of[at] * n_docs + np.repeat(document, n_pairs), words.times[at] * np.repeat(times, n_pairs))
    pair, document = records // n_docs, records % n_docs
    documents = np.bincount(pair, minlength=len(pairs))
    pairs, documents = pairs[documents > 0], documents[documents > 0]
    part, a, b = pairs // by.n_pairs, pairs % by.n_pairs // by.size_b, pairs % by.size_b
    ends = np.cumsum(documents)

    blocks = [(run, -1, None, packed(doc_id=doc_ids, n_a=totals[:, 0], n_b=totals[:, 1], n_groups=totals[:, 2],
                                     n_links=totals[:, 3], groups_sha256=digests))]
    for own_part in np.unique(part).tolist():
        i, j = np.searchsorted(part, [own_part, own_part + 1])
        s, e = ends[i] - documents[i], ends[j - 1]
        blocks.append((run, own_part, packed(a=a[i:j].astype(np.uint32), b=b[i:j].astype(np.uint32), documents=documents[i:j].astype(np.uint32)),
                       packed(document=document[s:e].astype(np.uint32), times=times[s:e])))
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*blocks), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                                      ["run", "part", "pairs", "body"])


def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the pairs of all runs part by part; give every run the corpus counts of its pairs.

    ``n`` is the number of documents that link a pair, ``best`` whether no other pair of
    its A id has more.
    """
    for blocks in runs(batches, "part"):
        opened = [unpacked(x) for x in blocks["pairs"].to_pylist()]
        counts = [(np.zeros(len(x["a"]), np.int64), np.zeros(len(x["a"]), bool)) for x in opened]

        def ids(k: int) -> Iterator[tuple[int, int, int, int]]:
            a = opened[k]["a"]
            starts = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])).tolist()
            return zip(a[starts].tolist(), [k] * len(starts), starts, [*starts[1:], len(a)])

        for _, found in groupby(heapq.merge(*map(ids, range(len(opened)))), itemgetter(0)):
            found = list(found)
            own, which = np.unique(np.concatenate([opened[k]["b"][i:j] for _, k, i, j in found]), return_inverse=True)
            total = np.zeros(len(own), np.int64)
            np.add.at(total, which, np.concatenate([opened[k]["documents"][i:j] for _, k, i, j in found]))
            n, best, at = total[which], (total == total.max())[which], 0
            for _, k, i, j in found:
                counts[k][0][i:j], counts[k][1][i:j] = n[at:at + j - i], best[at:at + j - i]
                at += j - i
        for k, (n, best) in enumerate(counts):
            yield pa.RecordBatch.from_arrays([blocks["run"][k:k + 1].combine_chunks(), blocks["part"][k:k + 1].combine_chunks(),
                                              pa.array([packed(documents=opened[k]["documents"], n=n, best=best)], pa.binary())], ["run", "part", "pairs"])


def add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up for the documents of each run what its pairs count in the corpus."""
    for blocks in runs(batches, "run"):
        bodies, counts = {}, {}
        for row in blocks.to_pylist():
            (bodies if row["body"] is not None else counts)[row["part"]] = row["body"] or row["pairs"]
        documents = pa.ipc.open_stream(bodies.pop(-1)).read_all()
        n_best, count_sum = np.zeros((2, len(documents)), np.int64)
        for part, body in bodies.items():
            records, pairs = unpacked(body), unpacked(counts[part])
            best = np.repeat(pairs["best"], pairs["documents"])
            np.add.at(count_sum, records["document"], records["times"] * np.repeat(pairs["n"], pairs["documents"]))
            np.add.at(n_best, records["document"][best], records["times"][best])
        columns = [*documents.columns[:5], pa.array(n_best), pa.array(count_sum), documents["groups_sha256"]]
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        yield from pa.table(columns, names).to_batches()


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align the tokens of every text in two vocabularies and weigh the links by the corpus.

    Reads ``doc_id`` and ``text``; other columns are ignored. Both sides encode the text
    after one space. Where tokens of both end, a group ends, and within it each A token
    is linked with each B token. Returned are, for every row, the tokens of both
    sides, groups and links, ``n_best`` (links whose pair is in as many documents as any
    pair of its A id), ``count_sum`` (documents of the pair, over all links) and the
    SHA-256 of the groups as text. Null and empty texts, and those that side B can't
    give back, have no tokens and no digest. Repeated rows count as documents of their own.
    """
    byte_level = byte_level or tokenizer_path("byte_bpe_50k.json")
    pieces = pieces or tokenizer_path("piece_bpe_32k.model")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by, task = _vocabularies(byte_level, pieces), TaskContext.get().partitionId()
        for i, batch in enumerate(text_slices(batches, max_bytes=RUN_BYTES)):
            yield aligned_run((task << 32) + i, batch.column("doc_id"), batch.column("text").to_pylist(), parts, by)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = materialize(texts.mapInArrow(align, BLOCKS), "aligned-runs")
    counts = (blocks.where("part >= 0").select("run", "part", "pairs").repartition(parts, "part").sortWithinPartitions("part")
              .mapInArrow(count_pairs, "run long, part int, pairs binary"))
    both = blocks.select("run", "part", F.lit(None).cast("binary").alias("pairs"), "body").unionByName(
        counts.withColumn("body", F.lit(None).cast("binary")))
    return both.repartition(parts, "run").sortWithinPartitions("run").mapInArrow(add_counts, RESULT)


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Token alignment of every text of ``documents``."""
    return align_tokens(spark.read.parquet(f"{root}/documents.parquet"))
