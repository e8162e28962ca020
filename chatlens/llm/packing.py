"""Pack tokenized documents into training sequences of a fixed length.

Bounded-space online best fit: a task keeps a fixed number of open sequences in
a bitset keyed by their free space. A piece goes to the open sequence that it
fills best; if none has room, a new one opens, and if too many are open, the
fullest closes first. Pieces arrive in windows and the longest of a window goes
first, which wastes far less than the order of arrival. Each task packs the
documents it reads, so tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.arrow import text_slices
from chatlens.llm.vocabulary import byte_level_encoding, tokenizer_path

#: Open sequences of a task, and pieces that it takes in before it places them.
OPEN_SEQUENCES = WINDOW = 8192


class OpenSequences:
    """The open sequences of one task: a bitset of free spaces and a stack of sequences for each."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = self.count = 0

    def _take(self, free: int) -> int:
        sequence = self.with_free[free].pop()
        self.count -= 1
        if not self.with_free[free]:
            self.bits ^= 1 << free
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.count == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.with_free[left].append(sequence)
            self.bits |= 1 << left
            self.count += 1
        return sequence, self.capacity - free


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored. A document is its
    tokens and then ``end_id``, so a null or empty text is one token. Documents
    longer than a sequence are cut into full pieces, of which the first may be
    shorter. Returns one row per piece: ``doc_id, piece, start, length, ids,
    sequence_id, offset``, with ``ids`` as little-endian unsigned 32-bit integers.
    Repeated rows are packed as often as they occur; an empty table gives no row.
    """
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(path)
        special = encoding.special_tokens_set
        # Sequence numbers of a task depend on its partition alone, so a repeated task gives the same ones.
        sequences = OpenSequences(capacity, OPEN_SEQUENCES, TaskContext.get().partitionId() << 36)
        pieces: list[tuple] = []

        def placed() -> pa.RecordBatch:
            pieces.sort(key=lambda x: -x[3])
            rows = [(*x, *sequences.place(x[3])) for x in pieces]
            pieces.clear()
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                              ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special=special), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                borders = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(borders, borders[1:])):
                    pieces.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes()))
                if len(pieces) >= WINDOW:
                    yield placed()
        if pieces:
            yield placed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        pack, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of ``documents`` lies in sequences of 1024 tokens, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
