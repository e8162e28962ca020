"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the text, so their
sum is not the length that a model sees. Here a text is encoded once, every
token is mapped to the characters it covers, and the token spans are
interval-joined to the section spans by binary search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.arrow import text_slices
from chatlens.llm.vocabulary import byte_level_encoding, tokenizer_path


def section_borders(data: np.ndarray) -> np.ndarray:
    """Byte borders of the sections of a text: a section is a line with its line feed."""
    inner = np.flatnonzero(data == 10) + 1
    return np.concatenate([[0], inner[inner < len(data)], [len(data)]])


def attributed(ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens of each section, for tokens that end at ``ends`` and sections between ``borders``.

    A token that crosses a border belongs to the section that holds most of its
    bytes; of equal shares the earliest counts.
    """
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(borders, starts, side="right") - 1
    last = np.searchsorted(borders, ends, side="left") - 1
    owner = first.copy()
    for i in np.flatnonzero(first != last):
        cuts = np.clip(borders[first[i]:last[i] + 2], starts[i], ends[i])
        owner[i] += np.argmax(np.diff(cuts))
    return np.bincount(owner, minlength=len(borders) - 1)


def section_token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every section (line) of every text, adding up to the tokens of the whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    section, start_char, n_chars, n_tokens, document_tokens``, with positions in code
    points. A null or empty text has one empty section without tokens; repeated
    rows are counted as often as they occur.
    """
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(path)
        special = encoding.special_tokens_set
        width = np.zeros(encoding.n_vocab, np.int64)
        for token in range(encoding.n_vocab):
            width[token] = len(encoding.decode_single_token_bytes(token))
        for batch in text_slices(batches):
            columns: list[list[np.ndarray]] = [[] for _ in range(6)]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                data = np.frombuffer((text or "").encode(), np.uint8)
                ids = encoding.encode_to_numpy(text or "", allowed_special=special)
                borders = section_borders(data)
                tokens = attributed(np.cumsum(width[ids]), borders) if len(ids) else np.zeros(len(borders) - 1, np.int64)
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[borders]
                n = len(tokens)
                for column, values in zip(columns, (np.full(n, doc_id), np.arange(n), chars[:-1], np.diff(chars), tokens, np.full(n, len(ids)))):
                    column.append(values)
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(t.to_pandas_dtype())) for c, t in zip(columns, types)],
                                             ["doc_id", "section", "start_char", "n_chars", "n_tokens", "document_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        count, "doc_id long, section int, start_char long, n_chars long, n_tokens long, document_tokens long")


def document_section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the lines of every text of ``documents``."""
    return section_token_counts(spark.read.parquet(f"{root}/documents.parquet"))
