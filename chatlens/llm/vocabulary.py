"""Tokenizer files, loaded once per process.

``folder`` is the folder that holds the files; it defaults to the environment
variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: Split pattern of byte-level BPE vocabularies.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE file of the tokenizers library.

    It gives the same ids as that library, several times faster. Strings of
    special tokens in a text become those tokens, as they do there by default.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    of = _byte_characters()
    ranks = {bytes(of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def library_tokenizer(path: str) -> Tokenizer:
    """A tokenizer without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
