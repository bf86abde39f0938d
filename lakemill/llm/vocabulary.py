"""Byte-pair vocabularies of published tokenizers, read from rank files."""

from __future__ import annotations

import base64
import os

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


def read_file(path: str | None, name: str) -> bytes:
    """A tokenizer's file: ``path``, or ``name`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Each token's bytes and id.  ``path`` defaults to the rank file in the folder ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
