"""Reading the vocabulary files of public byte-pair tokenizers."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken

#: How byte-level tokenizers split text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_of_letter() -> dict[str, int]:
    """The byte each letter of a byte-level vocabulary file stands for.

    Printable bytes stand for themselves; the others take the code points
    from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def load_ranks(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def load_byte_level(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level tokenizer's JSON file, its added tokens included."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters = byte_of_letter()
    added = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i
             for token, i in stored["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens=added)
