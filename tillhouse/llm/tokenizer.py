"""A public byte-level BPE tokenizer, loaded once on the driver and serialized with the tasks."""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that this family of vocabularies applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The encoder overflows on very long character runs, so text is chunked, at word boundaries where possible.
CHUNK_PATTERN = re.compile(r".{1,65536}(?=\Z| \S)|.{1,65536}", re.DOTALL)


class Tokenizer:
    """BPE tokenizer loaded from a tiktoken ranks file, by default `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""

    def __init__(self, vocabulary: str | Path | None = None) -> None:
        path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        entries = map(bytes.split, filter(None, path.read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            path.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.padding_id = max(ranks.values()) + 1

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for chunk in CHUNK_PATTERN.findall(text):
            ids += self._encoding.encode_ordinary(chunk)
        return ids

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(ids)
