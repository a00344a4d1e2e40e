"""Token ids of whole texts, as 32-bit little-endian bytes."""

from __future__ import annotations

import base64
import os
from functools import cache

import tiktoken

#: How the byte-level vocabulary cuts a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class WordTokenizer:
    """Byte-level BPE, which cuts a text into words and merges the bytes of each.

    It keeps nothing of the texts, so its size is that of the vocabulary.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})

    def ids(self, text: str) -> bytes:
        """The text's ids, four bytes each; :data:`END_OF_TEXT` in it is one id."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@cache
def word_tokenizer(tokenizer_dir: str) -> WordTokenizer:
    """One tokenizer for each Python worker."""
    return WordTokenizer(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
