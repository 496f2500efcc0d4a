"""Token ids of texts under a byte-level vocabulary."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_KNOWN_PARTS = 500_000


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit numbers; remembers the ids of words met before.

    No token reaches across a boundary between a word and the white space after it, so a
    text's ids are those of its words, each with the white space before it.  The text
    ``<|endoftext|>`` has an id of its own, the one after the last of the vocabulary.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})

    def __missing__(self, part: str) -> bytes:
        if len(self) >= _KNOWN_PARTS:
            self.clear()
        self[part] = ids = np.array(self.encoding.encode(part, allowed_special="all"), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _PARTS.findall(text)))


@functools.cache
def encoder(path: str | None = None) -> Encoder:
    """The encoder of the rank file at ``path``, by default the one in the folder that TOKENIZER_DIR names.

    A worker process keeps it, with the words it knows, for its next tasks.
    """
    return Encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
