"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import tiktoken

from tillroll.llm.common import Recent

# The vocabulary's one special token; it is cut out of a text before the rest is split.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
CACHED_WORDS = 200_000
# The split that byte-level BPE makes before merging; no merge crosses it.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that the split may not part before its last space.
LOOSE_SPACE = re.compile(r" (?:\s|$)")


class ByteVocabulary:
    """The tokens of a rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as ranks:
            pairs = (line.split() for line in ranks)
            merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("documents", pat_str=PRETOKENS, mergeable_ranks=merges, special_tokens={})
        # Ids of words with a space before them.
        self.spaced = Recent(lambda word: self._plain(" " + word), CACHED_WORDS)
        self.tokens = merges

    def _plain(self, text: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str, special: bool = True) -> bytes:
        """The text's token ids as little-endian 32-bit integers.

        A space before another character always starts a new token, so such texts are
        encoded word by word and every common word only once.  With ``special``,
        ``<|endoftext|>`` in a text is the token of that name, and the text on either
        side is encoded alone; without it, it is ordinary text.
        """
        if special and SPECIAL in text:
            return SPECIAL_ID.to_bytes(4, "little").join([self.encode(part) for part in text.split(SPECIAL)])
        if LOOSE_SPACE.search(text):
            return self._plain(text)
        first, *rest = text.split(" ")
        return (self._plain(first) if first else b"") + b"".join(map(self.spaced.__getitem__, rest))


@lru_cache(2)
def byte_vocabulary(path: str) -> ByteVocabulary:
    """The vocabulary of a rank file, read once in each Python worker."""
    return ByteVocabulary(path)


def default_ranks() -> str:
    """The byte-level BPE ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
