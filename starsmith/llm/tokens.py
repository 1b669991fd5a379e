"""Token ids of whole texts with the byte-level BPE vocabulary of a tokenizer folder."""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

# The same vocabulary for two libraries.
VOCABULARY, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
# How byte-level BPE splits text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The one special token; like the tokenizer itself, its name in a text counts as the token.
SPECIAL = {"<|endoftext|>": 50256}
# White space in one run that ``tiktoken`` splits safely; about ten times as much ends its process.
LONGEST_SPACE = 100_000


def tokenizer_folder(folder: str | None = None) -> str:
    """The given folder, or else that of the environment variable ``TOKENIZER_DIR``."""
    return folder or os.environ["TOKENIZER_DIR"]


class Encoder:
    """Encodes texts to ids.

    ``tiktoken`` gives the same ids as ``tokenizers`` in a quarter of the time, but
    cannot take very long white space, so texts with some go to ``tokenizers``.
    """

    def __init__(self, folder: str):
        import tiktoken

        self.folder = folder
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("byte-bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=SPECIAL)

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.join(self.folder, TOKENIZER))

    def encode(self, text: str) -> list[int]:
        if len(text) >= LONGEST_SPACE and re.search(rf"\s{{{LONGEST_SPACE}}}", text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        if any(name in text for name in SPECIAL):
            return self.bpe.encode(text, allowed_special="all")
        return self.bpe.encode_ordinary(text)
