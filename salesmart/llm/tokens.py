"""The byte-level BPE vocabulary, and splitting text into parts it encodes independently."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space inside a longer run of white space, where the tokenizer looks beyond the space.
_SPACE_IN_RUN = re.compile(r"\s (?!\S)")
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")


def split_words(text: str) -> list[str]:
    """Cut ``text`` before its spaces, so each part but the first begins with one.

    The tokenizer's own split pattern never joins anything across such a cut, so the ids
    of the parts, one after another, are the ids of the text. Runs of white space stay
    whole inside their part.
    """
    first, *rest = _WORD_BREAK.split(text) if _SPACE_IN_RUN.search(text) else text.split(" ")
    return [first, *[" " + part for part in rest]]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def byte_bpe(ranks_path: str):
    """The encoder for a file of ranks. Special tokens are unknown to it: their names
    inside a text are ordinary text."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
