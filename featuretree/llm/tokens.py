"""Token ids of whole texts by a byte-level BPE vocabulary, loaded once per worker."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cache

import tiktoken

# How the vocabulary cuts text into pieces before merging bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_MARK = "<|endoftext|>"
# Only a run of white space needs the look-ahead, and matching is half as fast again without it.
_SINGLE_BLANKS = PATTERN.replace(r"\s+(?!\S)|", "")
_BLANK_RUN = re.compile(r"\s\s")


def ranks_file(folder: str | None = None) -> str:
    """Path of the vocabulary's rank file in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def entries(path: str) -> list[bytes]:
    """The bytes of each id."""
    with open(path, "rb") as lines:
        found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [found[i] for i in range(len(found))]


@cache
def encoder(path: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids; names of special tokens are ordinary text."""
    ranks = {token: rank for rank, token in enumerate(entries(path))}
    full, single = (tiktoken.Encoding("corpus", pat_str=p, mergeable_ranks=ranks, special_tokens={})
                    for p in (PATTERN, _SINGLE_BLANKS))
    return lambda text: (full if _BLANK_RUN.search(text) else single).encode_ordinary(text)


@cache
def marked_encoder(path: str) -> Callable[[str], list[int]]:
    """Like :func:`encoder`, but a text's end marks have the id after the last entry, as their own tokens."""
    encode, mark = encoder(path), len(entries(path))

    def marked(text: str) -> list[int]:
        first, *others = text.split(END_MARK)
        ids = encode(first)
        for part in others:
            ids += [mark, *encode(part)]
        return ids

    return marked
