"""Byte-pair vocabularies: splitting text into pieces and merging a piece's bytes.

Text is handled in units that begin at a single space before a visible
character.  The split pattern always cuts there, so a text's tokens are its
units' tokens in order, and the tokens of a frequent unit are computed once.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator

import regex
import tiktoken

# White space as Unicode defines it, as the tokenizer libraries use it.
SPACE = "\t-\r \x85\xa0  -     　"
# The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]"))
_UNEVEN = re.compile(f" (?:[{SPACE}]|\\Z)")
_CUT = re.compile(f" (?=[^{SPACE}])")


def pieces(text: str) -> list[str]:
    """The matches of the split pattern."""
    return _PIECES.findall(text)


def units(text: str) -> list[str]:
    """The text cut at each single space before a visible character; the space is left out."""
    return _CUT.split(text) if _UNEVEN.search(text) else text.split(" ")


class Memo(dict):
    """Results of a function by argument: the first ``limit`` are kept, others computed again."""

    def __init__(self, function: Callable, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key):
        value = self.function(key)
        if len(self) < self.limit and len(key) <= self.longest:
            self[key] = value
        return value


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def visible_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(content: bytes) -> tuple[dict[str, int], dict[str, int]]:
    """Vocabulary strings with their ids, and special tokens with theirs, from a tokenizer's JSON."""
    stored = json.loads(content)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    return {k: v for k, v in stored["model"]["vocab"].items() if k not in special}, special


def merger(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[str], list[int]]:
    """A function from a text to its ids, merging the lowest-ranked neighbours first."""
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def around(text: str, special: dict[str, int]) -> Iterator[str | int]:
    """The text's parts, with the id of each special token that stands between them."""
    if not any(token in text for token in special):
        yield text
        return
    for part in re.split("(" + "|".join(map(re.escape, special)) + ")", text):
        yield special.get(part, part)
