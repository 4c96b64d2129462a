"""Fast encoding of long texts by remembering short pieces.

Byte-level BPE encodes each match of a split pattern by itself. A match never runs on
across a space before a visible character, nor does a line end between two of them join
either. So a text can be cut at both and the token ids of each piece be remembered: a
common word is encoded once per worker.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import regex

#: White space as tokenizer libraries see it, inside a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of the byte-level vocabularies, with white space spelt out.
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Pieces and pre-tokens remembered before older ones may be forgotten.
REMEMBERED = 500_000
#: Longer ones are encoded each time.
LONGEST = 64

#: Marks a piece that no space precedes.
BARE = "\x01"
#: A full stop or comma between a letter or digit and white space is a match of its own.
set_apart = re.compile(r"[.,](?<=[^\W_].)(?=[ \n])").sub

_warm: dict = {}


def warm(key, make: Callable):
    """What ``make`` returned for ``key`` when this Python worker first asked."""
    if key not in _warm:
        _warm[key] = make()
    return _warm[key]


class _Irregular(Exception):
    """A piece that starts with white space: the text has to be split as a whole."""


class _Remembered(dict):
    """Ids of strings; once full, those not used since are forgotten the next time."""

    def __init__(self):
        self.older: dict = {}

    def __missing__(self, key: str) -> bytes:
        ids = self.older.get(key)
        if ids is None:
            ids, short = self.make(key)
            if not short:
                return ids
        if len(self) >= REMEMBERED:
            self.older = self.copy()
            self.clear()
        self[key] = ids
        return ids


class _PreTokens(_Remembered):
    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def make(self, token: str) -> tuple[bytes, bool]:
        return self.encode(token), len(token) <= LONGEST


class TextEncoder(_Remembered):
    """Encodes texts to token ids as little-endian unsigned 32-bit integers.

    ``encode`` does so for one match of the split pattern. The dictionary holds the ids of
    pieces: as they follow a space, or after ``BARE`` as they follow something else."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.tokens = _PreTokens(encode)
        self.split = regex.compile(PATTERN).findall

    def whole(self, text: str) -> bytes:
        return b"".join(map(self.tokens.__getitem__, self.split(text)))

    def make(self, piece: str) -> tuple[bytes, bool]:
        bare = piece.startswith(BARE)
        core = piece[1:] if bare else piece
        if core != "\n" and (not core or core[0].isspace() or core[-1].isspace()):
            raise _Irregular
        text = core if bare else " " + core
        return (self.tokens.encode if core.isalpha() else self.whole)(text), len(core) <= LONGEST

    def text(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null."""
        if not text:
            return b""
        if BARE not in text:
            marked = set_apart(f" {BARE}\\g<0>", text).replace("\n", f" {BARE}\n {BARE}")
            try:
                return b"".join(map(self.__getitem__, (BARE + marked).split(" ")))
            except _Irregular:
                pass
        return self.whole(text)


def to_bytes(ids: list[int]) -> bytes:
    """Unsigned 32-bit integers in the byte order of the machine, little-endian on those
    that Arrow supports."""
    return array("I", ids).tobytes()
