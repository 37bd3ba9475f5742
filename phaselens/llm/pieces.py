"""Encode long texts piece by piece, with a memory of the pieces seen before.

Words repeat, so a worker encodes each piece once and then looks it up. Texts are cut only where
no token of the split patterns used here can span the cut: before white space that follows
something else, and between a Latin letter and the punctuation after it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import Any

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Latin letters, without the one (U+0130) whose lower case ends in a combining mark.
_LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f"
_PIECE = re.compile(f" ?[{_LETTER}]+(?=[ \n.,;:!?])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

_VISIBLE = re.compile(f"[{_LETTER}]+(?=[ \n.,;:!?])|[^{_SPACE}]+")


def safe_pieces(text: str | None) -> list[str]:
    """Pieces whose encodings, one after the other, are the encoding of the text."""
    return _PIECE.findall(text) if text else []


#: Anything else than ASCII, Latin letters whose lower case is one letter, and common punctuation.
_OTHER_CASES = re.compile(r"[^\x00-\u012f\u0131-\u024f\u2010-\u2027]")


def visible_pieces(text: str | None) -> list[str]:
    """Like ``safe_pieces`` without the white space, for tokenizers that drop it and the case of letters."""
    if not text:
        return []
    if not _OTHER_CASES.search(text):
        text = text.lower()
    return _VISIBLE.findall(text)


class PieceMemory:
    """Values of pieces, computed in batches by ``encode``. It forgets all of them when they would
    take more than about ``max_bytes``; results do not depend on what it remembers."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Any]], max_bytes: int = 160 << 20):
        self._encode, self._max, self._known, self._bytes = encode, max_bytes, {}, 0

    def values(self, pieces: list[str]) -> list[Any]:
        """One value per piece, in order."""
        found = list(map(self._known.get, pieces))
        if None not in found:
            return found
        if self._bytes > self._max:
            self._known, self._bytes = {}, 0
            missing = list(dict.fromkeys(pieces))
        else:
            missing = list({p for p, v in zip(pieces, found) if v is None})
        self._known.update(zip(missing, self._encode(missing)))
        self._bytes += 4 * sum(map(len, missing)) + 200 * len(missing)
        return list(map(self._known.__getitem__, pieces))


def balanced(pieces: list[str], max_chars: int = 1 << 20) -> list[list[str]]:
    """Consecutive groups of about ``max_chars`` characters; a longer piece is alone in its group."""
    groups, size = [[]], 0
    for p in pieces:
        if groups[-1] and size + len(p) > max_chars:
            groups.append([])
            size = 0
        groups[-1].append(p)
        size += len(p)
    return groups
