"""64-bit hashes of words, the same on every worker, worked out for a whole text at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_SPACES = b" \t\n\x0b\x0c\r"
_SPACE = re.compile(rb"[ \t-\r]")
_draw = np.random.default_rng(11)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(_SPACES)] = False
_BYTE = _draw.integers(1, 2**63, 256, np.uint64)
_PLACE = _draw.integers(1, 2**63, 4096, np.uint64) | np.uint64(1)
#: Bytes hashed at once; a longer text is cut at white space.
SPAN = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _spans(data: bytes) -> Iterator[bytes]:
    at = 0
    while len(data) - at > SPAN and (end := _SPACE.search(data, at + SPAN)):
        yield data[at : end.start()]
        at = end.start()
    yield data[at:]


def words(text: str, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's words, which ASCII white space separates, and the number of line breaks before each.

    ``fold_case`` lower-cases A-Z.
    """
    data = text.encode("utf-8", "surrogatepass")
    hashes, lines, seen = [], [], 0
    for span in _spans(data.lower() if fold_case else data):
        raw = np.frombuffer(span, np.uint8)
        inside = _IS_WORD[raw]
        begins = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        if len(begins):
            letters = np.flatnonzero(inside)
            offsets = np.searchsorted(letters, begins)
            place = letters - np.repeat(begins, np.diff(offsets, append=len(letters)))
            turns = _PLACE[place & 4095]
            if place.max() > 4095:
                # Each further stretch of a very long word has factors of its own.
                turns = np.where(place > 4095, mix(turns + (place >> 12).astype(np.uint64)) | np.uint64(1), turns)
            values = _BYTE[raw[letters]] * turns
            hashes.append(mix(np.add.reduceat(values, offsets)))
            lines.append(seen + np.searchsorted(np.flatnonzero(raw == 10), begins))
        seen += span.count(b"\n")
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(lines)
