"""Encoding of whole texts with a byte-level BPE file.

Byte-level BPE never merges across a space, or a line break, that stands between two
visible characters. Texts are split there: into pieces whose token counts are
remembered, as most pieces occur again, and, if very long, into runs encoded one by
one. A piece has the same tokens alone as inside its text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np

#: The split pattern of byte-level BPE vocabularies of this kind.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces whose counts one worker remembers.
REMEMBERED = 700_000
#: Characters of a very long text encoded at once.
RUN_CHARS = 1_000_000

_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
#: White space too long for the pattern engine of ``tiktoken``, which gives up at a million characters.
_LONG_SPACE = re.compile(r"\s{100000}")
_DOUBLE_SPACE = re.compile(r"\s\s")


def pieces(text: str) -> list[str]:
    """The text's pieces. All but the first lack the space before them; those that begin with a line break have none."""
    if text and not _DOUBLE_SPACE.search(text) and not text[0].isspace() and not text[-1].isspace():
        return text.replace("\n", " \n").split(" ")
    return _BOUNDARY.split(text)


def runs(text: str, size: int = RUN_CHARS) -> Iterator[str]:
    """The text in runs of ``size`` characters or more, each ending at a safe boundary."""
    at = 0
    while len(text) - at > size and (end := _BOUNDARY.search(text, at + size)):
        yield text[at : end.start()]
        at = end.start()
    yield text[at:]


def spelled(piece: str) -> str:
    """The text of a piece that isn't the first of its text."""
    return piece if piece[:1] == "\n" else " " + piece


def _tokenizer(path: str):
    """The vocabulary file in the ``tokenizers`` library, encoding texts whole."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceCounts(dict):
    """Token counts of pieces by the ``tokenizers`` library."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = _tokenizer(path)

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def of(self, texts: list[str]) -> list[int]:
        """Token counts of whole texts."""
        split = [pieces(t) for t in texts]
        if len(self) > REMEMBERED:
            self.clear()
        first = self._lengths([p[0] for p in split])
        new = sorted(set().union(*(p[1:] for p in split)) - self.keys())
        self.update(zip(new, self._lengths([spelled(p) for p in new])))
        return [n + sum(map(self.__getitem__, p[1:])) for n, p in zip(first, split)]


def _vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks of the byte strings, and the special tokens, of a byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible}
    byte_of.update({chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)})
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in stored["model"]["vocab"].items() if t not in special}, special


class TextIds:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    The vocabulary file is read into ``tiktoken``, which encodes several times faster
    than ``tokenizers`` and gives the same ids. Text with very long white space, which
    only ``tokenizers`` can split, is left to that.
    """

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        ranks, special = _vocabulary(path)
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def tokenizer(self):
        return _tokenizer(self.path)

    def _run(self, text: str) -> bytes:
        if _LONG_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()

    def of(self, text: str) -> bytes:
        return b"".join(map(self._run, runs(text)))


_loaded: dict[tuple, dict] = {}


def encoder(kind: type, path: str):
    """The worker's encoder of this kind; workers are reused, so a file is read once in each."""
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]
