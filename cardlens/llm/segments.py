"""Cutting long texts into segments that a byte-level tokenizer treats alone.

The split patterns of these tokenizers never match across the place where
white space follows another character: every alternative is either white
space only, or optional white space in front and then none.  So a text may
be cut before each run of white space, each segment encoded by itself, and
the ids joined.  Most segments are words seen before, whose ids a worker
keeps.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: White space as the tokenizers' patterns know it (Python's own ``\\s`` also holds U+001C to U+001F).
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A run of white space with what follows it; the rest of a text may be white space only.
SEGMENT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
WORD = re.compile(f"[^{WHITE}]+")
SPACE_IN_RUN = re.compile(f"[{WHITE}] ")
#: The split pattern of the byte-level tokenizers.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries and characters per entry that a worker remembers: about 150 MB when full.
MOST_KEPT = 700_000
LONGEST_KEPT = 64


class Remembered(dict):
    """Results of ``make`` by segment, bounded in number and size; a full one starts again."""

    def __init__(self, make: Callable, most: int = MOST_KEPT) -> None:
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, segment: str):
        made = self.make(segment)
        if len(segment) <= LONGEST_KEPT:
            if len(self) >= self.most:
                self.clear()
            self[segment] = made
        return made


class PackedIds:
    """Packed ids of whole texts from ``make``, which encodes one segment.

    ``make_after_space`` may encode a segment quicker, given what follows its single space.
    """

    def __init__(self, make: Callable[[str], bytes], make_after_space: Callable[[str], bytes] | None = None) -> None:
        self.segments = Remembered(make, MOST_KEPT // 10)
        self.after_space = Remembered(make_after_space or (lambda rest: make(" " + rest)))

    def piece(self, segment: str) -> bytes:
        """Ids of one segment, remembered where texts would look for it."""
        return self.after_space[segment[1:]] if segment[0] == " " else self.segments[segment]

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if SPACE_IN_RUN.search(text):
            return b"".join(map(self.segments.__getitem__, SEGMENT.findall(text)))
        # Every space follows another character, so each one starts a segment.
        first, *others = text.split(" ")
        return b"".join([self.segments[first], *map(self.after_space.__getitem__, others)])


_PER_WORKER: dict[str, tuple[bytes, object]] = {}


def once_per_worker(kind: str, content: bytes, build: Callable[[bytes], object]) -> object:
    """``build(content)``, kept for later tasks of the same Python worker until ``content`` changes."""
    held = _PER_WORKER.get(kind)
    if held is None or held[0] != content:
        held = _PER_WORKER[kind] = (content, build(content))
    return held[1]


def vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file's content for all executors; such files hold a few megabytes."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())
