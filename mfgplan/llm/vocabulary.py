"""Tokenizer files and caches of encoded pieces, for use inside tasks.

Natural text repeats its words, so each task encodes a piece of text once and looks it up afterwards. A
piece is a run of other characters with one space before it, or a run of white space; tokenizers that
split before they merge never form a token across such pieces.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(rf" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
WORD = re.compile(rf"[^{WHITE_SPACE}]+")

# Pieces kept per Python worker, and characters of text looked up in one step.
CACHED_PIECES = 1_000_000
_STEP_CHARS = 1 << 18


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file, from ``folder`` or the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def library_tokenizer(content: bytes) -> Any:
    """A tokenizer of the ``tokenizers`` library, made once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


_CACHES: dict[str, dict[Any, Any]] = {}


def shared_cache(*key: bytes | str) -> dict[Any, Any]:
    """A cache that lives as long as the Python worker, so later tasks profit from earlier ones."""
    parts = b"\0".join(k if isinstance(k, bytes) else k.encode() for k in key)
    return _CACHES.setdefault(hashlib.sha256(parts).hexdigest(), {})


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so what a task makes of one batch stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def in_steps(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in groups of about ``_STEP_CHARS`` characters."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= _STEP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def looked_up(texts: Iterable[str], split: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[Any]],
              cache: dict[str, Any], limit: int = CACHED_PIECES) -> Iterator[tuple[list[str], dict[str, Any]]]:
    """Each text's pieces with a cache that holds them all; ``encode`` is called for new pieces only."""
    for group in in_steps(texts):
        pieces = [split(text) for text in group]
        met = set().union(*pieces)
        new = met.difference(cache)
        if len(cache) + len(new) > limit:
            cache.clear()
            new = met
        wanted = list(new)
        cache.update(zip(wanted, encode(wanted)))
        for own in pieces:
            yield own, cache
