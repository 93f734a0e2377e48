"""Byte-level BPE: encoding by corpus-level merge replay, and decoding.

A rank file lists byte strings; two neighbouring tokens whose joined bytes are listed may merge, lowest rank
first. The merges are replayed for the distinct words of a corpus slice together. Words of usual length advance
side by side, each by its next merge in rank order. For long words, an inverted index leads from each token pair
to all its places, and the merges are applied in rank order, each to all its places at once. Only the neighbours
of a merged pair are looked at again.

Each task replays the merges for the words it has not met before and keeps their ids, so the work grows with
the distinct words, not with the text. Texts are read where they lie, without a shuffle.

Null and empty texts have no ids. Repeated rows are encoded each. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfgplan.llm.vocabulary import PIECE, looked_up, small_batches

# Contractions, words, numbers and other signs with a space before them, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words and pieces of text whose ids a task keeps, each. Kept longer, they would only take memory from later steps.
KNOWN_WORDS = 300_000
# Bytes of the words that are merged side by side, group by group; longer ones need the inverted index.
WORD_SIZES = (8, 16, 32)


@lru_cache(maxsize=2)
def read_ranks(content: bytes) -> dict[bytes, int]:
    """Byte strings and their ranks, which are also their ids, from a rank file (base64 and rank per line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """One word on its own: the lowest-ranked pair merges, the leftmost of equals, until none is left."""
    parts, none = [word[i:i + 1] for i in range(len(word))], 1 << 32
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == none:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


class MergeTable:
    """The merges of a rank file as pairs of token ids: ``pairs`` leads from two neighbouring ids (the left one
    shifted by 32 bits) to the id they merge into; ``first`` has the same for single bytes, or -1."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)])
        self.pairs = {(ranks[token[:i]] << 32) | ranks[token[i:]]: rank for token, rank in ranks.items()
                      for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.first = np.array([ranks.get(bytes([i, j]), -1) for i in range(256) for j in range(256)])
        self.codes = np.array(sorted(self.pairs), np.int64)
        self.made = np.array([*map(self.pairs.get, self.codes.tolist()), -1], np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids that pairs of ids merge into, or -1. An id of -1 merges with none."""
        codes = left << 32 | right
        at = np.searchsorted(self.codes, codes)
        return np.where(self.codes.take(at, mode="clip") == codes, self.made[at], -1) if len(self.codes) else at - 1


@lru_cache(maxsize=2)
def merge_table(content: bytes) -> MergeTable:
    return MergeTable(read_ranks(content))


def replay_merges(words: list[bytes], table: MergeTable) -> list[bytes]:
    """Token ids of each word (little-endian, 32 bits), found for all words together by applying the merges in
    rank order."""
    found: list[bytes] = [b""] * len(words)
    groups = np.searchsorted(WORD_SIZES, [len(w) for w in words])
    for group in range(len(WORD_SIZES) + 1):
        places = np.flatnonzero(groups == group).tolist()
        merge = _merge_side_by_side if group < len(WORD_SIZES) else _merge_by_index
        for place, ids in zip(places, merge([words[i] for i in places], table)):
            found[place] = ids
    return found


def _merge_side_by_side(words: list[bytes], table: MergeTable) -> list[bytes]:
    """:func:`replay_merges` for words of similar, small size: each step applies the next merge of every word."""
    if not words:
        return []
    lengths = np.array([len(w) for w in words])
    rows, n = int(lengths.max()) + 2, len(words)
    # One column per word. Its bytes have rows 1 to its length; the rows around them hold no id.
    chars = np.zeros((rows, n), np.int64)
    chars[1:-1] = np.array(words, f"S{rows - 2}").view(np.uint8).reshape(n, rows - 2).T
    row = np.arange(rows)[:, None]
    ids = np.where((row > 0) & (row <= lengths), table.byte_ids[chars], -1)
    ranks = np.full((rows, n), -1)
    ranks[1:-1] = np.where(row[1:-1] < lengths, table.first[chars[1:-1] << 8 | chars[2:]], -1)
    # The least of a word's values is its next merge: lowest rank first, then leftmost.
    none = np.iinfo(np.int64).max
    waiting = np.where(ranks >= 0, ranks * rows + row, none)
    ids, after, before = ids.ravel(), np.repeat(row + 1, n, axis=1).ravel(), np.repeat(row - 1, n, axis=1).ravel()
    column = np.arange(n)
    while True:
        following = waiting.min(axis=0)
        left = np.flatnonzero(following < none)
        if not len(left):
            break
        if 4 * len(left) < 3 * len(column):  # finished words are left out
            waiting, column, following = waiting[:, left], column[left], following[left]
            left = np.arange(len(left))
        own = column[left]
        rank, i = np.divmod(following[left], rows)
        j, h = after[i * n + own], before[i * n + own]
        k = after[j * n + own]
        ids[i * n + own], ids[j * n + own] = rank, -1
        after[i * n + own], before[k * n + own] = k, i
        waiting[j, left] = none
        for at, made in ((i, table.merged(rank, ids[k * n + own])), (h, table.merged(ids[h * n + own], rank))):
            waiting[at, left] = np.where(made >= 0, made * rows + at, none)
    ids = ids.reshape(rows, n).T
    ends = (4 * np.cumsum((ids >= 0).sum(axis=1))).tolist()
    flat = ids[ids >= 0].astype("<u4").tobytes()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


def _merge_by_index(words: list[bytes], table: MergeTable) -> list[bytes]:
    """:func:`replay_merges` for words of any size, by an inverted index of their pairs."""
    if not words:
        return []
    chars = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first_ids = table.byte_ids[chars]
    first_ids[ends] = -1  # no pair reaches across the end of a word
    ranks = table.first[chars[:-1].astype(np.int64) << 8 | chars[1:]]
    ranks[ends[:-1]] = ranks[ends - 1] = -1
    # The inverted index: every rank with the places of its pair, from left to right.
    order = np.argsort(ranks, kind="stable")
    order = order[np.searchsorted(ranks[order], 0):]
    present, starts = np.unique(ranks[order], return_index=True)
    at = order.tolist()
    places = {rank: at[a:b] for rank, a, b in zip(present.tolist(), starts.tolist(), [*starts[1:].tolist(), len(at)])}
    queue = sorted(places)
    ids = first_ids.tolist()
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    merge = table.pairs.get
    again = set()  # words where a merge made a pair of a lower rank, which has to come before the rest
    while queue:
        rank = heappop(queue)
        for i in sorted(places.pop(rank)):
            j = after[i]
            if ids[i] < 0 or ids[j] < 0 or merge(ids[i] << 32 | ids[j]) != rank:
                continue  # an earlier merge took one of the two
            ids[i], ids[j] = rank, -2
            after[i] = k = after[j]
            before[k] = i
            h = before[i]
            for left, pair in ((h, ids[h] << 32 | rank if h >= 0 and ids[h] >= 0 else -1),
                               (i, rank << 32 | ids[k] if ids[k] >= 0 else -1)):
                made = merge(pair)
                if made is not None:
                    if made < rank:
                        again.add(int(np.searchsorted(ends, i)))
                    if made in places:
                        places[made].append(left)
                    else:
                        places[made] = [left]
                        heappush(queue, made)
    merged = np.array(ids)
    sizes = np.cumsum(merged >= 0)[ends].tolist()
    flat = merged[merged >= 0].astype("<u4").tobytes()
    found = [flat[4 * a:4 * b] for a, b in zip([0, *sizes], sizes)]
    for number in again:
        found[number] = np.array(merge_word(words[number], table.ranks), "<u4").tobytes()
    return found


def _encoder(pattern: str, table: MergeTable, known: dict[bytes, bytes]) -> Callable[[list[str]], list[bytes]]:
    """Encodes pieces of text to little-endian 32-bit ids: each match of the pattern is a word, and a word that is
    itself a token needs no merges. ``known`` keeps the ids of words met before."""
    split, ranks = regex.compile(pattern, regex.V1).findall, table.ranks

    def encode(pieces: list[str]) -> list[bytes]:
        matches = [[m.encode() for m in split(piece)] for piece in pieces]
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = {m for own in matches for m in own if m not in known}
        merged = [m for m in new if m not in ranks]
        known.update((m, ranks[m].to_bytes(4, "little")) for m in new.difference(merged))
        known.update(zip(merged, replay_merges(merged, table)))
        return [b"".join([known[m] for m in own]) for own in matches]

    return encode


def library_classes(pattern: str) -> str:
    r"""``pattern`` with ``\p{L}`` and ``\p{N}`` as the tiktoken library knows them.

    Its Unicode tables can be older or newer than those of the ``regex`` module; characters that only one of
    the two counts as letters or numbers are taken out of or added to the class.
    """
    import tiktoken

    single = {bytes([i]): i for i in range(256)}
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for name in (r"\p{L}", r"\p{N}"):
        if name not in pattern:
            continue
        library = tiktoken.Encoding("class", pat_str=name, mergeable_ranks=single, special_tokens={})
        theirs = set(library.decode_bytes(library.encode_ordinary(every)).decode())
        ours = set(regex.findall(name, every))
        if theirs != ours:
            changed = f"{name}{_ranges(theirs - ours)}"
            pattern = pattern.replace(name, f"[[{changed}]--[{_ranges(ours - theirs)}]]" if ours - theirs
                                      else f"[{changed}]")
    return pattern


def _ranges(chars: set[str]) -> str:
    codes = sorted(map(ord, chars))
    first = [c for c, last in zip(codes, [-2, *codes]) if c != last + 1]
    last = [c for c, following in zip(codes, [*codes[1:], -2]) if c + 1 != following]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(first, last))


def encode(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id", text_column: str = "text",
           pattern: str = PATTERN) -> DataFrame:
    """``id_column`` and ids (little-endian unsigned 32-bit numbers as binary) of every document.

    ``pattern`` has to match inside pieces of non-white characters with at most one space before them, or
    inside white space, as the usual patterns do.
    """
    content = docs.sparkSession.sparkContext.broadcast(rank_file)
    classes = library_classes(pattern)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(classes, merge_table(content.value), {})
        cache: dict[str, bytes] = {}
        for batch in small_batches(batches):
            texts = (t.as_py() for t in batch.column(1))
            ids = [b"".join(map(known.__getitem__, pieces))
                   for pieces, known in looked_up(texts, PIECE.findall, encoder, cache, KNOWN_WORDS)]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    selected = docs.select(F.col(id_column).cast("long").alias("id"),
                           F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return selected.mapInArrow(encode_batches, "id long, ids binary").select(F.col("id").alias(id_column), "ids")


def decode(encoded: DataFrame, rank_file: bytes, ids_column: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for in column ``into``; null ids give null."""
    content = encoded.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        tokens = {rank: token for token, rank in read_ranks(content.value).items()}
        return ids.map(lambda own: None if own is None else b"".join(
            map(tokens.__getitem__, np.frombuffer(own, "<u4").tolist())))

    return encoded.withColumn(into, decoded(F.col(ids_column)))
