"""Benchmark passages in documents, found by shared character q-grams and verified by alignment.

A passage that a document holds with at most ``k`` edits shares at least ``m - q + 1 - k * q`` of its
q-grams with it (``m`` is the passage length), because one edit touches at most ``q`` of them. The shared
q-grams also lie close to one diagonal, where a diagonal is a q-gram's place in the text less its place in
the passage, since ``k`` edits shift it by at most ``k``. So the shared q-grams are counted in overlapping
bands of ``2 * (k + 1)`` diagonals, bands below the bound are ruled out, and the others are verified by an
alignment that keeps to the band.

A q-gram that a passage repeats counts once, so indented code and ruled lines do not pair with themselves, and
a passage that mostly repeats itself is allowed fewer edits: as many as leave half of the bound.

The passages are the query set: they are read in blocks of bounded size, and every document is searched for
each block where it lies, without a shuffle. Before comparing, letters A-Z are lower-cased, each stretch of
white space becomes one space, and a sign repeated more than three times in a row is cut to three.

Passages under ``SHORT`` characters are found without edits and as whole words only; those under ``Q``, which
ordinary prose holds by chance, only where they make up a line. Null and blank passages are never found, and
null texts hold none.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfgplan.llm.frames import join_small, materialise

Q = 10
EDIT_SHARE = 0.08
SHORT = 24
# Characters of passages searched for at once, and of text looked at in one step.
BLOCK_CHARS = 2_000_000
_STEP_CHARS = 1 << 20
# Characters of short texts that are searched together.
_GROUP_CHARS = 1 << 18
# Pairs of equal q-grams looked at in one step.
_STEP_PAIRS = 1 << 21
# Q-grams in more passages than this are left out where a passage has enough others.
_COMMON = 16
_TABLE_BITS = 22
_FAR = 1 << 30


def levelled(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The code points that are compared, and the place in the text of each."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    chars[(chars >= 65) & (chars <= 90)] += 32
    chars[(chars >= 9) & (chars <= 13)] = 32
    repeats = np.zeros(len(chars), bool)
    repeats[1:] = chars[1:] == chars[:-1]
    sign = (chars < 48) | (chars > 57) & (chars < 97) | (chars > 122) & (chars < 128)
    fourth = repeats & sign
    fourth[2:] &= repeats[1:-1]
    fourth[3:] &= repeats[1:-2]
    fourth[:3] = False
    places = np.flatnonzero(~np.where(chars == 32, repeats, fourth))
    return chars[places], places


def _line_key(line: str) -> str:
    return " ".join(line.split()).lower()


def _grams(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from each place on, built up from shorter ones."""
    hashes, width, base = chars.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    while width < Q:
        step = min(width, Q - width)
        hashes = hashes[:-step] * np.uint64(base) + hashes[step:]
        width, base = width + step, base * base % (1 << 64)
    return hashes ^ (hashes >> np.uint64(29))


class Match(NamedTuple):
    """A passage (by its number) found in text ``document`` at [start, end), with its edits."""

    document: int
    passage: int
    start: int
    end: int
    edits: int


class PassageIndex:
    """The q-grams of a block of passages, sorted, with a bit table in front of them."""

    def __init__(self, passages: list[str], edit_share: float = EDIT_SHARE) -> None:
        self.chars = [levelled(p.strip())[0] for p in passages]
        # Passages without a q-gram, by their text.
        self.lines: dict[str, list[int]] = {}
        for i, chars in enumerate(self.chars):
            if 0 < len(chars) < Q:
                self.lines.setdefault(_line_key(passages[i]), []).append(i)
        self.length = np.array([len(c) for c in self.chars], np.int64)
        grams = [_grams(c) if len(c) >= Q else np.zeros(0, np.uint64) for c in self.chars]
        order = np.argsort(joined := np.concatenate(grams), kind="stable")
        keys = joined[order]
        passage = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        # Of a q-gram that a passage repeats, only the first place counts.
        first = np.ones(len(keys), bool)
        first[1:] = (keys[1:] != keys[:-1]) | (passage[1:] != passage[:-1])
        keys, passage, place = keys[first], passage[first], place[first]
        distinct = np.bincount(passage, minlength=len(grams))
        # The budget is kept low enough for the bound on shared q-grams to be at least one, and at least half of
        # what it is without repeats.
        edits = np.clip((self.length * edit_share).astype(np.int64), 0, np.maximum(self.length - Q, 0) // Q)
        bound = self.length - Q + 1 - edits * Q
        self.edits = np.clip((distinct - (bound + 1) // 2) // Q, 0, edits)
        self.edits[self.length < SHORT] = 0
        self.least = distinct - self.edits * Q
        spared = self._spared(keys, passage)
        self.least -= np.bincount(passage[spared], minlength=len(grams))
        self.passage, self.place = passage[~spared], place[~spared]
        self.keys, self.first, self.count = np.unique(keys[~spared], return_index=True, return_counts=True)
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[self.keys >> np.uint64(64 - _TABLE_BITS)] = True
        self.overlap = int(self.length.max() + 3 * self.edits.max() + 3)

    def _spared(self, keys: np.ndarray, passage: np.ndarray) -> np.ndarray:
        """Marks each passage's commonest q-grams, up to half of its bound: the others then still reach the rest
        of the bound wherever the passage is."""
        _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
        common = np.flatnonzero(count[number] > _COMMON)
        common = common[np.lexsort((-count[number[common]], passage[common]))]
        owner = passage[common]
        rank = np.arange(len(common)) - np.searchsorted(owner, owner)
        spared = np.zeros(len(keys), bool)
        spared[common[rank < self.least[owner] // 2]] = True
        return spared

    def _regions(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passage and first diagonal of each band that reaches the passage's bound."""
        grams = _grams(text)
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - _TABLE_BITS)])
        key = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        hit = self.keys[key] == grams[at]
        at, key = at[hit], key[hit]
        # Steps of bounded size; each reads on for the length of a passage, so every match lies whole in one.
        pairs = np.cumsum(self.count[key])
        found, low = [np.zeros(0, np.int64)], 0
        while low < len(at):
            seen = pairs[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(pairs, seen + _STEP_PAIRS, side="right")))
            top = int(np.searchsorted(at, at[high - 1] + self.overlap, side="right"))
            found.append(self._bands(at[low:top], key[low:top]))
            low = high if top < len(at) else top
        starts = np.unique(np.concatenate(found))
        passage = starts >> 40
        return passage, (starts & ((1 << 40) - 1)) * (self.edits[passage] + 1) - self.overlap

    def _bands(self, at: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Codes (passage, band) of the bands in which enough different q-grams are shared."""
        times = self.count[key]
        entry = np.repeat(self.first[key] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        band = (np.repeat(at, times) - self.place[entry] + self.overlap) // (self.edits[self.passage[entry]] + 1)
        once = np.unique((entry << 32) | band)
        codes, shared = np.unique((self.passage[once >> 32] << 40) | (once & 0xFFFFFFFF), return_counts=True)
        # A region spans two neighbouring bands of half the width, either of which may be empty.
        starts = np.unique(np.concatenate([codes, codes - 1]))
        total = np.zeros(len(starts), np.int64)
        for code in (starts, starts + 1):
            near = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            total += np.where(codes[near] == code, shared[near], 0)
        return starts[total >= self.least[starts >> 40]]

    def search(self, text: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(passage, start, end, edits) of every passage in the text, the best of overlapping places."""
        if len(text) < Q or not len(self.keys):
            return []
        found: dict[int, list[tuple[int, int, int]]] = {}
        passages, diagonals = self._regions(text)
        for at in range(0, len(passages), 256):
            hits = align(text, [self.chars[p] for p in passages[at:at + 256]], diagonals[at:at + 256],
                         self.edits[passages[at:at + 256]])
            for p, hit in zip(passages[at:at + 256].tolist(), hits):
                if hit[2] <= self.edits[p]:
                    found.setdefault(p, []).append(hit)
        best = []
        for p, hits in found.items():
            taken: list[tuple[int, int]] = []
            for start, end, edits in sorted(set(hits), key=lambda h: (h[2], h[0])):
                i = bisect_left(taken, (start, end))
                free = (i == 0 or taken[i - 1][1] <= start) and (i == len(taken) or taken[i][0] >= end)
                if free and (self.length[p] >= SHORT or _stands_alone(text, start, end)):
                    taken.insert(i, (start, end))
                    best.append((p, start, end, edits))
        return best


def _stands_alone(text: np.ndarray, start: int, end: int) -> bool:
    """Whether no letter or digit touches [start, end)."""
    around = [*text[max(0, start - 1):start].tolist(), *text[end:end + 1].tolist()]
    return not any(c < _FAR and chr(c).isalnum() for c in around)


def align(text: np.ndarray, passages: list[np.ndarray], diagonals: np.ndarray,
          edits: np.ndarray) -> list[tuple[int, int, int]]:
    """Fewest edits that turn a part of the text into each passage, with the part's start and end.

    Only parts whose path stays on ``2 * (edits + 1)`` diagonals from ``diagonals`` on, or within ``edits``
    of these, are looked at. All passages advance together, one character at a time.
    """
    n, longest = len(passages), max(map(len, passages))
    width = int(4 * edits.max() + 3)
    first = diagonals - edits
    padded = np.concatenate([np.full(1, _FAR, np.uint32), text])
    wanted = np.full((longest, n), _FAR + 1, np.uint32)
    for i, p in enumerate(passages):
        wanted[:len(p), i] = p
    lengths = np.array([len(p) for p in passages])
    offsets = np.arange(width)
    # Column d of row r ends before text place first + d + r; a cell holds edits * _FAR + start.
    places = first[:, None] + offsets
    inside = (places >= 0) & (places <= len(text))
    cost = np.where(inside, np.clip(places, 0, len(text)), 60 * _FAR * 1024)
    done = np.full((n, width), 60 * _FAR * 1024)
    for row in range(longest):
        place = places + row
        char = padded[np.where((place >= 0) & (place < len(text)), place + 1, 0)]
        step = cost + np.where(char == wanted[row][:, None], 0, _FAR)
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + _FAR)
        cost = np.minimum.accumulate(step - offsets * _FAR, axis=1) + offsets * _FAR
        done[lengths == row + 1] = cost[lengths == row + 1]
    column = done.argmin(axis=1)
    value = done[np.arange(n), column]
    return list(zip((value % _FAR).tolist(), np.minimum(first + column + lengths, len(text)).tolist(),
                    (value // _FAR).tolist()))


def find_passages(texts: list[str], index: PassageIndex) -> list[Match]:
    """Every passage of the index in every text. Short texts are searched together, long ones in parts
    that overlap by more than a passage."""
    matches: dict[tuple[int, int, int], Match] = {}
    group: list[tuple[int, np.ndarray, np.ndarray]] = []
    size = 0

    def search_group() -> None:
        gap = np.full(Q, _FAR + 2, np.uint32)
        text = np.concatenate([x for _, chars, _ in group for x in (chars, gap)])
        ends = np.cumsum([len(chars) + Q for _, chars, _ in group])
        for passage, start, end, edits in index.search(text):
            i = int(np.searchsorted(ends, start, side="right"))
            document, chars, places = group[i]
            base = int(ends[i]) - len(chars) - Q
            start, end = int(places[start - base]), int(places[min(end - base, len(chars)) - 1]) + 1
            matches[document, passage, end] = Match(document, passage, start, end, edits)

    for document, text in enumerate(texts):
        for m in re.finditer(r"[^\n]+", text) if index.lines else ():
            for passage in index.lines.get(_line_key(m.group()), ()):
                start = m.end() - len(m.group().lstrip())
                end = m.start() + len(m.group().rstrip())
                matches[document, passage, end] = Match(document, passage, start, end, 0)
        chars, places = levelled(text)
        for at in range(0, max(1, len(chars) - index.overlap), _STEP_CHARS):
            part = slice(at, at + _STEP_CHARS + index.overlap)
            group.append((document, chars[part], places[part]))
            size += len(chars[part])
            if size >= _GROUP_CHARS:
                search_group()
                group, size = [], 0
    if group:
        search_group()
    return list(matches.values())


def passages_in_documents(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text", item_column: str = "item_id",
                          passage_column: str = "text", edit_share: float = EDIT_SHARE) -> DataFrame:
    """One row per passage found in a document: ``id_column``, ``item_column``, start, end (code points, end
    exclusive) and edits.

    Repeated documents and repeated passages are reported each. Without passages or documents the result
    is empty.
    """
    items = passages.select(F.col(item_column).cast("long").alias("item"), F.col(passage_column).alias("text"))
    items = materialise(items.filter(F.col("text").rlike(r"\S")))
    blocks = 1 + int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // BLOCK_CHARS
    selected = docs.select(F.col(id_column).cast("long").alias("id"),
                           F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = f"`{id_column}` long, `{item_column}` long, start long, end long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        if rows:
            found = found.union(selected.mapInArrow(_search_with(rows, edit_share), schema))
    return found


def _search_with(rows: list, edit_share: float):
    """The search for one block of passages, as a function over batches of documents."""
    ids, texts = [r["item"] for r in rows], [r["text"] for r in rows]

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(texts, edit_share)
        for batch in batches:
            doc_ids = batch.column(0)
            for at in range(0, len(doc_ids), 256):
                found = find_passages(batch.column(1).slice(at, 256).to_pylist(), index)
                yield pa.record_batch([
                    doc_ids.take(pa.array([at + m.document for m in found], pa.int64())),
                    pa.array([ids[m.passage] for m in found], pa.int64()),
                    *(pa.array([getattr(m, f) for m in found], pa.int64()) for f in ("start", "end", "edits")),
                ], ["id", "item", "start", "end", "edits"])

    return search_batches


def drop_contaminated(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", edit_share: float = EDIT_SHARE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage. Rows without an id stay."""
    found = passages_in_documents(docs, passages, id_column, text_column, edit_share=edit_share)
    held = materialise(found.select(id_column).filter(F.col(id_column).isNotNull()).distinct())
    return join_small(docs, held, id_column, "left_anti", [text_column])
