"""Product-quantised vectors: each part of a vector is replaced by the number of a similar codebook entry.

Components are scaled to whole numbers, so distances, means and codes are exact and do not depend on how the
rows are spread. Codebooks start from the vectors with the smallest ids and are refined in a few rounds: every
part goes to its nearest entry, then every entry becomes the mean of its parts. Only sums per entry leave the
tasks, and only the codebooks, whose size is fixed, pass through the driver.

Nearest entries are found through a grid. The parts of one grid cell lie in its box, and an entry whose smallest
distance to the box exceeds another entry's largest distance can be nearest to none of them. The entries left are
remembered per cell, and only their distances are computed for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfgplan.llm.frames import materialise

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Beyond this size of a scaled component, distances of long vectors could exceed 64 bits.
LARGEST = 1 << 26
# Grid cells remembered per codebook and task, and cells or parts worked on at once.
CACHED_CELLS = 200_000
_AT_ONCE = 2048


class Quantised(NamedTuple):
    codes: DataFrame  # id, label, code (one byte per part) and error (the squared distance, scaled)
    codebooks: np.ndarray  # parts x entries x components


class NearestEntries:
    """Finds the nearest entry of one codebook for many parts."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # A quarter of the entries' spread: narrow enough to rule out most entries for a cell.
        self.width = max(1, int(entries.std() / 4))
        self.cells: dict[bytes, np.ndarray] = {}

    def _possible(self, cells: np.ndarray) -> list[np.ndarray]:
        """Per cell, the entries that can be nearest to a part in it."""
        smallest = np.zeros((len(cells), len(self.entries)), np.int64)
        largest = np.zeros_like(smallest)
        for axis, values in enumerate(self.entries.T):
            places, row = np.unique(cells[:, axis], return_inverse=True)
            to_low = values - places[:, None] * self.width
            to_high = to_low - (self.width - 1)
            smallest += (np.maximum(np.maximum(-to_low, to_high), 0) ** 2)[row]
            largest += np.maximum(to_low ** 2, to_high ** 2)[row]
        left = smallest <= largest.min(axis=1, keepdims=True)
        return np.split(np.nonzero(left)[1], np.cumsum(left.sum(axis=1))[:-1])

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equally near ones, and its squared distance."""
        found = [self._nearest(parts[i:i + _AT_ONCE]) for i in range(0, len(parts), _AT_ONCE)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = parts // self.width
        keys = [cell.tobytes() for cell in cells]
        new = {key: at for at, key in enumerate(keys) if key not in self.cells}
        if len(self.cells) + len(new) > CACHED_CELLS:
            self.cells.clear()
            new = {key: at for at, key in enumerate(keys)}
        if new:
            self.cells.update(zip(new, self._possible(cells[list(new.values())])))
        possible = [self.cells[key] for key in keys]
        counts = np.array([len(p) for p in possible])
        entry = np.concatenate(possible)
        distance = ((np.repeat(parts, counts, axis=0) - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.cumsum(counts) - counts
        least = np.minimum.reduceat(distance, starts)
        nearest = np.minimum.reduceat(np.where(distance == np.repeat(least, counts), entry, len(self.entries)), starts)
        return nearest, least


def _vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    if pc.any(pc.not_equal(pc.list_value_length(column), dimensions)).as_py():
        raise ValueError(f"vectors differ in length from the first one's {dimensions} components")
    values = column.flatten().to_numpy().reshape(len(column), dimensions)
    if np.abs(values).max(initial=0) > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // SCALE} are not supported")
    return values


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray
              ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each batch with its vectors cut into parts, the parts' nearest entries and their squared distances."""
    parts, _, length = codebooks.shape
    finders = [NearestEntries(book) for book in codebooks]
    for batch in batches:
        if batch.num_rows:
            vectors = _vectors(batch.column("vector"), parts * length).reshape(-1, parts, length)
            found = [finder(vectors[:, i]) for i, finder in enumerate(finders)]
            yield batch, vectors, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry replaced by the mean of its parts, rounded down."""
    parts, entries, length = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, length), np.int64)
        counts = np.zeros(parts * entries, np.int64)
        for _, pieces, nearest, _ in _assigned(batches, codebooks):
            slots = (nearest + np.arange(parts) * entries).ravel()
            np.add.at(totals, slots, pieces.reshape(-1, length))
            counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.record_batch([used, counts[used], pa.array(list(totals[used]), pa.list_(pa.int64()))],
                              ["slot", "parts", "totals"])

    rows = (vectors.mapInArrow(sums, "slot long, parts long, totals array<long>").groupBy("slot")
            .agg(F.sum("parts").alias("n"), *[F.sum(F.get("totals", F.lit(i))).alias(f"t{i}") for i in range(length)])
            .collect())
    refined = codebooks.reshape(-1, length).copy()
    for slot, count, *totals in rows:
        refined[slot] = [total // count for total in totals]
    return refined.reshape(codebooks.shape)


def quantise(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
             label_column: str = "label", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> Quantised:
    """Codebooks learned from all vectors, and every vector's code and error.

    Vectors that are null or have a component that is null, infinite or not a number are left out. Repeated rows
    stay. Vectors without an id are coded, but start a codebook only if there are too few others. With fewer
    vectors than ``entries`` the codebooks are shorter; without any they are empty, and so is the result. All
    vectors need one length, a multiple of ``parts``, and components of at most 65,536 in size.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    kept = materialise(vectors.filter(F.col(vector_column).isNotNull() & finite).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), whole.alias("vector")))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    dimensions = len(first[0].vector) if first else 0
    if dimensions % parts:
        raise ValueError(f"vectors of {dimensions} components cannot be cut into {parts} parts")
    start = _vectors(pa.array([row.vector for row in first], pa.list_(pa.int64())), dimensions)
    codebooks = start.reshape(len(first), parts, dimensions // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        codebooks = _refined(kept, codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest, distance in _assigned(batches, codebooks):
            codes = [row.tobytes() for row in nearest.astype(np.uint8)]
            yield pa.record_batch([batch["id"], batch["label"], pa.array(codes, pa.binary()),
                                   pa.array(distance.sum(axis=1))], ["id", "label", "code", "error"])

    types = dict(kept.dtypes)
    coded = kept.mapInArrow(code, f"id {types['id']}, label {types['label']}, code binary, error long")
    return Quantised(coded, codebooks)
