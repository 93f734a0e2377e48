"""Near-duplicate documents by SimHash fingerprints, found through deletion-variant signatures.

A document's fingerprint has a bit set if over half of its word shingles' hashes have it set. Documents
whose fingerprints differ in at most two bits are linked, and linked documents form groups.

The 64 bits are cut into two segments, so one of them differs by at most one bit between linked
fingerprints. Each segment is filed under its 32 variants with one bit wiped out; fingerprints that share
a variant are found by an equality join and verified by counting their differing bits. Documents with
one fingerprint are a single node of that search, however many they are.

A large group of near copies can crowd one segment value, and joining such a value to itself would grow
with the square of the group. Fingerprints around crowded values are therefore linked in another exact
way: each is filed under itself and its 64 one-bit neighbours. Two fingerprints differ in at most two bits
exactly if they share such an entry, and an entry never has more than 65 members, all within two bits of
each other, so linking the members to the smallest of them loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mfgplan.llm.components import components
from mfgplan.llm.frames import join_small, materialise, unused_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Segment values of more fingerprints than this are linked through one-bit neighbours.
CROWDED = 32

_SHINGLES_AT_ONCE = 255 * 256
_LOW_BITS = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set.

    Every eighth bit is moved to the bottom of its byte, so up to 255 hashes can be added up as whole
    numbers, eight counters at a time.
    """
    lanes = (hashes[:, None] >> np.arange(8, dtype=np.uint64)) & _LOW_BITS
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(len(sums), 8, 8).sum(axis=0, dtype=np.int64)
    return counts.T.reshape(64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 if it has no words.

    Words are separated by space and the control characters tab to carriage return; only A-Z are
    lower-cased. A text with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        part = words[at:at + _SHINGLES_AT_ONCE + shingle_words - 1]
        runs = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED))
        counts += _bit_counts(np.fromiter(hashes, np.uint64))
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > n).tolist())


def _text_hash(text_column: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns id, text_hash and fingerprint (the 64 bits as a signed long) of every document."""
    selected = docs.select(F.col(id_column).cast("long").alias("id"), _text_hash(text_column).alias("text_hash"),
                           F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(marks.view(np.int64))],
                                  ["id", "text_hash", "fingerprint"])

    return selected.mapInArrow(fingerprint_batches, "id long, text_hash long, fingerprint long")


def _one_bit_off(value: Column, bits: int) -> list[Column]:
    return [value.bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long")) for b in range(bits)]


def _segments(marks: DataFrame) -> DataFrame:
    """One row per fingerprint and half: the half's number in the top bit of ``segment``, then its value."""
    mark = F.col("fingerprint")
    low = mark.bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned(mark, 32).bitwiseOR(F.lit(1 << 32))
    return marks.select("fingerprint", F.explode(F.array(low, high)).alias("segment"))


def _variants(segments: DataFrame) -> DataFrame:
    """Each segment under its 32 variants; the wiped-out bit's position stands above the value."""
    segment = F.col("segment")
    wiped = [segment.bitwiseAND(F.lit(~(1 << b))).bitwiseOR(F.lit(b << 33)) for b in range(32)]
    return segments.select("fingerprint", F.explode(F.array(*wiped)).alias("variant"))


def links(marks: DataFrame) -> DataFrame:
    """Pairs of fingerprints that connect all those differing in at most ``MAX_DISTANCE`` bits.

    ``marks`` has distinct fingerprints, materialised. Every connected group stays connected; within crowded
    groups not every pair is listed.
    """
    segments = _segments(marks)
    crowded = materialise(segments.groupBy("segment").count().filter(F.col("count") > CROWDED)
                          .select("segment"))
    uncrowded = join_small(segments, crowded, "segment", "left_anti", ["fingerprint"])
    filed = _variants(uncrowded)
    other = filed.select(F.col("fingerprint").alias("linked"), F.col("variant").alias("same"))
    pairs = filed.join(other, (F.col("variant") == F.col("same")) & (F.col("fingerprint") < F.col("linked"))
                       & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("linked"))) <= MAX_DISTANCE))
    pairs = pairs.select("fingerprint", "linked")

    # Both ends of a link that the join above cannot find have a segment at or one bit off a crowded value.
    around = materialise(crowded.select(F.explode(F.array("segment", *_one_bit_off(F.col("segment"), 32)))
                                        .alias("segment")).distinct())
    near_crowd = (join_small(segments, around, "segment", "left_semi", ["fingerprint"])
                  .select("fingerprint").distinct())
    mark = F.col("fingerprint")
    entries = near_crowd.select(mark, F.explode(F.array(mark, *_one_bit_off(mark, 64))).alias("entry"))
    members = entries.groupBy("entry").agg(F.collect_set("fingerprint").alias("members")).filter(
        F.size("members") > 1)
    stars = members.select(F.array_min("members").alias("fingerprint"), F.explode("members").alias("linked"))
    return pairs.union(stars.filter("fingerprint != linked")).distinct()


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """Every document's id, text_hash and fingerprint, and ``first``: the smallest (id, text_hash) of its group,
    null if no document of the group has an id."""
    marked = materialise(fingerprints(docs, id_column, text_column, shingle_words))
    document = F.when(F.col("id").isNotNull(), F.struct("id", "text_hash"))
    marks = materialise(marked.groupBy("fingerprint").agg(F.min(document).alias("first_here")))
    linked = components(links(marks.select("fingerprint")))
    rooted = marks.join(linked, F.col("fingerprint") == F.col("node")).select("root", "node", "first_here")
    smallest = rooted.groupBy("root").agg(F.min("first_here").alias("first_linked"))
    grouped = rooted.select("root", "node").join(smallest, "root").select("node", "first_linked")
    named = (marks.join(grouped, F.col("fingerprint") == F.col("node"), "left")
             .select(F.col("fingerprint").alias("mark"), F.coalesce("first_linked", "first_here").alias("first")))
    return marked.join(named, F.col("fingerprint") == F.col("mark")).drop("mark")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document with its fingerprint and its group: columns ``id_column``, fingerprint (16 hex
    digits) and component_id, the smallest id in the group.

    Null texts count as empty; all documents without words have fingerprint 0 and form one group.
    Repeated rows stay. Rows without an id get the smallest id of their group, or null if it has none.
    An empty table gives an empty result.
    """
    return _grouped(docs, id_column, text_column, shingle_words).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that share an id are documents of their own if their texts differ; of rows that share both, one
    stays at most. Rows without an id stay.
    """
    document = unused_name(docs, "document")
    found = _grouped(docs, id_column, text_column, shingle_words).filter("id is not null")
    is_first = (F.col("id") == F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    judged = materialise(found.select("id", "text_hash", is_first.alias("is_first")).groupBy("id", "text_hash")
                         .agg(F.count("*").alias("rows"), F.min("is_first").alias("is_first"))
                         .filter("rows > 1 or not is_first")
                         .select(F.struct("id", "text_hash").alias(document), "is_first"))
    extra = materialise(judged.filter("not is_first").select(document))
    repeated = materialise(judged.filter("is_first").select(document))
    named = docs.withColumn(document, F.struct(F.col(id_column).cast("long").alias("id"),
                                               _text_hash(text_column).alias("text_hash")))
    kept = join_small(named, extra, document, "left_anti", [text_column])
    if repeated.isEmpty():
        return kept.drop(document)
    first = join_small(kept, repeated, document, "left_semi", [text_column]).dropDuplicates([document])
    return join_small(kept, repeated, document, "left_anti", [text_column]).unionByName(first).drop(document)
