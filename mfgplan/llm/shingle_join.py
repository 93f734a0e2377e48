"""Documents that share most of their word shingles, found by an exact Jaccard join.

A document's set holds its distinct shingles, and two documents are linked if the intersection of their sets is at
least ``percent`` of the union. Documents with equal sets are one node of the search, however many they are.

**Prefixes.** Sort every set in one common order. If two linked sets must share a number of members, the beginnings
of both, long enough to leave out fewer than that, share one; each further member makes a beginning cover one more
shared member. The join uses this twice. First it takes the beginnings in the order of the hashes, a quarter of each
set, long enough to share a tenth of it. How many documents have each hash there is counted over the whole corpus.
Then it sorts the beginnings with the rarest hashes first and files each document under the first few of them.
Every document chooses how far: its prefix grows, and with it the number of hashes that a partner must share, where
the counts promise that fewer candidates saved outweigh the longer lists. Two documents are compared by the shorter
of their prefixes, and the pairs that share enough are verified on the whole sets.

**Runs.** Texts somewhat alike share hundreds of hashes, mostly one after the other in both prefixes. The join keeps
only the first hash of each such run, with as much of the run's length as the pair needs, so that many versions of a
text give few rows a pair.

**Large groups.** Thousands of near copies are all linked to each other, and listing those pairs would grow with the
square of the group. Documents whose smallest hashes agree are therefore first linked to the closest of a few of
them, after verification, and the join leaves out pairs that are connected already. Long lists are cut into cells that are
joined in tasks of their own.

Shingles and sets are compared by 64-bit hashes.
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
from mfgplan.llm.frames import join_small, materialise

SHINGLE_WORDS = 4
PERCENT = 85

# A document may ask its partners to share up to this many hashes of its prefix.
MOST_MATCHES = 4
# Bits by which an entry tells each of the hashes after it. Equal bits of different hashes only add a candidate.
AFTER_BITS = 21
# What verifying a candidate costs, in looks at an entry of a list.
VERIFY_COST = 8
# Documents whose prefixes are sorted together, hashes counted together, and documents of a list in one cell.
GROUP_DOCS = 2000
COUNTED_AT_ONCE = 1 << 21
CELL_DOCS = 1000
# Documents with one smallest hash that the others are compared with first.
PIVOTS = 32
# Links that one task handles when components are formed.
LINKS_PER_TASK = 100_000

_PARITY = [f"parity{i}" for i in range(4)]
_ORDERS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def shingle_hashes(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text as ascending 64-bit hashes.

    Words are separated by space and the control characters tab to carriage return; only A-Z are lower-cased. A
    text with fewer words than a shingle is one shingle, and one without words has none.
    """
    words = (text or "").encode().lower().split()
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words] if words else []
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs)), np.uint64))


def _node(hashes: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).astype(np.int64))


def _share(size: int | np.ndarray, thousandths: int) -> int | np.ndarray:
    """That part of a size, rounded up."""
    return -(-size * thousandths // 1000)


def _described(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Each document's node, set size, bits that tell how sets differ, smallest hashes and prefix in hash order.

    The prefix is given once per task for documents with one set, and is null for the others.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(*(column.to_pylist() for column in batch.columns)):
                hashes = shingle_hashes(text, shingle_words)
                size = len(hashes)
                if not size:
                    rows.append({"id": doc_id, "size": 0})
                    continue
                row = {"id": doc_id, "text_hash": text_hash, "node": _node(hashes), "size": size}
                if row["node"] not in met:
                    met.add(row["node"])
                    odd = np.bincount((hashes & np.uint64(255)).astype(np.int64), minlength=256) & 1
                    row |= zip(_PARITY, np.packbits(odd.astype(np.uint8)).view(np.int64).tolist())
                    row["smallest"] = (hashes * _ORDERS[:, None]).min(axis=1).view(np.int64).tolist()
                    row["prefix"] = hashes[:size - _share(size, 10 * percent) + _share(size, 100)].tobytes()
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("node", pa.int64()), ("size", pa.int64()),
                        *[(name, pa.int64()) for name in _PARITY], ("smallest", pa.list_(pa.int64())),
                        ("prefix", pa.binary())])
    return docs.mapInArrow(describe, "id long, text_hash long, node long, size long, " + ", ".join(
        f"{name} long" for name in _PARITY) + ", smallest array<long>, prefix binary")


def _differing() -> Column:
    """How many hashes at least are in the set of only one of the documents ``a`` and ``b``."""
    return sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in _PARITY), F.lit(0))


def _may_link(percent: int) -> Column:
    """Whether ``a`` and ``b`` can be linked by the sizes of their sets and by how many hashes differ at least."""
    sizes = [F.col("a.size"), F.col("b.size")]
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & ((100 + percent) * _differing() <= (100 - percent) * (sizes[0] + sizes[1])))


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (columns a and b, materialised) whose whole sets are similar enough."""

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            sets = [(_node(h), h.tobytes()) for text_hash, text in zip(batch[0].to_pylist(), batch[1].to_pylist())
                    if not (text_hash in met or met.add(text_hash)) for h in [shingle_hashes(text, shingle_words)]]
            yield pa.RecordBatch.from_arrays([pa.array([s[i] for s in sets], t) for i, t in
                                              enumerate((pa.int64(), pa.binary()))], ["node", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["hashes_a"], batch["hashes_b"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = materialise(nodes.join(wanted, "node", "left_semi").select("text_hash"))
    sets = materialise(join_small(docs.select("text_hash", "text"), texts, "text_hash", "left_semi", ["text"])
                       .mapInArrow(whole_sets, "node long, hashes binary").dropDuplicates(["node"]))
    both = (pairs.join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("hashes_b")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("hashes_a")), "a"))
    return materialise(both.mapInArrow(compare, "a long, b long"))


def _first_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of each node with a close one that has the same smallest hash, for each of three orders of the hashes.

    The nodes with one smallest hash elect up to ``PIVOTS`` of them, others in each order, and every node is paired
    with the pivot that differs least. Its up to three pivots tie the groups around them together.
    """
    own = F.struct("node", "size", *_PARITY)
    filed = nodes.select(own.alias("b"), F.posexplode("smallest").alias("order", "hash")).select(
        "b", F.struct("order", "hash").alias("key"))
    ballot = F.pmod(F.xxhash64("b.node", "key.order"), F.lit(PIVOTS))
    elected = filed.groupBy("key", ballot.alias("ballot")).agg(F.min("b").alias("a"), F.count("*").alias("docs"))
    pivots = materialise(elected.groupBy("key").agg(F.collect_list("a").alias("pivots"), F.sum("docs").alias("docs"))
                         .filter("docs > 1").select("key", "pivots"))
    near = (join_small(filed, pivots, "key", "inner", ["b"]).select("key", "b", F.explode("pivots").alias("a"))
            .filter((F.col("a.node") != F.col("b.node")) & _may_link(percent)))
    return near.groupBy("key", F.col("b.node").alias("b")).agg(
        F.min(F.struct(_differing().alias("differing"), F.col("a.node").alias("a"))).alias("pivot")).select(
        F.least("pivot.a", "b").alias("a"), F.greatest("pivot.a", "b").alias("b")).distinct()


def _unique_nodes(table: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    first = np.unique(table["node"].to_numpy(), return_index=True)[1]
    table = table.take(first)
    return table, [np.frombuffer(p.as_buffer(), np.uint64) for p in table["prefix"]]


def _neighbours(hashes: np.ndarray, node: np.ndarray, filler: np.ndarray) -> dict[str, pa.Array]:
    """The hash before each one in its node's list (null for the first), and the next ``MOST_MATCHES`` - 1 in one
    number. ``filler`` stands for those beyond the end of a list; it differs between nodes."""
    after = np.zeros(len(hashes), np.uint64)
    for step in range(1, MOST_MATCHES):
        following = filler.copy()
        going_on = np.flatnonzero(node[step:] == node[:-step])
        following[going_on] = hashes[going_on + step]
        after |= (following & np.uint64((1 << AFTER_BITS) - 1)) << np.uint64(AFTER_BITS * (step - 1))
    return {"before": pa.array(np.roll(hashes, 1).view(np.int64), mask=np.diff(node, prepend=-1) != 0),
            "after": pa.array(after.view(np.int64))}


def _filed(prefixes: DataFrame, percent: int) -> DataFrame:
    """Every node under the hashes of its adaptive prefix that other nodes have too, with the hashes around each.

    The hashes are counted over all nodes: each group of nodes sends its distinct hashes with their counts to the
    tasks that own them, and gets back the totals of those that are not unique. A very common hash is thus one entry
    per group of nodes, not one per node.
    """
    nodes, hashes = prefixes.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("prefix")) / 8, F.lit(0))).first()
    groups = F.pmod("node", F.lit(nodes // GROUP_DOCS + 1)).alias("group")
    owners = int(hashes) // COUNTED_AT_ONCE + 1

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        found, counts = np.unique(np.concatenate(_unique_nodes(table)[1]), return_counts=True)
        owner = (found >> np.uint64(32)).astype(np.int64) % owners
        rows = [{"owner": o, "group": key[0].as_py(), "hashes": found[owner == o].tobytes(),
                 "counts": counts[owner == o].tobytes()} for o in np.unique(owner).tolist()]
        return pa.Table.from_pylist(rows)

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(h.as_buffer(), np.uint64) for h in table["hashes"]]
        found, place = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.int64) for c in table["counts"]])
        totals = np.bincount(place, counts, len(found)).astype(np.int64)[place]
        rows = []
        for group, own, end in zip(table["group"].to_pylist(), asked, np.cumsum([len(a) for a in asked])):
            total = totals[end - len(own):end]
            rows.append({"group": group, "hashes": own[total > 1].tobytes(), "counts": total[total > 1].tobytes()})
        return pa.Table.from_pylist(rows)

    def file(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, own = _unique_nodes(table)
        known = np.concatenate([np.frombuffer(h.as_buffer(), np.uint64) for h in answers["hashes"]])
        totals = np.concatenate([np.frombuffer(c.as_buffer(), np.int64) for c in answers["counts"]])
        ascending = np.argsort(known)
        known, totals = np.append(known[ascending], np.uint64(0)), np.append(totals[ascending], 1)
        lengths = np.array([len(h) for h in own])
        found, node = np.concatenate(own), np.repeat(np.arange(len(own)), lengths)
        at = np.minimum(np.searchsorted(known[:-1], found), len(known) - 1)
        docs = np.where(known[at] == found, totals[at], 1)
        rarest = np.lexsort((found, docs, node))
        found, docs = found[rarest], docs[rarest]
        starts = np.cumsum(lengths) - lengths
        place = np.arange(len(found)) - starts[node]
        # Linked nodes share at least this many hashes of their prefixes, so this many others may come first.
        shared = _share(table["size"].to_numpy(), percent)
        spare = lengths - shared
        looks = np.cumsum(docs - 1)
        costs = []
        for matches in range(1, MOST_MATCHES + 1):
            entries = looks[starts + spare + np.minimum(matches, shared) - 1] - looks[starts] + docs[starts] - 1
            costs.append(np.where(matches <= shared, entries * (1 + VERIFY_COST / matches), np.inf))
        matches = np.argmin(costs, axis=0) + 1
        chosen = (docs > 1) & (place < (spare + matches)[node])
        node = node[chosen]
        level = np.maximum(place[chosen] - spare[node] + 1, 1)
        columns = {"hash": found[chosen].view(np.int64), "docs": docs[chosen], "level": level, "matches": matches[node],
                   **_neighbours(found[chosen], node, table["node"].to_numpy().view(np.uint64)[node])}
        return pa.table(columns | {name: table[name].take(pa.array(node)) for name in ("node", "size", *_PARITY)})

    asked = prefixes.groupBy(groups).applyInArrow(ask, "owner long, group long, hashes binary, counts binary")
    answers = asked.groupBy("owner").applyInArrow(answer, "group long, hashes binary, counts binary")
    return prefixes.groupBy(groups).cogroup(answers.groupBy("group")).applyInArrow(
        file, "hash long, docs long, level long, matches long, before long, after long, node long, size long, "
        + ", ".join(f"{name} long" for name in _PARITY))


def _shared_runs(filed: DataFrame, percent: int) -> DataFrame:
    """A row for each run of hashes that two nodes a and b of different components share in their prefixes.

    ``run`` is its length, up to ``MOST_MATCHES``. It can be too high, never too low. ``matches`` is the number of
    hashes that the pair must share, ``differing`` how many differ at least.
    """
    # A list of many documents is dealt into parts, and every two parts meet in a cell of their own.
    parts = F.floor(F.col("docs") / CELL_DOCS) + 1
    part = F.pmod(F.xxhash64("node"), parts)
    cells = (filed.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .drop("docs", "other"))
    a, b = cells.alias("a"), cells.alias("b")
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("hash", "low", "high")]
    matches = F.least("a.matches", "b.matches")
    fits = ((F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
            & ((F.col("a.low") == F.col("a.high")) | (F.col("a.part") != F.col("b.part")))
            & (F.greatest("a.level", "b.level") <= matches) & _may_link(percent)
            # Levels rise along a prefix, so where the hash before is shared too, the pair has met there.
            & F.coalesce(F.col("a.before") != F.col("b.before"), F.lit(True)))
    after = F.col("a.after").bitwiseXOR(F.col("b.after"))
    run = sum(((F.shiftleft(after, 64 - AFTER_BITS * step) == 0).cast("int") for step in range(1, MOST_MATCHES)),
              F.lit(1))
    return a.join(b, [*same_cell, fits]).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"), _differing().alias("differing"),
        matches.alias("matches"), run.alias("run"))


def _candidates(filed: DataFrame, percent: int) -> DataFrame:
    """Pairs a and b of nodes in different components that share enough hashes of their prefixes, and how many hashes
    differ at least."""
    pairs = _shared_runs(filed, percent).groupBy("a", "b", "differing", "matches").agg(F.sum("run").alias("shared"))
    return pairs.filter("shared >= matches").drop("matches", "shared")


def _with_root(rows: DataFrame, roots: DataFrame, node: str, name: str) -> DataFrame:
    """Adds the root of the node's component, the node itself if it has no link."""
    named = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    return rows.join(named, F.col(node) == F.col("_node"), "left").withColumn(
        name, F.coalesce("_root", node)).drop("_node", "_root")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document's number of distinct shingles (n_shingles) and component_id, the smallest id that links lead to.

    ``percent`` is the least share of the union that two linked documents have in common, from 50 to 100. Null texts
    and texts without words have no shingles and no links. Repeated rows stay. A row without an id gets the smallest id
    of its component, or null if there is none. Other columns are ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_hash"),
                        F.col(text_column).alias("text"))
    described = materialise(_described(texts, shingle_words, percent))
    prefixes = described.filter("prefix is not null")
    nodes = prefixes.drop("prefix", "id").dropDuplicates(["node"])

    links = _verified(materialise(_first_links(nodes, percent)), texts, nodes, shingle_words, percent)
    roots = components(links, LINKS_PER_TASK)
    filed = materialise(_with_root(_filed(prefixes, percent), roots, "node", "root"))
    left = materialise(_candidates(filed, percent))
    # Of the candidates between two components the closest is verified first: if it is a link, the others need no
    # verification. Then all that are left are verified.
    for closest_only in (True, False):
        apart = _with_root(_with_root(left, roots, "a", "root_a"), roots, "b", "root_b").filter("root_a != root_b")
        chosen = left = materialise(apart.select("a", "b", "differing", F.least("root_a", "root_b").alias("one"),
                                                 F.greatest("root_a", "root_b").alias("other")))
        if left.isEmpty():
            break
        if closest_only:
            closest = F.min(F.struct("differing", "a", "b")).alias("pair")
            chosen = materialise(left.groupBy("one", "other").agg(closest).select("pair.a", "pair.b"))
            left = left.select("a", "b", "differing").join(chosen, ["a", "b"], "left_anti")
        links = links.union(_verified(chosen.select("a", "b"), texts, nodes, shingle_words, percent))
        roots = components(links, LINKS_PER_TASK)

    counted = described.filter("node is not null").groupBy("node").agg(F.min("id").alias("first"),
                                                                       F.count("*").alias("rows"))
    rooted = materialise(_with_root(counted, roots, "node", "root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("rows").alias("rows"))
    named = materialise(rooted.select("node", "root").join(smallest.filter("rows > 1"), "root").select(
        "node", "component_id"))
    own = described.select("id", "node", F.col("size").alias("n_shingles"))
    return join_small(own, named, "node", "left", ["id"]).select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
