"""A hash tree over a dataset, to prove that a row belongs to it and to find rows that were changed.

Every row is a leaf: the SHA-256 digest of its columns. The leaves of each group of rows (a language, say)
are paired up level by level to one digest, and the groups' digests likewise to the root. A row's proof is
the digests beside its way to the root.

The tree is persistent: changing a leaf makes a new version that has its own nodes on the way to the root and
shares all others with the tree. Each task holds one aligned block of neighbouring leaves, so a version copies
the ancestors within its block there. What the blocks leave, one node each, is the next level's leaves and is
cut into blocks again, until each group has one node. The way from a block to the root is then handed down to
the block, and its versions continue along it. No task holds more than one block, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mfgplan.llm.frames import join_small, materialise
from mfgplan.operators.scan import running_sums

# Levels of the tree within one block, and the leaves below them.
BLOCK_LEVELS = 10
BLOCK = 1 << BLOCK_LEVELS

NODE = "id long, grp long, place long, size long, digest string, changed string"
WAY = "array<struct<before: string, after: string>>"
ROOTED = f"id long, grp long, place long, digest string, subroot string, root string, changed_root string, way {WAY}"


def digest_of(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the columns' texts, each after its length in bytes and a colon; a null is a single ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


class Node(NamedTuple):
    """A node of the tree. Nodes never change, so versions can share them. The last node of a level may have
    a left child only."""

    digest: str
    left: Node | None = None
    right: Node | None = None


def parent(children: Sequence[Node]) -> Node:
    return Node(digest_of(c.digest for c in children), *children)


def grow(leaves: Sequence[str], levels: int) -> Node:
    """The tree over the leaves, ``levels`` high."""
    nodes = [Node(leaf) for leaf in leaves]
    for _ in range(levels):
        nodes = [parent(nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def with_leaf(node: Node, levels: int, place: int, leaf: str) -> Node:
    """A version of the tree with another leaf at ``place``; only that leaf's ancestors are new nodes."""
    if levels == 0:
        return Node(leaf)
    if place >> levels - 1 & 1:
        return parent([node.left, with_leaf(node.right, levels - 1, place, leaf)])
    return parent([with_leaf(node.left, levels - 1, place, leaf), *([node.right] if node.right else [])])


def way_up(node: Node, levels: int, place: int) -> list[tuple[str, str]]:
    """For every level from the leaf upwards, the digests to its left and right ("" where there is none)."""
    way = []
    for level in reversed(range(levels)):
        if place >> level & 1:
            way.append((node.left.digest, ""))
            node = node.right
        else:
            way.append(("", node.right.digest if node.right else ""))
            node = node.left
    return way[::-1]


def _block(table: pa.Table) -> tuple[list[dict], int, Node]:
    """The block's rows in order, the levels of its tree and the tree."""
    nodes = table.sort_by("place").to_pylist()
    levels = min(BLOCK_LEVELS, (nodes[0]["size"] - 1).bit_length())
    return nodes, levels, grow([n["digest"] for n in nodes], levels)


def _top(table: pa.Table) -> pa.Table:
    nodes, _, tree = _block(table)
    first = nodes[0]
    top = {"id": None, "grp": first["grp"], "place": first["place"] // BLOCK, "size": -(-first["size"] // BLOCK),
           "digest": tree.digest, "changed": None}
    return pa.Table.from_pylist([top], table.schema)


def _below(table: pa.Table, above: pa.Table) -> pa.Table:
    """The block's rows with their way to the root, given that of the block's own node."""
    nodes, levels, tree = _block(table)
    upper = above.to_pylist()[0]
    upper_way = [(step["before"], step["after"]) for step in upper["way"]]
    changed_roots, ways = [], []
    for node in nodes:
        place = node["place"] % BLOCK
        version = None
        if node["changed"] is not None:
            version = with_leaf(tree, levels, place, node["changed"]).digest
            for before, after in upper_way:
                version = digest_of((before, version, after))
        changed_roots.append(version)
        ways.append([{"before": b, "after": a} for b, a in way_up(tree, levels, place) + upper_way])
    own = pa.Table.from_pylist(nodes, table.schema)
    same = {name: pa.array([upper[name]] * len(nodes), pa.string()) for name in ("subroot", "root")}
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    return pa.table({"id": own["id"], "grp": own["grp"], "place": own["place"], "digest": own["digest"], **same,
                     "changed_root": pa.array(changed_roots, pa.string()), "way": pa.array(ways, pa.list_(step))})


def _rooted(nodes: DataFrame, one_tree: bool) -> DataFrame:
    """All nodes with their way to the root. ``one_tree``: there is a single group, whose top is the root."""
    if (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        block = F.floor(F.col("place") / BLOCK).cast("long").alias("block")
        tops = materialise(nodes.groupBy("grp", block).applyInArrow(_top, NODE))
        above = _rooted(tops, one_tree)
        return (nodes.groupBy("grp", block)
                .cogroup(above.groupBy("grp", F.col("place").alias("block"))).applyInArrow(_below, ROOTED))
    if one_tree:
        return nodes.select("id", "grp", "place", "digest", F.lit(None).cast("string").alias("subroot"),
                            F.col("digest").alias("root"), F.col("changed").alias("changed_root"),
                            F.array().cast(WAY).alias("way"))
    # Every group has one node left; in the groups' order these are the leaves of the tree that joins them.
    groups = nodes.select("id", F.lit(0).cast("long").alias("grp"), F.col("grp").alias("place"),
                          F.lit(nodes.count()).cast("long").alias("size"), "digest", "changed")
    return _rooted(groups, True).select("id", F.col("place").alias("grp"), F.lit(0).cast("long").alias("place"),
                                        "digest", F.col("digest").alias("subroot"), "root", "changed_root", "way")


def manifest(docs: DataFrame, columns: Sequence[str], id_column: str = "doc_id", group_column: str = "lang",
             received: Mapping[str, str] | None = None) -> DataFrame:
    """Every row's leaf, its group's digest, the root and the proof that the row belongs to it.

    ``received`` maps some of ``columns`` to columns that hold the values of a copy to check: a row with another
    value gets the root that the tree has with that one leaf changed. Returns ``id_column``, leaf, subroot, root,
    proof (the digests beside the way to the root, from the leaf upwards), received_root and verified.

    Groups are ordered by name, the null group first, and rows by id, nulls first. Rows that share an id are
    ordered by their leaves, and repeated rows are leaves each. Other columns are ignored. An empty table gives
    an empty result.
    """
    received = received or {}
    same = F.lit(True)
    for column, other in received.items():
        same = same & F.col(column).eqNullSafe(F.col(other))
    leaves = materialise(docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(group_column).cast("string").alias("name"),
        row_digest([F.col(c) for c in columns]).alias("digest"),
        F.when(~same, row_digest([F.col(received.get(c, c)) for c in columns])).alias("changed")))
    sizes = leaves.groupBy("name").agg(F.count("*").alias("size"))
    groups = materialise(running_sums(sizes, [], [F.col("name").asc_nulls_first()], {"grp": F.lit(1).cast("long")})
                         .select("name", "size", (F.col("grp") - 1).alias("grp")))
    order = [F.col(c).asc_nulls_first() for c in ("id", "digest", "changed")]
    placed = running_sums(leaves, ["name"], order, {"place": F.lit(1).cast("long")})
    nodes = materialise(join_small(placed, groups, "name", "inner", ["id"]).select(
        "id", "grp", (F.col("place") - 1).alias("place"), "size", "digest", "changed"))
    root = F.coalesce("changed_root", "root")
    beside = F.transform("way", lambda step: F.concat(step["before"], step["after"]))
    return _rooted(nodes, False).select(
        F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root",
        F.filter(beside, lambda digest: digest != "").alias("proof"), root.alias("received_root"),
        (root == F.col("root")).alias("verified"))
