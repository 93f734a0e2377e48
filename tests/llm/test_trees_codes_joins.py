"""The dataset manifest, vector codes and the Jaccard join against plain versions, on small made-up rows."""

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mfgplan.llm import merkle_manifest, shingle_join, vector_codes


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(leaves):
    while len(leaves) > 1:
        leaves = [digest(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0]


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("block_levels", [1, 3, 10])
def test_a_version_shares_all_but_the_changed_way(block_levels):
    leaves = [digest(str(i)) for i in range(2 ** block_levels - 1)]
    tree = merkle_manifest.grow(leaves, block_levels)
    changed = merkle_manifest.with_leaf(tree, block_levels, 0, "new")
    assert tree.digest == root_of(leaves) if len(leaves) > 1 else digest(leaves[0])
    assert changed.right is tree.right and changed.left is not tree.left


@pytest.mark.parametrize("largest", [11, 2 * merkle_manifest.BLOCK + 1])
def test_manifest_matches_a_plain_tree(spark, largest):
    groups = ["en"] * 11 + [None] * 3 + ["de"] + [""] * 4 + ["en"] * (largest - 11)
    rows = [(i, g, None if i == 5 else i, 99 if i in (3, 14) else None if i == 5 else i, "grüße" * (i % 20))
            for i, g in enumerate(groups)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, place int, sent int, digest string")
    columns = ["doc_id", "lang", "place", "digest"]
    found = {r.doc_id: r for r in merkle_manifest.manifest(docs, columns, received={"place": "sent"}).collect()}

    def root(changed=None):
        tops = []
        for name in (None, "", "de", "en"):
            tops.append(root_of([leaf(i, g, 99 if i == changed else p, t) for i, g, p, _, t in rows if g == name]))
        return root_of(tops)

    roots = {changed: root(changed) for changed in (None, 3, 14)}
    assert len(found) == len(rows)
    for i, name, place, _, text in rows:
        assert found[i].leaf == leaf(i, name, place, text) and found[i].root == roots[None]
        assert found[i].received_root == roots[i if i in (3, 14) else None]
        assert found[i].verified == (i not in (3, 14))
    # Document 14 is alone in its group: beside its way stand the fourth group, then the first two.
    assert len(found[14].proof) == 2 and found[0].proof[0] == found[1].leaf


def test_manifest_of_repeated_rows_and_of_none(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "x")], "doc_id long, lang string")
    found = merkle_manifest.manifest(docs, ["doc_id", "lang"]).collect()
    assert len(found) == 3 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert merkle_manifest.manifest(docs.limit(0), ["doc_id", "lang"]).collect() == []


def plain_codes(vectors, parts, entries, rounds):
    pieces = vectors.reshape(len(vectors), parts, -1)
    books = pieces[:entries].transpose(1, 0, 2).copy()

    def nearest():
        distance = ((pieces[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        chosen, _ = nearest()
        for p in range(parts):
            for e in set(chosen[:, p].tolist()):
                own = pieces[chosen[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    return *nearest(), books


def test_codes_match_plain_quantisation(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=(300, 8)) * rng.choice([0.01, 1], size=(300, 1)), 2).astype(np.float32)
    values[50:80] = values[:30]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(values)]
    odd = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [float("-inf")] + [0.0] * 7, 1)]
    table = spark.createDataFrame(odd + rows[::-1], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.quantise(table, entries=16)
    chosen, error, expected = plain_codes(np.floor(values.astype(float) * 1024).astype(np.int64), 4, 16, 4)
    assert (books == expected).all()
    assert sorted((r.id, list(r.code), r.error) for r in codes.collect()) == [
        (i, chosen[i].tolist(), error[i]) for i in range(300)]


def test_codes_of_few_vectors_and_of_none(spark):
    table = spark.createDataFrame([(None, [1.0] * 4, None), (2, [0.5] * 4, 1), (2, [0.5] * 4, 1)],
                                  "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.quantise(table)
    assert books.shape == (4, 3, 1) and {r.error for r in codes.collect()} == {0}
    assert vector_codes.quantise(table.limit(0)).codes.collect() == []
    with pytest.raises(Exception, match="differ in length"):
        vector_codes.quantise(table.union(spark.createDataFrame([(3, [1.0] * 8, 1)], table.schema))).codes.collect()


def varied(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def similar_groups(texts, percent):
    """The smallest id each document reaches, by comparing all pairs."""
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = set(zip(*(words[k:] for k in range(4)))) if len(words) > 3 else {tuple(words)} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent, cell_docs", [(60, 3), (85, 1000)])
def test_join_finds_every_link(spark, monkeypatch, percent, cell_docs):
    monkeypatch.setattr(shingle_join, "CELL_DOCS", cell_docs)
    rng = random.Random(percent)
    passage = [f"shared{i}" for i in range(30)]
    texts = []
    for group in range(12):
        base = [f"g{group}w{rng.randrange(60)}" for _ in range(rng.choice([5, 20, 60]))] + passage[:rng.randrange(30)]
        texts += [varied(rng, base, rng.randrange(4)) for _ in range(8)]
    texts += [None, "", " \t\n", "one", "ONE", "one two three", "a b c d", "a b c d a b c d", texts[0], texts[0]]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, node int, size int")
    found = shingle_join.similar_documents(docs, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == similar_groups(rows, percent)


def test_versions_of_a_text_meet_once_per_shared_run(spark):
    rng = random.Random(5)
    texts = [varied(rng, [f"w{i}" for i in range(400)], 9) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr(
        "id", "xxhash64(text) as text_hash", "text")
    described = shingle_join._described(docs, 4, 85).filter("prefix is not null")
    filed = shingle_join._filed(described, 85).withColumn("root", F.col("node")).cache()
    hashes, shared, enough = defaultdict(dict), 0, set()
    for r in filed.collect():
        hashes[r.node][r.hash] = r
    for a, b in itertools.combinations(sorted(hashes), 2):
        both = [(hashes[a][h], hashes[b][h]) for h in hashes[a].keys() & hashes[b].keys()]
        met = [1 for x, y in both if max(x.level, y.level) <= min(x.matches, y.matches)]
        shared += len(met)
        if both and len(met) >= min(both[0][0].matches, both[0][1].matches):
            enough.add((a, b))
    runs = shingle_join._shared_runs(filed, 50)
    assert len(enough) == 190 and {(r.a, r.b) for r in shingle_join._candidates(filed, 50).collect()} == enough
    assert 190 <= runs.count() < shared / 3


def test_join_of_rows_without_ids_and_of_none(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (7, "something else"), (None, "alone")],
                                 "doc_id long, text string")
    found = shingle_join.similar_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 1, 0), (0, 2, 7), (7, 1, 7), (7, 2, 7)]
    assert shingle_join.similar_documents(docs.limit(0)).collect() == []
