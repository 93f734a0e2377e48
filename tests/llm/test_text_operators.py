"""Operators on single texts against plain versions, on small made-up rows with odd ones among them."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from mfgplan.llm import (byte_bpe, decontamination, line_dedup, near_duplicates, personal_data, quality_rules,
                         token_counts, token_files, vocabulary)

SCHEMA = "doc_id long, text string, source string, n_words int, fingerprint string, salt int"
COMMON = "the of and to a in river stone garden winter light morning über café niño".split()


def prose(rng, words):
    return " ".join(rng.choice(COMMON) + rng.choice(["", "s", "ing", ","]) for _ in range(words))


def made_up_texts():
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 90)) for _ in range(40)]
    texts += [texts[3], texts[3] + " end", None, "", " ", "\n\n", "one", "a b c  d \n  e\t\tf  ",
              "x<|endoftext|>y <|endoftext|> z", "naïve ΣΑΣ İstanbul 日本語 \U0001f600 don't I'll", "\x00\x1c a \x85 b",
              prose(rng, 30000), "aaaa" * 50 + " !!!!", "same line\nsame line\nsame line\nother | <b> #1"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", 1, "x", 2) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {**{i: t or "" for i, t in enumerate(made_up_texts())}, None: "no id"}


def test_quality_counts_match_a_plain_count(docs, texts):
    found = quality_rules.judge(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_quality_filter_keeps_rows_as_they_are(docs):
    kept = quality_rules.keep_good(docs)
    verdicts = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, good in verdicts.items() if good}
    with pytest.raises(ValueError, match="unknown measure"):
        quality_rules.judge(docs, thresholds=[quality_rules.Threshold("colour", 1)])


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42)
              for s in [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_bit_by_bit_version(texts):
    for text in texts.values():
        if len(text) < 10000:
            assert near_duplicates.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [0, 400])
def test_links_connect_exactly_the_close_fingerprints(spark, crowd):
    rng = random.Random(crowd)
    marks = {rng.getrandbits(64) for _ in range(60)}
    marks |= {m ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for m in sorted(marks)[:40]}
    centre = rng.getrandbits(64)  # a crowd of near copies shares whole segments
    marks |= {centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(crowd)}
    marks = sorted(marks)
    group = {m: m for m in marks}

    def root(m):
        while group[m] != m:
            m = group[m]
        return m

    for i, a in enumerate(marks):
        for b in marks[i + 1:]:
            if (a ^ b).bit_count() <= 2:
                group[root(b)] = root(a)
    signed = [(int(np.uint64(m).astype(np.int64)),) for m in marks]
    pairs = near_duplicates.links(spark.createDataFrame(signed, "fingerprint long").checkpoint())
    from mfgplan.llm.components import components

    found = {r.node & (1 << 64) - 1: r.root for r in components(pairs).collect()}
    same = {}
    for m in marks:
        same.setdefault(found.get(m, m), set()).add(root(m))
    assert all(len(roots) == 1 for roots in same.values()) and len(same) == len({root(m) for m in marks})


def test_one_of_each_group_stays(spark):
    text = prose(random.Random(1), 80)
    rows = [(3, text), (1, text), (1, text), (2, "another text of its own"), (None, text), (4, None), (5, "")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [1, 2, 4]


def test_texts_that_share_an_id_are_judged_each(spark):
    copied, own = prose(random.Random(1), 80), prose(random.Random(2), 80)
    docs = spark.createDataFrame([(3, copied), (5, copied), (5, own), (5, own)], "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(3, copied), (5, own)]


def test_token_counts_match_the_library(docs, texts):
    content = vocabulary.vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content.decode())
    for r in token_counts.count_tokens(docs, content).collect():
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 1024)


def test_token_files_give_back_what_the_library_encodes(docs, texts, tmp_path):
    content = vocabulary.vocabulary_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content.decode())
    manifest = token_files.write_token_files(docs, content, str(tmp_path / "ids"), end_id=1)
    read = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in read] == [None, 0, 0, *range(1, len(texts) - 1)]
    place = 0
    for r in read:
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (place, len(ids), ids)
        place += len(ids)


def test_byte_bpe_matches_the_library_and_decodes(docs, texts):
    content = vocabulary.vocabulary_file("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, content), content).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]


def test_merges_that_make_lower_ranks_come_first():
    ranks = {bytes([i]): i for i in range(256)} | {b"aba": 300, b"ab": 400, b"bab": 310}
    table = byte_bpe.MergeTable(ranks)
    words = [b"abab", b"ababab", b"xabay", b"b"]
    assert byte_bpe.replay_merges(words, table) == [
        np.array(byte_bpe.merge_word(w, ranks), "<u4").tobytes() for w in words]


def test_words_of_every_size_merge_as_they_do_alone():
    ranks = {bytes([i]): i for i in range(256)} | {b"aba": 300, b"ab": 400, b"bab": 310, b"aa": 305, b"\0\0": 320}
    sizes = (1, 2, 7, 8, 9, 16, 17, 32, 33, 60)
    words = [(b"abaab\0" * 12)[start:start + size] for start in range(6) for size in sizes]
    alone = [np.array(byte_bpe.merge_word(w, ranks), "<u4").tobytes() for w in [*words, b"a\0\0"]]
    assert byte_bpe.replay_merges([*words, b"a\0\0"], byte_bpe.MergeTable(ranks)) == alone
    assert byte_bpe.replay_merges([], byte_bpe.MergeTable(ranks)) == []


def test_strict_personal_data_and_learned_spans(spark):
    # All addresses, numbers and cards are made up for this test.
    texts = ["mail a.b@c.de, ip 10.0.0.255 not 1.2.3.256, card 4111 1111 1111 1111 not 4111 1111 1111 1112",
             "call +1 (555) 010-9999 or phone (555) 010-9999", "a@b a@b@c.org", None, ""]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    strict = {r.doc_id: [(personal_data.KINDS[s.kind], texts[r.doc_id][s.start:s.end]) for s in r.spans if s.strict]
              for r in found.collect()}
    assert strict == {0: [("email", "a.b@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")],
                      1: [("phone", "+1 (555) 010-9999")], 2: [("email", "b@c.org")], 3: [], 4: []}


def test_estimation_tells_reliable_labelers_from_a_guessing_one():
    rng = np.random.default_rng(3)
    truth = rng.random(20000) < 0.4
    votes = np.stack([np.where(rng.random(20000) < p, truth, ~truth) for p in (0.95, 0.9, 0.5)], axis=1).astype(int)
    codes = (personal_data.PHONE * 2) * 27 + votes @ [9, 3, 1]
    counts = np.bincount(codes, minlength=personal_data.PATTERNS).astype(float)
    personal, chance = personal_data.estimate(counts)
    assert chance[0, 1, 1] > 0.85 and chance[1, 1, 1] > 0.8 and abs(chance[2, 1, 1] - 0.5) < 0.1
    assert (personal_data.train_classifier(counts, personal)[codes] == truth).mean() > 0.9  # true labels held out


def test_lines_that_a_site_repeats_go(spark):
    rows = [(i, f"own {i}\nMENU\n\n own too {i}", "a") for i in range(10)] + [
        (10, "MENU", "a"), (11, "MENU\nalone", "b"), (12, None, "a"), (13, "MENU\nx", None)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n) for r in line_dedup.drop_boilerplate(pages, dropped_column="n").collect()}
    assert got[0] == ("own 0\n\n own too 0", 1)
    assert got[10] == ("", 1) and got[11] == ("MENU\nalone", 0) and got[12] == (None, 0) and got[13] == ("MENU\nx", 0)


def test_a_licence_line_on_one_page_in_a_hundred_goes(spark):
    licence, chance = "All rights reserved.", "It rained."
    rows = [(i, "\n".join([f"this page tells story number {i}", *[licence] * (i % 100 == 0), *[chance] * (i % 500 == 1)]),
             "a") for i in range(2000)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(pages).collect()}
    assert got == {i: t.replace(f"\n{licence}", "") for i, t, _ in rows}


def test_near_copies_on_a_third_of_a_site_leave_one_whole_document(spark):
    rng = random.Random(11)
    shared = [prose(rng, 40) for _ in range(30)]
    copies = ["\n".join([*shared[:i], f"edited {i}", *shared[i:]]) for i in range(30)]
    texts = copies + ["\n".join([prose(rng, 60), "MENU"]) for _ in range(60)]
    pages = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    cut = line_dedup.drop_boilerplate(pages)
    assert {r.text for r in cut.filter("doc_id < 30").collect()} == set(copies)
    kept = {r.doc_id: r.text for r in near_duplicates.keep_one_of_each(cut).collect()}
    assert [i for i in kept if i < 30] == [0] and kept[0] == copies[0]
    assert sum(i >= 30 for i in kept) == 60 and not any("MENU" in t for t in kept.values())


def test_copied_prose_stays_and_a_long_menu_goes(spark):
    rng = random.Random(12)
    passage, menu = [prose(rng, 12) for _ in range(5)], [f"menu entry {i}" for i in range(9)]
    own = [[prose(rng, 9) + f" {i}", f"{i} " + prose(rng, 9)] for i in range(40)]
    # The entries stand in another order on every page.
    texts = [[own[i][0], *(passage if i % 2 else []), own[i][1]] for i in range(40)]
    shown = ["\n".join(x for line in t for x in ([line] if line in passage else [line, rng.choice(menu)])) for t in texts]
    pages = spark.createDataFrame([(i, t, "a") for i, t in enumerate(shown)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.drop_boilerplate(pages, min_pages=3).collect()}
    kept = [line for t in got.values() for line in t]
    assert all(set(passage) <= set(got[i]) for i in range(1, 40, 2))
    assert all(line in got[i] for i in range(40) for line in own[i])
    assert sum(line in menu for line in kept) <= 4


def test_passages_are_found_with_edits(spark):
    rng = random.Random(8)
    passages = [prose(rng, 30) for _ in range(5)]
    changed = passages[1][:60] + "#" + passages[1][61:90] + passages[1][92:]
    texts = [f"{prose(rng, 50)} {passages[0].upper()} tail", f"head {changed}", prose(rng, 400), None, "", passages[2],
             "z " * 600_000 + passages[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([*enumerate(passages), (9, None), (10, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.passages_in_documents(docs, items).collect()}
    assert set(found) == {(0, 0), (1, 1), (5, 2), (6, 3)}
    assert found[0, 0].edits <= sum(c in "ÜÉÑ" for c in passages[0].upper()) and found[1, 1].edits == 3
    assert texts[6][found[6, 3].start:found[6, 3].end] == passages[3]
    clean = decontamination.drop_contaminated(docs, items).collect()
    assert sorted(r.doc_id for r in clean) == [2, 3, 4]


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    ranks, words, counts = (vocabulary.vocabulary_file(f) for f in (
        "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "byte_bpe_50k.json"))
    items = spark.createDataFrame([(1, "a passage of the benchmark to find")], "item_id long, text string")
    for result in (quality_rules.keep_good(none), line_dedup.drop_boilerplate(none), near_duplicates.near_duplicates(none),
                   near_duplicates.keep_one_of_each(none), personal_data.find_personal_data(none),
                   token_counts.count_tokens(none, counts), byte_bpe.encode(none, ranks),
                   decontamination.passages_in_documents(none, items), decontamination.drop_contaminated(none, items),
                   decontamination.passages_in_documents(items.toDF("doc_id", "text"), items.limit(0)),
                   token_files.read_token_files(token_files.write_token_files(none, words, str(tmp_path), 1))):
        assert result.count() == 0
