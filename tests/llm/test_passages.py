"""The search for benchmark passages against a plain alignment, and on texts that repeat themselves."""

import random

import pytest

from mfgplan.llm.decontamination import PassageIndex, find_passages, levelled

WORDS = "value item count total = + return if else while the of and a river".split()


def code(rng, lines, depth=6):
    """Made-up indented source code."""
    return "\n".join(" " * 4 * rng.randint(1, depth) + " ".join(rng.choices(WORDS, k=3)) + str(rng.randint(0, 999))
                     for _ in range(lines))


def fewest_edits(text, passage):
    """The edits between the passage and the part of the text that is most like it."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(passage, 1):
        above, row = row, [i]
        for j, c in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (p != c)))
    return min(row)


@pytest.mark.parametrize("seed", range(4))
def test_found_passages_are_those_within_the_edit_budget(seed):
    rng = random.Random(seed)
    passages = [code(rng, 3) if i % 2 else " ".join(rng.choices(WORDS, k=rng.randint(8, 16))) for i in range(8)]
    texts = []
    for _ in range(24):
        chars = list(rng.choice(passages))
        for _ in range(rng.randint(0, 8)):
            chars[rng.randrange(len(chars))] = rng.choice(["", "#", "xy"])
        texts.append(code(rng, 2) + "\n" + "".join(chars) + " " + code(rng, 1))
    index = PassageIndex(passages)
    assert index.edits.max() > 2
    found = {(m.document, m.passage): m.edits for m in sorted(find_passages(texts, index), key=lambda m: -m.edits)}
    plain = {(d, p): fewest_edits(levelled(t)[0].tolist(), index.chars[p].tolist())
             for d, t in enumerate(texts) for p in range(len(passages))}
    assert found == {pair: edits for pair, edits in plain.items() if edits <= index.edits[pair[1]]}


def test_long_indented_and_ruled_texts():
    rng = random.Random(3)
    passages = [code(rng, 10) for _ in range(60)] + ["- " * 40 + "\n" + code(rng, 6)]
    text = "\n".join([code(rng, 2000, 12), "=" * 50_000, "- " * 50_000, passages[7].replace("    ", "\t"), "* " * 9000])
    found = find_passages([text], PassageIndex(passages))
    assert [(m.passage, m.edits) for m in found] == [(7, 0)]
    assert text[found[0].start:found[0].end] == passages[7].replace("    ", "\t").strip()


def test_short_passages():
    passages = ["Who wrote  Hamlet?", "2+2=?", "a river the", " "]
    texts = ["He asked: who wrote Hamlet? Nobody knew.", "so 2+2=? is asked", "first\n  2+2=? \nlast", "a river then", ""]
    found = {(m.document, m.passage, texts[m.document][m.start:m.end]) for m in find_passages(texts, PassageIndex(passages))}
    assert found == {(0, 0, "who wrote Hamlet?"), (2, 1, "2+2=?")}


def test_only_passages_without_a_q_gram():
    assert [m[:4] for m in find_passages(["x\nyes", "yes or no"], PassageIndex(["yes"]))] == [(0, 0, 2, 5)]
