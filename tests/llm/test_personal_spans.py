"""Strict spans against plain patterns on random text, looser candidates, and long texts."""

import random
import re
import time

from mfgplan.llm.personal_data import CARD, EMAIL, IP, PHONE, Span, loose_spans, strict_spans, votes

PATTERNS = {
    EMAIL: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    IP: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    CARD: r"[0-9]([\x20-]?[0-9])+",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1])) % 10 == 0


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {EMAIL: True, IP: all(int(p) <= 255 for p in match.split(".")) if kind == IP else None,
            CARD: 12 <= len(digits) <= 19 and luhn(digits), PHONE: 9 <= len(digits) <= 15}[kind]


def test_strict_spans_match_plain_patterns_on_random_text():
    rng = random.Random(2)
    found = set()
    for _ in range(6000):
        text = "".join(rng.choices(["1", "25", "4", "0", ".", ".", " ", "-", "+", "@", "a", "(", "é", "4111111111111111"],
                                   k=rng.randint(1, 40)))
        plain = [Span(*m.span(), kind, True) for kind, pattern in PATTERNS.items()
                 for m in re.finditer(pattern, text) if holds(kind, m.group())]
        assert strict_spans(text) == sorted(plain, key=lambda s: (s.start, s.kind)), text
        found |= {s.kind for s in plain}
    assert len(found) == 4


def test_looser_candidates_lie_beside_strict_spans():
    # All addresses and numbers are made up for this test.
    text = "x@y.org 10[.]2[.]3[.]4, 4111.1111.1111.1111, jo (at) gmail (dot) com, (555) 010-9999, +1 (555) 010-9999"
    loose = loose_spans(text, strict_spans(text))
    assert {(s.kind, text[s.start:s.end]) for s in loose} == {
        (IP, "10[.]2[.]3[.]4"), (CARD, "4111.1111.1111.1111"), (EMAIL, "jo (at) gmail (dot) com"), (PHONE, "(555) 010-9999")}
    known = {s.kind: votes(text, s)[1] for s in loose}
    assert known == {IP: 0, CARD: 1, EMAIL: 1, PHONE: 1}
    service = "(800) 555-0100"
    assert votes(service, Span(0, len(service), PHONE, False))[1] == 0


def test_long_texts_take_time_in_proportion():
    started = time.process_time()
    for text in ("7" * 1_000_000, "a@b.com 555 123 4567 " * 8000):
        loose_spans(text, strict_spans(text))
    assert time.process_time() - started < 5
