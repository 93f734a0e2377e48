"""Personal data in texts, found by weak supervision.

Patterns mark candidate spans: e-mail and IP addresses, payment cards and phone numbers in their strict
forms, and looser forms of each that may or may not be personal. Three labelers vote on every candidate:

* the regex labeler on its form (checksums, value ranges, digit counts);
* the gazetteer labeler on known parts (mail providers and domain endings, card prefixes, service area codes,
  networks that belong to no one);
* the context labeler on the words before it ("phone", "card", "version", "order", ...).

Expectation-maximisation estimates from their agreement alone how reliable each labeler is and how likely
each candidate is personal. A logistic span classifier is then trained on these likelihoods, with the
votes, kind and form of a span as features, and decides which looser spans are added. Strict spans are
always reported.

Votes and features take few values, so each candidate is reduced to a small pattern code. The corpus is
summarised as a count per code (at most ``PATTERNS`` rows), which is all that estimation needs, and
the decision is one boolean per code. Texts are read once, where they lie.

Searching takes time in proportion to a text's length, also for very long texts and long rows of digits. Null
texts are empty and hold nothing. Repeated rows are searched each. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfgplan.llm.frames import materialise

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts within a row of digits, since it would have started with the row.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser forms, tried where no strict span lies.
_SPELLED_EMAIL = re.compile(
    r"\b[A-Za-z0-9._%+-]{2,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]+(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]+)+", re.IGNORECASE)
_SPELLED_AT = re.compile(r"[(\[]at[)\]]", re.IGNORECASE)
_THREE_DIGITS = re.compile(r"[0-9]{3}")
_LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ ./-][0-9]{3,4}(?![0-9A-Za-z.-])")
_BRACKETED_IP = re.compile(r"(?<![0-9.])[0-9]{1,3}(?:[(\[]\.[)\]][0-9]{1,3}){3}(?![0-9.])")
_DOTTED_CARD = re.compile(r"(?<![0-9.])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9.])")

# Mail providers for private persons, and common domain endings.
_PROVIDERS = re.compile(r"\b(aol|freenet|gmail|gmx|googlemail|hotmail|icloud|laposte|live|mail|orange|outlook|proton|"
                        r"protonmail|t-online|terra|web|yahoo|yandex)\b[^A-Za-z0-9]*(dot[^A-Za-z0-9]*)?[A-Za-z]+$",
                        re.IGNORECASE)
_MAIL_ENDING = re.compile(r"\b(com|net|org|edu|de|fr|es|uk|io|it|nl|ch|at|mx|ca)$", re.IGNORECASE)
# Area codes of toll-free and paid services, which are no person's number.
_SERVICE_CODES = ("800", "833", "844", "855", "866", "877", "888", "900")
# Private, loopback and unassigned networks.
_NO_ONES_NETWORK = re.compile(r"(0|10|127|192\.168|169\.254|172\.(1[6-9]|2[0-9]|3[01]))\.")
_CARD_PREFIXES = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")
# Words before a span that speak for and against it.
_FOR = re.compile(r"\b(e-?mail|mail|contact|phone|tel|telephone|call|fax|mobile|card|visa|mastercard|ip|"
                  r"address|tél|correo|telefon|handy|karte|tarjeta|carte)\b[^\n]{0,12}$", re.IGNORECASE)
_AGAINST = re.compile(r"\b(version|v|release|section|order|isbn|issn|part|article|item|no|nr|number|serial|"
                      r"invoice|total|id|page)\b[^\n]{0,6}$", re.IGNORECASE)
_CONTEXT_CHARS = 30

LABELERS = 3
# kind (4) x strict or not (2) x votes (3 values for each labeler)
PATTERNS = len(KINDS) * 2 * 3 ** LABELERS


class Span(NamedTuple):
    start: int
    end: int
    kind: int
    strict: bool


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Only the surroundings of each ``@`` are looked at."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def strict_spans(text: str) -> list[Span]:
    """Spans whose form alone marks them as personal; matches that fail their check are dropped."""
    spans = [Span(start, end, EMAIL, True) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m.group().split("."))):
            spans.append(Span(*m.span(), IP, True))
    for m in _CARD.finditer(text):
        if 12 <= len(digits := _digits(m.group())) <= 19 and _passes_luhn(digits):
            spans.append(Span(*m.span(), CARD, True))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            spans.append(Span(*m.span(), PHONE, True))
    return sorted(spans, key=lambda s: (s.start, s.kind))


def loose_spans(text: str, strict: list[Span]) -> list[Span]:
    """Further candidates that overlap no strict span."""
    found = []
    if _SPELLED_AT.search(text):
        found += [Span(*m.span(), EMAIL, False) for m in _SPELLED_EMAIL.finditer(text)]
    if _THREE_DIGITS.search(text):
        found += [Span(*m.span(), PHONE, False) for m in _LOCAL_PHONE.finditer(text)]
        found += [Span(*m.span(), CARD, False) for m in _DOTTED_CARD.finditer(text)]
    if ".]" in text or ".)" in text:
        found += [Span(*m.span(), IP, False) for m in _BRACKETED_IP.finditer(text)]
    # The furthest end of the strict spans up to each one tells whether any reaches into a candidate.
    starts, ends = [s.start for s in strict], [0, *accumulate((s.end for s in strict), max)]
    return [f for f in found if ends[bisect_left(starts, f.end)] <= f.start]


def votes(text: str, span: Span) -> tuple[int, int, int]:
    """The labelers' votes: 1 for personal, 0 against, 2 for no opinion."""
    body, before = text[span.start:span.end], text[max(0, span.start - _CONTEXT_CHARS):span.start]
    digits = _digits(body)
    if span.kind == EMAIL:
        form, known = span.strict or 2, bool(_PROVIDERS.search(body) or _MAIL_ENDING.search(body)) or 2
    elif span.kind == IP:
        parts = [p for p in re.split("[^0-9]+", body) if p]
        form = int(body[0] != "0" and all(int(p[-4:]) <= 255 for p in parts))
        known = 0 if _NO_ONES_NETWORK.match(".".join(parts)) else 2
    elif span.kind == CARD:
        form, known = int(len(digits) in (15, 16) and _passes_luhn(digits)), int(digits.startswith(_CARD_PREFIXES))
    else:
        form = int(span.strict or len(digits) == 10)
        own = digits[1:] if body.startswith("+1") else digits
        known = 0 if own.startswith(_SERVICE_CODES) else 1 if span.strict or "(" in body else 2
    context = 0 if _AGAINST.search(before) else 1 if _FOR.search(before) else 2
    return int(form), int(known), context


def _code(span: Span, cast: tuple[int, int, int]) -> int:
    code = span.kind * 2 + span.strict
    for vote in cast:
        code = code * 3 + vote
    return code


def _decoded() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind, strictness and votes of every pattern code."""
    code = np.arange(PATTERNS)
    cast = np.stack([code // 3 ** (LABELERS - 1 - i) % 3 for i in range(LABELERS)], axis=1)
    form = code // 3 ** LABELERS
    return form // 2, form % 2, cast


def estimate(counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over the labelers' votes.

    ``counts`` has the number of candidates per pattern code. Returns the likelihood of being personal per
    code, and each labeler's chance of casting each vote on candidates that are not and that are personal.
    """
    _, _, cast = _decoded()
    share = 0.5
    # Labelers start out as right three times in four; a few imagined votes keep chances above zero.
    chance = np.tile([[0.6, 0.2, 0.2], [0.2, 0.6, 0.2]], (LABELERS, 1, 1))
    for _ in range(rounds):
        seen = chance[np.arange(LABELERS), :, cast].prod(axis=1) * [1 - share, share]
        personal = seen[:, 1] / seen.sum(axis=1)
        weight = np.stack([counts * (1 - personal), counts * personal])
        share = (weight[1].sum() + 1) / (counts.sum() + 2)
        for i in range(LABELERS):
            votes_cast = np.stack([weight[:, cast[:, i] == v].sum(axis=1) for v in range(3)], axis=1)
            prior = np.array([[3, 1, 1], [1, 3, 1]])
            chance[i] = (votes_cast + prior) / (votes_cast + prior).sum(axis=1, keepdims=True)
    return personal, chance


def train_classifier(counts: np.ndarray, personal: np.ndarray, steps: int = 50) -> np.ndarray:
    """Whether each pattern code is personal, by ridge logistic regression on the estimated likelihoods."""
    kind, strict, cast = _decoded()
    features = np.column_stack([np.ones(PATTERNS), strict, *(kind == k for k in range(1, len(KINDS))),
                                *(cast[:, i] == v for i in range(LABELERS) for v in (0, 1))]).astype(float)
    weights = np.zeros(features.shape[1])
    share = counts / max(1, counts.sum())
    for _ in range(steps):
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (share * (p - personal)) + 1e-3 * weights
        bend = (features.T * (share * p * (1 - p))) @ features + 1e-3 * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return features @ weights > 0


def _candidate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entry = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                       ("strict", pa.bool_()), ("pattern", pa.int32())])
    for batch in batches:
        rows = []
        for value in batch.column(1):
            text = value.as_py()
            strict = strict_spans(text)
            rows.append([{"start": s.start, "kind": s.kind, "end": s.end, "strict": s.strict,
                          "pattern": _code(s, votes(text, s))} for s in strict + loose_spans(text, strict)])
        yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(entry))], ["id", "candidates"])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The personal data of every document: ``id_column`` and ``spans``, an array of (start, kind, end, strict)
    ordered by start and kind. Places are code points, ends exclusive; kinds are numbers of ``KINDS``.
    """
    selected = docs.select(F.col(id_column).cast("long").alias("id"),
                           F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = materialise(selected.mapInArrow(
        _candidate_batches,
        "id long, candidates array<struct<start: long, kind: int, end: long, strict: boolean, pattern: int>>"))
    counts = np.zeros(PATTERNS)
    for row in found.select(F.explode("candidates.pattern").alias("code")).groupBy("code").count().collect():
        counts[row["code"]] = row["count"]
    personal, _ = estimate(counts)
    accepted = np.flatnonzero(train_classifier(counts, personal)).tolist()
    kept = F.filter("candidates", lambda s: s["strict"] | s["pattern"].isin(accepted))
    return found.select(F.col("id").alias(id_column), F.sort_array(F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        s["strict"].alias("strict")))).alias("spans"))
