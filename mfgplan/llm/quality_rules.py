"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Words are runs of characters other than space and the control characters tab to carriage return.
A document fails outright if it has under 50 words or if more than half of its words stand in three-word
windows that occur twice or more. Every other rule is a row of a threshold table: a measure and the
lowest and highest value it may take. The measures are computed once per document, and the table
becomes one boolean expression over them, so the whole check runs inside the scan's stage, without a
shuffle.

Null and empty texts have no words and fail. Very long texts are handled in time proportional to
``n log n``. Repeated documents get equal verdicts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mfgplan.llm.frames import unused_name

SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "with", "for", "be", "this", "was", "are", "on",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "en", "est", "pour", "dans", "qui",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "im", "für", "nicht", "ein", "eine",
    "el", "los", "las", "y", "se", "por", "con", "una", "para", "del", "es",
)


class Threshold(NamedTuple):
    """A measure of ``MEASURES`` and the range it must lie in; None leaves a side open."""

    measure: str
    lowest: float | None = None
    highest: float | None = None


DEFAULT_THRESHOLDS = (
    Threshold("mean_word_length", lowest=2, highest=15),
    Threshold("symbols_per_word", highest=0.3),
    Threshold("stop_word_share", lowest=0.01),
    Threshold("repeated_line_share", highest=0.5),
    Threshold("bullet_line_share", highest=0.9),
    Threshold("cut_off_line_share", highest=0.5),
)


def _counts(words: Column, lines: Column) -> dict[str, Column]:
    """Measures as expressions over the counted columns."""
    n_words, n_lines = F.greatest(F.size(words), F.lit(1)), F.greatest(F.size(lines), F.lit(1))
    stops = F.array(*[F.lit(w) for w in STOP_WORDS])
    return {
        "mean_word_length": F.col("word_chars") / n_words,
        "symbols_per_word": F.col("n_symbols") / n_words,
        "stop_word_share": F.size(F.filter(words, lambda w: F.array_contains(stops, F.lower(w)))) / n_words,
        "repeated_line_share": F.col("n_dup_lines") / n_lines,
        "bullet_line_share": F.size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•]\s"))) / n_lines,
        "cut_off_line_share": F.size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)\s*$"))) / n_lines,
    }


MEASURES = ("mean_word_length", "symbols_per_word", "stop_word_share", "repeated_line_share",
            "bullet_line_share", "cut_off_line_share")


def compile_thresholds(thresholds: Sequence[Threshold], measures: dict[str, Column]) -> Column:
    """One boolean expression that holds if every measure lies in its range."""
    checks = [F.lit(True)]
    for rule in thresholds:
        if rule.measure not in measures:
            raise ValueError(f"unknown measure {rule.measure!r}; known are {', '.join(measures)}")
        if rule.lowest is not None:
            checks.append(measures[rule.measure] >= rule.lowest)
        if rule.highest is not None:
            checks.append(measures[rule.measure] <= rule.highest)
    return reduce(lambda a, b: a & b, checks)


def _repeated_words(windows: Column, in_order: Column) -> Column:
    """Words covered by windows that occur more than once. ``in_order`` has the windows' (hash, position)
    sorted by hash, so equal windows are neighbours."""
    twice = F.filter(in_order, lambda w, i: (F.get(in_order, i - 1)["window"] == w["window"])
                     | (F.get(in_order, i + 1)["window"] == w["window"]))
    starts = F.sort_array(F.transform(twice, lambda w: w["start"]))
    none_yet = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    covered = F.aggregate(starts, none_yet, lambda seen, s: F.struct(
        (seen["words"] + F.least(F.lit(3), s - seen["last"])).alias("words"), s.alias("last")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered["words"])


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS, keep: Sequence[str] = ()) -> DataFrame:
    """Counts, measures and verdict of every document.

    Returns ``id_column``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept
    and the measures, after the input columns named in ``keep`` as one struct column ``row``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    row = [F.struct(*keep).alias("row")] if keep else []
    split = docs.select(
        F.col(id_column).alias("id"), *row, text.alias("text"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    words = F.col("words")
    # The hash of three words stands for the window: 64 bits tell the windows of one text apart.
    hashed = split.select("*", F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
        .otherwise(F.array().cast("array<bigint>")).alias("windows"))
    windows = F.col("windows")
    ordered = hashed.select("*", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("start")))))
        .alias("in_order"))
    counted = ordered.select(
        "*",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(windows, F.col("in_order")).cast("long").alias("n_repeat_words"))
    measured = counted.select(
        "*", *[m.alias(name) for name, m in _counts(words, F.col("lines")).items()],
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"))
    verdict = ~F.col("base_failed") & compile_thresholds(thresholds, {m: F.col(m) for m in MEASURES})
    return measured.select(
        *(["row"] if keep else []), F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols",
        "n_dup_lines", "n_repeat_words", "base_failed", verdict.alias("kept"), *MEASURES)


def keep_good(docs: DataFrame, text_column: str = "text",
              thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS) -> DataFrame:
    """The documents that pass every rule, with their columns as they came.

    The numbers of judged and kept documents are observed metrics named ``quality``. Observing also keeps the
    optimiser from moving the verdict below the projections it is built from, where it would be spelled
    out anew for every use of a word or line.
    """
    number = unused_name(docs, "number")
    judged = judge(docs.withColumn(number, F.lit(0)), number, text_column, thresholds, keep=docs.columns)
    counted = judged.select("row", "kept").observe("quality", F.count("*").alias("judged"),
                                                   F.count_if("kept").alias("kept_documents"))
    return counted.filter("kept").select("row.*")
