"""Line removal by site-relative frequency.

Menus, footers and licence lines stand on far more of one site's pages than any line of prose, though a
licence line may be on only one page in a hundred. Pages are grouped by host; for every line, the number of
the host's pages that contain it is divided by the host's page total, and lines above a boilerplate ratio are
dropped from that host's pages.

Copied prose is frequent too, but it brings its neighbouring lines along, while boilerplate stands beside
each page's own text. So a frequent line is dropped only if what stands right before it, and right after it,
differs on enough of its pages. Copies of a page thereby stay whole for near-duplicate detection.

Only line hashes are shuffled, once per page and pre-aggregated, so a host with a third of all pages is
counted in parallel. A host has at most (mean lines per page / ratio) frequent lines, so the per-host
list that is joined back to the pages is bounded however many pages the host has. Surroundings are compared for
these lines alone.

Lines are compared without surrounding white space; blank lines are never dropped. A line on fewer than
``MIN_PAGES`` pages repeats too little to be told from chance and stays. Pages with a null host form one host
of their own. A page of nothing but boilerplate keeps its row, with an empty text. Repeated rows count as
pages of their own. Null texts stay null, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mfgplan.llm.frames import join_small, materialise, unused_name

RATIO = 0.004
MIN_PAGES = 3
# Share of a line's pages on which its surroundings must differ, and how many characters of these are compared.
VARIED = 0.5
_BESIDE = 12


def _lines(text_column: str) -> Column:
    """The lines that are not blank, without surrounding white space."""
    lines = F.split(F.coalesce(F.col(text_column), F.lit("")), "\n")
    return F.transform(F.filter(lines, lambda x: x.rlike(r"\S")), _trimmed)


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def frequent_lines(pages: DataFrame, host_column: str, text_column: str, ratio: float = RATIO,
                   min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host, the hashes of the lines that stand on more than ``ratio`` of its pages and on at least
    ``min_pages`` pages: columns host, lines."""
    hashes = pages.select(F.col(host_column).alias("host"), F.array_distinct(
        F.transform(_lines(text_column), lambda x: F.xxhash64(x))).alias("hashes"))
    # The page total is counted in the same pass, as one entry without a line.
    entries = hashes.select("host", F.explode(
        F.concat(F.array(F.lit(None).cast("bigint")), "hashes")).alias("line"))
    counts = materialise(entries.groupBy("host", "line").agg(F.count("*").alias("pages"))
                         .filter((F.col("pages") >= min_pages) | F.col("line").isNull()))
    totals = materialise(counts.filter("line is null").select("host", F.col("pages").alias("total")))
    frequent = join_small(counts.filter("line is not null"), totals, "host", "inner", ["line"])
    return (frequent.filter(F.col("pages") > ratio * F.col("total"))
            .groupBy("host").agg(F.collect_set("line").alias("lines")))


def boilerplate_lines(pages: DataFrame, host_column: str, text_column: str, ratio: float = RATIO,
                      min_pages: int = MIN_PAGES, varied: float = VARIED) -> DataFrame:
    """The frequent lines whose surroundings differ on at least ``varied`` of the places where they stand."""
    frequent = materialise(frequent_lines(pages, host_column, text_column, ratio, min_pages))
    texts = pages.select(F.col(host_column).alias("host"), _lines(text_column).alias("page"))
    listed = join_small(texts, frequent, "host", "inner", ["page"])
    met = listed.withColumn("lines", F.array_intersect(F.transform("page", lambda x: F.xxhash64(x)), "lines"))
    # A page's first line has nothing before it and its last line nothing after it: null.
    places = met.filter(F.size("lines") > 0).select("host", F.explode(F.filter(
        F.transform("page", lambda x, i: F.struct(
            F.xxhash64(x).alias("line"), F.array_contains("lines", F.xxhash64(x)).alias("frequent"),
            F.xxhash64(F.right(F.get("page", i - 1), F.lit(_BESIDE))).alias("before"),
            F.xxhash64(F.left(F.get("page", i + 1), F.lit(_BESIDE))).alias("after"),
            (i == 0).alias("first"), (i == F.size("page") - 1).alias("last"))),
        lambda s: s["frequent"])).alias("place")).select("host", "place.*")
    # The edge of a page says nothing about copies, so each counts as a surrounding of its own.
    before = F.count_distinct(F.when(~F.col("first"), F.col("before"))) + F.count_if("first")
    after = F.count_distinct(F.when(~F.col("last"), F.col("after"))) + F.count_if("last")
    return (places.groupBy("host", "line").agg(F.least(before, after).alias("surroundings"), F.count("*").alias("places"))
            .filter(F.col("surroundings") >= varied * F.col("places"))
            .groupBy("host").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, host_column: str = "source", text_column: str = "text",
                     ratio: float = RATIO, min_pages: int = MIN_PAGES,
                     dropped_column: str | None = None) -> DataFrame:
    """``pages`` with boilerplate lines cut from the texts.

    With ``dropped_column``, a column of that name (which replaces an input column of the same name) counts
    the lines cut from each page.
    """
    listed = materialise(boilerplate_lines(pages, host_column, text_column, ratio, min_pages))
    found, hashes, kept = (unused_name(pages, c) for c in ("boilerplate", "line_hashes", "kept_lines"))
    joined = join_small(pages, listed.withColumnsRenamed({"lines": found, "host": host_column}),
                        host_column, "left", [text_column])
    lines = F.split(F.col(text_column), "\n")
    # Blank lines have no hash. A host's list can be long, so it is reduced to the page's own lines first.
    hashed = joined.withColumn(hashes, F.when(F.col(found).isNotNull(), F.transform(
        lines, lambda x: F.when(x.rlike(r"\S"), F.xxhash64(_trimmed(x))))))
    met = hashed.withColumn(found, F.array_intersect(hashes, F.col(found)))
    cut = met.withColumn(kept, F.when(F.exists(found, lambda x: x.isNotNull()), F.filter(
        lines, lambda x, i: ~F.coalesce(F.array_contains(F.col(found), F.get(F.col(hashes), i)), F.lit(False)))))
    # Null where the page has no boilerplate.
    text = F.coalesce(F.array_join(F.col(kept), "\n"), F.col(text_column))
    dropped = F.coalesce(F.size(lines) - F.when(F.col(kept).isNotNull(), F.size(F.col(kept))), F.lit(0))
    columns = [text.alias(c) if c == text_column else F.col(c) for c in pages.columns if c != dropped_column]
    return cut.select(*columns, *([dropped.cast("long").alias(dropped_column)] if dropped_column else []))
