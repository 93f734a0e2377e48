"""URL filtering by a rule list and by association rules mined from labelled URLs.

A URL is reduced to one token per slot (domain ending, domain, subdomain, first path part, file ending, first
query key), so a URL has at most ``len(SLOTS)`` tokens however long it is. FP-growth finds the token
combinations that are frequent among labelled URLs, and the association rules from them to the label
"unwanted" that reach a minimum confidence block further URLs. For matching, each mined rule is filed
under its least frequent token in an inverted index; a URL looks up its own tokens and checks the
remaining tokens of the rules it meets.

A list rule names a host and the start of a path. It fits the host and its subdomains, the longest fitting
rule wins, and it overrides the mined rules. URLs that nothing blocks are allowed.

A null URL or one without ``://`` has an empty host and path, no tokens, and is allowed. Repeated pages are
judged each. Without labels no rules are mined.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mfgplan.llm.frames import BROADCAST_ROWS, join_small, materialise

UNWANTED = "unwanted"
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.8
# A combination has to stand in this many labelled URLs as well, however few there are.
MIN_URLS = 20
SLOTS = ("ending", "domain", "subdomain", "part", "file", "query")


class ListRule(NamedTuple):
    """Blocks or allows the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


DEFAULT_RULES = (
    ListRule("block", "net"),
    ListRule("allow", "example.net", "/en/"),
    ListRule("block", "example.com", "/de/"),
    ListRule("allow", "org", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) after the first ``://`` and the path up to the query; both may be empty."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def list_rule(host: Column, path: Column, rules: Sequence[ListRule], field: str) -> Column:
    """The name or the verdict of the longest rule that fits; null if none does."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        fitting = F.when(fits, F.lit(rule.host + rule.path if field == "rule" else rule.verdict)).otherwise(fitting)
    return fitting


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The URL's tokens, each starting with its slot; empty slots have none."""
    part = F.regexp_extract(path, r"^/([^/]+)", 1)
    values = {
        "ending": F.regexp_extract(host, r"([^.:]+)(:\d*)?$", 1),
        "domain": F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1),
        "subdomain": F.regexp_extract(host, r"^(.+)\.[^.]+\.[^.]+$", 1),
        "part": F.when(part.rlike(r"^\d+$"), F.lit("")).otherwise(part),
        "file": F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1),
        "query": F.regexp_extract(url, r"\?([^=&#]+)", 1),
    }
    named = [F.when(values[s] != "", F.concat(F.lit(f"{s}:"), values[s])) for s in SLOTS]
    return F.array_compact(F.array(*named))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
               min_urls: int = MIN_URLS) -> DataFrame:
    """Rules from token combinations to the unwanted label.

    ``labelled`` has tokens (array of distinct strings) and unwanted (boolean). Returns tokens and confidence,
    without rules that a shorter rule makes superfluous. The support bounds their number: a URL has at most
    ``2 ** len(SLOTS)`` combinations, so at most ``2 ** len(SLOTS) / min_support`` are frequent.
    """
    items = labelled.filter(F.col("unwanted").isNotNull()).select(
        F.when(F.col("unwanted"), F.array_append("tokens", F.lit(UNWANTED))).otherwise(F.col("tokens"))
        .alias("items"))
    support = min(1.0, max(min_support, min_urls / max(1, items.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    rules = materialise(model.associationRules.filter(F.array_contains("consequent", UNWANTED))
                        .select(F.col("antecedent").alias("tokens"), "confidence"))
    shorter = rules.select(F.col("tokens").alias("part"))
    covered = (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)
    # A rule shares its first token with any shorter rule inside it only if that one has it too, so the
    # comparison goes through the tokens of both.
    parts = shorter.select("part", F.explode("part").alias("token"))
    wholes = rules.select("tokens", F.explode("tokens").alias("token"))
    superfluous = wholes.join(parts, "token").filter(covered).select("tokens").distinct()
    return rules.join(superfluous, "tokens", "left_anti")


def inverted_index(rules: DataFrame, labelled: DataFrame) -> DataFrame:
    """Each rule under its least frequent token: token and rules, an array of token arrays."""
    frequency = labelled.select(F.explode("tokens").alias("token")).groupBy("token").count()
    rarest = (rules.select("tokens", F.explode("tokens").alias("token")).join(frequency, "token")
              .groupBy("tokens").agg(F.min(F.struct("count", "token")).alias("rarest")))
    return rarest.groupBy(F.col("rarest.token").alias("token")).agg(F.collect_list("tokens").alias("rules"))


def judge_urls(pages: DataFrame, labels: DataFrame, id_column: str = "page_id", url_column: str = "url",
               rules: Sequence[ListRule] = DEFAULT_RULES, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE, min_urls: int = MIN_URLS) -> DataFrame:
    """A verdict on every page: ``id_column``, host, path, rule (of the list, or null), verdict (allow or block)
    and mined_rule (the tokens of a mined rule that the URL meets, or null).

    ``labels`` has ``id_column`` and unwanted (boolean; null labels are ignored).
    """
    url = F.col(url_column)
    host, path = host_and_path(url)
    split = pages.select(F.col(id_column).alias("id"), url.alias("url"), host.alias("host"), path.alias("path"))
    tokens = url_tokens(F.coalesce("url", F.lit("")), F.col("host"), F.col("path"))
    judged = split.select("id", "host", "path", tokens.alias("tokens"))
    known = labels.select(F.col(id_column).alias("labelled_id"), "unwanted").filter("unwanted is not null")
    labelled = materialise(judged.join(known, F.col("id") == F.col("labelled_id")).select("tokens", "unwanted"))
    index = materialise(inverted_index(mine_rules(labelled, min_support, min_confidence, min_urls), labelled))

    met = join_small(judged, _rules_met(judged, index), "tokens", "left", ["id"])
    mined = F.col("mined_rule")
    listed = list_rule(F.col("host"), F.col("path"), rules, "verdict")
    return met.select(
        F.col("id").alias(id_column), "host", "path",
        list_rule(F.col("host"), F.col("path"), rules, "rule").alias("rule"),
        F.coalesce(listed, F.when(mined.isNotNull(), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
        F.array_join(mined, " ").alias("mined_rule"))


def _rules_met(urls: DataFrame, index: DataFrame) -> DataFrame:
    """The token arrays that meet a mined rule, once each, with the tokens of the first such rule."""
    looked_up = urls.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    filed = F.broadcast(index) if index.count() <= BROADCAST_ROWS else index
    met = looked_up.join(filed, "token").select("tokens", F.explode(F.filter(
        "rules", lambda r: F.size(F.array_except(r, F.col("tokens"))) == 0)).alias("mined_rule"))
    return materialise(met.groupBy("tokens").agg(F.min("mined_rule").alias("mined_rule")))
