"""URL filtering by curated rules and by rules mined from what those decide.

A curated rule names a host and the start of a path, and allows or blocks what
it fits.  Its verdicts are the labels: FP-growth finds the combinations of URL
tokens that go with a block, and those with enough support and confidence become
rules for the URLs that no curated rule fits.  Support and confidence are
measured among the URLs that a curated rule decides, as nothing is known of the
others.  Curated rules pick their URLs by host, and their verdicts alone would
condemn whole hosts, so a mined rule must name a folder of the path.

A token is a part of the URL in its role: the top-level domain, the site, the
first word of the host, the first part of the path and so on.  A URL has at most
one token of each role, so it has at most 2^ROLES combinations; with the smallest
support s there are at most 2^ROLES / s frequent ones, whatever the number of
URLs.  That bounds the index of mined rules that every task gets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
ROLES = 7
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLOCKED = "=block"
_FOLDER = "folder:"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and the paths below ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


CURATED = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_fit(rules: tuple[Rule, ...], value) -> Column:
    """``value`` of the longest curated rule that fits, or null."""
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{rule.host}")
        found.append(F.when(fits & F.col("path").startswith(rule.path), F.lit(value(rule))))
    return F.coalesce(*found[::-1])


def _tokens() -> Column:
    """The tokens of a URL, at most one for each of the ROLES roles."""
    words = F.split("host", r"\.")
    folders = F.split("path", "/")
    last = F.element_at(folders, -1)

    def token(role: str, value: Column, known: Column) -> Column:
        return F.when(known & (value != ""), F.concat(F.lit(f"{role}:"), value))

    return F.array_compact(F.array(
        token("top", F.element_at(words, -1), F.size(words) > 0),
        token("site", F.try_element_at(words, F.lit(-2)), F.size(words) > 1),
        token("owner", F.try_element_at(words, F.lit(-3)), F.size(words) > 2),
        token("first", F.element_at(words, 1), F.size(words) > 3),
        token("folder", F.try_element_at(folders, F.lit(2)), F.size(folders) > 1),
        token("kind", F.regexp_extract(last, r"\.([A-Za-z0-9]+)$", 1), F.size(folders) > 1),
        token("depth", F.size(folders).cast("string"), F.size(folders) > 1),
    ))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations (tokens, confidence, support) that go with a block.

    Takes (tokens, verdict) and leaves out rows without a verdict.  A combination
    without a folder is no rule.  A rule that holds another rule's tokens and is
    no more confident adds nothing and is dropped.
    """
    baskets = labelled.where(F.col("verdict").isNotNull()).select(
        F.when(F.col("verdict") == BLOCK, F.array_append("tokens", F.lit(_BLOCKED)))
        .otherwise(F.col("tokens")).alias("items")
    ).where(F.size("items") > 0)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    rules = model.fit(baskets).associationRules.where(
        (F.col("consequent") == F.array(F.lit(_BLOCKED)))
        & F.exists("antecedent", lambda token: token.startswith(_FOLDER))
    ).select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    shorter = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("known"))
    # Each rule looks up its own parts by any one of their tokens.
    parts = shorter.withColumn("token", F.element_at("part", 1))
    implied = (
        rules.withColumn("token", F.explode("tokens")).join(parts, "token")
        .where((F.size("part") < F.size("tokens")) & (F.col("known") >= F.col("confidence"))
               & (F.size(F.array_except("part", "tokens")) == 0))
        .select("tokens").distinct()
    )
    return rules.join(implied, "tokens", "left_anti")


def _index(rules: DataFrame) -> DataFrame:
    """One row: a map from a rule's first token to the rules that start with it."""
    postings = rules.groupBy(F.element_at("tokens", 1).alias("token")).agg(
        F.collect_list(F.struct("confidence", "support", "tokens")).alias("rules")
    )
    return postings.agg(F.map_from_entries(F.collect_list(F.struct("token", "rules"))))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = CURATED,
               min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Verdict on every row (page_id, url).

    ``rule`` is the curated rule that decides, or null where mined rules do;
    then ``mined`` names the tokens of the most confident one that matches, and
    a URL that none matches is allowed.  A null URL, or one without ``://``,
    has an empty host and path and is allowed.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
    judged = parsed.withColumns({
        "rule": _first_fit(rules, lambda rule: rule.name),
        "decided": _first_fit(rules, lambda rule: rule.verdict),
        "tokens": _tokens(),
    })
    labelled = judged.select("tokens", F.col("decided").alias("verdict"))
    index = _index(mine_rules(labelled, min_support, min_confidence))
    judged = judged.withColumn("index", index.scalar())
    candidates = F.flatten(F.transform("tokens", lambda token: F.coalesce(
        F.try_element_at(F.col("index"), token), F.array().cast(
            "array<struct<confidence:double,support:double,tokens:array<string>>>"),
    )))
    matching = F.filter(
        candidates, lambda rule: F.size(F.array_except(rule["tokens"], F.col("tokens"))) == 0
    )
    mined = F.when(F.col("decided").isNull(), F.array_max(matching))
    return judged.withColumn("found", mined).select(
        "page_id", "host", "path", "rule",
        F.coalesce("decided", F.when(F.col("found").isNotNull(), BLOCK), F.lit(ALLOW))
        .alias("verdict"),
        F.array_join("found.tokens", " ").alias("mined"),
    )
