"""URL filters: pattern rules indexed by their rarest literal token.

Each rule names literal tokens that every URL it fits must contain. A rule is indexed by the one that fewest
URLs carry. A URL's own tokens fetch its candidate rules, and only those run their regular expression, so the
work per URL does not grow with the length of the rule list.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Separates tokens in hosts and paths.
TOKEN_BREAK = "[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """`pattern` is a regular expression over host and path, joined; `tokens` are lower-case literals that
    every fitting URL contains (none: the rule is tried on every URL). Among fitting rules the highest
    `rank` wins, then the smaller name."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int
    listed: bool = True


def site_rule(name: str, verdict: str) -> UrlRule:
    """A rule `host/path`: fits that host and its subdomains where the URL's path starts with `/path`."""
    host, _, path = name.partition("/")
    whole = re.split(TOKEN_BREAK, f"{host}/{path}".lower())
    # The last token of a path that ends inside a word may go on in the URL, so it can't serve as an index.
    tokens = whole if re.search("[^A-Za-z0-9]$", name) else whole[:-1]
    return UrlRule(name, verdict, rf"^(?:[^/]*\.)?\Q{host}/{path}\E", tuple(t for t in tokens if t), len(name))


def word_rule(word: str, verdict: str = "block") -> UrlRule:
    """A general rule: the word stands alone between punctuation in the host or path. Ranks below any site rule."""
    return UrlRule(word, verdict, rf"(?i)(?:^|[^a-z0-9])\Q{word}\E(?:[^a-z0-9]|$)", (word,), 0, listed=False)


SITE_RULES = (
    site_rule("net/", "block"),
    site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"),
    site_rule("org/fr/", "allow"),
)
# Words that mark advertising, tracking, gambling and adult sites.
WORD_RULES = tuple(
    word_rule(w)
    for w in "ad ads adserver banner track tracker tracking doubleclick casino poker betting porn xxx sex escort".split()
)


def site_rule_table(rules: DataFrame) -> DataFrame:
    """Site rules from a table of any size: `name` (`host/path`, as for `site_rule`) and `verdict`. Rows without a name are
    left out; of repeated names the greatest verdict counts."""
    split = F.split(F.lower("at"), TOKEN_BREAK)
    whole = F.when(F.regexp_like("name", F.lit("[^A-Za-z0-9]$")), split).otherwise(F.slice(split, 1, F.size(split) - 1))
    tokens = F.filter(whole, lambda t: t != "")
    return (
        rules.where("name IS NOT NULL")
        .groupBy("name")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("at", F.when(F.contains("name", F.lit("/")), F.col("name")).otherwise(F.concat("name", F.lit("/"))))
        .select(
            "name",
            "verdict",
            F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), "at", F.lit(r"\E")).alias("pattern"),
            F.length("name").alias("rank"),
            F.lit(True).alias("listed"),
            F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(""))).alias("tokens"),
        )
    )


def host_of(url: Column) -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased; empty without `://` or for NULL."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://` or for NULL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    """Distinct tokens, with the empty one that rules without a literal are indexed by."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(text), TOKEN_BREAK)))


def _indexed(spark: SparkSession, rules: Iterable[UrlRule] | DataFrame, seen: DataFrame) -> DataFrame:
    """Rules with the token that fewest of the `seen` URL tokens equal."""
    table, small = rules, lambda df: df
    if not isinstance(rules, DataFrame):
        rows = [(r.name, r.verdict, r.pattern, r.rank, r.listed, list(r.tokens) or [""]) for r in rules]
        table = spark.createDataFrame(rows, "name string, verdict string, pattern string, rank int, listed boolean, tokens array<string>")
        small = F.broadcast
    table = table.select("*", F.explode("tokens").alias("token")).drop("tokens")
    counts = seen.join(small(table.select("token").distinct()), "token").groupBy("token").count()
    rare = table.join(counts, "token", "left").groupBy("name", "verdict", "pattern", "rank", "listed")
    return small(rare.agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))


def judge_urls(urls: DataFrame, rules: Iterable[UrlRule] | DataFrame, url: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule` (the winning site rule or NULL), `word_rule` (the word that decided where no
    site rule fits, or NULL) and `verdict` (`allow` where nothing fits).

    Distinct URLs are judged once, however often they are repeated. Rules given as plain objects fit the caller's memory
    and are broadcast; a table of rules (see `site_rule_table`) may have any size and meets the URLs by token. NULL, malformed and empty URLs
    have empty host and path and are allowed. Columns of `urls` with these names are replaced.
    """
    spark = urls.sparkSession
    known = urls.drop("host", "path", "rule", "word_rule", "verdict")
    u = known.select(F.col(url).alias("_url")).where(F.col("_url").isNotNull()).distinct()
    u = u.withColumn("_at", F.concat(host_of(F.col("_url")), path_of(F.col("_url"))))
    tokens = u.select("_url", "_at", F.explode(_tokens(F.col("_at"))).alias("token"))
    fits = tokens.join(_indexed(spark, rules, tokens), "token").where(F.regexp_like("_at", F.col("pattern")))
    best = fits.groupBy("_url").agg(
        F.min_by(F.struct("name", "verdict", "listed"), F.struct(-F.col("rank"), "name")).alias("_won")
    )
    won = F.col("_won")
    return (
        known.join(best, F.col(url) == F.col("_url"), "left")
        .withColumns(
            {
                "host": host_of(F.col(url)),
                "path": path_of(F.col(url)),
                "rule": F.when(won["listed"], won["name"]),
                "word_rule": F.when(~won["listed"], won["name"]),
                "verdict": F.coalesce(won["verdict"], F.lit("allow")),
            }
        )
        .drop("_url", "_won")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + WORD_RULES).drop("url")
