"""URL filtering by listed rules and by association rules mined from what the list decides.

A short, hand-kept list of (host, path) rules decides the URLs it fits.  Those decided URLs
are labelled examples: Spark's FP-growth finds the token combinations (host labels, path
segments, query keys) that go with a verdict, and combinations with enough support and
confidence judge the URLs the list is silent about.  Mined rules are looked up through an
inverted index on their rarest token.

Everything runs as DataFrame operations.  URLs are reduced to their distinct token sets
before rules are matched, so a host with a third of all pages costs no more than any other.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup_join

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, and for paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


LISTED = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"),
          UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for NULL and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, "(?s)^.*?://", "")).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Host labels, path segments and query keys, each marked with its place; digits become ``0``."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    marked = lambda place, parts: F.transform(F.filter(parts, lambda t: t != ""), lambda t: F.concat(F.lit(place), t))
    return F.array_sort(F.array_distinct(F.concat(
        marked("host ", F.split(host, r"\.")), marked("path ", F.split(F.regexp_replace(path, r"\d+", "0"), "/")),
        marked("query ", F.transform(F.split(query, "&"), lambda t: F.regexp_replace(t, "=.*", ""))))))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """(token, tokens, confidence, support, verdict): token combinations that predict a
    verdict, each indexed by its rarest token.  ``labelled`` holds tokens and verdict."""
    verdict = "verdict "
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        labelled.select(F.array_append("tokens", F.concat(F.lit(verdict), "verdict")).alias("items")))
    rules = (model.associationRules.where(F.col("consequent")[0].startswith(verdict))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support",
                     F.substring(F.col("consequent")[0], len(verdict) + 1, 100).alias("verdict"))
             .where(~F.exists("tokens", lambda t: t.startswith(verdict))))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (rules.withColumn("token", F.explode("tokens")).join(single, "token")
            .groupBy("tokens", "confidence", "support", "verdict").agg(F.min_by("token", F.struct("freq", "token")).alias("token")))


def judge_urls(pages: DataFrame, rules: list[UrlRule], min_support: float = 0.005, min_confidence: float = 0.6,
               otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest listed rule that fits, or NULL)
    and ``verdict``.

    Without a listed rule the most confident mined rule decides; of equally confident ones the
    better supported, then the later verdict in the alphabet.  ``otherwise`` holds where none
    matches, as for a NULL url, and everywhere if the list decides nothing to learn from.
    Repeated rows stay; columns of ``pages`` named like the new ones are replaced.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    longest = sorted(rules, key=lambda r: -len(str(r)))
    pick = lambda value: F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in longest], F.lit(None).cast("string"))
    judged = parts.withColumns({"rule": pick(str), "_listed": pick(lambda r: r.verdict),
                                "_tokens": url_tokens(F.col("url"), F.col("host"), F.col("path"))})

    examples = judged.where("rule is not null").select(F.col("_tokens").alias("tokens"), F.col("_listed").alias("verdict"))
    if examples.isEmpty():
        return judged.withColumn("verdict", F.lit(otherwise)).drop("_tokens", "_listed")
    index = mine_rules(examples, min_support, min_confidence).withColumnRenamed("tokens", "needs")
    sets = judged.where("rule is null").select("_tokens").distinct()
    mined = (sets.withColumn("token", F.explode("_tokens")).join(index, "token")
             .where(F.size(F.array_except("needs", "_tokens")) == 0)
             .groupBy("_tokens").agg(F.max(F.struct("confidence", "support", "verdict"))["verdict"].alias("_mined")))
    # Many pages may share one token set.  Its short digest keeps the verdicts small enough to send
    # to every task; more of them than that are joined with the pages of a frequent set spread out.
    digest = F.md5(F.to_json("_tokens"))
    found = mined.where("_mined is not null").select(digest.alias("_set"), "_mined")
    return (lookup_join(judged.withColumn("_digest", digest), found, ["_digest"], ["_set"], broadcast_rows=200_000, hot_rows=100_000)
            .withColumn("verdict", F.coalesce("_listed", "_mined", F.lit(otherwise)))
            .drop("_tokens", "_listed", "_mined", "_digest", "_set"))


def url_verdicts(spark, source_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, LISTED).select("page_id", "host", "path", "rule", "verdict")
