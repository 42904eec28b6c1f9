"""URL filter whose pattern rules are indexed by their rarest literal token.

A rule can only fit a URL that holds all of the rule's literal tokens. Each rule is filed under the
one that fewest URLs hold, so a URL's tokens fetch a handful of candidate rules, and only those run
their regular expression. Adding rules costs little: most are never looked at for most URLs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read

#: Files rules without a literal token; every URL holds it.
ANY = ""


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks a host, its subdomains and the paths that start with ``path``; the longest rule wins."""

    action: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def row(self, number: int) -> tuple:
        pattern = f"^(?:[^/]*\\.)?\\Q{self.host}{self.path}\\E"
        # The last piece of a path may go on in the URL, so it is no whole token unless something ends it.
        tokens = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", self.name.lower())
        return number, self.name, self.action, pattern, len(self.name), True, tokens or [ANY]


@dataclass(frozen=True)
class WordRule:
    """Allows or blocks URLs with a word in host or path; used where no site rule fits, blocks first."""

    action: str
    word: str

    def row(self, number: int) -> tuple:
        pattern = f"(?i)(?<![a-z0-9])\\Q{self.word}\\E(?![a-z0-9])"
        return number, self.word, self.action, pattern, int(self.action == "block"), False, [self.word.lower()]


SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)
#: Words that mark gambling, adult and transaction pages, which hold no prose worth keeping.
WORD_RULES = tuple(WordRule("block", word) for word in (
    "casino", "poker", "betting", "porn", "xxx", "escort", "viagra", "login", "signup", "checkout", "cart"))


def _rule_table(spark: SparkSession, rules: tuple) -> DataFrame:
    return spark.createDataFrame(
        [rule.row(i) for i, rule in enumerate(rules)],
        "number int, name string, action string, pattern string, weight int, site boolean, tokens array<string>")


def _tokens(urls: DataFrame) -> DataFrame:
    """One row per URL and distinct token of it, the token of rules without a literal included."""
    found = F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+")
    return urls.withColumn("token", F.explode(F.array_distinct(F.concat(found, F.array(F.lit(ANY))))))


def _index(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules, each under that token of its own which the fewest URLs hold."""
    listed = rules.withColumn("token", F.explode("tokens"))
    held = _tokens(urls).join(listed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = listed.join(held, "token", "left").groupBy("number").agg(
        F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token")).alias("best"))
    return rules.drop("tokens").join(rarest.select("number", F.col("best.token").alias("token")), "number")


def judge_urls(frame: DataFrame, rules: tuple, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``frame`` with ``host``, ``path``, the winning site ``rule`` (else NULL) and the ``verdict``.

    The host stands between the first ``://`` and the next ``/``, ``?`` or ``#``, its letters A to Z in
    lower case; the path goes on to ``?`` or ``#``. Both are empty for NULL and for text without
    ``://``; such rows get ``default``, as does every URL that no rule fits. Site rules go before word
    rules; of two equally long ones the later in ``rules`` wins. Columns with the names of the result
    are replaced. Each distinct address is judged once, however many rows repeat it.
    """
    made = ["host", "path", "rule", "verdict"]
    url = F.coalesce(F.col(url_col), F.lit(""))
    after = F.when(F.locate("://", url) > 0, url.substr(F.locate("://", url) + 3, F.length(url))).otherwise("")
    address = F.substring_index(F.substring_index(after, "#", 1), "?", 1)
    site = F.substring_index(address, "/", 1)
    # Other columns travel under numbers, so that none can clash with a helper column.
    others = {str(i): c for i, c in enumerate(frame.columns) if c not in made}
    split = frame.select(
        *[F.col(f"`{c}`").alias(i) for i, c in others.items()], F.translate(site, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        address.substr(F.length(site) + 1, F.length(address)).alias("path"))
    urls = split.select("host", "path").distinct()
    index = _index(urls, _rule_table(frame.sparkSession, rules))
    fitting = _tokens(urls).join(index, "token").where(F.expr("rlike(concat(host, path), pattern)"))
    best = fitting.groupBy("host", "path").agg(F.max(F.struct("site", "weight", "number", "name", "action")).alias("best"))
    return split.join(best, ["host", "path"], "left").select(
        *[F.col(f"`{i}`").alias(c) for i, c in others.items()], "host", "path",
        F.when(F.col("best.site"), F.col("best.name")).alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"))


def run_judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the site and word rules for the address of every page."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), SITE_RULES + WORD_RULES).select(
        "page_id", "host", "path", "rule", "verdict")
