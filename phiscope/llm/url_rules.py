"""Allow and block rules for page addresses, fetched by their rarest literal token."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.llm.frames import BROADCAST_ROWS, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``pattern`` runs on host + path of a url. The highest ``rank`` that matches decides."""

    name: str
    verdict: str
    pattern: str
    literals: list[str]
    rank: int
    listed: bool


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host with all its subdomains and the paths that start with ``path``; longer rules win."""
    tokens = re.findall("[a-z0-9]+", host) + re.findall("[A-Za-z0-9]+(?=[^A-Za-z0-9])", path)
    return Rule(host + path, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}", tokens,
                1_000 + len(host + path), True)


#: The site lists of the crawl.
SITE_RULES = [
    site_rule("allow", "com", "/"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
]
#: Patterns for addresses on no site list: pages without prose of their own.
PATTERN_RULES = [
    *[Rule(f"{word} pages", "block", rf"/{word}(/|\.|$)", [word], 1, False) for word in ("login", "signin", "signup")],
    Rule("calendar pages", "block", r"/calendar/[0-9]{4}/", ["calendar"], 1, False),
    Rule("printer versions", "block", r"/print/", ["print"], 1, False),
    *[Rule(f"{ending} files", "block", rf"\.{ending}$", [ending], 1, False)
      for ending in ("zip", "gz", "exe", "mp3", "mp4", "jpg", "jpeg", "png")],
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Judge each distinct ``url``; returns url, host, path, rule and verdict.

    Every rule is filed under the literal that the fewest addresses contain.
    An address fetches the rules filed under its own tokens, and only those run
    their regular expression; rules without a literal run on all. ``rule`` is
    the name of the site rule that decided, else null. Addresses that no rule
    matches get ``default``. A null url has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("url").distinct().select("url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("address", F.concat("host", "path"))
    tokens = F.array_distinct(F.split(F.col("address"), "[^A-Za-z0-9]+"))
    literals = sorted({t for r in rules for t in r.literals})
    used = F.array_intersect(tokens, F.lit(literals).cast("array<string>"))
    frequency = dict(urls.select(F.explode(used).alias("token")).groupBy("token").count().collect())

    filed = [(min(r.literals, key=lambda t: (frequency.get(t, 0), t), default=""), r.name, r.verdict, r.pattern,
              r.rank, r.listed) for r in rules]
    index = pages.sparkSession.createDataFrame(
        filed, "token string, name string, verdict string, pattern string, rank int, listed boolean")
    if len(rules) <= BROADCAST_ROWS:
        index = F.broadcast(index)
    keys = used if all(r.literals for r in rules) else F.array_union(used, F.array(F.lit("")))
    fetched = urls.select("url", "address", F.explode(keys).alias("token")).join(index, "token")
    matching = fetched.where(F.expr("address rlike pattern"))
    order = F.struct("rank", F.col("verdict") == "block", "name")
    winners = matching.groupBy(F.col("url").alias("matched")).agg(
        F.max_by(F.struct("name", "verdict", "listed"), order).alias("won"))
    return urls.join(winners, F.col("url").eqNullSafe(F.col("matched")), "left").select(
        "url", "host", "path", F.when(F.col("won.listed"), F.col("won.name")).alias("rule"),
        F.coalesce("won.verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict, deciding site rule, host and path for every page."""
    pages = table(spark, base_dir, "pages").select("page_id", "url")
    judged = judge(pages, SITE_RULES + PATTERN_RULES).withColumnRenamed("url", "judged")
    return pages.join(judged, F.col("url").eqNullSafe(F.col("judged")), "left").drop("judged", "url")
