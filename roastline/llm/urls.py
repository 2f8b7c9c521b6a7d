"""URL filters: pattern rules found through their rarest literal token.

Every rule is a regular expression together with the literal tokens that any match must hold.  The
rule is filed under the token that the fewest URLs hold; a URL's own tokens fetch the rules filed
under them, and only those are run.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Address words that mark pages without prose of their own, or unfit for training.
BLOCKED_WORDS = ["casino", "porn", "xxx", "viagra", "escort", "torrent", "warez"]


def site_rule(verdict: str, site: str) -> tuple[str, str, str, str, int]:
    """A rule for a host with all its subdomains and a path prefix, such as ``example.com/en/``."""
    host, _, path = site.partition("/")
    # The last token of a prefix may go on in the URL, unless the prefix ends it.
    tokens = host.split(".") + re.findall(r"[a-z0-9]+(?=[^a-zA-Z0-9])", path)
    return site, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", " ".join(tokens), len(host) * 10000 + len(path)


def word_rule(verdict: str, word: str) -> tuple[str, str, str, str, int]:
    """A rule for a whole word anywhere in host or path; site rules outrank it."""
    return f"*{word}*", verdict, rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", word, -1


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str, str, int]], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``word_rule`` to every row.

    The fitting site rule with the longest host, then path, decides; where there is none, a word rule
    does, and else the URL is allowed.  ``rule`` names site rules only; none fits an empty path.  A null URL or one without ``://`` has an
    empty host and path and is allowed.  Repeated rows are judged alike; an empty table gives an empty result.
    Input columns named like an added one are replaced.
    """
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = (pages.drop("host", "path", "rule", "verdict", "word_rule").withColumn("host", host)
             .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))
    # Equal addresses get equal verdicts, so each is judged once.
    addresses = split.select("host", "path").distinct().withColumn("_token", F.explode(_tokens(F.concat("host", "path"))))
    table = pages.sparkSession.createDataFrame(rules, "_name string, _verdict string, _pattern string, _needs string, _weight long")
    needs = table.withColumn("_token", F.explode(F.split("_needs", " ")))
    # The rule list is an argument, so it is small.
    held = addresses.join(F.broadcast(needs.select("_token").distinct()), "_token").groupBy("_token").count()
    filed = (needs.join(held, "_token", "left").groupBy("_name", "_verdict", "_pattern", "_weight")
             .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "_token"))["_token"].alias("_token")))
    fits = addresses.join(F.broadcast(filed), "_token").where(F.rlike(F.concat("host", "path"), F.col("_pattern")))
    best = (fits.groupBy("host", "path").agg(F.max(F.struct("_weight", "_name", "_verdict")).alias("_best"))
            .withColumnsRenamed({"host": "_host", "path": "_path"}))
    joined = split.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    site = F.col("_best._weight") >= 0
    return (joined.withColumn("rule", F.when(site, F.col("_best._name"))).withColumn("word_rule", F.when(~site, F.col("_best._name")))
            .withColumn("verdict", F.coalesce("_best._verdict", F.lit("allow"))).drop("_host", "_path", "_best"))
